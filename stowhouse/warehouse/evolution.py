"""Schema evolution for populated tables, without rewriting data files."""

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from stowhouse.errors import SchemaMismatchError
from stowhouse.warehouse.catalog import TableInfo, update_table_schema
from stowhouse.warehouse.rewrites import open_table_for_write

# Lossless type promotions that Spark supports when reading an existing Parquet column.
TYPE_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}


def is_widening(old_type: DataType, new_type: DataType) -> bool:
    """Return whether ``old_type`` can be widened to ``new_type`` without loss."""
    if isinstance(old_type, DecimalType) and isinstance(new_type, DecimalType):
        return (
            new_type.scale >= old_type.scale
            and new_type.precision - new_type.scale
            >= old_type.precision - old_type.scale
        )
    return new_type.simpleString() in TYPE_WIDENINGS.get(old_type.simpleString(), ())


def evolve_table_schema(
    spark: SparkSession, table: str, target_schema: StructType
) -> list[str]:
    """Evolve a Parquet table to ``target_schema``, matching columns by name, and return the changes made.

    New columns are added after the existing data columns and are null for existing rows. A column's type may be
    widened; stored values are converted on read, so old and new files can share a partition. Any change that could
    lose data raises ``SchemaMismatchError`` and leaves the table unchanged: dropping a column, any other type
    change, or changing the type of a partition or bucket column.

    The new schema is persisted with the table. Repeating the call is a no-op, or completes an interrupted change.
    As after any write, sessions that have already read the table must refresh it.
    """
    table_info = open_table_for_write(spark, table)
    if not table_info.is_parquet:
        raise SchemaMismatchError(f"{table} is not stored as Parquet")
    changes, errors = _diff_schemas(table_info, target_schema)
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
    if changes:
        data_cols = [
            name
            for name in dict.fromkeys([*table_info.schema.names, *target_schema.names])
            if name not in table_info.partition_by
        ]
        fields = [
            StructField(name, target_schema[name].dataType)
            for name in (*data_cols, *table_info.partition_by)
        ]
        update_table_schema(spark, table_info, StructType(fields))
    return changes


def _diff_schemas(
    table: TableInfo, target_schema: StructType
) -> tuple[list[str], list[str]]:
    """Compare a table's schema with ``target_schema`` and return the compatible and incompatible changes."""
    layout_cols = {*table.partition_by, *(table.bucketing or ())[:1]}
    changes = []
    errors = [
        f"{name} would be lost"
        for name in table.schema.names
        if name not in target_schema.names
    ]
    if len({name.lower() for name in target_schema.names}) < len(target_schema):
        errors.append("a column is named twice")
    for field in target_schema:
        name, new_type_name = field.name, field.dataType.simpleString()
        if name not in table.schema.names:
            changes.append(f"added {name} {new_type_name}")
        elif (old_type := table.schema[name].dataType).simpleString() == new_type_name:
            continue
        elif name in layout_cols:
            errors.append(f"{name} decides where rows are stored")
        elif is_widening(old_type, field.dataType):
            changes.append(
                f"widened {name} from {old_type.simpleString()} to {new_type_name}"
            )
        else:
            errors.append(
                f"{name} could lose values from {old_type.simpleString()} to {new_type_name}"
            )
    return changes, errors
