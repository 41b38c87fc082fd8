"""Read Parquet files by path and inspect their footers."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowhouse.errors import SchemaMismatchError
from stowhouse.schemas import get_column_types, validate_schema
from stowhouse.session import get_task_count
from stowhouse.sources.storage import make_path_resolver, list_files


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder, bypassing the catalog.

    Pass ``schema`` if the folder may be empty or is partitioned. Without it, Spark infers
    partition column types and reads ``007`` as the integer 7.
    """
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    # Spark puts partition columns last, so restore the schema's column order.
    return df if df.columns == schema.names else df.select(*schema.names)


def read_parquet_recursive(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read all Parquet files under a path, including the non-partition subfolders that Spark skips by default."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def read_footers(files: DataFrame) -> DataFrame:
    """Return ``codecs``, ``columns`` and ``row_groups`` for each ``path`` in ``files``, or an error in ``fault``.

    Footers are read on the executors, without scanning any rows.
    """

    def extract_metadata(parquet_file, _):
        from pyspark.sql.pandas.types import from_arrow_type

        def format_type(arrow_type):
            try:
                return from_arrow_type(
                    arrow_type, prefer_timestamp_ntz=True
                ).simpleString()
            except TypeError:
                return str(arrow_type)

        row_groups = map(
            parquet_file.metadata.row_group, range(parquet_file.num_row_groups)
        )
        codecs = {
            group.column(i).compression.lower()
            for group in row_groups
            for i in range(group.num_columns)
        }
        columns = [
            [field.name, format_type(field.type)] for field in parquet_file.schema_arrow
        ]
        return {
            "codecs": sorted(codecs),
            "columns": columns,
            "row_groups": parquet_file.num_row_groups,
        }

    metadata_columns = (
        "codecs array<string>",
        "columns array<array<string>>",
        "row_groups int",
    )
    return _inspect_files(files.select("path"), extract_metadata, *metadata_columns)


def find_corrupt_files(footers: DataFrame) -> DataFrame:
    """Return ``path`` and ``fault`` for each file from ``read_footers`` that cannot be fully decoded.

    Reads every page and verifies its checksum, if present. The row groups of a large file are
    distributed across tasks.
    """

    def check_row_group(parquet_file, row):
        actual = sum(
            map(
                len,
                parquet_file.iter_batches(4096, [row["row_group"]], use_threads=False),
            )
        )
        expected = parquet_file.metadata.row_group(row["row_group"]).num_rows
        return (
            {}
            if actual == expected
            else {
                "fault": f"is damaged: a row group has {actual} of its {expected} rows"
            }
        )

    row_groups = footers.where("row_groups > 0").selectExpr(
        "path", "explode(sequence(0, row_groups - 1)) AS row_group"
    )
    row_groups = row_groups.repartition(
        get_task_count(footers.sparkSession), *row_groups.columns
    )
    return (
        _inspect_files(row_groups, check_row_group)
        .dropna()
        .groupBy("path")
        .agg(F.min("fault").alias("fault"))
    )


def _inspect_files(
    files: DataFrame, inspect_fn: Callable, *extra_columns: str
) -> DataFrame:
    """Apply ``inspect_fn`` to each row's Parquet file on the executors, reporting corrupt files in ``fault``."""
    schema = StructType.fromDDL(
        ", ".join(["path string", "fault string", *extra_columns])
    )
    arrow_schema = to_arrow_schema(schema)
    resolve_path = make_path_resolver()

    # Nested, with local imports, so that executors do not need this package installed.
    def inspect_batches(batches):
        import pyarrow as pa
        import pyarrow.parquet

        def inspect_file(row):
            filesystem, file_path = resolve_path(row["path"])
            with filesystem.open_input_file(file_path) as stream:
                try:
                    return inspect_fn(
                        pyarrow.parquet.ParquetFile(
                            stream, page_checksum_verification=True
                        ),
                        row,
                    )
                except MemoryError:
                    raise
                except (pa.ArrowException, OSError, ValueError) as error:
                    # Reread the raw bytes to rule out a storage error, which would raise again and retry the task.
                    stream.seek(0)
                    while stream.read(1 << 24):
                        pass
                    return {
                        "fault": (
                            f"is damaged: {str(error).splitlines()[0]}"
                            if stream.size()
                            else "is empty"
                        )
                    }

        for batch in batches:
            results = [
                inspect_file(row) | {"path": row["path"]} for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return files.mapInArrow(inspect_batches, schema)


def validate_folder_schema(
    spark: SparkSession, path: str, schema: StructType, ignore: Collection[str] = ()
) -> None:
    """Raise ``SchemaMismatchError`` unless every file under ``path`` has exactly the columns of ``schema``.

    Spark only checks one footer and fills columns missing from other files with nulls. Columns listed
    in ``ignore`` are optional, and 32-bit integers are accepted where 64-bit integers are expected.
    """
    validate_file_schemas(list_files(spark, path), schema, ignore)


def validate_file_schemas(
    files: DataFrame, schema: StructType, ignore: Collection[str] = ()
) -> None:
    """Validate the schema of each ``path`` in ``files``, using the rules of ``validate_folder_schema``."""
    expected_types = {
        name: dtype
        for name, dtype in get_column_types(schema).items()
        if name not in ignore
    }
    sample_file_aggs = F.min("path").alias("path"), F.min_by("fault", "path").alias(
        "fault"
    )
    distinct_schemas = read_footers(files).groupBy("columns").agg(*sample_file_aggs)
    for row in distinct_schemas.collect():
        if row.fault:
            raise SchemaMismatchError(f"{row.path} {row.fault}")
        actual_types = {
            name: dtype for name, dtype in row.columns if name not in ignore
        }
        validate_schema(actual_types, expected_types, row.path, widen=True)
