"""Run user SQL scripts against a warehouse database."""

import logging
import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NullType, StructType

from stowhouse.functions.names import quote
from stowhouse.session import invalidate_file_listing_cache, create_isolated_session
from stowhouse.sources.csv import read_csv, write_csv

log = logging.getLogger(__name__)

# Match quoted text and comments as single tokens so that a semicolon inside them does not end the statement.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?P<comment> --[^\n]* | /\*(?!\+).*?\*/ )
      | \b[rR]'[^']*' | \b[rR]"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*`
      | .""",
    re.VERBOSE | re.DOTALL,
)


def split_statements(script: str) -> list[str]:
    """Split a SQL script into statements, stripping comments."""
    statements = [[]]
    for token in _SQL_TOKEN_PATTERN.finditer(script):
        if token[0] == ";":
            statements.append([])
        else:
            statements[-1].append(" " if token["comment"] else token[0])
    return [
        statement for tokens in statements if (statement := "".join(tokens).strip())
    ]


def _to_csv_compatible(df: DataFrame) -> DataFrame:
    """Serialize nested columns as JSON and number duplicate column names, since CSV supports neither."""
    unique_names, name_counts = [], Counter()
    for name in df.columns:
        name_counts[name.lower()] += 1
        unique_names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}_{name_counts[name.lower()]}"
        )
    df = df.toDF(*unique_names)
    for field in df.schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            df = df.withColumn(field.name, F.to_json(quote(field.name)))
        elif isinstance(field.dataType, NullType):
            df = df.withColumn(field.name, F.lit(None).cast("string"))
    return df


def run_script(
    spark: SparkSession,
    script: str,
    database: str,
    output_folder: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the statements in order, write the last result as CSV, and return it read back from those files.

    ``:name`` in a statement is bound to ``parameters[name]``. The script runs in an isolated session, so its
    USE, SET and temporary views do not affect the caller. Execution stops at the first failing statement. The
    executors write the result directly; nothing is written if the last statement has no result set.
    """
    statements = split_statements(script)
    if not statements:
        raise ValueError("the script has no statement")
    session = create_isolated_session(spark)
    session.catalog.setCurrentDatabase(quote(database))
    try:
        for statement_number, statement in enumerate(statements, start=1):
            log.info(
                "statement %d of %d: %s", statement_number, len(statements), statement
            )
            result_df = session.sql(statement, args=dict(parameters or {}))
            if statement_number < len(statements) and result_df.columns:
                # Queries are lazy, so force execution: this one may be a guard for later statements.
                result_df.write.format("noop").mode("append").save()
    finally:
        invalidate_file_listing_cache(spark)
    if not result_df.columns:
        return result_df
    result_df = _to_csv_compatible(result_df)
    write_csv(result_df, output_folder)
    return read_csv(spark, output_folder, result_df.schema)
