"""Read text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowhouse.functions.text import unescape_path
from stowhouse.sources.storage import materialize


def read_lines(
    spark: SparkSession, folder: str, scratch: str | None = None
) -> DataFrame:
    """Return ``file_name``, ``line_no`` (1-based) and ``line`` for every line of the text files in a folder.

    Large files are still read in parallel: a line number is the line's position within its block plus the line
    count of the file's preceding blocks. Lines are materialized in ``scratch`` first, because Spark may split the
    files differently on a second read if the cluster has been resized.
    """
    block_keys = ["path", "block_start"]
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines = materialize(lines, scratch)
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = F.coalesce(F.sum("lines").over(preceding_blocks), F.lit(0))
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(F.min("place").alias("first_place"), F.count("*").alias("lines"))
        .select(
            *block_keys,
            unescape_path(F.substring_index("path", "/", -1)).alias("file_name"),
            (preceding_line_count - F.col("first_place") + 1).alias("offset"),
        )
    )
    joined_df = lines.join(materialize(block_offsets, scratch), block_keys)
    return joined_df.select(
        "file_name", (F.col("place") + F.col("offset")).alias("line_no"), "line"
    )
