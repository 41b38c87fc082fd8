"""Skew-tolerant joins, aggregations and global ordering."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.session import create_local_df, session_settings
from stowhouse.sources.storage import materialize, scratch_folder

# Size of the bitmap that prefilters rows before a join: at most 2^20 rows of 64 bits, regardless of key count.
SCREEN_BITS = 1 << 26

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size, since both the executor and its Python worker buffer a batch or two of wide rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def stored_steps(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch directory for jobs that materialize every step, with shuffle files cleaned up after each."""
    with session_settings(spark, _LOW_RESOURCE_CONF), scratch_folder(
        spark, purpose
    ) as scratch_dir:
        yield scratch_dir


def aggregate_by_key(rows: DataFrame, key: str, **aggregations: Column) -> DataFrame:
    """Aggregate by a numeric ``key``, for joining the result back to ``rows``.

    The key is itself returned as an aggregate. This forces the join to shuffle both sides, which is
    the only plan shape in which adaptive query execution (AQE) splits a skewed key across tasks.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return (
        rows.groupBy(F.col(key).alias("_key"))
        .agg(F.max(key).alias(key), *agg_exprs)
        .drop("_key")
    )


def _filter_by_bitmap(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    bit_index = F.pmod(F.xxhash64(key), F.lit(SCREEN_BITS)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )


def join_with_bitmap_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join that avoids shuffling wide ``rows`` with no match.

    A fixed-size bitmap identifies rows that cannot match. It saturates at tens of millions of keys,
    at which point every row is shuffled once; the result is the same. ``lookup_df`` is read more than
    once, so it should be materialized. It is never broadcast: it grows with the corpus, and Spark's
    estimate, based on compressed file size, does not bound the size of its array columns.
    """
    joined = _filter_by_bitmap(rows, lookup_df, key, "left_semi").join(
        lookup_df.hint("merge"), key, how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        _filter_by_bitmap(rows, lookup_df, key, "left_anti"), allowMissingColumns=True
    )


def pack_row_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct, so that ``columns`` can be added without name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_row_struct(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the columns packed by ``pack_row_struct``, replacing or adding those in ``overrides``."""
    columns = {
        name: F.col(f"row.{quote(name)}") for name in rows.schema["row"].dataType.names
    } | overrides
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def with_global_index(
    rows: DataFrame,
    order_by: list[Column],
    scratch_dir: str,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the zero-based global row index under ``order_by``, without a single-partition sort.

    The sorted partitions are materialized before counting, so that a task retry cannot resample the range
    boundaries. Columns needed only for sorting can be listed in ``dropped`` to remove them before that.
    """
    sorted_df = (
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .drop(*dropped)
    )
    materialized_df = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id()), scratch_dir
    )
    # The lower 33 bits of the id hold the row index within the partition, and the upper bits the partition id.
    partition_id = F.shiftright("_serial", 33)
    local_index = F.col("_serial") % (1 << 33)
    partition_sizes = sorted(materialized_df.groupBy(partition_id).count().collect())
    partition_offsets = zip(
        (row[0] for row in partition_sizes),
        accumulate((row[1] for row in partition_sizes), initial=0),
    )
    offsets_df = F.broadcast(
        create_local_df(
            rows.sparkSession, partition_offsets, "_part long, _offset long"
        )
    )
    joined = materialized_df.join(offsets_df, partition_id == F.col("_part"))
    return joined.select(
        *sorted_df.columns, (F.col("_offset") + local_index).alias("position")
    )
