"""Change detection for a load: classify incoming rows as new, resent or revised."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.operators.skew import is_in_values


def classify_rows(
    incoming_df: DataFrame, stored_df: DataFrame, key: str, hot_keys: Collection = ()
) -> DataFrame:
    """Add ``status`` and ``stored_rows``, the key's row count in ``stored_df``, to every row of ``incoming_df``.

    The status is 'no_id' for a null key, 'new' for an unknown key, 'resent' if a stored row equals the incoming
    row on all columns of ``stored_df``, and 'revised' otherwise. Null equals null, and NaN equals NaN.

    Both steps are sort-merge joins whose join keys start with ``key`` and whose right side has at most one match.
    Tables opened with ``colocation.side_by_side`` therefore need no shuffle, and no key fans out or is buffered in
    memory. Only ``hot_keys``, which have too many rows for their bucket's task, are joined separately on the full row.
    """
    content = F.struct(*map(quote, stored_df.columns)).alias("_content")
    columns = [*map(quote, incoming_df.columns)]
    key_col = F.col(quote(key))
    incoming_df = incoming_df.select("*", content)
    stored_df = stored_df.filter(key_col.isNotNull()).select(key_col, content)
    is_hot_key = is_in_values(key_col, hot_keys)
    match_flag = F.lit(True).alias("_known")

    non_hot_df = stored_df.filter(~is_hot_key)
    counts_df = non_hot_df.groupBy(key_col).agg(F.count("*").alias("_rows"))
    joined_df = incoming_df.filter(~is_hot_key & key_col.isNotNull()).join(
        counts_df.hint("merge"), key, "left"
    )
    joined_df = joined_df.join(
        non_hot_df.distinct().select("*", match_flag).hint("merge"),
        [key, "_content"],
        "left",
    )
    joined_df = joined_df.unionByName(
        incoming_df.filter(key_col.isNull()), allowMissingColumns=True
    )
    if hot_keys:
        versions_df = (
            stored_df.filter(is_hot_key)
            .groupBy("_content")
            .agg(F.count("*").alias("_copies"))
        )
        counts_df = versions_df.groupBy(F.col("_content")[key].alias(key)).agg(
            F.sum("_copies").alias("_rows")
        )
        # The shuffle join must come first, or Spark scans these rows by bucket instead of by file.
        hot_df = incoming_df.filter(is_hot_key).join(
            versions_df.select("_content", match_flag).hint("merge"), "_content", "left"
        )
        joined_df = joined_df.unionByName(
            hot_df.join(F.broadcast(counts_df), key, "left")
        )

    status = (
        F.when(key_col.isNull(), "no_id")
        .when(F.isnull("_rows"), "new")
        .when(F.col("_known"), "resent")
    )
    stored_rows = F.coalesce("_rows", F.lit(0))
    return joined_df.select(
        *columns,
        stored_rows.alias("stored_rows"),
        status.otherwise("revised").alias("status")
    )
