import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowhouse.llm.frames import join_with_bitmap_filter, with_global_index
from stowhouse.llm.textblocks import TextBlock
from stowhouse.sources.storage import scratch_folder
from tests.llm.support import split_words
from tests.support import to_multiset

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbZé😀\x00 \n\t\x0b\x1c", max_size=30), min_size=2, max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_tokenizes_sliced_array_and_hashes_words_by_content(texts, lowercase):
    block = TextBlock(pa.array(texts, pa.string()).slice(1), lowercase)
    words = block.words()
    expected = [word.encode() for content in texts[1:] for word in split_words(content)]
    expected = [word.lower() for word in expected] if lowercase else expected
    assert [
        block.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(content)) for content in texts[1:]]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_bitmap_filtered_join_matches_regular_join_when_bitmap_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr("stowhouse.llm.frames.SCREEN_BITS", 64)
    left_df = spark.range(500).select(
        F.nullif("id", F.lit(7)).alias("key"), F.lit("wide").alias("text")
    )
    right_df = spark.range(0, 900, 9).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("fact")
    )
    for how in ("inner", "left"):
        assert to_multiset(
            join_with_bitmap_filter(left_df, right_df, "key", how)
        ) == to_multiset(left_df.join(right_df, "key", how))


def test_global_index_follows_sort_order_across_partitions(spark):
    with scratch_folder(spark, "test") as scratch:
        indexed_df = with_global_index(
            spark.range(0, 50_000, numPartitions=5), [F.desc("id")], scratch
        )
        assert indexed_df.filter("position + id != 49999").isEmpty()
