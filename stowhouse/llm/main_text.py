"""Main text extraction for web pages, using wrapper induction over all pages of each host."""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.article_slots import select_article_blocks
from stowhouse.llm.markup import Page
from stowhouse.llm.textblocks import make_batch_builder, iter_blocks, map_blocks
from stowhouse.llm.wrappers import (
    Node,
    align,
    checksum,
    from_bytes,
    serialize_wrapper,
    prune_wrapper,
    build_page_wrapper,
)
from stowhouse.sources.storage import materialize

# Maximum nodes in a stored wrapper. Rarer parts of a page are classified using that page alone.
MAX_NODES = 2000
# Maximum wrappers a task buffers before flushing.
MAX_BUFFERED_WRAPPERS = 256
# Maximum layout groups per host at each level of the tree merge. Each level merges the previous level's wrappers.
MERGE_GROUP_COUNTS = (4096, 64, 1)
# Count and per-wrapper size limits for broadcasting the wrappers of the largest hosts (16 MB in total).
BROADCAST_HOSTS, BROADCAST_BYTES = 1024, 16 * 1024

_WRAPPER_SCHEMA = "host string, layout long, n_pages long, wrapper binary"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one materialized row per ``host`` in ``pages`` (url, html), with its ``n_pages`` and merged ``wrapper``.

    Only wrappers are shuffled. Pages with the same layout are combined map-side, and each host's layouts are
    aligned by tree aggregation, so even a skewed host with a third of all pages is spread across tasks. The
    alignment order depends only on the layouts, so the result is independent of the input partitioning.
    """
    build_batch = make_batch_builder(_WRAPPER_SCHEMA)

    def combine_partition(batches):
        buffer = {}

        def flush():
            return build_batch(
                list(zip(*(_row(*key, buffer.pop(key)) for key in list(buffer))))
            )

        for host, html in _rows(iter_blocks(batches)):
            page_wrapper = prune_wrapper(build_page_wrapper(Page(html)), MAX_NODES)
            key = host, checksum(page_wrapper.pattern())
            buffer[key] = (
                align(buffer[key], page_wrapper) if key in buffer else page_wrapper
            )
            if len(buffer) == MAX_BUFFERED_WRAPPERS:
                yield flush()
        if buffer:
            yield flush()

    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), F.col("html").alias("text")
    ).dropna()
    wrappers = pages_with_host.mapInArrow(combine_partition, _WRAPPER_SCHEMA)
    wrappers = _merge_wrappers_by_group(
        wrappers,
        F.xxhash64(
            "layout", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_GROUP_COUNTS[1]))
        ),
    )
    for n_groups in MERGE_GROUP_COUNTS:
        wrappers = _merge_wrappers_by_group(wrappers, F.pmod("layout", F.lit(n_groups)))
    return materialize(wrappers.drop("layout"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from the full ``html`` of each row in ``pages``.

    The text contains the article's blocks in page order, one per line, excluding menus, headers, footers, sidebars,
    notices, ads, forms, scripts and reader comments; see ``article_slots.select_article_blocks``. Each page is
    aligned with its host's wrapper, so it may contain parts that are not in the wrapper. ``wrappers`` is a stored
    result of ``infer_wrappers``, e.g. from an earlier crawl. By default it is inferred from ``pages``.

    A page with no host or no host wrapper falls back to its own wrapper. Null or empty HTML, or HTML without an
    article, yields an empty string. Pages are never truncated. Duplicate rows get the same text and do not cause
    their content to be treated as a template. Other columns are ignored, and empty input returns no rows.

    The largest hosts use a broadcast join, so their pages are never shuffled. Other hosts use a sort-merge join.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    top_host_wrappers = wrappers.filter(F.length("wrapper") <= BROADCAST_BYTES).orderBy(
        F.desc("n_pages"), "host"
    )
    top_host_wrappers = F.broadcast(
        materialize(top_host_wrappers.limit(BROADCAST_HOSTS))
    )
    rows = pages.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        F.col("html").alias("text"),
    )
    # Salt null hosts to avoid join skew. The "/" prefix ensures the key never matches a real host.
    salted_host = F.coalesce(
        "host", F.concat(F.lit("/"), F.xxhash64("page_id", "url").cast("string"))
    )
    remaining_rows = rows.join(top_host_wrappers, "host", "left_anti").withColumn(
        "host", salted_host
    )
    rows = rows.join(top_host_wrappers, "host").unionByName(
        remaining_rows.join(wrappers.hint("merge"), "host", "left")
    )

    def extract_batch(batch):
        load_wrapper = lru_cache(MAX_BUFFERED_WRAPPERS)(from_bytes)
        pairs = zip(batch["text"].to_pylist(), batch["wrapper"].to_pylist())
        return (
            batch["page_id"],
            batch["url"],
            [
                extract_page_text(html, blob and load_wrapper(blob))
                for html, blob in pairs
            ],
        )

    schema = f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string"
    return map_blocks(
        rows.select("page_id", "url", "text", "wrapper"), extract_batch, schema
    )


def extract_page_text(html: str | None, wrapper: Node | None = None) -> str:
    """Extract the main text of a single page, using its host's wrapper if provided."""
    page = Page(html)
    page_wrapper = build_page_wrapper(page, filled=True)
    return "\n".join(
        page.blocks[i]
        for i in select_article_blocks(
            align(wrapper, page_wrapper) if wrapper else page_wrapper, page.blocks
        )
    )


def _merge_wrappers_by_group(wrappers: DataFrame, group_key: Column) -> DataFrame:
    """Merge wrappers per host and ``group_key``, keeping the smallest layout hash. Groups are streamed, not collected."""
    build_batch = make_batch_builder(_WRAPPER_SCHEMA)

    def merge_group(rows: Iterator[tuple]) -> tuple:
        merged = None
        for (host, layout), layout_rows in groupby(rows, itemgetter(0, 2)):
            layout_wrapper = reduce(align, (from_bytes(row[3]) for row in layout_rows))
            merged = (
                (merged[0], prune_wrapper(align(merged[1], layout_wrapper), MAX_NODES))
                if merged
                else (layout, layout_wrapper)
            )
        return _row(host, *merged)

    def merge_partition(batches):
        results = (
            merge_group(rows) for _, rows in groupby(_rows(batches), itemgetter(0, 1))
        )
        return (
            build_batch(list(zip(*chunk)))
            for chunk in batched(results, MAX_BUFFERED_WRAPPERS)
        )

    grouped = wrappers.select(
        "host", group_key.alias("group"), "layout", "wrapper"
    ).repartition("host", "group")
    return grouped.sortWithinPartitions("host", "group", "layout").mapInArrow(
        merge_partition, _WRAPPER_SCHEMA
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _row(host: str, layout: int, wrapper: Node) -> tuple:
    return host, layout, wrapper.evidence.pages, serialize_wrapper(wrapper)
