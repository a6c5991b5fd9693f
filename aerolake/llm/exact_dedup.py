"""Exact deduplication by two-pass Bloom filtering.

The first pass finds candidate duplicate hashes. The second shuffles only the candidate rows and compares
them by SHA-256; all other rows are known to be unique and skip the shuffle.

Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank texts are all
duplicates of each other. The row with the most code points is kept, with ties broken by smallest
``doc_id`` (nulls last). If rows still tie, exactly one is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from aerolake.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from aerolake.llm.frames import Workspace, unwrap_rows, wrap_rows
from aerolake.llm.text import WHITESPACE_PATTERN, null_to_empty
from aerolake.operators.frames import join_aggregates
from aerolake.sources.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the retained row's id), ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts are read once, without truncation. Other columns are ignored, and empty input produces empty output.
    """
    digests = materialize(
        docs.select(
            "doc_id",
            _text_digest().alias("text_sha256"),
            struct(
                *_dedup_sort_keys(), monotonically_increasing_id().alias("row_no")
            ).alias("rank"),
        )
    )
    is_candidate = _is_duplicate_candidate(digests, max_filter_bytes)
    unique_rows = digests.filter(~is_candidate).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    candidates = digests.filter(is_candidate)
    groups = candidates.groupBy("text_sha256").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    resolved_candidates = join_aggregates(candidates, groups, "text_sha256").selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "rank.row_no = best.row_no AS kept",
        "text_sha256",
    )
    return unique_rows.unionByName(resolved_candidates)


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate rows by text, preserving all columns. Each task shuffles at most one copy of a text."""
    rows = wrap_rows(docs, text_sha256=_text_digest(), rank=struct(*_dedup_sort_keys()))
    with Workspace(docs.sparkSession) as workspace:
        is_candidate = _is_duplicate_candidate(
            workspace.store(rows.select("text_sha256")), max_filter_bytes
        )
    row_number = F.row_number().over(Window.partitionBy("text_sha256").orderBy("rank"))
    deduplicated = (
        rows.filter(is_candidate).withColumn("place", row_number).filter("place = 1")
    )
    return unwrap_rows(rows.filter(~is_candidate)).union(unwrap_rows(deduplicated))


def _text_digest() -> Column:
    return sha2(regexp_replace(null_to_empty("text"), WHITESPACE_PATTERN, ""), 256)


def _dedup_sort_keys() -> list[Column]:
    return [
        (-length(null_to_empty("text"))).alias("brevity"),
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
    ]


def _is_duplicate_candidate(digests: DataFrame, max_filter_bytes: int) -> Column:
    short_hash = xxhash64("text_sha256")
    return BloomFilter(
        digests.select(short_hash), at_least=2, max_bytes=max_filter_bytes
    ).might_contain(short_hash)
