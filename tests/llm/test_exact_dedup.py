"""Tests for exact deduplication and its Bloom filter."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from aerolake.llm import queries
from aerolake.llm.bloom import BloomFilter
from aerolake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows, assert_same_table, to_records
from tests.llm.builders import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    with_conflicting_columns,
)

LONG_TEXT = "long " * 200_000
EDGE_CASE_ROWS = [
    *[(1, "a b"), (2, "a\t\x0b b"), (3, "ab\r\n\x0c"), (4, "A b"), (5, "a\xa0b")],
    *[
        (6, None),
        (7, ""),
        (8, "é"),
        (8, "é"),
        (None, "é"),
        (9, LONG_TEXT),
        (10, LONG_TEXT + "!"),
        (None, "unnamed"),
    ],
]


def test_query_matches_reference_sql(spark, data_dir, run_sql):
    assert_same_table(
        queries.exact_duplicate_groups(spark, data_dir),
        run_sql(queries.EXACT_DUPLICATE_GROUPS_SQL, data_dir),
    )


def test_edge_case_rows(spark):
    result = find_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    ).toArrow()
    assert_same_rows(
        result.drop_columns("text_sha256"),
        [
            *[
                (1, 2, 3, False),
                (2, 2, 3, True),
                (3, 2, 3, False),
                (4, 4, 1, True),
                (5, 5, 1, True),
            ],
            *[
                (6, 6, 2, True),
                (7, 6, 2, False),
                (8, 8, 3, True),
                (8, 8, 3, False),
                (None, 8, 3, False),
            ],
            *[(9, 9, 1, True), (10, 10, 1, True), (None, None, 1, True)],
        ],
    )
    digests = {row["doc_id"]: row["text_sha256"] for row in to_records(result)}
    assert (digests[3], digests[6]) == (
        hashlib.sha256(b"ab").hexdigest(),
        hashlib.sha256(b"").hexdigest(),
    )


def test_drop_exact_duplicates_preserves_all_columns(spark):
    deduped_rows = to_records(
        drop_exact_duplicates(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
        )
    )
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(
        [2, 4, 5, 6, 8, 9, 10, None]
    )
    assert_preserves_conflicting_columns(deduped_rows)


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("max_bytes", "false_positives"), [(1 << 20, 0.001), (2_048, 0.1)]
)
def test_bloom_filter_detects_all_duplicates_with_few_false_positives(
    spark, max_bytes, false_positives
):
    hashes_df = spark.range(40_000, numPartitions=5).union(spark.range(2_000))
    is_candidate = BloomFilter(hashes_df, at_least=2, max_bytes=max_bytes).holds(
        np.arange(40_000)
    )
    assert is_candidate[:2_000].all()
    assert is_candidate[2_000:].mean() < false_positives


def test_unique_rows_are_not_shuffled(spark):
    plan = (
        find_exact_duplicates(make_documents_df(spark, EDGE_CASE_ROWS[:5]))
        ._jdf.queryExecution()
        .sparkPlan()
    )
    assert plan.nodeName() == "Union"
    assert not any(
        operator in plan.children().head().toString()
        for operator in ("Join", "Aggregate", "Exchange")
    )
