"""Tests for resampling sources to target mixture weights."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from aerolake.llm import queries
from aerolake.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    repeat_by_copies,
    compute_source_targets,
)
from aerolake.llm.text import prose_weight, word_count
from tests.compare import assert_same_rows, assert_same_table, to_records
from tests.llm.builders import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    table,
    with_conflicting_columns,
)


def run_mix_sources(docs, quality=None, weight_cycle=(5, 2, 1), **options):
    quality = prose_weight("text") if quality is None else quality
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, weight_cycle),
        word_count("text"),
        quality,
        **options,
    )


def assert_on_target(mixed_rows: list[dict]) -> None:
    for source in {row["source"] for row in mixed_rows}:
        rows = [row for row in mixed_rows if row["source"] == source]
        target = rows[0]["target"]
        source_size = rows[0]["source_size"]
        assert source_size == sum(row["size"] for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        full_epochs = int(target // source_size) if source_size else 0
        assert {row["copies"] for row in rows} <= {full_epochs, min(full_epochs + 1, 3)}


def test_query_targets_match_reference_sql_and_are_met_within_tolerance(
    spark, data_dir, run_sql
):
    actual = queries.source_mix(spark, data_dir).toArrow()
    expected = run_sql(queries.SOURCE_TARGETS_SQL, data_dir)
    assert_same_table(actual.select(expected.column_names), expected)
    assert_on_target(to_records(actual))


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    sizes_df = table(
        spark,
        [("a", 10), ("b", 60), ("c", 830), (None, 100)],
        source=pa.string(),
        source_size=pa.int64(),
    )
    weights_df = table(
        spark,
        [("a", 12.0), ("b", 2.0), ("c", 1.0)],
        source=pa.string(),
        weight=pa.float64(),
    )
    targets_df = compute_source_targets(
        sizes_df, weights_df, share=1.0, max_epochs=3
    ).select("source", "target")
    assert dict(targets_df.collect()) == {"a": 30, "b": 180, "c": 790, None: 0}


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_df(
        spark, [(1, "", source) for source in ("é", None, "a", "Z", "a", "")]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "": 5,
        "Z": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


def test_sample_depends_on_seed_but_not_on_bins_or_partitioning(spark):
    rng = random.Random(1)
    docs = make_documents_df(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 30), rng.choice("aaaabc"))
            for doc_id in range(900)
        ],
    )
    baseline = run_mix_sources(docs).toArrow()
    assert_on_target(to_records(baseline))
    assert_same_rows(run_mix_sources(docs.repartition(5), bins_per_unit=0), baseline)
    assert sorted(to_records(run_mix_sources(docs, seed=1)), key=str) != sorted(
        to_records(baseline), key=str
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = make_documents_df(spark, [(doc_id, "w") for doc_id in range(20_000)])
    mixed_df = run_mix_sources(docs, quality=1 + 2 * (col("doc_id") % 2), share=0.05)
    sample_counts = Counter(
        row.doc_id % 2 for row in repeat_by_copies(mixed_df).collect()
    )
    assert sample_counts.total() == 1_000
    assert sample_counts[1] == pytest.approx(745, abs=50)


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (None, "x y", None),
        (3, "w " * 100_000, "c"),
        *[(4, "x y z", "b")] * 7,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, *[(5, "x y z", "c")] * 40])
    )
    quality = expr(
        "CASE doc_id WHEN 3 THEN double('nan') WHEN 4 THEN -1 WHEN 5 THEN 0 END"
    )
    mixed_rows = to_records(run_mix_sources(docs, quality))
    assert Counter(row["doc_id"] for row in mixed_rows) == {
        1: 1,
        2: 1,
        None: 1,
        3: 1,
        4: 7,
        5: 40,
    }
    assert {row["doc_id"]: row["size"] for row in mixed_rows} == {
        1: 0,
        2: 0,
        None: 2,
        3: 100_000,
        4: 3,
        5: 3,
    }
    assert_on_target(mixed_rows)
    assert_preserves_conflicting_columns(mixed_rows, but=["size"])


def test_duplicate_rows_can_span_sampling_cutoff(spark):
    mixed_df = run_mix_sources(make_documents_df(spark, [(1, "x y")] * 10), share=1.5)
    assert Counter(row.epoch for row in repeat_by_copies(mixed_df).collect()) == {
        0: 10,
        1: 5,
    }


def test_empty_input(spark):
    assert run_mix_sources(make_documents_df(spark, [])).collect() == []
