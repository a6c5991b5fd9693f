"""Tests for each stage of the corpus pipeline. All texts, including the abusive ones, are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from aerolake.sources.scratch import materialize
from tests.compare import to_records
from tests.llm.builders import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    make_random_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels_df = table(
        spark, [(10, 0), (None, 1), (11, None)], doc_id=pa.int64(), toxic=pa.int32()
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rng = random.Random(15)
    footer = make_random_text(rng, 12)
    body_words = make_random_text(rng, 90).split()
    unique_line = make_random_text(rng, 20)
    rewrapped = "\n".join(
        " ".join(body_words[start : start + 9]) for start in range(0, 90, 9)
    )
    rows = [
        (1, "you 1d10t, you moron"),
        (2, f"{' '.join(body_words)}\n{footer}"),
        (3, f"{unique_line}\n{footer}!"),
        (4, footer),
    ]
    rows += [
        (5, rewrapped),
        (6, None),
        (7, ""),
        (None, make_random_text(rng, 20)),
        *[(8, make_random_text(rng, 20))] * 2,
    ]
    rows += [
        (9, make_random_text(rng, 20_000), None),
        *((doc_id, make_random_text(rng, 400), "wiki") for doc_id in range(10, 40)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        {
            "n_chars": length("text").cast("long"),
            "score": lit("mine"),
            "copies": lit(0),
            "n_removed": lit(9),
        }
    )

    results, current_df = {}, docs_df
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs_df.dtypes
        current_df = materialize(stage(spark, current_df, folder))
        results[name] = to_records(current_df)
    id_counts = {
        name: Counter(row["doc_id"] for row in result)
        for name, result in results.items()
    }

    assert id_counts["toxicity"] == Counter(doc_id for doc_id, *_ in rows) - Counter(
        [1]
    )
    assert id_counts["line_dedup"] == id_counts["toxicity"] - Counter([4])
    assert [
        (row["text"], row["n_chars"])
        for row in results["line_dedup"]
        if row["doc_id"] == 3
    ] == [(unique_line, len(unique_line))]
    assert id_counts["jaccard_join"] == id_counts["line_dedup"] - Counter([5, 8])
    assert id_counts["mixing"].keys() <= id_counts["jaccard_join"].keys()
    assert {id_counts["mixing"][doc_id] for doc_id in (2, 3, 8, None)} == {3}
    assert {id_counts["mixing"][doc_id] for doc_id in range(10, 40)} == {1, 2}
    assert_preserves_conflicting_columns(results["mixing"])
    assert {
        (row["score"], row["copies"], row["n_removed"]) for row in results["mixing"]
    } == {("mine", 0, 9)}
    assert (
        Counter(row["doc_id"] for row in results["packing"] if row["start"] == 0)
        == id_counts["mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
