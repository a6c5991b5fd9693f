"""Tests for summing model values per document when most of the model is too large to broadcast."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from aerolake.llm import lookup
from aerolake.llm.arrays import word_hashes
from aerolake.llm.lookup import KeyedModel, count_keys, sum_over_keys
from aerolake.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.builders import make_documents_df, make_random_text, words_of


def get_max_output_rows(plan) -> int:
    """Return the largest output row count of any operator in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_max_output_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_max_output_rows(plan.plan())
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_max_rows = [
        get_max_output_rows(children.apply(i)) for i in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_max_rows])


def sum_word_counts(spark, train_rows: list[tuple], eval_rows: list[tuple]):
    counts_df = materialize(
        count_keys(make_documents_df(spark, train_rows), word_hashes, lit(True))
    )
    model = KeyedModel(
        counts_df.withColumn("value", col("count").cast("double")), word_hashes
    )
    return sum_over_keys(make_documents_df(spark, eval_rows), 10, words=model).select(
        "doc_id", "words.*"
    )


def test_sums_rare_keys_without_exploding_occurrences(spark, monkeypatch):
    monkeypatch.setattr(lookup, "_KEYS_PER_GROUP", 5_000)
    rng = random.Random(5)
    words = make_random_text(rng, 300).split()
    train_rows = [
        (doc_id, " ".join(rng.choices(words, k=1_000))) for doc_id in range(40)
    ]
    eval_rows = [
        *train_rows,
        train_rows[0],
        (None, None),
        (41, f"{words[0]} unseen " * 6_000),
        (42, "unseen"),
    ]
    counts = Counter(word for _, text in train_rows for word in words_of(text))
    freqs_per_doc = [
        (doc_id, [counts[word] for word in words_of(text)])
        for doc_id, text in eval_rows
    ]

    sums_df = sum_word_counts(spark, train_rows, eval_rows)
    actual = list(map(tuple, sums_df.collect()))
    assert_same_rows(
        actual,
        [
            (doc_id, len(freqs), sum(map(bool, freqs)), float(sum(freqs)))
            for doc_id, freqs in freqs_per_doc
        ],
    )
    assert (
        len(eval_rows)
        <= get_max_output_rows(sums_df._jdf.queryExecution().executedPlan())
        <= len(words)
    )


@pytest.mark.parametrize(("text", "keys"), [(None, 0), ("unseen", 1)])
def test_handles_shards_with_no_lookups(spark, monkeypatch, text, keys):
    monkeypatch.setattr(lookup, "_KEYS_PER_GROUP", 20)
    sums_df = sum_word_counts(
        spark, [(1, make_random_text(random.Random(6), 100))], [(2, text)]
    )
    assert_same_rows(sums_df, [(2, keys, 0, 0.0)])
