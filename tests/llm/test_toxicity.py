"""Tests for lexicon-based toxicity scoring. The abusive sentences and their obfuscated variants are synthetic."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from aerolake.llm import queries
from aerolake.llm.folding import fold, build_folding_table
from aerolake.llm.text import in_fold
from aerolake.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.compare import assert_same_rows, to_records
from tests.llm.builders import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    make_random_text,
    table,
    with_conflicting_columns,
)

FOLDING_TABLE = build_folding_table()
OBFUSCATED_WORDS = [
    "IDIOT!",
    "1d10t",
    "іdіоt",
    "ΙDΙΟΤ",
    "ｉｄｉｏｔ",
    "𝐢𝐝𝐢𝐨𝐭",
    "id\u200biot",
    "@id!ot",
    "i̶d̶iot",
]


def collect_scores(spark, texts, lexicon=Lexicon()) -> list[float]:
    return [
        row.score
        for row in sorted(
            score_toxicity(
                make_documents_df(spark, enumerate(texts)), lexicon
            ).collect()
        )
    ]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.mark.parametrize("disguise", OBFUSCATED_WORDS)
def test_fold_normalizes_obfuscated_words(disguise):
    assert fold(f"you\n {disguise}", FOLDING_TABLE) == " you idiot "


def test_matches_whole_words_phrases_and_prefixes_excluding_exceptions(spark):
    lexicon = Lexicon(
        {"ass": 1.0, "shut up": 2.0, "moron*": 4.0, "trash": 8.0}, ["trash can"]
    )
    texts = ["a class pass", "A$$, a55", "shut\n\nup", "moronic", "oxymoron"]
    texts += ["trash can", "trash, can, tr4sh", "trash candy"]
    assert collect_scores(spark, texts, lexicon) == pytest.approx(
        [1 - math.exp(-x) for x in (0, 2, 2, 4, 0, 0, 8, 8)]
    )


def test_score_is_length_normalized_without_truncating_long_text(spark):
    texts = [
        "idiot",
        "fine " * 99 + "idiot",
        "fine " * 399 + "idiot",
        "fine " * 249_999 + "idiot",
    ]
    assert collect_scores(spark, texts) == pytest.approx(
        [1 - math.exp(-2 / factor) for factor in (1, 1, 2, 50)]
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, None), (2, ""), (None, "\0"), (3, "moron"), (3, "moron")]
        )
    )
    scored_df = score_toxicity(docs_df.withColumn("score", lit("old")))
    assert_same_rows(
        scored_df.select("doc_id", "predicted"),
        [(1, 0), (2, 0), (None, 0), (3, 1), (3, 1)],
    )
    assert_preserves_conflicting_columns(to_records(scored_df))
    assert collect_scores(spark, ["moron"], Lexicon({}, [])) == [0]


def test_returns_seed_lexicon_without_documents_or_labels(spark):
    assert (
        learn_lexicon(make_documents_df(spark, []), labels(spark, [(1, 1)]))
        == Lexicon()
    )
    assert (
        learn_lexicon(make_documents_df(spark, [(1, "text")]), labels(spark, []))
        == Lexicon()
    )
    assert score_toxicity(make_documents_df(spark, [])).collect() == []


def test_learns_new_terms_and_ignores_co_occurring_words(spark):
    rng = random.Random(2)
    texts = [
        make_random_text(rng, 30) + " trash" * (i % 3 == 0) + " companion" * (i < 4)
        for i in range(300)
    ]
    texts += [
        make_random_text(rng, 30) + " zorblax" + " companion" * (i % 4 > 0)
        for i in range(40)
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (0, None), (None, "zorblax"), (340, None)]
    )
    label_rows = [(doc_id, int(doc_id >= 300)) for doc_id in range(341)]
    lexicon = learn_lexicon(
        with_conflicting_columns(docs_df),
        labels(spark, [*label_rows, *label_rows[:5], (None, 1), (3, None)]),
    )
    new_term_score, co_occurring_score, benign_score, seed_score = collect_scores(
        spark, ["a z0rblax", "a companion", "some trash", "a moron"], lexicon
    )
    assert (
        new_term_score > 0.9
        and co_occurring_score < 0.2
        and benign_score < 0.1
        and seed_score > 0.7
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    queries.read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = when(in_fold("doc_id", 1, 3), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    flipped_df = queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, data_dir),
    )
