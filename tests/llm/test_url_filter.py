"""Tests for URL rules, lexical features and boosted trees. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from aerolake.llm import queries
from aerolake.llm.boosting import BoostingParams, fit_boosted_trees
from aerolake.llm.url_filter import ALLOW, BLOCK, Rule, character_entropy, filter_urls
from tests.compare import assert_same_rows, assert_same_table, to_records
from tests.llm.builders import (
    assert_preserves_conflicting_columns,
    make_random_text,
    table,
    with_conflicting_columns,
)

SMALL_BOOSTING_CONFIG = BoostingParams(trees=2)


def make_pages_df(spark, urls):
    return table(spark, enumerate(urls), page_id=pa.int64(), url=pa.string())


def test_url_decisions_match_reference_sql(spark, data_dir, run_sql):
    decisions_df = queries.url_decisions(spark, data_dir)
    rule_decisions_df = decisions_df.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    ).drop("block_score")
    assert_same_table(
        rule_decisions_df, run_sql(queries.URL_RULE_MATCHES_SQL, data_dir)
    )
    assert all(
        (row.verdict == BLOCK) == (row.block_score > 0.5)
        for row in decisions_df.filter("rule IS NULL").collect()
    )


def test_handles_edge_case_rows(spark):
    long_path = "/a" * 100_000
    cases = [
        (
            "HTTP://Blog.EXAMPLE.org/en/12?to=x://y/",
            "blog.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        ("http://badexample.org/es/#top", "badexample.org", "/es/", "org/"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://example.org?/es/", "example.org", "", None),
        ("://com/de/\nx", "com", "/de/\nx", "com/de/"),
        ("x://É.com:80/fr/", "É.com:80", "/fr/", None),
        (f"http://a.net{long_path}", "a.net", long_path, None),
        *[(url, "", "", None) for url in ("example.org/es/", "", None, None)],
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [url for url, *_ in cases])
    ).withColumn("host", lit(0))
    decisions = to_records(
        filter_urls(pages_df, queries.URL_RULES, boosting=SMALL_BOOSTING_CONFIG)
    )
    assert_same_rows(
        [(row["url"], row["host"], row["path"], row["rule"]) for row in decisions],
        cases,
    )
    assert {row["verdict"] for row in decisions} == {ALLOW, BLOCK}
    assert_preserves_conflicting_columns(decisions)


def test_handles_empty_input_missing_labels_and_conflicting_rules(spark):
    assert filter_urls(make_pages_df(spark, []), queries.URL_RULES).collect() == []
    page_df = make_pages_df(spark, ["http://a.net/"])
    assert filter_urls(page_df).select("verdict", "block_score").first() == (ALLOW, 0.5)
    assert (
        filter_urls(page_df, [Rule(ALLOW, "net"), Rule(BLOCK, "net")]).first().verdict
        == BLOCK
    )
    with pytest.raises(ValueError):
        filter_urls(page_df, [Rule("maybe", "net")])


def test_boosted_trees_detect_held_out_spam(spark):
    rng = random.Random(11)

    def make_url(is_spam: bool) -> str:
        host = make_random_text(rng, 1)
        suffix = rng.choice(["example", "test"])
        query = rng.choice(["", "?page=2"])
        match rng.randrange(3) if is_spam else None:
            case 0:
                host = f"{host[:2]}{rng.randrange(10**6)}"
            case 1:
                suffix = "invalid"
            case 2:
                query = "?" + "&".join(f"{name}=1" for name in "abcde")
        return f"https://{host}.{suffix}/{make_random_text(rng, rng.randint(1, 4)).replace(' ', '/')}{query}"

    is_spam = col("page_id") % 2 == 1
    pages_df = make_pages_df(spark, [make_url(i % 2 == 1) for i in range(1_000)])
    decisions_df = filter_urls(
        pages_df, blocked=when(col("page_id") < 700, is_spam)
    ).filter("page_id >= 700")
    assert decisions_df.filter((col("verdict") == BLOCK) == is_spam).count() >= 294


def test_tree_applies_newton_step_at_best_split(spark):
    rows = [(0, 5, 10, 0), (1, 6, 10, 0), (2, 5, 10, 10), (3, 6, 10, 10)]
    training_df = table(
        spark,
        rows,
        x=pa.int32(),
        noise=pa.int32(),
        examples=pa.int64(),
        positives=pa.int64(),
    )
    (tree,) = fit_boosted_trees(
        training_df, ["noise", "x"], BoostingParams(trees=1, learning_rate=1.0)
    ).trees
    assert tree.splits == {1: ("x", 1)}
    assert tree.values == pytest.approx({2: -10 / 6, 3: 10 / 6})


def test_character_entropy(spark):
    entropy_df = make_pages_df(spark, ["", "aaa", "abab", "a.\n\U0001f600"]).select(
        "page_id", character_entropy("url")
    )
    assert_same_rows(entropy_df, enumerate([0.0, 0.0, 1.0, 2.0]))
