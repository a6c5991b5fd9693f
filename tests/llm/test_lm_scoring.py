"""Tests for context-tree weighting and the unigram baseline against their textbook definitions."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from aerolake.llm import queries
from aerolake.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows, to_records
from tests.llm.builders import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
    words_of,
)

UNIGRAM_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def get_bit_contexts(text: str | None, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (preceding bits in the byte, preceding bytes in reverse order, bit) for each bit of a text."""
    data = b"\xff" * depth + " ".join(words_of(text)).encode() + b"\xff"
    byte_contexts = [
        (f"{data[i]:08b}", data[i - depth : i][::-1]) for i in range(depth, len(data))
    ]
    return [
        (bits[:pos], context, int(bits[pos]))
        for bits, context in byte_contexts
        for pos in range(8)
    ]


def log_weighted(events: list[tuple[bytes, int]]) -> float:
    """Compute the context-tree weighted log probability recursively.

    Each node averages its sequential Krichevsky-Trofimov estimate with the split on the next context byte.
    """
    bit_counts, log_kt = [0, 0], 0.0
    for _, bit in events:
        log_kt += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return log_kt
    branches = {context[0] for context, _ in events}
    log_split = sum(
        log_weighted(
            [(context[1:], bit) for context, bit in events if context[0] == byte]
        )
        for byte in branches
    )
    return np.logaddexp(log_kt, log_split) - math.log(2)


def reference_context_tree_score(
    text: str | None, train_texts: list[str | None], depth: int
) -> float:
    train_events = [
        event
        for train_text in train_texts
        for event in get_bit_contexts(train_text, depth)
    ]
    log_prob = 0.0
    for prefix, context, bit in get_bit_contexts(text, depth):
        events = [
            event for train_prefix, *event in train_events if train_prefix == prefix
        ]
        log_prob += log_weighted([*events, (context, bit)]) - log_weighted(events)
    return log_prob / math.log(10)


def reference_unigram_rows(rows: list[tuple], is_held_out) -> list[tuple]:
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in [*words_of(text), None]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)

    def compute_metrics(text: str | None) -> tuple:
        freqs = [counts[token] for token in [*words_of(text), None]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            train_tokens,
            sum(math.log10((freq + 0.1) / denominator) for freq in freqs),
        )

    train_tokens = counts.total()
    return [
        (doc_id, is_held_out(doc_id), *compute_metrics(text)) for doc_id, text in rows
    ]


@pytest.mark.parametrize(("depth", "max_head_entries"), [(2, 1_000), (5, 6)])
def test_edge_case_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, max_head_entries
):
    rows = [
        (1, "The cat\tsat  on the mat"),
        (2, "the cat É"),
        (2, "the cat É"),
        (3, None),
        (None, "a" * 70),
    ]
    rows += [(10, "the rat sat"), (11, " \n"), (12, "\0\U0001f600 É")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    scores = score_documents(
        docs, col("doc_id") >= 10, depth, max_head_entries=max_head_entries
    ).toArrow()
    train_texts = [text for _, text in rows[:5]]
    assert_same_rows(
        scores.select(["doc_id", "score"]),
        [
            (doc_id, reference_context_tree_score(text, train_texts, depth))
            for doc_id, text in rows
        ],
    )
    assert_same_rows(
        scores.select(UNIGRAM_COLUMNS),
        reference_unigram_rows(rows, lambda doc_id: (doc_id or 0) >= 10),
    )


def test_fluent_text_costs_fewer_bits_than_noise_and_long_text_is_not_truncated(spark):
    rng = random.Random(3)
    noise = "".join(rng.choices("qwxy#|0123", k=300))
    docs = make_documents_df(
        spark,
        [
            (0, (make_random_text(rng, 2_000) + " ") * 100),
            (1, make_random_text(rng, 50)),
            (2, noise),
        ],
    )
    long_row, fluent_row, noise_row = sorted(
        score_documents(docs, col("doc_id") > 0, depth=2).collect()
    )
    assert long_row.n_tokens == 200_001
    assert (
        long_row.bits_per_byte < fluent_row.bits_per_byte < 4 < noise_row.bits_per_byte
    )


def test_empty_training_set_and_empty_input(spark):
    assert score_documents(
        make_documents_df(spark, [(1, "abc")]), lit(True)
    ).first().bits_per_byte == pytest.approx(8)
    assert score_documents(make_documents_df(spark, []), lit(False)).collect() == []


def test_query_holds_out_ten_percent(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    scores = queries.context_tree_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scores.select(UNIGRAM_COLUMNS),
        reference_unigram_rows(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
        ),
    )
    assert (
        1
        < np.median(
            [row["bits_per_byte"] for row in to_records(scores) if row["held_out"]]
        )
        < 2.5
    )
