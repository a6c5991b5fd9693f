"""Tests for tokenization, cutting-stock planning and the document-to-sequence round trip."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerolake.llm import queries
from aerolake.llm.cutting_stock import plan_patterns, solve_relaxation
from aerolake.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from aerolake.llm.tokenizing import TextEncoder
from tests.compare import assert_same_rows, to_records
from tests.llm.builders import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    make_random_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZs.,' \n\x0b\x1c\x85\xa0\u0301éİΣß1東\0-",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "\u1100",
    "\u1161",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, then return the token count of each sequence."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_words):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_words == by_words

    @given(TEXTS)
    @settings(max_examples=500, deadline=None)
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_token_ids_match()


def test_lp_relaxation_reaches_optimum_on_textbook_instance():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_relaxation(sizes, demand, 100, 0, 50)[1].sum() == pytest.approx(
        452.25, abs=1e-3
    )
    assert sum(bins for _, bins in plan_patterns(sizes, demand, 100)) == 453
    assert (
        sum(bins for _, bins in plan_patterns(sizes, demand, 100, max_pricings=0)) > 470
    )


@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**10), min_size=1
    )
)
@settings(deadline=None)
def test_plan_meets_demand_exactly_within_capacity(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    patterns, bins = map(np.array, zip(*plan_patterns(sizes, demand, 40)))
    assert (bins @ patterns == demand).all() and (patterns @ sizes <= 40).all()


def test_packed_pieces_cover_each_token_once_with_low_padding(spark, data_dir, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in queries.read_table(spark, data_dir, "documents").collect()
    }
    pieces = to_records(queries.packed_pieces(spark, data_dir))
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            token_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4")
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(get_sequence_lengths(pieces)) <= 2048
        and np.mean(get_sequence_lengths(pieces)) > 0.99 * 2048
    )


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of):
    rng = random.Random(10)
    rows = [
        (1, None),
        (2, ""),
        (None, "unnamed"),
        (3, "twin"),
        (3, "twin"),
        (4, make_random_text(rng, 40_000)),
        (5, "a " * 59),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_pieces(
        chunk_documents(docs_df, queries.default_tokenizer(), end_id=1, capacity=60),
        60,
        max_sizes=16,
    )
    pieces_by_doc = defaultdict(list)
    for sequence in assemble_sequences(packed_df, pad_id=258, capacity=60).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [258] * (
            0 if sequence.n_tokens.bit_count() == 1 else 60 - sequence.n_tokens
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id].append(
                (piece.start, ids[piece.offset : piece.offset + piece.length])
            )
    restored = {
        doc_id: [token for _, ids in sorted(pieces) for token in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert restored == {
        doc_id: ids_of(text) * rows.count((doc_id, text)) for doc_id, text in rows
    }


def test_packing_handles_skewed_lengths_and_is_independent_of_partitioning(spark):
    pieces_df = table(
        spark,
        enumerate([5] * 3_000 + [6] * 1_500),
        doc_id=pa.int64(),
        length=pa.int64(),
    )
    packed_table = pack_pieces(
        with_conflicting_columns(pieces_df), capacity=16
    ).toArrow()
    assert get_sequence_lengths(to_records(packed_table)) == [16] * 1_500
    assert_preserves_conflicting_columns(to_records(packed_table))
    assert_same_rows(
        pack_pieces(with_conflicting_columns(pieces_df).repartition(7), capacity=16),
        packed_table,
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            chunk_documents(
                make_documents_df(spark, []), queries.default_tokenizer(), end_id=1
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(spark, [(None,), (0,), (17,), (16,)], length=pa.int64()), capacity=16
        )
