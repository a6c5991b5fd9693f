"""Tests for the per-batch array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.llm.arrays import chunk_slices, word_hashes
from aerolake.llm.shingles import build_shingle_sets
from tests.llm.builders import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé\0 \n\t\x0b\xa0\U0001f600", max_size=40), max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_match(texts):
    hashes, offsets = word_hashes(pa.array(texts, pa.string()))
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hashes_depend_on_block_order():
    hashes, _ = word_hashes(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaa aaaaaaaaaaaaaaaa"])
    )
    assert len(set(hashes)) == 4


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_overlap_matches_word_ngram_overlap(texts, width):
    shingles, offsets, fingerprints = build_shingle_sets(
        pa.array(texts, pa.string()), width
    )
    actual = [set(shingles[start:end]) for start, end in zip(offsets, offsets[1:])]
    word_lists = list(map(words_of, texts))
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
    assert [a == b for a in fingerprints for b in fingerprints] == [
        a == b for a in expected for b in expected
    ]


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None)
def test_chunks_cover_every_text_once(texts, max_bytes):
    assert [
        text
        for chunk in chunk_slices(pa.array(texts, pa.string()), max_bytes)
        for text in texts[chunk]
    ] == texts
