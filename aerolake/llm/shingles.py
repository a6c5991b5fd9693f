"""Word shingle sets, represented as sorted 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aerolake.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_sums,
    splitmix64,
    word_hashes,
)

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class ShingleSets(NamedTuple):
    """Concatenated shingle sets, with an offset and a fingerprint per text. Equal sets have equal fingerprints."""

    shingles: np.ndarray
    offsets: np.ndarray
    fingerprints: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text, ignoring ASCII case.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    hashes, word_offsets = word_hashes(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that a short text still fills one shingle.
    text_starts = word_offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(hashes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = hashes
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER + padded[position : position - width]
        )

    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = splitmix64(rolling_hashes[concat_ranges(text_starts, sizes)])
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    keep_mask = np.ones(len(shingles), dtype=bool)
    keep_mask[1:] = shingles[1:] != shingles[:-1]
    keep_mask[offsets[:-1][sizes > 0]] = True
    shingles = shingles[keep_mask]
    offsets = sizes_to_offsets(run_sums(keep_mask, offsets, np.int64))
    return ShingleSets(
        shingles.view(np.int64),
        offsets,
        run_sums(splitmix64(shingles), offsets).view(np.int64),
    )
