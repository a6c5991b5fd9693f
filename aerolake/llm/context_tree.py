"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens), fitted from n-gram counts.

Each byte is decomposed into eight binary decisions. Each decision has a context tree: the bits of the byte
so far, preceded by 0, 1, ... ``depth`` whole bytes. A node holds a Krichevsky-Trofimov (KT) estimate, and its
weighted probability is the mean of that estimate and the product of its children's weighted probabilities.
These depend only on counts, not on data order. The corpus is therefore aggregated into byte n-gram counts,
and the code length of each n-gram's last byte is computed once. Subtrees rooted at two bytes of context are
processed in parallel, and the top two levels, which have at most 65,535 nodes, are broadcast.

An n-gram key packs its bytes from the oldest (least significant) to the predicted one. A node id packs its
context in the same order, below the bits decided so far, which are prefixed with a 1. Shifting a node id
right by one byte gives its parent's id.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from aerolake.llm.arrays import (
    byte_windows,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    encode_utf8,
)
from aerolake.llm.frames import Workspace
from aerolake.llm.lookup import KeyedModel, count_keys
from aerolake.sources.scratch import materialize

# Never occurs in valid UTF-8. Used as context padding before a text and as the end-of-text symbol.
BOUNDARY = b"\xff"

_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6
_GRAMS_PER_GROUP = 5_000
_SMALL_LOG_GAMMAS = np.array(
    [math.inf] + [math.lgamma(twice_x / 2) for twice_x in range(1, 128)]
)


class _Level(NamedTuple):
    """One tree level: sorted node ids, their counts of 0 and 1 bits, and their log weighted probabilities."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray


def byte_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram key for each byte and end-of-text symbol, along with per-text offsets.

    ASCII letters are lowercased and whitespace is normalized to single spaces between words.
    """
    padded = [
        BOUNDARY * depth + b" ".join(text.lower().split()) + BOUNDARY
        for text in encode_utf8(texts)
    ]
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    windows = byte_windows(b"".join(padded)) & np.uint64(256 ** (depth + 1) - 1)
    cross_text_indices = concat_ranges(
        np.cumsum(sizes) - depth, np.full(len(sizes), depth)
    )
    return np.delete(windows, cross_text_indices), sizes_to_offsets(sizes - depth)


def fit_context_tree(
    docs: DataFrame, is_training: Column, depth: int = 5
) -> KeyedModel:
    """Fit a tree on rows matching ``is_training`` and return the code length in bits of every n-gram in ``docs``."""
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(
            f"depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH} bytes, not {depth}"
        )
    extract_keys = partial(byte_grams, depth=depth)
    with Workspace(docs.sparkSession) as workspace:
        ngrams = workspace.store(count_keys(docs, extract_keys, is_training))
        subtree_id = (
            shiftright("key", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
        )
        group_id = pmod(
            xxhash64(subtree_id), lit(ngrams.count() // _GRAMS_PER_GROUP + 1)
        )
        groups = ngrams.withColumn("group", group_id).groupBy("group")

        def compute_root_stats(table: pa.Table) -> pa.Table:
            level = _compute_subtree_weights(table, depth)[0]
            zeros, ones = level.counts.T.copy()
            return pa.table(
                {
                    "node": level.nodes >> 8,
                    "zeros": zeros,
                    "ones": ones,
                    "below": level.log_weighted,
                }
            )

        root_stats = groups.applyInArrow(
            compute_root_stats, "node long, zeros double, ones double, below double"
        )
        top_weights = _compute_top_weights(
            root_stats.groupBy("node")
            .sum("zeros", "ones", "below")
            .toArrow()
            .sort_by("node")
        )
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(top_weights)

        def compute_code_lengths(table: pa.Table) -> pa.Table:
            level, root_idx, bit, bit_prob = _compute_subtree_weights(table, depth)
            top_probs, subtree_weights = broadcast_weights.value
            parent = level.nodes[root_idx] >> 8
            code_lengths = (
                -np.log2(top_probs[parent, bit] + subtree_weights[parent] * bit_prob)
                .reshape(8, -1)
                .sum(axis=0)
            )
            return pa.table(
                {"key": table["key"], "count": table["count"], "value": code_lengths}
            )

        return KeyedModel(
            materialize(
                groups.applyInArrow(
                    compute_code_lengths, "key long, count long, value double"
                )
            ),
            extract_keys,
        )


def _compute_subtree_weights(
    ngrams: pa.Table, depth: int
) -> tuple[_Level, np.ndarray, np.ndarray, np.ndarray]:
    """Return the subtree roots, plus the root index, bit and bit probability for each decision of each n-gram."""
    symbols, contexts = np.divmod(ngrams["key"].to_numpy(), 256**depth)
    bit_prefixes = (symbols + 256) >> np.arange(8)[:, None]
    bit = (bit_prefixes & 1).ravel()
    leaves, node_idx = np.unique(
        ((bit_prefixes >> 1) * 256**depth + contexts).ravel(), return_inverse=True
    )
    counts = np.bincount(
        2 * node_idx + bit, np.tile(ngrams["count"].to_numpy(), 8), 2 * len(leaves)
    ).reshape(-1, 2)
    level = _Level(leaves, counts, _kt_log_probability(counts))
    bit_prob = _kt_bit_probabilities(counts)[node_idx, bit]
    for _ in range(depth - _SUBTREE_DEPTH):
        level, kt_weights, parent_idx = _build_parent_level(level)
        node_idx = parent_idx[node_idx]
        bit_prob += kt_weights[node_idx] * (
            _kt_bit_probabilities(level.counts)[node_idx, bit] - bit_prob
        )
    return level, node_idx, bit, bit_prob


def _compute_top_weights(child_stats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return, per depth-1 node, the top two levels' weighted bit probabilities and the subtrees' mixture weight."""
    nodes, zeros, ones, log_children = (
        column.to_numpy() for column in child_stats.columns
    )
    top_probs = np.zeros((1 << 16, 2))
    subtree_weights = np.zeros(1 << 16)
    if len(nodes):
        level, kt_weights = _build_weighted_level(
            nodes, np.stack([zeros, ones], axis=1), log_children
        )
        root_level, root_weights, parent_idx = _build_parent_level(level)
        remaining_weights = 1 - root_weights[parent_idx]
        top_probs[nodes] = (
            root_weights[:, None] * _kt_bit_probabilities(root_level.counts)
        )[parent_idx]
        top_probs[nodes] += (remaining_weights * kt_weights)[
            :, None
        ] * _kt_bit_probabilities(level.counts)
        subtree_weights[nodes] = remaining_weights * (1 - kt_weights)
    return top_probs, subtree_weights


def _build_parent_level(children: _Level) -> tuple[_Level, np.ndarray, np.ndarray]:
    """Return the parent level, its KT weights (see ``_build_weighted_level``) and each child's parent index."""
    parents = children.nodes >> 8
    starts = run_starts(parents)
    sums = np.add.reduceat(children.counts, starts), np.add.reduceat(
        children.log_weighted, starts
    )
    return *_build_weighted_level(parents[starts], *sums), np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(parents))
    )


def _build_weighted_level(
    nodes: np.ndarray, counts: np.ndarray, log_children: np.ndarray
) -> tuple[_Level, np.ndarray]:
    """Return a level of internal nodes and the mixture weight of each node's own KT estimate."""
    log_kt = _kt_log_probability(counts)
    kt_weights = np.exp(-np.logaddexp(0, log_children - log_kt))
    return (
        _Level(nodes, counts, np.logaddexp(log_kt, log_children) - math.log(2)),
        kt_weights,
    )


def _kt_bit_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probabilities of the next bit being 0 and 1."""
    return (counts + 0.5) / (counts[:, :1] + counts[:, 1:] + 1)


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    zeros, ones = counts.T
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for multiples of 0.5, by table lookup for small values and Stirling's series otherwise."""
    result = _SMALL_LOG_GAMMAS.take((2 * values).astype(np.int64), mode="clip")
    is_large = 2 * values >= len(_SMALL_LOG_GAMMAS)
    x = values[is_large]
    result[is_large] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return result
