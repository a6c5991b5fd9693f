"""Bloom filters over a column of 64-bit hashes, built across the cluster and probed without a shuffle."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from aerolake.llm.arrays import pack_binary_array, run_starts, splitmix64

MAX_FILTER_BYTES = 128 << 20

_NUM_PROBES = 3
_BITS_PER_HASH = 12
_SPARSE_BITS_PER_HASH = 256
_SHARD_BITS = 1 << 14
_POSITIONS_PER_MESSAGE = 1 << 22


class BloomFilter:
    """A Bloom filter of the hashes that occur ``at_least`` times or more in a materialized single-column table.

    Tasks insert their hashes into a large sparse filter, whose shards are merged in parallel with per-bit
    counts capped at ``at_least``. Bits that reach this threshold are folded into a dense filter of at most
    ``max_bytes``. Only the dense filter is collected and broadcast. Reaching the size limit increases the
    false positive rate, but there are never false negatives.
    """

    def __init__(
        self, hashes_df: DataFrame, at_least: int = 1, max_bytes: int = MAX_FILTER_BYTES
    ):
        num_rows = max(hashes_df.count(), 1)
        num_shards = max(
            1,
            min(
                math.ceil(num_rows * _BITS_PER_HASH / _SHARD_BITS),
                max_bytes * 8 // _SHARD_BITS,
            ),
        )
        self._size = num_shards * _SHARD_BITS
        self._fold = min(
            math.ceil(num_rows * _SPARSE_BITS_PER_HASH / self._size),
            (1 << 32) // _SHARD_BITS,
        )
        bitmap = np.zeros((num_shards, _SHARD_BITS // 8), np.uint8)
        for shard, bits in _build_dense_shards(
            hashes_df, self._size, self._fold, at_least
        ).collect():
            bitmap[shard] = np.frombuffer(bits, np.uint8)
        self._bitmap = hashes_df.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Probe the filter from inside a task."""
        positions = _bit_positions(hashes, self._size * self._fold) // self._fold
        return (self._bitmap.value[positions >> 3] >> (positions & 7) & 1).all(axis=0)

    def might_contain(self, hashes: Column) -> Column:
        """Probe the filter with a column of non-null hashes."""

        @arrow_udf("boolean")
        def probe(values: pa.Array) -> pa.Array:
            return pa.array(self.holds(values.to_numpy()))

        return probe(hashes)


def _bit_positions(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the bit positions of each hash in a filter of ``num_bits`` bits, one row per probe."""
    base_hashes = splitmix64(hashes.view(np.uint64))
    return (
        base_hashes
        + np.arange(_NUM_PROBES, dtype=np.uint64)[:, None] * splitmix64(base_hashes)
    ) % np.uint64(num_bits)


def _build_dense_shards(
    hashes_df: DataFrame, num_bits: int, fold_factor: int, at_least: int
) -> DataFrame:
    def build_shard_batch(pending: list[np.ndarray]) -> pa.RecordBatch:
        positions, counts = np.unique(np.concatenate(pending), return_counts=True)
        shard_ids, offsets = np.divmod(
            np.repeat(positions, np.minimum(counts, at_least)),
            _SHARD_BITS * fold_factor,
        )
        starts = run_starts(shard_ids)
        packed_offsets = pack_binary_array(
            offsets.astype(np.uint32), np.append(starts, len(shard_ids))
        )
        return pa.record_batch(
            {"shard": shard_ids[starts].astype(np.int32), "marks": packed_offsets}
        )

    def emit_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(
                _bit_positions(batch[0].to_numpy(), num_bits * fold_factor).ravel()
            )
            if sum(map(len, pending)) >= _POSITIONS_PER_MESSAGE:
                yield build_shard_batch(pending)
                pending = []
        if pending:
            yield build_shard_batch(pending)

    def merge_shard(shard_table: pa.Table) -> pa.Table:
        offsets = np.frombuffer(b"".join(shard_table["marks"].to_pylist()), np.uint32)
        positions, counts = np.unique(offsets, return_counts=True)
        bits = np.zeros(_SHARD_BITS, dtype=bool)
        bits[positions[counts >= at_least] // fold_factor] = True
        return pa.table(
            {
                "shard": shard_table["shard"][:1],
                "bits": [np.packbits(bits, bitorder="little").tobytes()],
            }
        )

    positions_df = hashes_df.mapInArrow(emit_bit_positions, "shard int, marks binary")
    return positions_df.groupBy("shard").applyInArrow(
        merge_shard, "shard int, bits binary"
    )
