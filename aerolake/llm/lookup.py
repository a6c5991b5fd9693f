"""Count the keys extracted from a corpus of texts, and sum a model's values over each text's keys.

Keys such as words and n-grams follow Zipf's law, so a model's most frequent entries (the head) are
broadcast, up to a fixed size, and looked up map-side. The miss rate grows with the corpus, so misses
are never exploded into rows. Instead, each block of texts deduplicates its missing keys and sends one
batched request to each shard of the tail. The sums do not depend on the split between head and tail.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from aerolake.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    chunk_slices,
    run_starts,
    run_sums,
)
from aerolake.sources.scratch import materialize

MAX_HEAD_ENTRIES = 1_000_000

_COUNT_BATCH_BYTES = 16 << 20
_KEYS_PER_GROUP = 1 << 20
# A key modulo a prime depends on all of its bytes, so shards stay balanced even when keys are not hashes.
_PRIME = 1_000_000_007
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps texts to a flat array of unsigned 64-bit keys and the offsets of each text's keys in that array.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class KeyedModel(NamedTuple):
    """A materialized ``table`` of ``key``, corpus ``count`` and ``value``, with its key extraction function."""

    table: DataFrame
    keys_of: KeyFunction


def count_keys(docs: DataFrame, key_fn: KeyFunction, condition: Column) -> DataFrame:
    """Return every ``key`` in the corpus, with its ``count`` over the rows that satisfy ``condition``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], _COUNT_BATCH_BYTES):
                texts = batch["text"][row_slice]
                weights = batch["weight"][row_slice].to_numpy()
                partial_counts = []
                for weight in (0, 1):
                    subset = texts.filter(weights == weight)
                    for chunk in chunk_slices(subset):
                        keys, counts = np.unique(
                            key_fn(subset[chunk])[0], return_counts=True
                        )
                        partial_counts.append(
                            (keys, (counts * weight).astype(np.int32))
                        )
                keys, counts = map(np.concatenate, zip(*partial_counts))
                order = np.argsort(keys, kind="stable")
                starts = run_starts(keys[order])
                totals = run_sums(counts[order], np.append(starts, len(keys)), np.int64)
                yield pa.record_batch(
                    {"key": keys[order[starts]].view(np.int64), "count": totals}
                )

    texts = docs.select("text", condition.eqNullSafe(True).cast("int").alias("weight"))
    return (
        texts.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def sum_over_keys(
    docs: DataFrame, max_head_entries: int = MAX_HEAD_ENTRIES, **models: KeyedModel
) -> DataFrame:
    """Replace ``text`` with a struct per model: the number of ``keys``, how many were ``found``, and their ``total``."""
    head_lookups, tails = {}, {}
    for name, model in models.items():
        in_head, is_complete = _build_head_filter(model.table, max_head_entries)
        head_lookups[name] = _look_up_head(model.table.filter(in_head), model.keys_of)
        if not is_complete:
            tails[name] = model.table.filter(~in_head)
    head_sums = docs.withColumns(head_lookups).drop("text")
    if tails:
        head_sums = materialize(
            head_sums.withColumn("row_no", monotonically_increasing_id())
        )

    result = head_sums.withColumns(
        {name: col(name).dropFields("missing") for name in models}
    )
    for name, tail in tails.items():
        tail_sums = _look_up_tail(head_sums.select("row_no", f"{name}.*"), tail)
        sums = [
            expr(f"{name}.{field} + coalesce({field}, 0) AS {field}")
            for field in ("found", "total")
        ]
        result = result.join(tail_sums, "row_no", "left").withColumn(
            name, struct(f"{name}.keys", *sums)
        )
        result = result.drop("found", "total")
    return result.drop("row_no")


def _build_head_filter(table: DataFrame, max_entries: int) -> tuple[Column, bool]:
    """Return a filter for up to ``max_entries`` of the most frequent entries, and whether it covers the whole table."""
    # Bin counts on a log scale, with 16 bins per doubling, and split each bin 16 ways by key hash.
    frequency_bin = floor(log2(col("count") + 1) * 16) * 16 + pmod(
        xxhash64("key"), lit(16)
    )
    n_entries = 0
    for bin_number, size in sorted(
        table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        n_entries += size
        if n_entries > max_entries:
            return frequency_bin > bin_number, False
    return lit(True), True


def _look_up_head(head: DataFrame, key_fn: KeyFunction) -> Column:
    entries = (
        head.select("key", "value", "count")
        .toArrow()
        .sort_by([("count", "descending")])
    )
    broadcast_index = head.sparkSession.sparkContext.broadcast(
        _build_hash_index(entries, absent=0.0)
    )

    def sum_chunk(texts: pa.Array) -> pa.Array:
        slots, index_keys, values = broadcast_index.value
        lookup_keys, offsets = key_fn(texts)
        indices = _find_key_indices(slots, index_keys, lookup_keys)
        missing = np.flatnonzero(indices < 0)
        missing_offsets = np.searchsorted(missing, offsets)
        columns = {
            "keys": np.diff(offsets),
            "found": np.diff(offsets) - np.diff(missing_offsets),
            "total": run_sums(values[indices], offsets),
            "missing": pack_binary_array(lookup_keys[missing], missing_offsets),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    @arrow_udf("keys long, found long, total double, missing binary")
    def look_up(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sum_chunk(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    # Mark the UDF as nondeterministic so the optimizer does not repeat the call for each referenced field.
    return look_up.asNondeterministic()("text")


def _look_up_tail(texts: DataFrame, tail: DataFrame) -> DataFrame:
    """For each ``row_no`` with ``missing`` keys, return how many are ``found`` in the tail and their ``total``.

    Each text block and each tail shard holds about ``_KEYS_PER_GROUP`` keys, regardless of corpus size.
    """
    n_missing = texts.selectExpr("coalesce(sum(keys - found), 0)").first()[0]
    n_blocks = n_missing // _KEYS_PER_GROUP + 1
    n_shards = (n_missing + tail.count()) // _KEYS_PER_GROUP + 1
    block_no = expr(f"pmod(xxhash64(row_no), {n_blocks}) AS block")
    blocks = (
        texts.filter("keys > found")
        .select(block_no, "row_no", "missing")
        .groupBy("block")
    )
    shards = tail.selectExpr(
        f"pmod(key, {_PRIME}) % {n_shards} AS shard", "key", "value"
    ).groupBy("shard")

    def sort_by_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard = keys % _PRIME % n_shards
        order = np.argsort(shard, kind="stable")
        return order, shard[order]

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(unpack_binary_array(block["missing"], np.int64)[0])
        keys = keys[run_starts(keys)]
        order, shard = sort_by_shard(keys)
        starts = run_starts(shard)
        payload = pack_binary_array(keys[order], np.append(starts, len(keys)))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(starts)),
                "shard": shard[starts],
                "wanted": payload,
            }
        )

    def look_up_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
        slots, index_keys, values = _build_hash_index(entries, absent=np.nan)
        lookup_keys, offsets = unpack_binary_array(requests["wanted"], np.uint64)
        payload = pack_binary_array(
            values[_find_key_indices(slots, index_keys, lookup_keys)], offsets
        )
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], "values": payload}
        )

    def sum_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        occurrences, offsets = unpack_binary_array(block["missing"], np.int64)
        keys, inverse = np.unique(occurrences, return_inverse=True)
        # Responses omit the keys, so values are matched by their position in the requests.
        values = np.empty(len(keys))
        values[sort_by_shard(keys)[0]] = unpack_binary_array(
            responses.sort_by("shard")["values"], np.float64
        )[0]
        found = run_sums(~np.isnan(values)[inverse], offsets, np.int64)
        total = run_sums(np.where(np.isnan(values), 0.0, values)[inverse], offsets)
        return pa.table({"row_no": block["row_no"], "found": found, "total": total})

    requests_df = blocks.applyInArrow(
        build_requests, "block long, shard long, wanted binary"
    )
    responses_df = (
        requests_df.groupBy("shard")
        .cogroup(shards)
        .applyInArrow(look_up_shard, "block long, shard long, values binary")
    )
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        sum_responses, "row_no long, found long, total double"
    )


def _build_hash_index(
    entries: pa.Table, absent: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build slots, keys and values for ``_find_key_indices``. Keys and values end with a sentinel for empty slots."""
    keys = entries["key"].to_numpy().view(np.uint64)
    values = entries["value"].to_numpy()
    return (
        _build_hash_slots(keys),
        np.append(keys, np.uint64(0)),
        np.append(values, absent),
    )


def _home_slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys * _HASH_MULTIPLIER >> np.uint64(65 - size.bit_length())).view(np.int64)


def _build_hash_slots(keys: np.ndarray) -> np.ndarray:
    """Build a linear-probing hash table of indices into ``keys``, with -1 where empty. Earlier keys win collisions."""
    slots = np.full(2 << (2 * len(keys)).bit_length(), -1, np.int32)
    pending = np.arange(len(keys))
    slot = _home_slots(keys, len(slots))
    while len(pending):
        is_free = slots[slot] < 0
        slots[slot[is_free][::-1]] = pending[is_free][::-1]
        collided = slots[slot] != pending
        pending = pending[collided]
        slot = (slot[collided] + 1) % len(slots)
    return slots


def _find_key_indices(
    slots: np.ndarray, keys: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return the index in ``keys`` of each key in ``wanted``, or -1 if it is not found."""
    slot = _home_slots(wanted, len(slots))
    indices = slots[slot]
    pending = np.flatnonzero((keys[indices] != wanted) & (indices >= 0))
    while len(pending):
        slot[pending] = (slot[pending] + 1) % len(slots)
        indices[pending] = candidates = slots[slot[pending]]
        pending = pending[(keys[candidates] != wanted[pending]) & (candidates >= 0)]
    return indices
