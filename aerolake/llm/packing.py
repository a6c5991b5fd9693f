"""Pack tokenized documents into fixed-length sequences by solving a cutting-stock problem.

``chunk_documents`` splits documents into pieces, ``pack_pieces`` assigns each piece a sequence and offset, and
``assemble_sequences`` builds the padded sequences. A document is split only if it exceeds the sequence
length. Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    repeat,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from aerolake.llm.arrays import (
    pack_binary_array,
    chunk_slices,
    sizes_to_offsets,
    concat_ranges,
)
from aerolake.llm.cutting_stock import plan_patterns
from aerolake.llm.frames import Workspace, broadcast_if_small, unwrap_rows, wrap_rows
from aerolake.llm.tokenizing import MAX_CACHED_WORDS, TextEncoder
from aerolake.sources.scratch import materialize

_CHUNK_BYTES_PER_WORD = 4
_PIECES_PER_LANE = 1_000
_MAX_LANES = 100_000


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each piece. The tokenizer file is
    read on the driver and broadcast to the executors. ``max_words`` controls memory use per Python worker: it
    limits the word cache and scales the size of the text batches. A null or empty text yields only ``end_id``.
    Duplicate rows and null ids are treated as regular documents. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            pa.default_memory_pool().release_unused()
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"], max_words
            )
        for batch in batches:
            for rows in chunk_slices(batch["text"], _CHUNK_BYTES_PER_WORD * max_words):
                ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                n_tokens = np.diff(offsets) + 1
                n_pieces = -(-n_tokens // capacity)
                doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
                start = concat_ranges(0, n_pieces) * capacity
                length = np.minimum(n_tokens[doc_idx] - start, capacity)
                columns = {
                    "start": start,
                    "length": length,
                    "doc_tokens": n_tokens[doc_idx],
                }
                packed_ids = pack_binary_array(ids, sizes_to_offsets(length))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        **columns,
                        "ids": packed_ids,
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, max_sizes: int = 512
) -> DataFrame:
    """Pack rows by ``length``, adding a dense ``sequence_id`` and a contiguous ``offset``, both zero-based.

    Lengths are rounded up to at most ``max_sizes`` sizes, and only the size histogram is collected to the driver.
    The resulting cutting patterns are expanded into slots, which pieces of each size fill in hash order, so the
    result is deterministic. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    Duplicate rows are packed separately, and empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    scaled_capacity = min(capacity, max_sizes)
    length = col("length").cast("long")
    size = when(length.between(1, capacity), ceil(length * scaled_capacity / capacity))
    sort_keys = {"shuffled": xxhash64("*"), "piece_no": monotonically_increasing_id()}
    wrapped = materialize(wrap_rows(pieces, length=length, size=size, **sort_keys))
    demand = dict(wrapped.groupBy("size").count().collect())
    if None in demand:
        raise ValueError(f"{demand[None]} pieces have no length from 1 to {capacity}")

    with Workspace(spark) as workspace:
        ranked = _rank_within_size(wrapped.drop("row"), demand, workspace)
        in_slot = expr("size = slot_size AND rank >= first_rank AND rank < end_rank")
        sequence_id = expr("first_sequence + (rank - first_rank) DIV per_sequence")
        assigned = ranked.join(
            broadcast(_plan_slots(spark, demand, scaled_capacity)), in_slot
        ).withColumn("sequence_id", sequence_id)
        offset = (
            F.sum("length").over(
                Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
            )
            - length
        )
        positions = materialize(
            assigned.select("piece_no", "sequence_id", offset.alias("offset"))
        )
    return unwrap_rows(
        wrapped.join(broadcast_if_small(positions, sum(demand.values())), "piece_no"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the ordered ``pieces`` and the concatenated ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    pad_bytes = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
            concat(
                aggregate("parts", lit(b""), lambda acc, part: concat(acc, part.ids)),
                pad_bytes,
            ).alias("ids"),
        )
    )


def _rank_within_size(
    pieces: DataFrame, demand: dict[int, int], workspace: Workspace
) -> DataFrame:
    """Add a zero-based ``rank`` within each size. Frequent sizes are salted by ``lane`` to rank them in parallel."""
    counts = [demand.get(size, 1) for size in range(max(demand, default=0) + 1)]
    n_buckets = [
        min(math.ceil(count / _PIECES_PER_LANE), _MAX_LANES) for count in counts
    ]
    pieces = pieces.withColumn(
        "lane",
        expr(f"pmod(shuffled, array({', '.join(map(str, n_buckets))})[int(size)])"),
    )
    offset = F.sum("count").over(Window.partitionBy("size").orderBy("lane")) - col(
        "count"
    )
    offsets = workspace.store(
        pieces.groupBy("size", "lane")
        .count()
        .select("size", "lane", offset.alias("before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("size", "lane").orderBy("shuffled", "piece_no")
    )
    return pieces.join(offsets, ["size", "lane"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def _plan_slots(
    spark: SparkSession, demand: dict[int, int], capacity: int
) -> DataFrame:
    """Return one row per pattern and size, mapping a range of piece ranks to their target sequences."""
    sizes = sorted(demand)
    plan = plan_patterns(
        np.array(sizes, np.int64),
        np.array([demand[size] for size in sizes], np.int64),
        capacity,
    )
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan:
        for size, per_sequence in zip(sizes, pattern):
            if per_sequence:
                slots.append(
                    (
                        size,
                        next_rank[size],
                        next_rank[size] + n_sequences * per_sequence,
                        first_sequence,
                        per_sequence,
                    )
                )
                next_rank[size] += n_sequences * per_sequence
        first_sequence += n_sequences
    columns = ["slot_size", "first_rank", "end_rank", "first_sequence", "per_sequence"]
    return spark.createDataFrame(
        pa.table(list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns)
    )
