"""Compute MinHash signatures of character shingles, using only DataFrame functions.

Hashing every shingle once per signature entry is too slow for whole corpora, so signatures follow
Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching". In each of several rounds, a single hash assigns
a shingle to one entry and gives it an arrival time within that round. An entry keeps its earliest arrival,
so two texts agree on it with a probability equal to their Jaccard similarity. Nearly every entry is
filled after a few arrivals per entry, so later ones are filtered out before the aggregation.
A long text needs only a fraction of a round, while a short one needs many rounds.

Indexing by character takes linear time and indexing by byte takes constant time, so signatures use
shingles of UTF-8 bytes. For non-ASCII text these span fewer characters, which makes them less sensitive
to edits. Exact similarities always use character shingles, sliced from the UTF-32 encoding.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from aerolake.llm.frames import Workspace
from aerolake.session import default_settings

_ROUND_LENGTH = 1 << 32
_STANDARD_ERRORS = 3
_UTF32_BYTES = 4
# These settings only affect performance. A task has more texts than Spark's fast aggregation map holds by
# default, and signatures rarely repeat, so Parquet would build a dictionary only to discard it.
_SKETCH_SPARK_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` of ``rows`` signature entries each, over shingles of ``width`` characters.

    Texts of similarity s share a band with a probability of about 1 - (1 - s ** rows) ** bands, which by
    default is 99% at 0.8 and 99.9% at 0.85. Larger corpora need more rows, and then more bands, to keep
    chance collisions rare. An entry stays empty with a probability of exp(-``arrivals_per_entry``).

    A signature has one 64-bit key per band, which packs an equal-width hash of each of the band's entries.
    """

    width: int = 7
    bands: int = 10
    rows: int = 4
    arrivals_per_entry: int = 3

    @property
    def entries(self) -> int:
        return self.bands * self.rows

    @property
    def entry_masks(self) -> list[int]:
        """The bit mask of each entry within its band key."""
        bits = 63 // self.rows
        return [(2**bits - 1) << bits * row for row in range(self.rows)]

    def shingles(self, text: Column) -> Column:
        """Return the 64-bit hash of each character shingle, including duplicates.

        A text shorter than ``width`` is treated as a single shingle. Shingles are hashed because Spark's
        set functions are several times faster on numbers than on strings.
        """
        n_bytes = self.width * _UTF32_BYTES

        def hash_shingles(utf32: Column) -> Column:
            starts = sequence(
                lit(1),
                greatest(length(utf32) - (n_bytes - 1), lit(1)),
                lit(_UTF32_BYTES),
            )
            return transform(
                starts, lambda start: xxhash64(substring(utf32, start, n_bytes))
            )

        # Passing the bytes through a lambda encodes the text once rather than for every shingle.
        return transform(array(encode(text, "UTF-32")), hash_shingles)[0]

    def may_reach(self, left: Column, right: Column, similarity: float) -> Column:
        """Check whether two signatures could reach ``similarity``, with a false negative rate of about 0.1%."""
        std_error = math.sqrt(self.entries * similarity * (1 - similarity))

        def count_mismatches(acc: Column, band_xor: Column) -> Column:
            return sum(
                (
                    when(band_xor.bitwiseAND(mask) != 0, 1).otherwise(0)
                    for mask in self.entry_masks
                ),
                acc,
            )

        band_xors = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        max_mismatches = math.ceil(
            self.entries * (1 - similarity) + _STANDARD_ERRORS * std_error
        )
        return aggregate(band_xors, lit(0), count_mismatches) <= max_mismatches


def compute_signatures(
    texts: DataFrame, banding: Banding, workspace: Workspace
) -> DataFrame:
    """Return ``node`` and ``signature`` for distinct rows of ``node`` and ``text``.

    A band's key is null if at least half of its entries are empty. Other columns are passed through,
    and are not shuffled again if ``texts`` is partitioned by ``node``.
    """
    # The first pass estimates the number of distinct shingles from the text length. Highly repetitive
    # texts leave many entries empty, so a second pass sketches them again using the exact count.
    encoded = texts.withColumn("bytes", col("text").cast("binary")).drop("text")
    last_start = greatest(length("bytes") - (banding.width - 1), lit(1))

    def with_shingles(df: DataFrame) -> DataFrame:
        starts = df.withColumn("start", explode(sequence(lit(1), last_start)))
        return starts.withColumn(
            "shingle", substring("bytes", col("start"), banding.width)
        )

    is_sparse = col("filled") < 0.75 * banding.entries
    first_pass = _compute_sketch(
        with_shingles(_with_rounds(encoded, last_start, banding)), banding
    )
    first_pass = encoded.join(first_pass, "node", "left").fillna(0, "filled")
    with default_settings(texts.sparkSession, _SKETCH_SPARK_CONF):
        first_pass = workspace.store(
            first_pass.withColumn("bytes", when(is_sparse, col("bytes")))
        )
    distinct = (
        with_shingles(first_pass.filter(is_sparse).repartition("node"))
        .select("node", "shingle")
        .distinct()
    )
    counted = distinct.withColumn(
        "shingles", count("*").over(Window.partitionBy("node"))
    )
    second_pass = _compute_sketch(
        _with_rounds(counted, col("shingles"), banding), banding
    )
    passthrough_cols = texts.drop("text").columns
    second_pass = workspace.store(
        first_pass.filter(is_sparse).select(*passthrough_cols).join(second_pass, "node")
    )
    signature = array(*_band_column_names(banding)).alias("signature")
    return (
        first_pass.filter(~is_sparse)
        .select(*passthrough_cols, signature)
        .union(second_pass.select(*passthrough_cols, signature))
    )


def _band_column_names(banding: Banding) -> list[str]:
    """Return the band key column names. Parquet reads and writes one column per band faster than an array."""
    return [f"band_key_{band}" for band in range(banding.bands)]


def _with_rounds(df: DataFrame, n_shingles: Column, banding: Banding) -> DataFrame:
    deadline = ceil(
        float(_ROUND_LENGTH * banding.entries * banding.arrivals_per_entry) / n_shingles
    )
    round_starts = expr(f"explode(sequence(0L, deadline - 1, {_ROUND_LENGTH}))")
    return df.withColumn("deadline", deadline).withColumn("lap", round_starts)


def _compute_sketch(shingles: DataFrame, banding: Banding) -> DataFrame:
    """Return the ``filled`` entry count and band keys for each ``node`` with an arrival before its deadline."""
    # The last term is always 0. It stops the optimizer from inlining the hash into the filter and computing it twice.
    arrival = expr(
        "lap | shiftrightunsigned(xxhash64(lap, shingle), 32) | least(spark_partition_id(), 0)"
    )
    # The remainder is never null. The coalesce marks it non-nullable so the aggregation skips null checks.
    entry = expr(f"coalesce(int(arrival % {banding.entries}), 0)")
    arrivals = (
        shingles.withColumn("arrival", arrival)
        .filter("arrival < deadline")
        .withColumn("entry", entry)
    )
    # With one column per entry, all arrivals for a text update the same row, which stays in the CPU cache.
    entry_cols = [f"entry_{i}" for i in range(banding.entries)]
    min_arrivals = [
        expr(f"min(arrival) FILTER (WHERE entry = {i}) AS {name}")
        for i, name in enumerate(entry_cols)
    ]

    def build_count_sql(columns: list[str]) -> str:
        return " + ".join(f"int({name} IS NOT NULL)" for name in columns)

    def build_key_sql(columns: list[str]) -> str:
        bits = " | ".join(
            f"(xxhash64({name}) & {mask}L)"
            for name, mask in zip(columns, banding.entry_masks)
        )
        return f"IF({build_count_sql(columns)} > {banding.rows // 2}, {bits}, NULL)"

    bands = [entry_cols[band :: banding.bands] for band in range(banding.bands)]
    total_filled = " + ".join(f"({build_count_sql(band)})" for band in bands)
    band_keys = [
        f"{build_key_sql(band)} AS {name}"
        for band, name in zip(bands, _band_column_names(banding))
    ]
    return (
        arrivals.groupBy("node")
        .agg(*min_arrivals)
        .selectExpr("node", f"{total_filled} AS filled", *band_keys)
    )
