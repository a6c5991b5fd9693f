"""Exact Jaccard self-join on word shingles, using the size-aware heavy-light method.

With shingles sorted by ascending frequency, two similar sets share at least two shingles in their short prefixes.
This overlap join follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees".
Light sets, which have few prefix shingles, enumerate their 2-subsets and use them as join keys. Heavy sets
scan the inverted lists of their shingles and count their overlap with other sets. The size boundary between
light and heavy is chosen to minimize estimated cost. Candidate pairs are verified on the full sets.

Two lossless steps run first. Identical sets are deduplicated, and sets with too many unique shingles to reach
the threshold are pruned. For most sets, a fixed fraction of the shingles is enough to prove this.

In all functions here, shingles and sets are identified by 64-bit hashes, and texts are not truncated. A null
or blank text has an empty set and matches nothing. The threshold is inclusive. Repeated rows count as
duplicates of each other, null ids sort last, and empty input produces empty output.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    struct,
    xxhash64,
)

from aerolake.llm.arrays import chunk_slices, to_list_array, sizes_to_offsets
from aerolake.llm.bloom import BloomFilter
from aerolake.llm.frames import Workspace, broadcast_if_small, unwrap_rows, wrap_rows
from aerolake.llm.linking import SetTable, find_all_links, to_fraction, block_components
from aerolake.llm.shingles import build_shingle_sets
from aerolake.operators.frames import join_aggregates
from aerolake.sources.scratch import materialize

# Prefilter sampling rate, as a multiple of the maximum fraction of unique shingles a matching set can have.
_PREFILTER_MARGIN = 1.5
# Shuffling one row costs about as much as scanning this many inverted list entries.
_ROW_COST = 50
_MAX_LIGHT_SIZE = 256
_SAMPLED_SUBSETS = 32


class SimilarSets(NamedTuple):
    """Join result: ``members`` (``doc_id``, ``n_shingles``, ``set_id``), set ``links`` (``a``, ``b``, ``jaccard``)."""

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> SimilarSets:
    """Return all pairs of distinct sets that reach ``threshold``, and each row's set id (null for an empty set).

    A cluster of near-duplicates produces quadratically many links; ``jaccard_components`` avoids generating them.
    ``boundary`` overrides the maximum prefix size of a light set, which affects performance but not the result.
    """
    with Workspace(docs.sparkSession) as workspace:
        rows, sets, members = _generate_candidates(
            docs, width, to_fraction(threshold), boundary, workspace
        )
        rows = materialize(
            rows.selectExpr(
                "doc_id", "n_shingles", "IF(n_shingles > 0, node, NULL) AS set_id"
            )
        )
        return SimilarSets(rows, find_all_links(members, sets))


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``component_size`` per row."""
    rows = _label_components(docs, width, threshold, boundary)
    non_empty = rows.filter("n_shingles > 0")
    components = non_empty.groupBy("root").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    return (
        join_aggregates(non_empty, components, "root")
        .selectExpr(
            "doc_id", "n_shingles", "first AS component_id", "size AS component_size"
        )
        .union(
            rows.filter("n_shingles = 0").selectExpr(
                "doc_id", "n_shingles", "doc_id", "1L"
            )
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each connected component, preserving all columns."""
    labelled = _label_components(docs, width, threshold, None).filter("n_shingles > 0")
    duplicate_groups = labelled.groupBy("root").count().filter("count > 1")
    root_lookup = materialize(
        join_aggregates(labelled, duplicate_groups, "root")
        .select("text_key", "root")
        .distinct()
    )
    rows = wrap_rows(docs, doc_id=col("doc_id"), text_key=xxhash64("text"))
    rows = rows.join(broadcast_if_small(root_lookup), "text_key", "left")
    row_number = F.row_number().over(
        Window.partitionBy("root").orderBy(asc_nulls_last("doc_id"), "text_key")
    )
    deduplicated = (
        rows.filter("root IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unwrap_rows(rows.filter("root IS NULL")).union(unwrap_rows(deduplicated))


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Choose the maximum prefix size for light sets that minimizes the estimated join cost.

    ``prefixes`` has one ``prefix`` array of (``frequency``, ``shingle``) per set. A heavy set shuffles one row per
    shingle and scans its inverted list. A light set shuffles one row per subset and is compared with the sets
    sharing that subset, which are a fraction of the inverted list of its rarer shingle.
    """
    eligible = prefixes.withColumn("size", F.size("prefix")).filter(
        col("size") <= _MAX_LIGHT_SIZE
    )
    entries = eligible.select(
        "size", posexplode("prefix.frequency").alias("place", "frequency")
    )
    light_cost = (col("size") - col("place") - 1) * (
        _ROW_COST + col("frequency") * _estimate_subset_selectivity(eligible)
    )
    heavy_cost = _ROW_COST + col("frequency")
    cost_deltas = sorted(
        entries.groupBy("size").agg(F.sum(light_cost - heavy_cost)).collect()
    )
    cumulative_deltas = itertools.accumulate(delta for _, delta in cost_deltas)
    return min([(0.0, 0), *zip(cumulative_deltas, (size for size, _ in cost_deltas))])[
        1
    ]


def _estimate_subset_selectivity(prefixes: DataFrame) -> float:
    """Estimate by sampling the fraction of other sets with a subset's rarer shingle that contain both shingles."""
    shingles = prefixes.selectExpr("prefix.shingle AS prefix", "size")
    sample = shingles.orderBy(xxhash64("prefix")).limit(_SAMPLED_SUBSETS)
    subsets = dict(
        sample.selectExpr("prefix[size DIV 2 - 1]", "prefix[size - 1]").collect()
    )
    if not subsets:
        return 1.0
    shingle_hits_sql = " + ".join(
        f"int(array_contains(prefix, {rarer}L))" for rarer in subsets
    )
    pair_hits_sql = " + ".join(
        f"int(array_contains(prefix, {a}L) AND array_contains(prefix, {b}L))"
        for a, b in subsets.items()
    )
    shingle_hits, pair_hits = shingles.selectExpr(
        f"sum({shingle_hits_sql})", f"sum({pair_hits_sql})"
    ).first()
    return (pair_hits - len(subsets)) / max(shingle_hits - len(subsets), 1)


def _label_components(
    docs: DataFrame, width: int, threshold: float, boundary: int | None
) -> DataFrame:
    """Materialize ``doc_id``, ``text_key``, ``n_shingles`` and the connected component's ``root`` for each row."""
    with Workspace(docs.sparkSession) as workspace:
        rows, sets, members = _generate_candidates(
            docs, width, to_fraction(threshold), boundary, workspace
        )
        roots = block_components(members, sets)
        rows = rows.join(broadcast_if_small(roots), "node", "left")
        return materialize(
            rows.selectExpr(
                "doc_id", "text_key", "n_shingles", "coalesce(root, node) AS root"
            )
        )


def _generate_candidates(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    boundary: int | None,
    workspace: Workspace,
) -> tuple[DataFrame, SetTable, DataFrame]:
    """Return the rows with their set id (``node``), the candidate sets, and the candidates' block memberships."""
    if threshold <= 0.5 or width < 1:
        raise ValueError(
            "the threshold must be above 0.5, and shingles must have a word at least"
        )
    docs = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_key"), "text"
    )
    candidate_filter = BloomFilter(
        workspace.store(_prefilter_sets(docs, width, threshold))
    )

    def extract_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                shingles, offsets, nodes = build_shingle_sets(
                    batch["text"][chunk], width
                )
                sizes = np.diff(offsets)
                is_candidate = candidate_filter.holds(nodes)
                content = to_list_array(
                    shingles[np.repeat(is_candidate, sizes)],
                    sizes_to_offsets(sizes * is_candidate),
                )
                columns = {"node": nodes, "n_shingles": sizes, "content": content}
                yield pa.record_batch(
                    {name: batch[name][chunk] for name in ("doc_id", "text_key")}
                    | columns
                )

    schema = (
        "doc_id long, text_key long, node long, n_shingles long, content array<long>"
    )
    rows = workspace.store(docs.mapInArrow(extract_shingle_sets, schema))
    sets = workspace.store(
        rows.filter("size(content) > 0")
        .select("node", "content")
        .dropDuplicates(["node"])
    )
    prefixes = workspace.store(_build_prefixes(sets, threshold))
    entries = _build_block_entries(
        prefixes, choose_size_boundary(prefixes) if boundary is None else boundary
    )
    blocks = entries.groupBy("block").agg(
        count("*").alias("block_size"), F.max("vote").alias("highest")
    )
    members = join_aggregates(
        entries,
        blocks.filter("block_size > 1 AND highest > 0").drop("highest"),
        "block",
    )
    return rows.drop("content"), SetTable(sets, threshold), workspace.store(members)


def _prefilter_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the ``node`` of each set with few enough unique shingles, in a fixed-rate sample, to possibly match."""
    sample_cutoff = int(min(1, _PREFILTER_MARGIN * (1 - threshold)) * 65_536)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                shingles, offsets, nodes = build_shingle_sets(
                    batch["text"][chunk], width
                )
                sizes = np.diff(offsets)
                is_sampled = shingles & 0xFFFF < sample_cutoff
                max_unique = (
                    sizes
                    * (threshold.denominator - threshold.numerator)
                    // threshold.denominator
                )
                # Also emit each set's fingerprint, so sets with no unique shingles still appear in the result.
                set_idx = np.append(
                    np.repeat(np.arange(len(nodes)), sizes)[is_sampled],
                    np.arange(len(nodes)),
                )
                keys = np.append(shingles[is_sampled], nodes)
                yield pa.record_batch(
                    {
                        "shingle": keys,
                        "node": nodes[set_idx],
                        "allowed": max_unique[set_idx] + 1,
                    }
                )

    return (
        docs.select("text")
        .mapInArrow(emit_postings, "shingle long, node long, allowed long")
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.max("node").alias("last"),
            F.max("allowed").alias("allowed"),
        )
        .filter("node = last")
        .groupBy("node", "allowed")
        .count()
        .filter("count <= allowed")
        .select("node")
    )


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each ``node``'s prefix of its rarest shingles, omitting unique ones.

    The prefixes of two similar sets have at least two shingles in common.
    """
    postings = sets.select(
        "node",
        F.size("content").cast("long").alias("size"),
        explode("content").alias("shingle"),
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    return (
        join_aggregates(postings, shared_shingles, "shingle")
        .groupBy("node", "size")
        .agg(collect_list(struct("frequency", "shingle")).alias("shared"))
        .withColumn("spare", expr(f"int(size(shared) - greatest({min_overlap}, 2))"))
        .filter("spare >= 0")
        .selectExpr("node", "slice(sort_array(shared), 1, spare + 2) AS prefix")
    )


def _build_block_entries(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Emit weighted blocking keys for each set.

    Two light sets are a candidate pair if they share one subset. A pair with a heavy set must share two inverted lists.
    """
    prefixes = prefixes.selectExpr(
        "node", "prefix.shingle AS prefix", f"size(prefix) <= {boundary} AS light"
    )
    postings = prefixes.selectExpr(
        "node", "IF(light, 0D, 0.5D) AS vote", "explode(prefix) AS block"
    )
    pairs = "flatten(transform(prefix, (second, at) -> transform(slice(prefix, 1, at), one -> xxhash64(one, second))))"
    return postings.union(
        prefixes.filter("light").selectExpr("node", "1D", f"explode({pairs})")
    )
