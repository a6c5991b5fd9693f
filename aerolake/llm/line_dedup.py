"""Corpus-wide removal of exact and near-duplicate lines, using only built-in DataFrame functions.

Each distinct line gets a MinHash signature of its character shingles. Lines that share an LSH band and agree
on enough of the remaining signature are verified by exact Jaccard similarity. Union-find groups the matches
into connected components, and one line per component is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from aerolake.llm.frames import Workspace, broadcast_if_small, unwrap_rows, wrap_rows
from aerolake.llm.linking import SetTable, to_fraction, block_components
from aerolake.llm.minhash import Banding, compute_signatures
from aerolake.llm.repeats import find_duplicate_keys
from aerolake.operators.frames import join_aggregates
from aerolake.session import default_settings
from aerolake.sources.scratch import materialize

# Performance tuning only; results are unaffected. Coalesce small shuffles instead of running a task per core, use
# shuffled hash joins to skip sorting when one side's partitions are small at runtime, and disable Parquet dictionary
# encoding, since hashes rarely repeat and the dictionary would be built only to be discarded.
_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "parquet.enable.dictionary": "false",
}


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, banding: Banding = Banding()
) -> DataFrame:
    """Return all rows with duplicate lines removed from ``text``, plus ``n_removed`` and zero-based ``removed_lines``.

    Texts are split on line feeds. Lines and shingles are identified by 64-bit hashes. Each component keeps its first
    line in the document with the smallest ``doc_id`` (nulls last). Blank lines are always kept. A text with all lines
    removed becomes empty; null and empty texts are unchanged. Rows with the same ``doc_id`` and ``text`` count as
    one document and get the same result. Lines are never truncated, and empty input produces empty output.
    """
    threshold_fraction = to_fraction(threshold)
    lines = _explode_lines(docs)
    with default_settings(docs.sparkSession, _SPARK_CONF), Workspace(
        docs.sparkSession
    ) as workspace:
        signatures = compute_signatures(_get_distinct_lines(lines), banding, workspace)
        members = workspace.store(_find_shared_bands(signatures, banding, workspace))
        candidates = workspace.store(_find_duplicate_candidates(signatures, members))
        candidate_lines = lines.join(broadcast_if_small(candidates), "node")
        occurrences = workspace.store(
            candidate_lines.withColumn("text", when(col("candidate"), col("text")))
        )
        lsh_candidates = broadcast_if_small(candidates.filter("candidate"))
        contents = _get_distinct_lines(occurrences.filter("candidate")).join(
            signatures.join(lsh_candidates, "node"), "node"
        )
        sets = SetTable(
            workspace.store(
                contents.select("node", struct("text", "signature").alias("content"))
            ),
            threshold_fraction,
            elements=lambda line: banding.shingles(line.text),
            separator=0,
            plausible=lambda left, right: banding.may_reach(
                left.signature, right.signature, threshold
            ),
        )
        removals = materialize(
            _removals(occurrences, _find_components(members, sets, workspace))
        )

    num_removed = removals.selectExpr("coalesce(sum(size(removed_lines)), 0)").first()[
        0
    ]
    rows = wrap_rows(docs, doc=_document_key(), text=col("text"))
    rows = rows.join(broadcast_if_small(removals, num_removed), "doc", "left")
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    cleaned_text = when(isnull("removed_lines"), col("text")).otherwise(
        _remove_duplicate_lines()
    )
    result_cols = {
        "text": cleaned_text,
        "n_removed": size(removed_lines),
        "removed_lines": removed_lines,
    }
    return unwrap_rows(rows.withColumns(result_cols), *result_cols)


def _document_key() -> Column:
    return xxhash64("doc_id", "text")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its line number and content hash (``node``)."""
    keyed_docs = docs.select("doc_id", _document_key().alias("doc"), "text")
    lines = keyed_docs.select(
        "doc_id", "doc", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    has_content = (F.ascii("text") > ord(" ")) | col("text").rlike(r"\S")
    return lines.filter(has_content).withColumn("node", xxhash64("text"))


def _get_distinct_lines(lines: DataFrame) -> DataFrame:
    distinct_lines = lines.groupBy("node").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    # This no-op filter stops Spark from pruning the count column, so all consumers reuse the same shuffle.
    return distinct_lines.filter("copies > 0")


def _find_shared_bands(
    signatures: DataFrame, banding: Banding, workspace: Workspace
) -> DataFrame:
    """Return one row per ``node`` and shared LSH band, with the band key as ``block``."""
    bands = signatures.select("node", explode("signature").alias("key"))
    shared_keys = find_duplicate_keys(
        bands, signatures.count() * banding.bands, workspace
    )
    return bands.join(broadcast_if_small(shared_keys), "key").selectExpr(
        "node", "key AS block"
    )


def _find_components(
    members: DataFrame, sets: SetTable, workspace: Workspace
) -> DataFrame:
    """Find the connected components of similar lines that share a block.

    Most blocks contain just two lines, which are compared directly without an anchor.
    """
    endpoints = F.min("node").alias("a"), F.max("node").alias("b")
    blocks = workspace.store(
        members.groupBy("block").agg(count("*").alias("block_size"), *endpoints)
    )
    large_blocks = broadcast_if_small(
        blocks.filter("block_size > 2").select("block", "block_size")
    )
    large_block_members = workspace.store(
        members.join(large_blocks, "block").withColumn("vote", lit(1))
    )
    return block_components(
        large_block_members, sets, blocks.filter("block_size = 2").select("a", "b")
    )


def _find_duplicate_candidates(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Return each ``node`` that is an exact duplicate or a near-duplicate ``candidate``. All others are singletons."""
    exact_duplicates = signatures.filter("copies > 1").selectExpr(
        "node", "false AS candidate"
    )
    candidates = exact_duplicates.union(members.selectExpr("node", "true AS candidate"))
    return candidates.groupBy("node").agg(F.max("candidate").alias("candidate"))


def _removals(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``removed_lines`` for each ``doc`` that has lines to remove."""
    positions = occurrences.join(broadcast_if_small(roots), "node", "left").select(
        coalesce("root", "node").alias("component"),
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "doc", "line_no").alias(
            "place"
        ),
    )
    first_positions = positions.groupBy("component").agg(F.min("place").alias("first"))
    duplicates = join_aggregates(positions, first_positions, "component").filter(
        "place != first"
    )
    return duplicates.groupBy("place.doc").agg(
        sort_array(collect_set("place.line_no")).alias("removed_lines")
    )


def _remove_duplicate_lines() -> Column:
    def concat_retained_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return concat_ws("\n", transform(line_numbers, lambda line_no: lines[line_no]))

    # Bind the lines to a lambda variable so the text is split once rather than once per retained line.
    return transform(array(split("text", "\n")), concat_retained_lines)[0]
