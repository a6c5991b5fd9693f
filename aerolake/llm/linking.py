"""Compute exact connected components of similar sets from candidate blocks, using only DataFrame functions.

A block of a million near-duplicates has half a trillion pairs, but a million edges are enough to connect it.
Members are therefore first compared with only a few anchors, the most central members of their blocks. That
leaves the pairs that share a block but are still in different components. All of these are checked, most by
similarity bounds in the join condition, so the result matches an all-pairs comparison within every block.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    ceil,
    coalesce,
    col,
    concat,
    count,
    dense_rank,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from aerolake.llm.frames import Workspace, broadcast_if_small
from aerolake.llm.union_find import union_find
from aerolake.operators.frames import join_aggregates
from aerolake.sources.scratch import materialize

_ANCHORS_PER_NODE = 3
_BITMAP_FILTER_BLOCK_SIZE = 6
_TILE_SIZE = 512
_PARITY_WORDS = [f"parity_{word}" for word in range(32)]


@dataclass(frozen=True)
class SetTable:
    """A materialized ``table`` of ``node`` and ``content``, with the Jaccard ``threshold`` for linking two nodes.

    ``elements`` converts a content value to an array, which must not contain ``separator``. ``plausible`` is
    a prefilter: pairs that fail it are not candidates.
    """

    table: DataFrame
    threshold: Fraction
    elements: Callable[[Column], Column] = lambda content: content
    separator: str | int | None = None
    plausible: Callable[[Column, Column], Column] = lambda left, right: lit(True)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (``a``, ``b``) that meet the threshold, with their exact ``jaccard`` similarity."""
        for side in "ab":
            pairs = pairs.join(
                self.table.selectExpr(f"node AS {side}", f"content AS content_{side}"),
                side,
            )
        left = col("content_a")
        right = col("content_b")
        pairs = pairs.filter(self.plausible(left, right))
        arrays = _project_once(pairs, x=self.elements(left), y=self.elements(right))
        intersection, union = self._overlap(col("x"), col("y"))
        sizes = _project_once(arrays, shared=intersection, combined=union)
        matches = sizes.filter(self._reaches(col("shared"), col("combined")))
        return matches.selectExpr("a", "b", "shared / combined AS jaccard")

    def _reaches(self, intersection: Column, union: Column) -> Column:
        return (
            intersection.cast("long") * self.threshold.denominator
            >= union.cast("long") * self.threshold.numerator
        )

    def _overlap(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Return the intersection and union sizes. The intersection may be null for pairs below the threshold."""
        if self.separator is None:
            return size(array_intersect(x, y)), size(array_union(x, y))
        # One pass gives the sizes of the union and of x. Only deduplicate y if the pair can still meet the threshold.
        merged = array_distinct(concat(x, lit([self.separator]), y))
        union = size(merged) - 1
        only_y = size(merged) - array_position(merged, self.separator)
        return (
            when(
                self._reaches(size(y) - only_y, union), size(array_distinct(y)) - only_y
            ),
            union,
        )


def _project_once(pairs: DataFrame, **columns: Column) -> DataFrame:
    """Select ``a``, ``b`` and ``columns``, using a generator so Spark does not re-evaluate them at each reference."""
    packed = struct(*(column.alias(name) for name, column in columns.items()))
    return pairs.withColumn("packed", packed).selectExpr(
        "a", "b", "inline(array(packed))"
    )


def to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its exact decimal fraction, so that pairs exactly at the threshold are linked."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def block_components(
    members: DataFrame, sets: SetTable, extra_pairs: DataFrame | None = None
) -> DataFrame:
    """Compute the connected components of matching candidates, as ``node`` and ``root`` like ``union_find``.

    ``members`` is a materialized table of ``block``, ``block_size``, ``node`` and ``vote``. A pair scores the
    higher of its two votes in each block it shares, and is a candidate if its total is at least 1.
    Any ``extra_pairs`` (``a``, ``b``), with ``a`` less than ``b``, are verified as well.
    """
    with Workspace(members.sparkSession) as workspace:
        anchor_pairs = _build_anchor_pairs(members)
        seed_pairs = workspace.store(
            (
                anchor_pairs
                if extra_pairs is None
                else anchor_pairs.unionByName(extra_pairs)
            ).distinct()
        )
        roots = union_find(sets.verify(seed_pairs))
        unresolved = workspace.store(_find_unresolved_members(members, roots))
        if unresolved.isEmpty():
            return roots
        new_pairs = _find_cross_component_pairs(unresolved, sets, workspace).join(
            seed_pairs, ["a", "b"], "left_anti"
        )
        new_edges = workspace.store(sets.verify(new_pairs).select("a", "b"))
        return roots if new_edges.isEmpty() else union_find(new_edges.union(roots))


def find_all_links(members: DataFrame, sets: SetTable) -> DataFrame:
    """Return every matching pair as ``a``, ``b`` and ``jaccard``, with no limit. See ``block_components``."""
    singletons = members.withColumns({"root": col("node"), "in_main": lit(False)})
    with Workspace(members.sparkSession) as workspace:
        return materialize(
            sets.verify(_find_cross_component_pairs(singletons, sets, workspace))
        )


def _build_anchor_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the most central members of its blocks, ranked by the total size of their blocks."""
    tie_break = pmod(xxhash64("node"), lit(1 << 16))
    centrality = (
        shiftleft(F.sum("block_size").over(Window.partitionBy("node")), 16) + tie_break
    )
    anchors = (
        members.withColumn("centrality", centrality)
        .filter("vote > 0")
        .groupBy("block")
        .agg(
            max_by("node", "centrality").alias("anchor"),
            F.max("centrality").alias("centrality"),
        )
    )
    candidates = join_aggregates(members, anchors, "block").filter("node != anchor")
    rank = dense_rank().over(
        Window.partitionBy("node").orderBy(desc("centrality"), "anchor")
    )
    top_anchors = candidates.withColumn("place", rank).filter(
        col("place") <= _ANCHORS_PER_NODE
    )
    return top_anchors.selectExpr(
        "least(node, anchor) AS a", "greatest(node, anchor) AS b"
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-component blocks with their ``root``; ``in_main`` flags a block's largest component."""
    labelled = members.join(broadcast_if_small(roots), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    mixed_blocks = (
        labelled.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(
            F.max(struct("count", "root")).root.alias("main_root"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    return join_aggregates(labelled, mixed_blocks, "block").select(
        *labelled.columns, expr("root = main_root AS in_main")
    )


def _find_cross_component_pairs(
    members: DataFrame, sets: SetTable, workspace: Workspace
) -> DataFrame:
    """Generate candidate pairs with a tiled self-join of each block, probing with members outside its main component.

    In large blocks, size and bitmap filters in the join condition prune most pairs below the threshold.
    """
    large_blocks = members.filter(col("block_size") >= _BITMAP_FILTER_BLOCK_SIZE)
    bitmaps = workspace.store(
        _build_parity_bitmaps(
            sets.table.join(large_blocks, "node", "left_semi"),
            sets.elements(col("content")),
        )
    )
    # Filling nulls removes the null checks, which keeps the generated comparison small enough for the JVM to compile.
    members = members.join(broadcast_if_small(bitmaps), "node", "left").fillna(
        0, _PARITY_WORDS
    )
    n_tiles = ceil(col("block_size") / _TILE_SIZE)
    replicated = members.filter("NOT in_main").withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    salted = members.withColumn("tile", pmod(xxhash64("node"), n_tiles))
    numer = sets.threshold.numerator
    denom = sets.threshold.denominator
    # Summing as doubles is exact for these counts and avoids the overflow checks that make integer sums slow to compile.
    popcount_sum = " + ".join(
        f"double(bit_count(x.{word} ^ y.{word}))" for word in _PARITY_WORDS
    )
    hamming = f"floor({popcount_sum})"
    below_threshold = f"greatest(abs(x.size - y.size), {hamming}) * {denom + numer}L > (x.size + y.size) * {denom - numer}L"
    join_condition = "x.block = y.block AND x.tile = y.tile AND (y.in_main OR x.root < y.root) AND x.vote + y.vote > 0"
    return (
        replicated.alias("x")
        .join(
            salted.alias("y"),
            expr(f"{join_condition} AND ({below_threshold}) IS NOT TRUE"),
        )
        .groupBy(
            expr("least(x.node, y.node) AS a"), expr("greatest(x.node, y.node) AS b")
        )
        .agg(expr("sum(greatest(x.vote, y.vote)) AS votes"))
        .filter("votes >= 1")
    )


def _build_parity_bitmaps(table: DataFrame, elements: Column) -> DataFrame:
    """Compute each set's size and parity bitmap. A bitmap word is null if no element hashes to it.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    # Spark has no codegen for a generator over a lambda, and a plain explode would recompute the column in a filter.
    distinct = table.select("node", array_distinct(elements).alias("elements"))
    exploded = distinct.select(
        "node", explode_outer("elements").alias("element")
    ).filter("element IS NOT NULL")
    bits = exploded.selectExpr(
        "node", f"int(xxhash64(element) & {64 * len(_PARITY_WORDS) - 1}) AS bit"
    )
    masks = bits.selectExpr(
        "node", "shiftright(bit, 6) AS word", "shiftleft(1L, bit & 63) AS flip"
    )
    words = [
        expr(f"bit_xor(flip) FILTER (WHERE word = {word}) AS {name}")
        for word, name in enumerate(_PARITY_WORDS)
    ]
    return masks.groupBy("node").agg(count("*").alias("size"), *words)
