"""Tests for union-find and connected components over candidate blocks."""

import random

import pyarrow as pa

from aerolake.llm.linking import SetTable, to_fraction, block_components
from aerolake.llm.union_find import union_find
from tests.compare import assert_same_rows
from tests.llm.builders import reference_connected_components, table


def test_union_find_on_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(250)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = union_find(table(spark, edges, a=pa.int64(), b=pa.int64()))
    assert_same_rows(
        roots_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_clusters_large_block_without_verifying_all_pairs(spark, monkeypatch):
    large_cluster = [(node, [*range(40), 1_000 + node]) for node in range(700)]
    singletons = [
        (node, [*range(30), *range(100 * node, 100 * node + 10)])
        for node in range(700, 900)
    ]
    similar_pair = [(node, [*range(-40, 0), node]) for node in (900, 901)]
    sets_df = table(
        spark,
        large_cluster + singletons + similar_pair,
        node=pa.int64(),
        content=pa.list_(pa.int64()),
    )
    members_df = sets_df.selectExpr(
        "node", "stack(2, 1L, 902L, 2L, 700L) AS (block, block_size)", "1 AS vote"
    )
    original_verify = SetTable.verify
    verified_counts = []

    def verify_spy(self, pairs):
        verified_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(SetTable, "verify", verify_spy)
    roots_df = block_components(
        members_df.filter("block = 1 OR node < 700"),
        SetTable(sets_df, to_fraction(0.9)),
    )
    assert_same_rows(roots_df, [*((node, 0) for node in range(1, 700)), (901, 900)])
    assert sum(verified_counts) < 2_000
