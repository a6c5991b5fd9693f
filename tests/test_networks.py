"""Tests for graph algorithms and graph queries against pure-Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean

import pytest

from aerolake.operators.graph import connected_components, pagerank
from aerolake.queries import networks
from aerolake.queries.bronze import ON_GLOBE_SQL
from aerolake.queries.silver import SILVER_SQL
from aerolake.schemas import LONG, STRING, schema_of
from tests.builders import make_edge_case_states, make_df, make_state, write_extracts
from tests.compare import assert_same_rows, to_records, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def extracts(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return data_dir
    # A diagonal chain of ground cells, and two cells at opposite ends of adjacent grid rows.
    positions = [(step / 64, -step / 64) for step in range(-20, 20)] + [
        (10.0, 180.0),
        (10 + 1 / 64, -180.0),
    ]
    ground_states = [
        make_state(
            f"p{index}", time, latitude=y, longitude=x, on_ground=True, callsign=None
        )
        for index, (y, x) in enumerate(positions)
        for time in range(3)
    ]
    return write_extracts(
        tmp_path_factory.mktemp("networks"), make_edge_case_states(600) + ground_states
    )


def reference_connected_components(nodes, edges) -> dict:
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = start
                frontier += neighbours[node]
    return labels


def reference_pagerank(weights: Counter, iterations: int) -> list[tuple]:
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    scores = dict.fromkeys(out_weights | in_weights, 1 / len(out_weights | in_weights))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        next_scores = dict.fromkeys(scores, (0.15 + 0.85 * dangling_mass) / len(scores))
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return [(node, in_weights[node], score) for node, score in scores.items()]


def get_grid_cell(row: dict, cells_per_degree: int) -> tuple[int, int]:
    return math.floor(row["latitude"] * cells_per_degree), math.floor(
        row["longitude"] * cells_per_degree
    )


def get_ground_rows_and_sites(data_dir: str) -> tuple[list[dict], dict]:
    rows = to_records(
        run_sql(f"FROM ({SILVER_SQL}) WHERE on_ground AND {ON_GLOBE_SQL}", data_dir)
    )
    dense_cells = [
        cell
        for cell, count in Counter(get_grid_cell(row, 64) for row in rows).items()
        if count >= 3
    ]
    return rows, reference_connected_components(
        dense_cells,
        [(a, b) for a, b in combinations(dense_cells, 2) if math.dist(a, b) < 1.5],
    )


@pytest.mark.parametrize("edges_per_chunk", [1_000_000, 3])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_chunk):
    rng = random.Random(9)
    edges = list(pairwise(rng.sample(range(150), 150))) + [
        (1_500, leaf) for leaf in range(1_400, 1_600)
    ]
    edges += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(100)
    ] * 2
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], schema_of(a=LONG, b=LONG)
    )
    expected = [
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    ]
    assert_same_rows(connected_components(edges_df, edges_per_chunk), expected)


def test_string_nodes_are_ordered_by_code_point(spark):
    edges = [{"a": "\U0001f6e9", "b": "Ａ"}, {"a": "b", "b": ""}, {"a": "b", "b": "B"}]
    edges_df = make_df(spark, edges, schema_of(a=STRING, b=STRING))
    assert dict(connected_components(edges_df).collect()) == {
        "\U0001f6e9": "Ａ",
        "b": "",
        "B": "",
    }


@pytest.mark.parametrize(
    "weights",
    [{(0, 1): 1, (1, 2): 3, (1, 0): 1, (2, 0): 1}, {(0, 1): 2, (0, 2): 1, (3, 0): 1}],
    ids=["cycle", "dead ends"],
)
def test_pagerank_of_small_graphs(spark, weights):
    rows = [
        {"source": source, "target": target, "weight": weight}
        for (source, target), weight in weights.items()
    ]
    ranks_df = pagerank(
        make_df(spark, rows, schema_of(source=LONG, target=LONG, weight=LONG)),
        iterations=3,
    )
    assert_same_rows(ranks_df, reference_pagerank(Counter(weights), 3))


def test_ground_site_clusters(spark, extracts):
    rows, site_by_cell = get_ground_rows_and_sites(extracts)
    expected = []
    for site, cell_count in Counter(site_by_cell.values()).items():
        site_rows = [
            row for row in rows if site_by_cell.get(get_grid_cell(row, 64)) == site
        ]
        aircraft = {row["icao24"] for row in site_rows} - {None}
        centroid = (
            fmean(row[name] for row in site_rows) for name in ("latitude", "longitude")
        )
        expected.append((*site, cell_count, len(site_rows), len(aircraft), *centroid))
    assert_same_rows(networks.ground_site_clusters(spark, extracts), expected)


def test_aircraft_callsign_groups(spark, extracts):
    aircraft_callsigns = to_records(
        run_sql(
            f"SELECT DISTINCT icao24, callsign FROM ({SILVER_SQL}) WHERE icao24 IS NOT NULL",
            extracts,
        )
    )
    with_callsign = [row for row in aircraft_callsigns if row["callsign"] is not None]
    edges = [
        (a["icao24"], b["icao24"])
        for a, b in combinations(with_callsign, 2)
        if a["callsign"] == b["callsign"]
    ]
    groups = reference_connected_components(
        {row["icao24"] for row in aircraft_callsigns}, edges
    )
    group_sizes = Counter(groups.values())
    expected = [(icao24, group, group_sizes[group]) for icao24, group in groups.items()]
    assert_same_rows(networks.aircraft_callsign_groups(spark, extracts), expected)
