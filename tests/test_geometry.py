"""Tests for area lookup, overflights and track simplification against reference results."""

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from aerolake.operators import kernels
from aerolake.operators.areas import AreaIndex, compute_surface_areas
from aerolake.operators.overflights import area_overflights
from aerolake.operators.simplify import simplify_tracks
from aerolake.schemas import AREA_SHAPE, DOUBLE, schema_of
from tests.builders import (
    MIDNIGHT,
    make_area,
    make_df,
    great_circle_km,
    make_silver_df,
    make_square,
    make_state,
)
from tests.compare import assert_same_rows

JAGGED_RING = [
    [-3, -1],
    [-1.5, -0.5],
    [0, -1],
    [-0.5, 0.5],
    [0.25, 2],
    [-1.5, 0.0625],
    [-2.5, 2.5],
    [-2.25, 0.5],
    [-3, -1],
]
POLYGONS = {
    8: [
        [make_square(0, 0, 3), make_square(1, 1, 1)[::-1]],
        [make_square(1.25, 1.25, 0.25)],
    ],
    9: [[make_square(0.5, 0.5, 2)[::-1]]],
    3: [[JAGGED_RING]],
}


def reference_point_in_ring(ring: list, x: Fraction, y: Fraction) -> int:
    """Return 1 if the point is inside the ring, 0 on its boundary and -1 outside, using exact arithmetic."""
    inside = False
    for (x1, y1), (x2, y2) in pairwise(tuple(map(Fraction, point)) for point in ring):
        if (
            (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            and (x - x1) * (x - x2) <= 0
            and (y - y1) * (y - y2) <= 0
        ):
            return 0
        inside ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return 1 if inside else -1


@pytest.mark.parametrize(
    "max_broadcast_bytes, join", [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_area_lookup_handles_boundaries_holes_islands_and_overlaps(
    spark, max_broadcast_bytes, join
):
    expected = [(None, 1.0, None), (1e300, -1e300, None)]
    for x, y in (
        (Fraction(i, 8), Fraction(j, 32))
        for i in range(-26, 27)
        for j in range(-34, 99)
    ):
        containing_area_ids = [
            area_id
            for area_id, polygons in POLYGONS.items()
            for outer, *holes in polygons
            if reference_point_in_ring(outer, x, y) >= 0
            and all(reference_point_in_ring(hole, x, y) <= 0 for hole in holes)
        ]
        expected.append((float(x), float(y), min(containing_area_ids, default=None)))
    shapes_df = make_df(
        spark,
        [make_area(area_id, *polygons) for area_id, polygons in POLYGONS.items()],
        AREA_SHAPE,
    )
    rows = [{"longitude": x, "latitude": y} for x, y, _ in expected]
    points_df = make_df(spark, rows, schema_of(longitude=DOUBLE, latitude=DOUBLE))
    located_df = (
        AreaIndex(shapes_df, max_broadcast_bytes)
        .locate(points_df)
        .select("longitude", "latitude", "area_id")
    )
    assert_same_rows(located_df, expected)
    assert join in located_df._jdf.queryExecution().executedPlan().toString()


def test_surface_area_subtracts_holes_and_adds_islands(spark):
    def square_area_km2(south: float, side: float) -> float:
        return (
            6371**2
            * math.radians(side)
            * (math.sin(math.radians(south + side)) - math.sin(math.radians(south)))
        )

    area_km2 = (
        compute_surface_areas(make_df(spark, [make_area(8, *POLYGONS[8])], AREA_SHAPE))
        .first()
        .area_km2
    )
    assert area_km2 == pytest.approx(
        square_area_km2(0, 3) - square_area_km2(1, 1) + square_area_km2(1.25, 0.25)
    )


def reference_douglas_peucker(fixes: list[tuple]) -> list[tuple]:
    """Simplify a track with recursive Douglas-Peucker. Each fix is a tuple ending in latitude and longitude."""
    if len(fixes) < 3:
        return fixes
    (ay, ax), (by, bx) = fixes[0][-2:], fixes[-1][-2:]
    length_sq = (bx - ax) ** 2 + (by - ay) ** 2

    def distance_to_segment(index: int) -> float:
        y, x = fixes[index][-2:]
        fraction = (
            min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length_sq))
            if length_sq
            else 0
        )
        return math.dist((x, y), (ax + fraction * (bx - ax), ay + fraction * (by - ay)))

    split_index = max(range(1, len(fixes) - 1), key=distance_to_segment)
    if distance_to_segment(split_index) <= 0.02:
        return [fixes[0], fixes[-1]]
    return reference_douglas_peucker(fixes[: split_index + 1])[
        :-1
    ] + reference_douglas_peucker(fixes[split_index:])


@pytest.mark.parametrize("max_task_fixes", [10_000, 40])
def test_simplifies_edge_case_legs_within_and_across_tasks(spark, max_task_fixes):
    rng = random.Random(8)
    paths = {
        "single": [(1, 1)],
        "parked": [(1, 1)] * 60,
        "straight": [(step / 100, step / 50) for step in range(90)],
        "loop": [(0, 0), (1, 0), (1, 1), (0, 0)],
        "overshoot": [(0, 0), (0, 3), (0, 1)],
        "tied": [(0, 0), *[(1, 1)] * 50, (0, 2)],
        "days": [
            (math.sin(step / 30) + rng.uniform(0, 0.04), step / 100)
            for step in range(300)
        ],
    }
    start, states, expected = MIDNIGHT - 1_800, [], []
    for name, path in paths.items():
        fixes = [
            (name, start, start + 900 * step, float(y), float(x))
            for step, (y, x) in enumerate(path)
        ]
        states += [
            make_state(name, time, latitude=y, longitude=x)
            for _, _, time, y, x in fixes
        ]
        expected += reference_douglas_peucker(fixes)
    assert_same_rows(
        simplify_tracks(make_silver_df(spark, states), max_task_fixes=max_task_fixes),
        expected,
    )


def make_shared_address_track(
    num_fixes: int, drift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return interleaved x and y coordinates of three stationary or drifting aircraft sharing an ICAO address."""
    step = np.arange(num_fixes)
    return (
        np.array([0.0, 5, 2])[step % 3] - drift * step * (step % 3),
        np.array([0.0, 1, 7])[step % 3],
    )


@pytest.mark.parametrize("drift", [0, 2**-12])
def test_cyclic_leg_simplification_is_exact_and_subquadratic(monkeypatch, drift):
    x, y = make_shared_address_track(900, drift)
    x[300:700], y[300:700] = np.linspace(0, 1, 400), 3.0
    fixes = [
        ("a", 0, step, *position)
        for step, position in enumerate(zip(y.tolist(), x.tolist()))
    ]
    keep_mask = kernels.douglas_peucker(x, y, np.array([900]), 0.02)
    assert np.flatnonzero(keep_mask).tolist() == [
        fix[2] for fix in reference_douglas_peucker(fixes)
    ]

    original_distance = kernels._distance
    points_per_call = []

    def distance_spy(points, *args):
        points_per_call.append(points.size)
        return original_distance(points, *args)

    monkeypatch.setattr(kernels, "_distance", distance_spy)
    evaluation_counts = []
    for size in (6_000, 24_000):
        assert kernels.douglas_peucker(
            *make_shared_address_track(size, drift), np.array([size]), 0.02
        ).all()
        evaluation_counts.append(sum(points_per_call) - sum(evaluation_counts))
    assert evaluation_counts[1] < 4**1.6 * evaluation_counts[0]


def test_overflights_apportion_segment_across_intersected_areas(spark):
    with_hole = [make_square(1, -1, 2), make_square(2, -0.25, 0.5)]
    overlapping = [make_square(0.5, -0.5, 1)]
    areas = [
        make_area(2, with_hole),
        make_area(1, overlapping),
        make_area(3, [make_square(6, 0, 1)]),
    ]
    path = [(0, 0.0), (1_600, 4.0), (1_700, 4.0), (3_300, 8.0), (3_301, 0.0)]
    states = [
        make_state(time=time, latitude=0.0, longitude=longitude)
        for time, longitude in path
    ]
    overflights_df = area_overflights(
        make_silver_df(spark, states), make_df(spark, areas, AREA_SHAPE)
    ).drop("ingest_date")
    km_per_degree = math.radians(6_371)
    expected_inside = [(area_id, 1, 1, 400.0, km_per_degree) for area_id in (1, 2, 3)]
    assert_same_rows(
        overflights_df, [*expected_inside, (None, 1, 1, 2_100.0, 5 * km_per_degree)]
    )
