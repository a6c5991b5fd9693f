"""Tests for models on held-out rows, synthetic flights with known patterns and insufficient training data."""

import json
import math
import random
from datetime import timedelta

import numpy as np
import pytest

from aerolake.models import altitude, corridors
from aerolake.operators.gold import hourly_traffic
from aerolake.queries.silver import SILVER_SQL
from tests.builders import DAY, MIDNIGHT, make_silver_df, make_state

LATEST_SQL = "ingest_date = (SELECT max(ingest_date) FROM bronze_states)"


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def make_flight(
    icao24: str,
    start,
    end,
    bend=0.0,
    altitude=10_000.0,
    step_s=600,
    num_fixes=13,
    seed=0,
) -> list[dict]:
    """Generate noisy fixes from ``start`` to ``end``, both (longitude, latitude), curving ``bend`` degrees north."""
    rng = random.Random(f"{icao24} {seed}")
    return [
        make_state(
            icao24,
            MIDNIGHT - 1_500 + index * step_s,
            longitude=start[0] + (end[0] - start[0]) * fraction + rng.gauss(0, 0.02),
            latitude=start[1]
            + (end[1] - start[1]) * fraction
            + bend * math.sin(math.pi * fraction)
            + rng.gauss(0, 0.02),
            baro_altitude=altitude + rng.gauss(0, 100),
        )
        for index, fraction in enumerate(np.linspace(0, 1, num_fixes))
    ]


def test_waypoints_are_evenly_spaced_along_a_leg_that_crosses_midnight(spark):
    path = [
        (-9_000, 50.0),
        (-8_000, 51.0),
        (-1_000, 0.0),
        (-900, 0.5),
        (-800, 0.5),
        (100, 4.7),
        (200, 6.0),
    ]
    states = [
        make_state(time=MIDNIGHT + offset, latitude=0.0, longitude=x)
        for offset, x in path
    ]
    shape = (
        corridors.build_track_shapes(make_silver_df(spark, states))
        .filter(f"start_time = {MIDNIGHT - 1_000}")
        .first()
    )
    assert [shape[f"x{index}"] for index in range(7)] == pytest.approx(
        range(7), abs=1e-6
    )
    coarse_shape = (
        corridors.build_track_shapes(make_silver_df(spark, states), waypoints=3)
        .filter("x0 = 0")
        .first()
    )
    assert [coarse_shape.x1, coarse_shape.x2] == pytest.approx([3, 6], abs=1e-6)
