"""Tests for linking tracks without ICAO addresses, using the addresses as ground truth in plain Python."""

from collections import defaultdict
from itertools import pairwise
from statistics import mean

import pytest

from aerolake.operators.track_linking import link_tracks
from aerolake.schemas import STATE_EVENT
from tests.builders import MIDNIGHT, make_df, great_circle_km, make_state


def get_consecutive_pairs(events: list[dict], key: str) -> list[tuple[dict, dict]]:
    groups = defaultdict(list)
    for event in sorted(
        events, key=lambda event: (event["time_position"], event["event_id"])
    ):
        groups[event[key]].append(event)
    return [pair for group in groups.values() for pair in pairwise(group)]


def plausible(previous: dict, current: dict, max_gap_seconds: int) -> bool:
    gap_seconds = current["time_position"] - previous["time_position"]
    return gap_seconds <= max_gap_seconds and great_circle_km(previous, current) <= max(
        10, gap_seconds * 1_500 / 3_600
    )


def test_separates_aircraft_with_same_icao24_and_callsign_across_midnight(spark):
    events = []
    for step in range(10):
        for first_id, squawk, latitude in ((100, "1111", -10.0), (200, "2222", -20.0)):
            identifiers = {
                "callsign": "" if step == 3 else "SAME1",
                "squawk": None if step == 6 else squawk,
            }
            position = {"latitude": latitude, "longitude": -50 + 0.14 * step}
            events.append(
                make_state(
                    "000000",
                    MIDNIGHT - 300 + 60 * step,
                    event_id=first_id - step,
                    **identifiers,
                    **position,
                )
            )
    events += [
        events[0],
        make_state(event_id=1, callsign=None, squawk=None),
        make_state(event_id=2, latitude=None),
    ]
    track_sizes = (
        link_tracks(make_df(spark, events, STATE_EVENT)).groupBy("track_id").count()
    )
    assert dict(track_sizes.collect()) == {91: 10, 191: 10, 1: 1}
