"""Tests for matching polled positions to streamed events regardless of arrival order."""

import pytest

from aerolake.schemas import STATE_EVENT
from aerolake.streaming import feed_matches
from tests.builders import MIDNIGHT, make_df, make_landed_df, make_snapshot, make_state
from tests.compare import rows_of


def test_late_events_upsert_matches_after_interrupted_publish(
    spark, lake, stop_while_publishing
):
    def process_batch(snapshots: list[dict], *events: tuple) -> list[tuple]:
        rows = [
            make_state(icao24, MIDNIGHT + offset, event_id=event_id)
            for event_id, icao24, offset in events
        ]
        combined_df = feed_matches.combine_feeds(
            make_landed_df(spark, snapshots), make_df(spark, rows, STATE_EVENT)
        )
        feed_matches.fold(combined_df, lake)
        return rows_of(
            feed_matches.table(lake)
            .read()
            .select("state_no", "event_id", "offset_s", "distance_km")
        )

    polled = [
        make_snapshot(
            1, [make_state(None), make_state("a"), make_state("b"), make_state("a")]
        ),
        make_snapshot(2, "{"),
    ]
    assert process_batch(polled, (5, "a", 300), (6, "b", -301)) == [
        (2, 5, 300, 0.0),
        (3, None, None, None),
        (4, 5, 300, 0.0),
    ]
    late_events = (4, "a", -300), (7, "b", -1), (7, "b", -1), (1, "B", 0)
    stop_while_publishing("live/feed_matches")
    with pytest.raises(InterruptedError):
        process_batch([], *late_events)
    assert process_batch(polled, *late_events) == [
        (2, 4, -300, 0.0),
        (3, 7, -1, 0.0),
        (4, 4, -300, 0.0),
    ]
