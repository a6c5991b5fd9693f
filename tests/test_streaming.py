"""Streaming jobs under restarts, crashes, repeated deliveries and late events."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from aerolake.plans.collect import quarantine_table
from aerolake.plans.compaction import compact
from aerolake.queries import feed, streams
from aerolake.queries.extracts import Extracts
from aerolake.schemas import STATE_EVENT
from aerolake.sources.landing import land, stream_landing
from aerolake.streaming import (
    collect,
    contact_sessions,
    emergency_alerts,
    events,
    feed_health,
    latest_state,
    layers,
    region_crossings,
    region_windows,
)
from aerolake.streaming.replay import replay_rows
from aerolake.streaming.runner import start_foreach_batch, stream_events, stream_table
from tests.builders import (
    DAY,
    MIDNIGHT,
    make_edge_case_states,
    get_data_file_mtimes,
    make_df,
    make_snapshot,
    make_state,
    write_extracts,
    write_table,
)
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.test_incremental import assert_layers_match_states

STATES = make_edge_case_states(900, seed=4)

EVENT_JOBS = {
    events: streams.STORED_EVENTS_SQL,
    latest_state: streams.LATEST_STATE_SQL,
    region_windows: streams.REGION_WINDOWS_SQL,
    region_crossings: streams.REGION_CROSSINGS_SQL,
    contact_sessions: streams.CONTACT_SESSIONS_SQL,
    emergency_alerts: streams.EMERGENCY_ALERTS_SQL,
}
SUL = {"latitude": -30.0, "longitude": -51.0}
NORTE = {"latitude": 0.0, "longitude": -60.0}


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory) -> Extracts:
    return Extracts(spark, write_extracts(tmp_path_factory.mktemp("streams"), STATES))


def fold(job, lake, *rows: dict) -> list[tuple]:
    job.fold(make_df(lake.spark, list(rows), STATE_EVENT), lake)
    return rows_of(job.table(lake).read_or_empty().drop("period"))


def make_event(number: int, seconds: int, **fields) -> dict:
    return make_state(time=MIDNIGHT + seconds, event_id=number, **fields)


@pytest.mark.parametrize(
    "job", EVENT_JOBS, ids=lambda job: job.__name__.rpartition(".")[2]
)
def test_event_jobs_survive_a_crash_and_redelivery(
    spark, lake, tmp_path, extracts, stop_while_publishing, job
):
    start = (
        partial(job.start, shapes=extracts.shapes())
        if job is emergency_alerts
        else job.start
    )

    def deliver(name: str, rows: list[dict]) -> None:
        write_table(tmp_path / "inbox" / f"{name}.parquet", rows, STATE_EVENT)
        start(stream_events(spark, str(tmp_path / "inbox")), lake).awaitTermination()

    deliver("first", STATES[0::3])
    stop_while_publishing(str(job.table(lake).location))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        deliver("second", STATES[1::3])
    deliver("third", STATES[2::3] + STATES[:100])
    assert_same_rows(
        job.table(lake).read().drop("period"),
        run_sql(EVENT_JOBS[job], extracts.data_dir),
    )


@pytest.mark.parametrize("job", [collect, feed_health], ids=["collect", "feed_health"])
def test_landing_jobs_survive_a_crash_and_redelivery(
    spark, lake, tmp_path, extracts, stop_while_publishing, job
):
    table = lake.bronze if job is collect else job.table(lake)
    sql = feed.COLLECTED_BRONZE_SQL if job is collect else streams.FEED_HEALTH_SQL

    def deliver(*numbers: int) -> None:
        land(
            extracts.landed().filter(f"snapshot_id IN {numbers}"),
            str(tmp_path / "landing"),
        )
        job.start(
            stream_landing(spark, str(tmp_path / "landing")), lake
        ).awaitTermination()

    deliver(1, 6, 7)
    stop_while_publishing(str(table.location))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        deliver(3, 5)
    deliver(0, 1, 2, 4, 5)
    assert_same_rows(table.read(), run_sql(sql, extracts.data_dir))
    if job is collect:
        assert rows_of(quarantine_table(lake.bronze).read().select("snapshot_id")) == [
            (5,),
            (6,),
        ]


def test_a_scheduled_collection_of_raw_files_keeps_running(spark, lake, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    query = collect.start(
        stream_landing(spark, str(landing), layout="raw"),
        lake,
        every="200 milliseconds",
    )
    try:
        for number in (1, 2):
            (tmp_path / "download").write_text(
                make_snapshot(number, [make_state()])["payload"]
            )
            (tmp_path / "download").rename(landing / f"{number}.json")
            query.processAllAvailable()
        assert query.isActive and lake.bronze.read().count() == 2
    finally:
        query.stop()


def test_the_layers_follow_bronze_across_a_restart_and_a_compaction(spark, lake):
    first = [make_state("a"), make_state("b", **SUL)]
    second = [make_state("c"), make_state("b", ingested=MIDNIGHT + 9 * DAY)]
    lake.bronze.append(make_df(spark, first))
    layers.start(stream_table(lake.bronze), lake).awaitTermination()
    assert_layers_match_states(lake, first)
    lake.bronze.append(make_df(spark, second))
    compact(lake.bronze)
    layers.start(stream_table(lake.bronze), lake).awaitTermination()
    assert_layers_match_states(lake, first + second)


def test_a_late_event_bridges_two_sessions_across_midnight(lake):
    other = make_event(9, -5 * DAY, icao24="other")
    assert (
        len(
            fold(
                contact_sessions,
                lake,
                make_event(1, -900),
                make_event(2, 900, latitude=None),
                other,
            )
        )
        == 3
    )
    table = contact_sessions.table(lake)
    earliest = table.partition_folder(table.partitions_of(table.read())[0])
    untouched = get_data_file_mtimes(earliest)
    bridged, _other = fold(
        contact_sessions, lake, make_event(3, 0), make_event(1, -900)
    )
    assert bridged == ("e40001", MIDNIGHT - 900, MIDNIGHT + 900, 3, 2)
    assert get_data_file_mtimes(earliest) == untouched


def test_events_inside_a_session_of_several_days_join_it(lake):
    fold(
        contact_sessions,
        lake,
        *(make_event(number, number * 900) for number in range(300)),
    )
    inside = [make_event(1_000 + number, DAY + number * 5_000) for number in range(9)]
    assert fold(contact_sessions, lake, *inside) == [
        ("e40001", MIDNIGHT, MIDNIGHT + 299 * 900, 309, 309)
    ]


def test_late_positions_add_change_and_withdraw_crossings(lake):
    def crossings(*rows: dict) -> list[tuple]:
        return [
            (time - MIDNIGHT, *regions)
            for _, time, _, *regions in fold(region_crossings, lake, *rows)
        ]

    assert crossings(make_event(1, -1_801, **SUL), make_event(2, 0)) == []
    assert crossings(make_event(3, -600, **SUL)) == [(0, "Sul", "Sudeste")]
    assert crossings(make_event(4, -600, **NORTE)) == [
        (-600, "Sul", "Norte"),
        (0, "Norte", "Sudeste"),
    ]
    assert crossings(make_event(5, 0, **NORTE)) == [(-600, "Sul", "Norte")]


@pytest.mark.parametrize(
    "job", [contact_sessions, region_crossings], ids=["sessions", "crossings"]
)
def test_a_sparse_track_over_two_days_delivered_at_random(lake, tmp_path, job):
    generator = random.Random(12)
    times = [
        generator.randrange(-60, 110) * 900 + generator.choice([0, 0, -1, 1])
        for _ in range(250)
    ]
    rows = [
        make_event(number, time, **generator.choice([SUL, NORTE]))
        for number, time in enumerate(times)
    ]
    for start in range(0, len(rows), 60):
        stored = fold(job, lake, *rows[start : start + 70])
    assert_same_rows(stored, run_sql(EVENT_JOBS[job], write_extracts(tmp_path, rows)))


def test_an_event_counts_in_four_windows_unless_it_is_late(lake):
    timely = make_event(1, 0, ingested=MIDNIGHT + 7_200.9)
    late = make_event(2, 0, ingested=MIDNIGHT + 7_201)
    for _ in range(2):
        windows = fold(region_windows, lake, timely, late, late)
    assert windows == [
        (MIDNIGHT - back, "Sudeste", 1, 1) for back in (2_700, 1_800, 900, 0)
    ]
    assert rows_of(
        region_windows.get_late_events_table(lake).read().select("event_id")
    ) == [(2,)]


def test_a_replay_delivers_every_row_in_several_batches(spark, data_dir, tmp_path):
    rows = Extracts(spark, data_dir).events()
    batches = []
    start_foreach_batch(
        replay_rows(rows),
        lambda batch: batches.append(rows_of(batch)),
        str(tmp_path),
        None,
    ).awaitTermination()
    assert len(batches) == 3
    assert_same_rows([row for batch in batches for row in batch], rows)
