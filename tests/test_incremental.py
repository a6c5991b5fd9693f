"""Tests that merges and backfills match a full rebuild and leave unaffected date partitions untouched."""

import pytest
from pyspark.sql.functions import col

from aerolake import Lake
from aerolake.operators import gold
from aerolake.operators.silver import label_changes
from aerolake.operators.sketches import estimate_aircraft
from aerolake.plans.aircraft import dimension_table, upsert_aircraft, store_sketches
from aerolake.plans.incremental import (
    CHANGE_LOG_SCHEMA,
    BackfillClashError,
    backfill,
    merge_batch,
    merge_dates,
)
from aerolake.plans.refresh import rebuild_gold, refresh
from aerolake.schemas import COUNTRIES, DATES, DENSITY, REGIONS, TRAFFIC
from aerolake.sources.staging import staged_update
from tests.builders import (
    DAY,
    MIDNIGHT,
    make_edge_case_states,
    get_data_file_mtimes,
    date,
    make_df,
    to_utc_datetime,
    make_silver_df,
    make_state,
)
from tests.compare import assert_same_rows, rows_of


def make_state_on_day(day: int, icao24: str | None, **fields) -> dict:
    return make_state(icao24, ingested=MIDNIGHT + day * DAY, **fields)


def assert_layers_match_states(lake: Lake, states: list[dict]) -> None:
    silver_df = lake.silver.read()
    assert_same_rows(silver_df, make_silver_df(lake.spark, states))
    expected = {
        TRAFFIC: gold.hourly_traffic(silver_df),
        DENSITY: gold.region_density(gold.hourly_traffic(silver_df)),
        COUNTRIES: gold.country_ranking(silver_df),
        DATES: gold.date_dimension(silver_df),
        REGIONS: gold.region_dimension(silver_df),
    }
    for name, actual_df in lake.read_gold().items():
        assert_same_rows(actual_df, expected[name])


def get_file_mtimes_for_day(lake: Lake, day: int) -> dict:
    return {
        path: mtime
        for path, mtime in get_data_file_mtimes(lake.root).items()
        if str(date(day)) in path
    }


def test_out_of_order_merges_match_full_rebuild(spark, lake):
    states = make_edge_case_states(300)
    states += [
        make_state(time=week * 7 * DAY, ingested=MIDNIGHT + offset)
        for week in range(40)
        for offset in range(3)
    ]
    for batch in (states[2::3], states[0::3], states[1::3]):
        merge_batch(lake, make_df(spark, batch))
    assert_layers_match_states(lake, states)
    mtimes_before = get_data_file_mtimes(lake.root)
    assert merge_batch(lake, make_df(spark, states)) == []
    assert get_data_file_mtimes(lake.root) == mtimes_before


def test_merge_clears_superseded_partition_and_skips_unaffected_dates(spark, lake):
    existing = [
        make_state_on_day(0, None, time=None, latitude=-30.0, longitude=-51.0),
        make_state_on_day(1, "steady"),
        make_state_on_day(2, "tied"),
    ]
    batch = [
        make_state_on_day(3, None, time=None),
        make_state_on_day(0, "steady", callsign="OLDER1"),
        make_state_on_day(3, "steady", longitude=None),
        make_state_on_day(2, "tied", callsign="AAA0"),
        make_state_on_day(3, "fresh"),
    ]
    merge_batch(lake, make_df(spark, existing))
    mtimes_before = get_file_mtimes_for_day(lake, 1)
    change_log = lake.table("changes", CHANGE_LOG_SCHEMA)
    assert merge_batch(lake, make_df(spark, batch), change_log=change_log) == [
        date(0),
        date(2),
        date(3),
    ]
    assert_layers_match_states(lake, existing + batch)
    assert get_file_mtimes_for_day(lake, 1) == mtimes_before
    changes_df = label_changes(lake.silver.read(), change_log.read()).select(
        "icao24", "change"
    )
    assert dict(changes_df.collect()) == {
        None: "updated",
        "steady": "kept",
        "tied": "updated",
        "fresh": "inserted",
    }


def test_merge_moves_stuck_clock_rows_without_rewriting_other_files(spark, lake):
    existing = [
        make_state_on_day(day, "bulk", time=MIDNIGHT + day * DAY - second)
        for day in range(4)
        for second in range(20)
    ]
    existing += [
        make_state_on_day(day, f"stuck{day}", time=time)
        for day, time in enumerate([None, 0, None])
    ] + [make_state_on_day(2, "stays")]
    batch = [
        make_state_on_day(3, row["icao24"], time=row["time_position"])
        for row in existing[-4:-1]
    ]
    batch.append(make_state_on_day(3, "fresh", time=MIDNIGHT + 3 * DAY))
    merge_batch(lake, make_df(spark, existing))
    bulk_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(lake.silver.location).items()
        if "stuck" not in path
    }
    assert merge_batch(lake, make_df(spark, batch)) == [date(day) for day in range(4)]
    assert (
        len(bulk_mtimes) == 4
        and bulk_mtimes.items() < get_data_file_mtimes(lake.silver.location).items()
    )
    assert_layers_match_states(lake, existing + batch)


@pytest.mark.parametrize(
    "job", [refresh, backfill, merge_dates], ids=lambda job: job.__name__
)
def test_jobs_recover_partially_published_bronze_before_reading(
    spark, lake, stop_while_publishing, job
):
    states = [make_state_on_day(0, "a"), make_state_on_day(1, "b")]
    lake.bronze.append(make_df(spark, states[:1]))
    stop_while_publishing("bronze")
    with pytest.raises(InterruptedError), staged_update(lake.bronze) as update:
        update.append(lake.bronze, make_df(spark, states[1:]))
    job(lake, *([] if job is refresh else [date(0), date(1)]))
    assert_layers_match_states(lake, states)


def test_backfill_rejects_range_that_would_duplicate_a_position(spark, lake):
    states = [make_state_on_day(0, "a"), make_state_on_day(2, "a")]
    lake.bronze.append(make_df(spark, states))
    merge_dates(lake, date(0), date(0))
    mtimes_before = get_data_file_mtimes(lake.silver.location)
    with pytest.raises(BackfillClashError, match=str(date(0))):
        backfill(lake, date(1), date(2))
    assert get_data_file_mtimes(lake.silver.location) == mtimes_before
    backfill(lake, date(0), date(2))
    assert_layers_match_states(lake, states)


@pytest.mark.parametrize("table", ["aircraft_states", TRAFFIC])
def test_rerun_completes_interrupted_merge(spark, lake, stop_while_publishing, table):
    existing = [make_state_on_day(0, "a"), make_state_on_day(1, "b")]
    batch = [make_state_on_day(1, "a")]
    merge_batch(lake, make_df(spark, existing))
    stop_while_publishing(table)
    with pytest.raises(InterruptedError):
        merge_batch(lake, make_df(spark, batch))
    merge_batch(lake, make_df(spark, batch))
    assert_layers_match_states(lake, existing + batch)


def test_merge_builds_full_gold_layer_when_missing(spark, lake):
    existing = [make_state_on_day(0, "a"), make_state_on_day(1, "b")]
    batch = [make_state_on_day(2, "b")]
    lake.bronze.append(make_df(spark, existing))
    refresh(lake, "silver")
    merge_batch(lake, make_df(spark, batch))
    assert_layers_match_states(lake, existing + batch)


def test_backfill_repairs_range_and_deduplicates_against_full_history(spark, lake):
    out_of_range = [
        make_state_on_day(0, "early"),
        make_state_on_day(4, "again"),
        make_state_on_day(4, "blind", latitude=None),
        make_state_on_day(4, None, time=None),
    ]
    in_range = [
        make_state_on_day(1, "again"),
        make_state_on_day(1, None, time=None),
        make_state_on_day(2, "blind"),
    ]
    lake.bronze.append(make_df(spark, out_of_range + in_range))
    lake.silver.overwrite(
        make_silver_df(spark, [*out_of_range, make_state_on_day(3, "never collected")])
    )
    rebuild_gold(lake)
    mtimes_before = get_file_mtimes_for_day(lake, 0) | get_file_mtimes_for_day(lake, 4)
    for _ in range(2):
        backfill(lake, date(1), date(3))
        assert_layers_match_states(lake, out_of_range + in_range)
    assert (
        get_file_mtimes_for_day(lake, 0) | get_file_mtimes_for_day(lake, 4)
        == mtimes_before
    )
    with pytest.raises(ValueError):
        backfill(lake, date(3), date(1))


def test_sketches_update_incrementally_for_changed_dates(spark, lake):
    for batch in (
        [make_state_on_day(0, "a"), make_state_on_day(1, "b")],
        [make_state_on_day(2, "a"), make_state_on_day(2, "b", time=1)],
    ):
        changed_dates = merge_batch(lake, make_df(spark, batch), update_gold=False)
        sketches_df = store_sketches(lake, lake.silver.read(), changed_dates)
    estimates_df = (
        estimate_aircraft(sketches_df)
        .filter("regiao_aprox IS NULL AND grain != 'week'")
        .drop("regiao_aprox")
    )
    assert rows_of(estimates_df) == [
        ("all", None, 3, 2),
        ("day", date(1), 1, 1),
        ("day", date(2), 2, 2),
    ]


def test_aircraft_upsert_handles_out_of_order_repeated_and_extended_loads(spark, lake):
    unidentified_state = make_state_on_day(1, "a", callsign="", origin_country=None)
    states = [
        make_state_on_day(0, "a", origin_country="Norrvik"),
        make_state_on_day(0, "b"),
        unidentified_state,
    ]
    bronze_df = make_df(
        spark, [*states, make_state_on_day(1, "a", callsign="NEW1", origin_country="")]
    )
    upsert_aircraft(lake, make_df(spark, states[2:]))
    for day in (0, 1, 1):
        upsert_aircraft(lake, bronze_df.filter(col("ingest_date") == date(day)))
    assert rows_of(dimension_table(lake).read()) == [
        (
            "a",
            to_utc_datetime(MIDNIGHT),
            to_utc_datetime(MIDNIGHT + DAY),
            3,
            2,
            "NEW1",
            "Norrvik",
        ),
        (
            "b",
            to_utc_datetime(MIDNIGHT),
            to_utc_datetime(MIDNIGHT),
            1,
            1,
            "AAA100",
            "Valdoria",
        ),
    ]
