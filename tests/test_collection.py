"""Tests for ingesting landing files into bronze, the archive and gold. The malformed payloads are synthetic."""

import os

import pytest

from aerolake.cli import main
from aerolake.functions.geo import Box
from aerolake.plans import archive
from aerolake.plans.collect import (
    CollectionReport,
    collect_snapshots,
    ledger_table,
    quarantine_table,
)
from aerolake.plans.end_to_end import landing_to_gold
from aerolake.schemas import TRAFFIC
from aerolake.sources.landing import land, read_landing
from tests.builders import (
    DAY,
    MIDNIGHT,
    get_data_file_mtimes,
    date,
    make_df,
    to_utc_datetime,
    make_landed_df,
    make_snapshot,
    make_state,
)
from tests.compare import assert_same_rows, rows_of

STATES = [
    make_state(),
    make_state(),
    make_state("e40002", on_ground=None, latitude=None),
]
MALFORMED_SNAPSHOT = make_snapshot(
    2, '{"time": 1,\r\n "states": [["São \\u00e3 \x00\U0001f6e9', MIDNIGHT + 0.123456
)


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


def collect(lake, landing, *snapshots, **options) -> CollectionReport:
    if snapshots:
        land(make_landed_df(lake.spark, list(snapshots)), landing)
    return collect_snapshots(lake.spark, landing, str(lake.bronze.location), **options)


def test_writes_states_to_bronze_and_quarantines_malformed_payloads(
    spark, lake, landing
):
    report = collect(
        lake,
        landing,
        make_snapshot(1, STATES),
        MALFORMED_SNAPSHOT,
        make_snapshot(3, []),
    )
    assert report == CollectionReport(snapshots=3, malformed=1, rows=3, airborne=2)
    assert_same_rows(lake.bronze.read(), make_df(spark, STATES))
    assert_same_rows(
        quarantine_table(lake.bronze).read(),
        make_landed_df(spark, [MALFORMED_SNAPSHOT]),
    )


def test_rerun_in_same_hour_appends_only_new_snapshot_ids(lake, landing):
    collect(lake, landing, make_snapshot(1, STATES), make_snapshot(1, STATES))
    mtimes_before = get_data_file_mtimes(lake.bronze.location)
    assert collect(lake, landing) == CollectionReport()
    assert collect(lake, landing, make_snapshot(2, STATES)).snapshots == 1
    assert mtimes_before.items() < get_data_file_mtimes(lake.bronze.location).items()
    assert lake.bronze.read().count() == 6


def test_input_without_states_writes_no_data(lake, landing):
    assert collect(lake, landing, make_snapshot(1, "{}")) == CollectionReport(
        snapshots=1
    )
    assert not lake.bronze.has_data_files()


@pytest.mark.parametrize(
    "table", ["/bronze", "_ledger/snapshots", "_ledger/files", "quarantine/snapshots"]
)
def test_rerun_after_interruption_writes_each_snapshot_exactly_once(
    lake, landing, stop_while_publishing, table
):
    stop_while_publishing(table)
    with pytest.raises(InterruptedError):
        collect(lake, landing, make_snapshot(1, STATES), MALFORMED_SNAPSHOT)
    collect(lake, landing)
    assert (
        lake.bronze.read().count(),
        quarantine_table(lake.bronze).read().count(),
    ) == (3, 1)


def test_raw_layout_derives_id_from_filename_and_timestamp_from_mtime(spark, tmp_path):
    for name in ("41.json", "morning.json"):
        (tmp_path / name).write_text('{\n"states": []\n}')
        os.utime(tmp_path / name, (MIDNIGHT, MIDNIGHT))
    landed_rows = rows_of(read_landing(spark, str(tmp_path), layout="raw"))
    assert {row[1:] for row in landed_rows} == {
        (to_utc_datetime(MIDNIGHT), '{\n"states": []\n}')
    }
    assert sorted(row[0] == 41 for row in landed_rows) == [False, True]


@pytest.fixture
def raw_folder(tmp_path):
    """Create files with the same name and mtime in three folders (one with special characters), plus an empty file."""
    folder = tmp_path / "raw files+%"
    icao24_by_file = {
        "13.json": "a",
        "04/13.json": "b",
        "[0]5 é+%20/13.json": "c",
        "04/14.json": None,
    }
    for name, icao24 in icao24_by_file.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            make_snapshot(0, [make_state(icao24)])["payload"] if icao24 else ""
        )
        os.utime(folder / name, (MIDNIGHT, MIDNIGHT))
    return folder


def test_collects_and_archives_same_named_and_empty_raw_files(
    spark, lake, raw_folder, tmp_path
):
    report = collect(lake, str(raw_folder), layout="raw")
    assert report == CollectionReport(snapshots=4, malformed=1, rows=3, airborne=3)
    assert rows_of(quarantine_table(lake.bronze).read().drop("snapshot_id")) == [
        (to_utc_datetime(MIDNIGHT), "")
    ]
    archive.probe_feed(spark, str(raw_folder), str(tmp_path / "archive"), layout="raw")
    archived_df = archive.replay_archive(spark, str(tmp_path / "archive"))
    assert_same_rows(
        archived_df.select("snapshot_id"),
        ledger_table(lake.bronze).read().select("snapshot_id"),
    )


def test_raw_stream_ingests_same_snapshots_as_batch(lake, raw_folder):
    command = [
        "--root",
        str(lake.root),
        "stream-landing",
        "collect",
        str(raw_folder),
        "--layout",
        "raw",
    ]
    assert main(command, lake.spark) == 0
    assert (
        lake.bronze.read().count(),
        quarantine_table(lake.bronze).read().count(),
    ) == (3, 1)
    assert collect(lake, str(raw_folder), layout="raw") == CollectionReport()


def test_rerun_reads_only_new_files(lake, tmp_path):
    old_file = tmp_path / "landing" / "old.json"
    old_file.parent.mkdir()
    old_file.write_text(
        '{"snapshot_id": 1, "ingestion_ts": "2024-01-07T00:00:00Z", "payload": "{}"}'
    )
    os.utime(old_file, (MIDNIGHT, MIDNIGHT))
    assert collect(lake, str(old_file.parent)).snapshots == 1
    # Corrupt the file without changing its size or mtime. Reading it again would fail the run.
    old_file.write_text("?" * old_file.stat().st_size)
    os.utime(old_file, (MIDNIGHT, MIDNIGHT))
    assert collect(lake, str(old_file.parent), make_snapshot(2, STATES)).snapshots == 1


def test_rejects_snapshot_id_with_conflicting_payloads(lake, landing):
    with pytest.raises(ValueError, match="different payloads"):
        collect(lake, landing, make_snapshot(1, STATES), make_snapshot(1, STATES[:1]))
    assert not lake.bronze.has_data_files()


def test_bounding_box_is_inclusive_and_ledger_counts_dropped_rows(spark, lake, landing):
    box = Box(south=-23.5, north=0.0, west=-50.0, east=-46.5)
    states_in_box = [make_state(), make_state(on_ground=None)]
    assert collect(
        lake, landing, make_snapshot(1, [make_state(latitude=97.0)]), box=box
    ) == CollectionReport(snapshots=1)
    assert not lake.bronze.has_data_files()
    collect(
        lake,
        landing,
        MALFORMED_SNAPSHOT,
        make_snapshot(
            3,
            [*states_in_box, make_state(longitude=-46.49), make_state(longitude=None)],
        ),
        box=box,
    )
    assert_same_rows(lake.bronze.read(), make_df(spark, states_in_box))
    assert rows_of(ledger_table(lake.bronze).read().drop("ingestion_ts")) == [
        (1, True, 1, 0, 1, 0, 0),
        (2, False, 0, 0, 0, 0, 0),
        (3, True, 4, 1, 1, 2, 1),
    ]


def test_rejects_raw_files_read_with_wrong_layout(lake, tmp_path):
    (tmp_path / "1.json").write_text(make_snapshot(1, STATES)["payload"])
    with pytest.raises(ValueError, match="layout"):
        collect(lake, str(tmp_path / "1.json"))
    assert collect(lake, str(tmp_path / "1.json"), layout="raw").rows == 3


def test_archive_is_lossless_and_can_be_reingested(spark, lake, tmp_path):
    path = str(tmp_path / "archive")
    landed_df = make_landed_df(
        spark, [make_snapshot(1, STATES), MALFORMED_SNAPSHOT, make_snapshot(3, "")]
    )
    archive.archive_snapshots(landed_df.filter("snapshot_id = 1"), path)
    mtimes_before = get_data_file_mtimes(path)
    archive.archive_snapshots(landed_df, path)
    assert mtimes_before.items() < get_data_file_mtimes(path).items()
    assert_same_rows(archive.replay_archive(spark, path), landed_df)
    assert collect(lake, path, layout="parquet") == CollectionReport(
        snapshots=3, malformed=2, rows=3, airborne=2
    )
    assert archive.check_feed_schema(landed_df)[1] == 2


def test_landing_to_gold_moves_duplicate_position_to_latest_date_and_is_idempotent(
    spark, lake, landing
):
    lake.bronze.append(make_df(spark, [make_state()]))
    mtimes_before = get_data_file_mtimes(lake.bronze.location)
    land(
        make_landed_df(
            spark,
            [
                make_snapshot(1, [make_state(velocity=-1.0)], MIDNIGHT + DAY),
                MALFORMED_SNAPSHOT,
            ],
        ),
        landing,
    )
    landing_to_gold(lake, landing)
    report = landing_to_gold(lake, landing)
    assert report.collection == CollectionReport()
    assert mtimes_before.items() < get_data_file_mtimes(lake.bronze.location).items()
    assert rows_of(
        lake.gold[TRAFFIC].read().select("ingest_date", "total_observacoes")
    ) == [(date(1), 1)]
    failed_rules_df = report.validation.rules.filter("NOT passed").select(
        "table_name", "column_name", "checked", "failed"
    )
    assert rows_of(failed_rules_df) == [
        ("bronze", "velocity", 2, 1),
        ("silver", "velocidade_kmh", 1, 1),
    ]
    assert report.validation.schema_faults.isEmpty()
