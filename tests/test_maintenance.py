"""Tests for compaction, importing files with schema drift, validation and quarantine."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from aerolake.operators import quality
from aerolake.plans import compaction, legacy, validation
from aerolake.plans.refresh import refresh
from aerolake.schemas import BRONZE, DATES, GOLD
from aerolake.sources import drifted, staging
from aerolake.sources.staging import StagedTableUpdate, TableBusyError, staged_update
from tests.builders import (
    DAY,
    MIDNIGHT,
    make_arrow_table,
    make_edge_case_states,
    get_data_file_mtimes,
    date,
    make_df,
    to_utc_datetime,
    make_state,
)
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def fragmented(spark, lake):
    """Return a bronze table with four files in its first hourly partition and one in a partition of the next day."""
    for minute in range(4):
        lake.bronze.append(
            make_df(spark, [make_state(ingested=MIDNIGHT + 60 * minute)] * 50)
        )
    lake.bronze.append(make_df(spark, [make_state(ingested=MIDNIGHT + DAY)]))
    return lake.bronze


def write_row_with_schema_drift(
    root: Path, name: str, row: dict, **columns: pa.Array
) -> None:
    """Write one bronze row to its date and hour partition, replacing or adding ``columns`` to simulate schema drift."""
    table = make_arrow_table([row], BRONZE).drop_columns(["ingest_date", "hour"])
    partition_dir = root / f"ingest_date={row['ingest_date']}" / f"hour={row['hour']}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(dict(zip(table.column_names, table.columns)) | columns),
        partition_dir / f"{name}.parquet",
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(fragmented):
    rows = rows_of(fragmented.read())
    mtimes_before = get_data_file_mtimes(fragmented.partition_folder(date(1)))
    report = compaction.compact_bronze(fragmented)
    assert rows_of(report) == [
        (date(0), "00", 200, 4, 4, 1),
        (date(1), "00", 1, 1, 1, 1),
    ]
    assert rows_of(fragmented.read()) == rows
    assert get_data_file_mtimes(fragmented.partition_folder(date(1))) == mtimes_before


def test_compaction_of_large_partition_keeps_multiple_files_and_is_idempotent(
    fragmented,
):
    target_bytes = (
        compaction.file_inventory(fragmented).filter("files = 4").first().bytes * 2 // 5
    )
    assert compaction.compact(fragmented, target_bytes).filter(
        "files_before = 4"
    ).first().files_after in (2, 3)
    mtimes_before = get_data_file_mtimes(fragmented.location)
    compaction.compact(fragmented, target_bytes)
    assert get_data_file_mtimes(fragmented.location) == mtimes_before
    assert fragmented.read().count() == 201


def test_compaction_recovers_partition_emptied_by_interrupted_publish(
    fragmented, stop_while_publishing
):
    rows = rows_of(fragmented.read())
    partition_dir = fragmented.partition_folder((date(0), "00"))
    stop_while_publishing("bronze")
    with pytest.raises(InterruptedError):
        compaction.compact(fragmented)
    for name in get_data_file_mtimes(partition_dir):
        Path(str(partition_dir), name).unlink()
    compaction.compact(fragmented)
    assert rows_of(fragmented.read()) == rows


def test_compaction_aborts_on_row_count_mismatch(fragmented, monkeypatch):
    original_compact = StagedTableUpdate.compact_partitions
    mtimes_before = get_data_file_mtimes(fragmented.location)

    def compact_with_row_loss(update, table, partitions, df):
        return original_compact(update, table, partitions, df.limit(9))

    monkeypatch.setattr(StagedTableUpdate, "compact_partitions", compact_with_row_loss)
    with pytest.raises(compaction.CompactionError):
        compaction.compact(fragmented)
    assert get_data_file_mtimes(fragmented.location) == mtimes_before


def test_compaction_preserves_concurrently_appended_rows(
    spark, fragmented, monkeypatch
):
    late_df = make_df(spark, [make_state(ingested=MIDNIGHT), make_state("late")])
    expected = rows_of(fragmented.read().union(late_df))
    original_publish = staging._publish

    def append_then_publish(staging_dir):
        monkeypatch.undo()
        fragmented.append(late_df)
        original_publish(staging_dir)

    monkeypatch.setattr(staging, "_publish", append_then_publish)
    compaction.compact(fragmented)
    assert rows_of(fragmented.read()) == expected


def test_bronze_is_locked_while_compaction_publishes(
    spark, lake, fragmented, stop_while_publishing
):
    rows = rows_of(fragmented.read())
    with pytest.raises(TableBusyError), staged_update(fragmented) as update:
        update.append(fragmented, make_df(spark, [make_state("late")]))
        stop_while_publishing("bronze")
        with pytest.raises(InterruptedError):
            compaction.compact(fragmented)
    with pytest.raises(TableBusyError):
        refresh(lake)
    compaction.compact(fragmented)
    assert rows_of(fragmented.read()) == rows


@pytest.fixture
def no_whole_files(spark):
    """Lower the binaryFile size limit so that whole-file reads fail, as they do for very large files."""
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 100)
    yield
    spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


@pytest.mark.usefixtures("no_whole_files")
@pytest.mark.parametrize("only_spark_reads", [False, True])
def test_legacy_import_handles_schema_drift_and_is_idempotent(
    spark, lake, tmp_path, monkeypatch, only_spark_reads
):
    if only_spark_reads:
        monkeypatch.setattr(drifted, "_arrow_reaches", lambda uri: False)
    legacy_dir = tmp_path / "old"
    existing_row = make_state("held", ingested=MIDNIGHT + 1.5)
    sparse_row = make_state(
        "double", ingested=MIDNIGHT + 3 * 3_600, velocity=None, squawk=None
    )
    rows = [make_state("int", ingested=MIDNIGHT + 1.500001), sparse_row, existing_row]
    drifted_columns = {
        "time_position": [float(MIDNIGHT)],
        "velocity": [math.nan],
        "squawk": pa.nulls(1, pa.int32()),
    }
    for row, columns in zip(rows, ({}, drifted_columns, {})):
        write_row_with_schema_drift(
            legacy_dir,
            row["icao24"],
            row,
            ingestion_ts=[row["ingestion_ts"].isoformat()],
            **columns,
        )
    lake.bronze.append(make_df(spark, [existing_row]))

    report = legacy.import_legacy(str(legacy_dir), lake.bronze)
    assert rows_of(report.skipped) == [
        (to_utc_datetime(MIDNIGHT + 1.5), date(0), "00", 1)
    ]
    assert_same_rows(
        legacy.read_imported_rows(lake.bronze, report), make_df(spark, rows[:2])
    )
    assert legacy.import_legacy(str(legacy_dir), lake.bronze).imported.isEmpty()
    assert_same_rows(lake.bronze.read(), make_df(spark, rows))


def test_validation_reports_schema_drift_and_continues_after_unreadable_tables(
    spark, lake, no_whole_files
):
    lake.bronze.append(make_df(spark, [make_state()]))
    refresh(lake, "silver")
    write_row_with_schema_drift(
        Path(str(lake.bronze.location)),
        "odd",
        make_state(),
        velocity=["-3"],
        category=[1],
    )
    write_row_with_schema_drift(
        Path(str(lake.bronze.location)), "worse", make_state(), velocity=["fast"]
    )
    lake.save(
        f"gold/{DATES}",
        spark.sql("SELECT date'2024-01-07' AS ingest_date, 7L AS dia_semana_num"),
    )
    # Write a deliberately corrupt, synthetic Parquet file.
    Path(
        str(lake.silver.partition_folder((date(0), "q1"))), "broken.parquet"
    ).write_text("not a table")

    report = validation.validate_layers(lake)
    assert_same_rows(
        report.schema_faults,
        [
            ("bronze", "category", "extra", None, "bigint", None),
            ("bronze", "velocity", "mistyped", "double", "string", 1),
            ("silver", None, "unreadable", None, None, None),
            (DATES, "data", "missing", "date", None, None),
            *(
                (name, None, "absent", None, None, None)
                for name in GOLD
                if name != DATES
            ),
        ],
    )
    assert rows_of(report.rules.filter("failed > 0")) == [
        ("bronze", "range", "velocity", 2, 1, False),
        (DATES, "range", "dia_semana_num", 1, 1, False),
    ]
    unchecked_df = report.rules.filter(
        report.rules.table_name.isin(report.unchecked_tables())
    )
    assert report.rules.count() == 47
    assert unchecked_df.groupBy("checked", "failed", "passed").count().collect() == [
        (None, None, False, 37)
    ]


def test_validation_propagates_errors_unrelated_to_data_files(spark, lake, monkeypatch):
    lake.bronze.append(make_df(spark, [make_state()]))
    monkeypatch.setattr(
        quality,
        "check_rules",
        lambda df, rules: df.selectExpr("raise_error('executor lost')"),
    )
    with pytest.raises(PySparkException, match="executor lost"):
        validation.validate_layers(lake)


def test_cast_validation_counts_uncastable_values(lake, tmp_path):
    timestamps = [
        "2024-02-14T16:00:05.929800+00:00",
        "2024-02-14T16:00:05Z",
        "16:00",
        "2024-02-14T25:00",
    ]
    source_columns = {
        "time_position": [5.0, 5.5, math.nan, math.inf, 2.0**63, -(2.0**63), None],
        "position_source": [0, 2**31 - 1, 2**31, -(2**31), 1, 1, 1],
        "velocity": [math.nan] * 7,
        "hour": [3] * 7,
        "ingest_date": [
            "2024-02-29",
            "2023-02-29",
            "2024-2-9",
            "2024",
            "",
            "2024-02-29 x",
            None,
        ],
        "ingestion_ts": [*timestamps, None, None, None],
    }
    pq.write_table(pa.table(source_columns), tmp_path / "stored.parquet")
    report = validation.validate_casts(lake, str(tmp_path / "stored.parquet"), BRONZE)
    assert report.count() == 20
    assert rows_of(report.filter("checked > 0")) == [
        ("hour", "bigint", "string", 7, 0, True),
        ("ingest_date", "string", "date", 6, 5, False),
        ("ingestion_ts", "string", "timestamp", 4, 2, False),
        ("position_source", "bigint", "int", 7, 1, False),
        ("time_position", "double", "bigint", 6, 4, False),
        ("velocity", "double", "double", 7, 0, True),
    ]
    empty_input_report = quality.check_casts(make_df(lake.spark, []), BRONZE).select(
        "checked", "uncastable", "passed"
    )
    assert empty_input_report.collect() == [(0, 0, True)] * 20


def test_rules_pass_on_an_empty_table(spark):
    results_df = quality.check_rules(make_df(spark, []), quality.STATE_RULES)
    assert results_df.select("checked", "failed", "passed").collect() == [
        (0, 0, True)
    ] * len(quality.STATE_RULES)


def test_quarantine_split_is_lossless_and_idempotent(spark, lake):
    lake.bronze.append(make_df(spark, make_edge_case_states(100)))
    mtimes_before = get_data_file_mtimes(lake.bronze.location)
    validation.quarantine_states(lake)
    accepted_df, rejected_df = validation.quarantine_states(lake)
    assert (
        accepted_df.schema == BRONZE
        and not accepted_df.isEmpty()
        and not rejected_df.isEmpty()
    )
    assert_same_rows(accepted_df.union(rejected_df.drop("reasons")), lake.bronze.read())
    assert get_data_file_mtimes(lake.bronze.location) == mtimes_before
