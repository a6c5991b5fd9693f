"""Tests for table storage, crash recovery of staged updates, and scratch space."""

from types import SimpleNamespace

import pytest

from aerolake import MissingTableError
from aerolake.sources import scratch
from aerolake.sources.files import Location
from aerolake.sources.staging import publish_pending_updates, staged_update
from tests.builders import (
    DAY,
    MIDNIGHT,
    get_data_file_mtimes,
    date,
    make_df,
    make_state,
)
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        [
            make_state(time=day, ingested=MIDNIGHT + day * DAY + 3 * 3_600)
            for day in range(3)
        ],
    )


def test_append_adds_files_and_keeps_hour_partition_as_string(lake, rows):
    with pytest.raises(MissingTableError):
        lake.bronze.read()
    lake.bronze.append(rows)
    mtimes_before = get_data_file_mtimes(lake.bronze.location)
    lake.bronze.append(rows)
    assert mtimes_before.items() < get_data_file_mtimes(lake.bronze.location).items()
    assert min(mtimes_before).startswith(f"ingest_date={date(0)}/hour=03/")
    assert_same_rows(lake.bronze.read(), rows.union(rows))
    assert (
        lake.bronze.read_partitions([(date(1), "03"), (date(9), "00")])
        .select("hour")
        .collect()
        == [("03",)] * 2
    )


def test_staging_failure_leaves_lake_unchanged(lake, rows):
    lake.bronze.append(rows)
    mtimes_before = get_data_file_mtimes(lake.root)
    with pytest.raises(InterruptedError), staged_update(lake.bronze) as update:
        update.append(lake.bronze, rows)
        raise InterruptedError
    publish_pending_updates(lake.bronze)
    assert get_data_file_mtimes(lake.root) == mtimes_before
    assert not get_data_file_mtimes(lake.root / "_staging")


def test_partially_published_append_completes_exactly_once(lake, rows, monkeypatch):
    lake.bronze.append(rows)
    original_move_to = Location.move_to
    moved_files = []

    def fail_after_first_file(source, target):
        if source.name.endswith(".parquet"):
            if moved_files:
                raise InterruptedError
            moved_files.append(source)
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_after_first_file)
        with staged_update(lake.bronze) as update:
            update.append(lake.bronze, rows)
    assert lake.bronze.read().count() == 4
    for _ in range(2):
        publish_pending_updates(lake.bronze)
    assert_same_rows(lake.bronze.read(), rows.union(rows))


def test_completed_partition_overwrite_is_not_reapplied(
    lake, rows, stop_while_publishing
):
    lake.bronze.append(rows.union(rows))
    stop_while_publishing("bronze")
    with pytest.raises(InterruptedError), staged_update(lake.bronze) as update:
        update.overwrite_partitions(lake.bronze, lake.bronze.read().distinct())
    with staged_update(lake.bronze) as update:
        assert lake.bronze.read().count() == 3
        update.append(lake.bronze, rows.limit(1))
    publish_pending_updates(lake.bronze)
    assert lake.bronze.read().count() == 4


def test_replace_partitions_can_empty_a_partition_and_preserves_others(lake, rows):
    lake.bronze.append(rows)
    mtimes_before = get_data_file_mtimes(lake.bronze.partition_folder(date(2)))
    with staged_update(lake.bronze) as update:
        update.replace_partitions(
            lake.bronze,
            [(date(0), "03"), (date(1), "03")],
            rows.filter("time_position = 1"),
        )
    assert_same_rows(lake.bronze.read(), rows.filter("time_position > 0"))
    assert get_data_file_mtimes(lake.bronze.partition_folder(date(2))) == mtimes_before


def test_loop_checkpointer_uses_configured_dir_and_deletes_previous_checkpoint(spark):
    checkpointer = scratch.LoopCheckpointer()
    first_df = checkpointer.advance(spark.range(3, numPartitions=1))
    (path,) = first_df.inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path
    assert checkpointer.advance(first_df.filter("id > 0")).count() == 2
    assert not Location(spark, path).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(fake_spark)
