"""Crash-safe updates to stored tables.

A job first writes its new rows to a staging directory, followed by a manifest listing the target tables.
Only then are the tables modified, using idempotent steps. A job that fails before writing the manifest
changes nothing, and one that fails afterwards is completed by the next run.

Each table supports one writer at a time, and readers may see a partially published update. Compaction is
the exception to the single-writer rule: it may run concurrently with appends and preserves rows appended
while it is staging. Once its manifest is written, no other update may publish until it finishes.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aerolake.concurrency import map_concurrently
from aerolake.sources.files import Location, TempFolder
from aerolake.sources.scratch import ROWS_FOLDER, materialize, read_materialized
from aerolake.sources.table import Table

log = logging.getLogger(__name__)

_DRAFT_FILE = "draft.json"
_PENDING_FILE = "pending.json"
_PUBLISHED_FILE = "published.json"


class TableBusyError(RuntimeError):
    """Raised when another update to the table is being published or an interrupted compaction must be rerun."""


class StagedTableUpdate:
    """Collects the changes of one ``staged_update`` block. New rows may be derived from existing ones."""

    def __init__(self, folder: Location):
        self._folder = folder
        self.steps: list[dict] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the duration of the block."""
        return materialize(rows, self._folder / uuid.uuid4().hex)

    def append(self, table: Table, rows: DataFrame) -> Table:
        """Append rows without rewriting existing files. Returns the staged files as a table."""
        staged_table = replace(table, location=self._add_step("append", table))
        staged_table.append(rows)
        return staged_table

    def overwrite(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table. Returns the staged rows."""
        return self._replace("overwrite", table, rows, [table.location])

    def upsert(self, table: Table, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows into an unpartitioned table, replacing existing rows with the same non-null key."""
        rows = self.keep(rows.select(*table.schema.names))
        self.overwrite(
            table,
            table.read_or_empty().join(rows, list(key), "left_anti").unionByName(rows),
        )

    def overwrite_partitions(
        self, table: Table, rows: DataFrame, among: Iterable | None = None
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows``. Returns the staged rows.

        Passing all candidate partitions as ``among`` saves a write if none of them contains data yet.
        """
        target_dirs = (
            [table.location] if among is None else map(table.partition_folder, among)
        )
        return self._replace("overwrite_partitions", table, rows, target_dirs)

    def compact_partitions(
        self, table: Table, partitions: Iterable, rows: DataFrame
    ) -> DataFrame:
        """Rewrite ``partitions`` from ``rows``, which must contain the same data. Returns the staged rows."""
        step_dir = self._add_step(
            "compact",
            table,
            partitions=list(partitions),
            staged_schema=rows.schema.jsonValue(),
        )
        return materialize(rows, step_dir)

    def empty_partitions(self, table: Table, partitions: Iterable) -> None:
        """Truncate partitions, which a dynamic partition overwrite cannot do."""
        if existing_partitions := [
            partition
            for partition in partitions
            if table.partition_folder(partition).exists()
        ]:
            self._add_step("empty_partitions", table, partitions=existing_partitions)

    def replace_partitions(
        self, table: Table, partitions: Collection, rows: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, truncating any partition that receives no rows."""
        staged_df = self.overwrite_partitions(table, rows, among=partitions)
        self.empty_partitions(
            table, set(partitions) - set(table.partitions_of(staged_df))
        )

    def _replace(
        self,
        action: str,
        table: Table,
        rows: DataFrame,
        target_dirs: Iterable[Location],
    ) -> DataFrame:
        if not any(folder.holds_parquet() for folder in target_dirs):
            # With nothing to overwrite, the files can be moved into place instead of being written twice.
            return self.append(table, rows).read_or_empty()
        return materialize(
            rows, self._add_step(action, table, staged_schema=rows.schema.jsonValue())
        )

    def _add_step(self, action: str, table: Table, **details) -> Location:
        step_id = uuid.uuid4().hex
        target = {
            "path": str(table.location.absolute()),
            "schema": table.schema.jsonValue(),
            "partition_by": list(table.partition_by),
            "sort_by": list(table.sort_by),
            "derived": dict(table.derived),
        }
        self.steps.append(
            {"action": action, "folder": step_id, "table": target, **details}
        )
        return self._folder / step_id


@contextmanager
def staged_update(table: Table) -> Iterator[StagedTableUpdate]:
    """Apply an all-or-nothing update to ``table`` and any tables kept in sync with it.

    Read the tables inside the block, because entering it first publishes pending updates from earlier runs.
    """
    publish_pending_updates(table)
    folder = TempFolder(_get_staging_dir(table), "update")
    update = StagedTableUpdate(folder)
    try:
        yield update
    except BaseException:
        folder.remove()
        raise
    if update.steps:
        (folder / _DRAFT_FILE).write_text(json.dumps(update.steps, default=str))
        (folder / _DRAFT_FILE).move_to(folder / _PENDING_FILE)
        # Write the manifest before checking for others, so at least one of two concurrent writers sees the conflict.
        if len(_list_pending_manifests(table)) > 1:
            folder.remove()
            raise TableBusyError(
                f"another job is publishing to {table.location}; nothing was changed"
            )
        _publish(folder)
    folder.remove()


def publish_pending_updates(table: Table, compactions: bool = False) -> None:
    """Publish fully staged updates from interrupted runs. Their directories are kept and marked as published.

    A pending compaction may still be running, so only its own rerun completes it, with ``compactions=True``.
    """
    for manifest in _list_pending_manifests(table):
        if not compactions and any(
            step["action"] == "compact" for step in json.loads(manifest.read_text())
        ):
            raise TableBusyError(
                f"{table.location} is being compacted; wait for that, or rerun it if it stopped"
            )
        log.warning("Completing the interrupted update in %s", manifest.parent)
        _publish(manifest.parent)


def _list_pending_manifests(table: Table) -> list[Location]:
    return _get_staging_dir(table).glob(f"*/{_PENDING_FILE}")


def _get_staging_dir(table: Table) -> Location:
    return table.location.parent / "_staging" / table.location.name


def _publish(folder: Location) -> None:
    """Publish tables concurrently, applying each table's steps in order."""
    steps_by_table = defaultdict(list)
    for step in json.loads((folder / _PENDING_FILE).read_text()):
        steps_by_table[step["table"]["path"]].append(step)

    def publish_table_steps(steps: list[dict]) -> None:
        for step in steps:
            _publish_step(folder / step["folder"], step)

    map_concurrently(folder.spark, publish_table_steps, steps_by_table.values())
    (folder / _PENDING_FILE).move_to(folder / _PUBLISHED_FILE)


def _publish_step(step_dir: Location, step: dict) -> None:
    target = step["table"]
    location = Location(step_dir.spark, target["path"])
    schema = StructType.fromJson(target["schema"])
    table = Table(
        location,
        schema,
        target["partition_by"],
        target["sort_by"],
        target.get("derived", {}),
    )
    match step["action"]:
        case "append":
            location.make_folder()
            _move_files(step_dir, location, depth=len(table.partition_by))
            table.mark_complete()
        case "overwrite":
            table.overwrite(
                read_materialized(step_dir, StructType.fromJson(step["staged_schema"]))
            )
        case "overwrite_partitions":
            table.overwrite_partitions(
                read_materialized(step_dir, StructType.fromJson(step["staged_schema"]))
            )
        case "compact":
            _publish_compaction(
                table,
                step["partitions"],
                step_dir,
                StructType.fromJson(step["staged_schema"]),
            )
        case "empty_partitions":
            table.empty_partitions(step["partitions"])
        case unknown:
            raise ValueError(
                f"unknown step {unknown!r} in the manifest beside {step_dir}"
            )


def _publish_compaction(
    table: Table, partitions: list, step_dir: Location, schema: StructType
) -> None:
    """Publish a compaction, first staging any missing table rows so that concurrent appends are preserved."""
    existing_df, staged_df = table.read_partitions(partitions), read_materialized(
        step_dir, schema
    )
    if table.count_by_partition(existing_df) != table.count_by_partition(staged_df):
        appended_df = existing_df.exceptAll(staged_df.select(*table.schema.names))
        appended_df.to(schema.toNullable()).write.mode("append").parquet(
            str(step_dir / ROWS_FOLDER)
        )
    staged_df = read_materialized(step_dir, schema)
    table.overwrite_partitions(staged_df)
    written_paths = {
        str(table.partition_folder(partition))
        for partition in table.partitions_of(staged_df)
    }
    table.empty_partitions(
        partition
        for partition in partitions
        if str(table.partition_folder(partition)) not in written_paths
    )


def _move_files(source: Location, target: Location, depth: int) -> None:
    """Move the remaining staged files into the table. Spark's file names are unique, so they cannot collide."""
    for entry in source.visible_children():
        destination = target / entry.name
        if not destination.exists():
            entry.move_to(destination)
        elif depth:
            _move_files(entry, destination, depth - 1)
