"""Journal tables that track processed events, for stream deduplication with no time limit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from aerolake.functions.clock import SECONDS_PER_HOUR
from aerolake.sources.staging import StagedTableUpdate
from aerolake.sources.table import Table

# Partition duration for tables partitioned by event time. It must not change once they contain data.
PERIOD_S = 6 * SECONDS_PER_HOUR


@dataclass(frozen=True)
class JournalDelta:
    """The rows of a micro-batch that were not already in the journal, and all partitions the batch covers."""

    rows: DataFrame
    partitions: list


def stage_new_records(
    update: StagedTableUpdate, journal: Table, batch: DataFrame, key: str
) -> JournalDelta:
    """Deduplicate ``batch`` on ``key`` and stage an append of the rows not already in ``journal``.

    Redelivered records are identical in all columns, so a duplicate falls in the same partition as the
    original. Checking only the batch's partitions is therefore sufficient, however late the duplicate arrives.
    """
    batch = batch.select(*journal.schema.names)
    partitions = journal.partitions_of(batch)
    if not partitions:
        return JournalDelta(batch, partitions)
    new_records = batch.dropDuplicates([key]).join(
        journal.read_partitions(partitions).select(key), key, "left_anti"
    )
    return JournalDelta(update.append(journal, new_records).read_or_empty(), partitions)


def create_missing_tables(*tables: Table) -> None:
    """Initialize missing tables as empty, so that they can be read before the stream's first write."""
    for table in tables:
        if not table.exists():
            table.mark_complete()
