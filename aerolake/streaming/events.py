"""Exactly-once ingestion of events from a message stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators.decode import add_partition_columns
from aerolake.schemas import BRONZE_EVENT
from aerolake.sources.lake import HOURLY_PARTITION_COLUMNS, Lake
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table
from aerolake.streaming.journal import create_missing_tables, stage_new_records
from aerolake.streaming.runner import start_foreach_batch


def table(lake: Lake) -> Table:
    """Return the bronze events table: one row per event ID, partitioned by ingestion date and hour."""
    return lake.table("bronze_events", BRONZE_EVENT, HOURLY_PARTITION_COLUMNS)


def start(events: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start the query that appends each event exactly once, regardless of late or duplicate delivery."""
    create_missing_tables(table(lake))
    return start_foreach_batch(
        events, lambda batch: fold(batch, lake), lake.checkpoint_path("events"), every
    )


def fold(events: DataFrame, lake: Lake) -> None:
    """Append events that are not stored yet. The target table also serves as the deduplication journal."""
    with staged_update(table(lake)) as update:
        stage_new_records(
            update, table(lake), add_partition_columns(events), "event_id"
        )
