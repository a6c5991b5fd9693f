"""Hourly counts of malformed, empty and duplicate snapshots in the landing directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, sha2
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators.decode import (
    count_states,
    parse_snapshots,
    add_partition_columns,
    state_field,
)
from aerolake.schemas import BOOLEAN, DATE, LONG, STRING, schema_of
from aerolake.sources.lake import DAILY_PARTITION_COLUMNS, Lake
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table
from aerolake.streaming.journal import create_missing_tables, stage_new_records
from aerolake.streaming.runner import start_foreach_batch

HEALTH_SCHEMA = schema_of(
    ingest_date=DATE,
    hour=STRING,
    snapshots=LONG,
    malformed=LONG,
    without_states=LONG,
    repeats=LONG,
    states=LONG,
    no_position=LONG,
    healthy=BOOLEAN,
)
_JOURNAL_SCHEMA = schema_of(
    snapshot_id=LONG,
    ingest_date=DATE,
    hour=STRING,
    digest=STRING,
    well_formed=BOOLEAN,
    states=LONG,
    located=LONG,
)


def table(lake: Lake) -> Table:
    """Return the feed health table: one row per ingestion hour with at least one snapshot."""
    return lake.table(
        "live/feed_health", HEALTH_SCHEMA, DAILY_PARTITION_COLUMNS, sort_by=["hour"]
    )


def start(
    snapshots: DataFrame,
    lake: Lake,
    every: str | None = None,
    extra_rows: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the query that updates the health table. Late snapshots count toward their original ingestion hour."""
    create_missing_tables(table(lake))
    checkpoint = lake.checkpoint_path("feed_health")
    return start_foreach_batch(
        snapshots,
        lambda batch: fold(batch, lake),
        checkpoint,
        every,
        extra_rows=extra_rows,
    )


def fold(snapshots: DataFrame, lake: Lake) -> None:
    """Journal one summary row per new snapshot and recompute the metrics for the affected ingestion dates."""
    health = table(lake)
    journal = lake.table(
        "journals/feed_health", _JOURNAL_SCHEMA, DAILY_PARTITION_COLUMNS
    )
    with staged_update(health) as update:
        delta = stage_new_records(
            update, journal, update.keep(summarize_snapshots(snapshots)), "snapshot_id"
        )
        if delta.partitions:
            partition_summaries = journal.read_partitions(delta.partitions).unionByName(
                delta.rows
            )
            update.overwrite_partitions(
                health, compute_hourly_health(partition_summaries)
            )


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's state counts and a SHA-256 payload digest for duplicate detection."""

    def has_coordinates(state: Column) -> Column:
        return (
            state_field(state, "latitude").isNotNull()
            & state_field(state, "longitude").isNotNull()
        )

    summary_cols = {
        "digest": sha2("payload", 256),
        "states": count_states(),
        "located": count_states(has_coordinates),
    }
    summaries = add_partition_columns(parse_snapshots(snapshots)).withColumns(
        summary_cols
    )
    return summaries.select(*_JOURNAL_SCHEMA.names).fillna(0, ["states", "located"])


def compute_hourly_health(summaries: DataFrame) -> DataFrame:
    """Compute hourly health metrics. An hour is healthy if it has states and no malformed snapshots."""
    return (
        summaries.groupBy("ingest_date", "hour")
        .agg(
            count("*").alias("snapshots"),
            count_if(~col("well_formed")).alias("malformed"),
            count_if(expr("well_formed AND states = 0")).alias("without_states"),
            (count("*") - count_distinct("digest")).alias("repeats"),
            F.sum("states").alias("states"),
            F.sum(expr("states - located")).alias("no_position"),
        )
        .withColumn("healthy", expr("malformed = 0 AND states > 0"))
    )
