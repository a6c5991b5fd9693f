"""Regional traffic over one-hour windows of position time that slide every 15 minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, sequence, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from aerolake.concurrency import run_concurrently
from aerolake.functions.clock import SECONDS_PER_HOUR, epoch_to_period, utc_date
from aerolake.functions.geo import MACRO_REGIONS
from aerolake.functions.numeric import floor_div
from aerolake.operators.silver import filter_with_position
from aerolake.schemas import DATE, LONG, STATE_EVENT, STRING, schema_of, types_of
from aerolake.sources.lake import DAILY_PARTITION_COLUMNS, Lake
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table
from aerolake.streaming.journal import create_missing_tables, stage_new_records
from aerolake.streaming.runner import start_foreach_batch

WINDOW_S = SECONDS_PER_HOUR
SLIDE_S = 900
LATE_AFTER_S = 2 * SECONDS_PER_HOUR

WINDOWS_SCHEMA = schema_of(
    window_start=LONG, regiao_aprox=STRING, events=LONG, aircraft=LONG, period=LONG
)
_JOURNAL_SCHEMA = schema_of(
    event_id=LONG, icao24=STRING, regiao_aprox=STRING, time_position=LONG, period=LONG
)


def table(lake: Lake) -> Table:
    """Return the windows table: one row per window and region, including open windows, partitioned by start hour."""
    return lake.table("live/region_windows", WINDOWS_SCHEMA, ["period"])


def get_late_events_table(lake: Lake) -> Table:
    """Return the table of events excluded from the counts because their position was over two hours old at ingestion."""
    return lake.table(
        "live/late_events",
        schema_of(**types_of(STATE_EVENT), ingest_date=DATE),
        DAILY_PARTITION_COLUMNS,
    )


def start(events: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start the query that updates the windows table and writes each late event once to the late events table."""
    create_missing_tables(table(lake), get_late_events_table(lake))
    return start_foreach_batch(
        events,
        lambda batch: fold(batch, lake),
        lake.checkpoint_path("region_windows"),
        every,
    )


def fold(events: DataFrame, lake: Lake) -> None:
    """Journal a micro-batch and recompute the window counts for the affected periods."""
    windows = table(lake)
    journal = lake.table("journals/region_windows", _JOURNAL_SCHEMA, ["period"])
    event_time = col("time_position")
    valid_events = filter_with_position(events).filter(event_time.isNotNull())
    is_late = event_time < unix_seconds("ingestion_ts") - LATE_AFTER_S
    late_events = valid_events.filter(is_late).withColumn(
        "ingest_date", utc_date(col("ingestion_ts"))
    )
    on_time_events = valid_events.filter(~is_late).withColumns(
        {
            "regiao_aprox": MACRO_REGIONS.label(),
            "period": epoch_to_period(event_time, WINDOW_S),
        }
    )
    with staged_update(windows) as update:
        delta, _ = run_concurrently(
            lake.spark,
            lambda: stage_new_records(update, journal, on_time_events, "event_id"),
            lambda: stage_new_records(
                update, get_late_events_table(lake), late_events, "event_id"
            ),
        )
        if delta.partitions:
            # Windows that start late in a period overlap the next period.
            affected_periods = {
                period - offset for period in delta.partitions for offset in (0, 1)
            }
            window_events = journal.read_partitions(
                affected_periods | {period + 1 for period in affected_periods}
            ).unionByName(delta.rows)
            counts = aggregate_windows(window_events).withColumn(
                "period", epoch_to_period(col("window_start"), WINDOW_S)
            )
            update.overwrite_partitions(
                windows, counts.filter(col("period").isin(affected_periods))
            )


def aggregate_windows(events: DataFrame) -> DataFrame:
    """Compute the event count and exact distinct aircraft count per window and region.

    Events are pre-aggregated by slide interval, region and aircraft before being exploded into windows.
    """
    slide = col("slide")
    return (
        events.groupBy(
            floor_div(col("time_position"), SLIDE_S).alias("slide"),
            "regiao_aprox",
            "icao24",
        )
        .count()
        .withColumn(
            "window", explode(sequence(slide - (WINDOW_S // SLIDE_S - 1), slide))
        )
        .groupBy((col("window") * SLIDE_S).alias("window_start"), "regiao_aprox")
        .agg(F.sum("count").alias("events"), count_distinct("icao24").alias("aircraft"))
    )
