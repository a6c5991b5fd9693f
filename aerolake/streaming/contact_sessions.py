"""Sessionization of contact events per aircraft. A late event can merge two sessions into one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence, when
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.clock import SECONDS_PER_DAY, epoch_to_period
from aerolake.functions.geo import has_position
from aerolake.functions.numeric import floor_div
from aerolake.operators.frames import union_with_label
from aerolake.operators.sequences import RunRule, aggregate_runs
from aerolake.schemas import BOOLEAN, LONG, STRING, schema_of
from aerolake.sources.lake import Lake
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table
from aerolake.streaming.journal import (
    PERIOD_S,
    create_missing_tables,
    stage_new_records,
)
from aerolake.streaming.runner import start_foreach_batch

SESSION_GAP_S = 900

SESSIONS_SCHEMA = schema_of(
    icao24=STRING,
    start_time=LONG,
    end_time=LONG,
    events=LONG,
    with_position=LONG,
    period=LONG,
)
_JOURNAL_SCHEMA = schema_of(
    event_id=LONG, icao24=STRING, last_contact=LONG, located=BOOLEAN, period=LONG
)
_COUNT_COLUMNS = ("events", "with_position")


def table(lake: Lake) -> Table:
    """Return the sessions table: one row per session, including open ones, partitioned by end-time period."""
    return lake.table("live/contact_sessions", SESSIONS_SCHEMA, ["period"])


def start(events: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start the query that updates the sessions table. A session ends after more than 15 minutes of inactivity."""
    create_missing_tables(table(lake))
    return start_foreach_batch(
        events,
        lambda batch: fold(batch, lake),
        lake.checkpoint_path("contact_sessions"),
        every,
    )


def fold(events: DataFrame, lake: Lake) -> None:
    """Merge a micro-batch's new events into adjacent or overlapping sessions without recounting processed events."""
    sessions = table(lake)
    journal = lake.table("journals/contact_sessions", _JOURNAL_SCHEMA, ["period"])
    contacts = events.filter(
        "icao24 IS NOT NULL AND last_contact IS NOT NULL"
    ).withColumns(
        {
            "located": has_position(),
            "period": epoch_to_period(col("last_contact"), PERIOD_S),
        }
    )
    with staged_update(sessions) as update:
        delta = stage_new_records(update, journal, contacts, "event_id")
        if not delta.partitions:
            return
        point_intervals = (
            delta.rows.groupBy("icao24", col("last_contact").alias("start_time"))
            .agg(count("*").alias("events"), count_if("located").alias("with_position"))
            .withColumn("end_time", col("start_time"))
        )
        candidates = sessions.read_or_empty().filter(
            col("period") >= delta.partitions[0] - 1
        )
        affected_sessions = _find_affected_sessions(candidates, delta.rows)
        merged = merge_intervals(
            affected_sessions.drop("period").unionByName(point_intervals)
        )
        merged = merged.withColumn("period", epoch_to_period(col("end_time"), PERIOD_S))
        changes = update.keep(
            union_with_label({"old": affected_sessions, "new": merged}, "version")
        )
        affected_periods = sessions.partitions_of(changes)
        unchanged = sessions.read_partitions(affected_periods).join(
            changes, ["icao24", "start_time"], "left_anti"
        )
        updated = changes.filter("version = 'new'").drop("version")
        update.replace_partitions(
            sessions, affected_periods, unchanged.unionByName(updated)
        )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each aircraft's intervals that overlap or are within the session gap, summing their counts.

    Intervals are split at midnight so that days can be merged in parallel. The first segment keeps the counts.
    """
    start = col("start_time")
    end = col("end_time")
    day = col("day")
    first_day = floor_div(start, SECONDS_PER_DAY)
    last_day = floor_div(end, SECONDS_PER_DAY)
    segments = intervals.withColumn(
        "day", explode(sequence(first_day, last_day))
    ).select(
        "icao24",
        when(day == first_day, start).otherwise(day * SECONDS_PER_DAY).alias("since"),
        when(day == last_day, end)
        .otherwise((day + 1) * SECONDS_PER_DAY - 1)
        .alias("until"),
        *(
            when(day == first_day, col(name)).otherwise(0).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )
    aggregations = {name: (F.sum, col(name)) for name in _COUNT_COLUMNS}
    merged = aggregate_runs(
        segments,
        RunRule(["icao24"], "since", until="until", max_gap=SESSION_GAP_S),
        aggregations,
    )
    return merged.selectExpr(
        "icao24", "run_start AS start_time", "run_end AS end_time", *_COUNT_COLUMNS
    )


def _find_affected_sessions(sessions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the sessions that new contacts may extend or merge.

    Contacts are aggregated per aircraft and day, so a stale contact does not reopen every later session.
    """
    first = col("first_contact")
    last = col("last_contact")
    contact_ranges = contacts.groupBy(
        "icao24", floor_div(col("last_contact"), SECONDS_PER_DAY).alias("day")
    ).agg(
        F.min("last_contact").alias("first_contact"),
        F.max("last_contact").alias("last_contact"),
    )
    candidate_days = sequence(
        floor_div(col("start_time"), SECONDS_PER_DAY) - 1,
        floor_div(col("end_time"), SECONDS_PER_DAY) + 1,
    )
    return (
        sessions.withColumn("day", explode(candidate_days))
        .join(contact_ranges, ["icao24", "day"])
        .filter(
            (first - col("end_time") <= SESSION_GAP_S)
            & (col("start_time") - last <= SESSION_GAP_S)
        )
        .select(*sessions.columns)
        .distinct()
    )
