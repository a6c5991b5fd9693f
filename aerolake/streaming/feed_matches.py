"""Streaming reconciliation of polled positions with the message stream. Late events can add or replace matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    try_add,
)
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.clock import epoch_to_period
from aerolake.functions.geo import GLOBE, haversine_km
from aerolake.functions.numeric import floor_div
from aerolake.operators.decode import decode_states, parse_snapshots
from aerolake.operators.silver import KEY
from aerolake.schemas import DOUBLE, INT, LONG, STRING, schema_of
from aerolake.sources.lake import Lake
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table
from aerolake.streaming.journal import (
    PERIOD_S,
    create_missing_tables,
    stage_new_records,
)
from aerolake.streaming.runner import start_foreach_batch

MAX_OFFSET_S = 300

_POSITION_FIELDS = {
    "icao24": STRING,
    "time_position": LONG,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
}
_STATE_ID_FIELDS = {"snapshot_id": LONG, "state_no": INT}
_AIRCRAFT_PERIOD_KEY = ["icao24", "period"]
_JOURNAL_SCHEMA = schema_of(event_id=LONG, **_POSITION_FIELDS, period=LONG)
MATCHES_SCHEMA = schema_of(
    **_STATE_ID_FIELDS,
    **_POSITION_FIELDS,
    event_id=LONG,
    offset_s=LONG,
    distance_km=DOUBLE,
    period=LONG
)


def table(lake: Lake) -> Table:
    """Return the matches table: each polled state with its aircraft's nearest event within ``MAX_OFFSET_S``, if any."""
    return lake.table("live/feed_matches", MATCHES_SCHEMA, ["period"])


def start(
    snapshots: DataFrame, events: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the query that updates the matches table. Both streams share one checkpoint."""
    create_missing_tables(table(lake))
    combined = combine_feeds(snapshots, events)
    return start_foreach_batch(
        combined,
        lambda batch: fold(batch, lake),
        lake.checkpoint_path("feed_matches"),
        every,
    )


def combine_feeds(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Union the valid positions from both feeds. Polled positions have a null ``event_id``."""
    polled = decode_states(parse_snapshots(snapshots)).select(
        *_STATE_ID_FIELDS, *_POSITION_FIELDS
    )
    combined = polled.unionByName(
        events.select("event_id", *_POSITION_FIELDS), allowMissingColumns=True
    )
    valid_positions = combined.filter(
        "icao24 IS NOT NULL AND time_position IS NOT NULL"
    ).filter(GLOBE.holds())
    return valid_positions.withColumn(
        "period", epoch_to_period(col("time_position"), PERIOD_S)
    )


def fold(positions: DataFrame, lake: Lake) -> None:
    """Journal a micro-batch's events and recompute matches for only the affected aircraft and periods."""
    matches = table(lake)
    journal = lake.table("journals/feed_matches", _JOURNAL_SCHEMA, ["period"])
    with staged_update(matches) as update:
        positions = update.keep(positions)
        new_events = stage_new_records(
            update, journal, positions.filter("event_id IS NOT NULL"), "event_id"
        ).rows
        new_states = positions.filter("event_id IS NULL").drop("event_id")
        affected_keys = update.keep(
            _find_affected_periods(new_events)
            .union(new_states.select(*_AIRCRAFT_PERIOD_KEY))
            .distinct()
        )
        periods = matches.partitions_of(affected_keys)
        if not periods:
            return
        existing = matches.read_partitions(periods)
        states = (
            existing.join(affected_keys, _AIRCRAFT_PERIOD_KEY, "left_semi")
            .select(*new_states.columns)
            .union(new_states)
            .distinct()
        )
        candidate_events = journal.read_partitions(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        updated = match_nearest_events(states, candidate_events.unionByName(new_events))
        update.overwrite_partitions(
            matches,
            existing.join(affected_keys, _AIRCRAFT_PERIOD_KEY, "left_anti").unionByName(
                updated
            ),
            periods,
        )


def match_nearest_events(states: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``event_id``, ``offset_s`` and ``distance_km`` for the event nearest in time to each state.

    Ties are broken by lowest event ID. Both sides are first deduplicated to one row per aircraft and second,
    which limits the join fan-out to a few hundred rows per timestamp, even for a shared ICAO address.
    """
    bucket = floor_div(col("time_position"), MAX_OFFSET_S)
    deduped_events = events.groupBy(*KEY).agg(
        F.min(struct("event_id", "latitude", "longitude")).alias("event")
    )
    deduped_events = deduped_events.select(
        "icao24",
        bucket.alias("slot"),
        col("time_position").alias("event_time"),
        "event",
    )
    offset = expr("event_time - time_position AS offset_s")
    nearest = (
        states.select(*KEY)
        .distinct()
        .withColumn("slot", explode(array(bucket - 1, bucket, bucket + 1)))
        .join(deduped_events, ["icao24", "slot"])
        .filter(F.abs(offset) <= MAX_OFFSET_S)
        .groupBy(*KEY)
        .agg(F.min(struct(F.abs(offset), "event", offset)).alias("best"))
    )
    distance = haversine_km(
        *map(
            col,
            ("latitude", "longitude", "best.event.latitude", "best.event.longitude"),
        )
    )
    matched = states.join(nearest, list(KEY), "left")
    return matched.select(
        *states.columns,
        "best.event.event_id",
        "best.offset_s",
        distance.alias("distance_km")
    )


def _find_affected_periods(events: DataFrame) -> DataFrame:
    """Return the (aircraft, period) keys of the states that these events could match."""
    event_time = col("time_position")
    bounds = (
        coalesce(try_add(event_time, lit(offset)), event_time)
        for offset in (-MAX_OFFSET_S, MAX_OFFSET_S)
    )
    periods = array(*(epoch_to_period(bound, PERIOD_S) for bound in bounds))
    return events.select("icao24", explode(periods).alias("period"))
