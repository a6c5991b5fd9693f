"""Queries that replay a full extract through a streaming job in micro-batches and return its output table."""

import math

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators.star import union_gold_tables
from aerolake.plans.compaction import file_inventory
from aerolake.queries.areas import point_in_polygon_sql
from aerolake.queries.bronze import HAS_POSITION_SQL, ON_GLOBE_SQL, REGION_SQL
from aerolake.queries.extracts import Extracts
from aerolake.queries.feed import (
    DECODED_STATES_SQL,
    INGESTION_HOUR_SQL,
    PARSED_SNAPSHOTS_SQL,
)
from aerolake.queries.gold import ORDERED_GOLD_SQL
from aerolake.queries.tracks import great_circle_sql
from aerolake.streaming import (
    collect,
    contact_sessions,
    emergency_alerts,
    events,
    feed_health,
    feed_matches,
    latest_state,
    layers,
    region_crossings,
    region_windows,
)
from aerolake.streaming.replay import DEFAULT_NUM_BATCHES, replay_rows, replay_snapshots
from aerolake.streaming.runner import stream_table

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * EXCLUDE (sensors) FROM state_events"


def stream_collect_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed snapshots into bronze and return the resulting table."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.empty_lake()
    collect.start(replay_snapshots(extracts.landed()), lake).awaitTermination()
    return lake.bronze.read_or_empty()


def stream_refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five gold tables from a stream over the bronze partitions and return their union."""
    lake = Extracts(spark, data_dir).lake_with_bronze()
    file_count = (
        file_inventory(lake.bronze).selectExpr("coalesce(sum(files), 0)").first()[0]
    )
    layers.start(
        stream_table(lake.bronze, math.ceil(file_count / DEFAULT_NUM_BATCHES)), lake
    ).awaitTermination()
    return union_gold_tables(
        {name: table.read_or_empty() for name, table in lake.gold.items()}
    )


GOLD_ROWS_SQL = f"SELECT * EXCLUDE (row_no) FROM ({ORDERED_GOLD_SQL})"


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, empty and duplicate snapshots per hour."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.empty_lake()
    feed_health.start(replay_snapshots(extracts.landed()), lake).awaitTermination()
    return feed_health.table(lake).read()


FEED_HEALTH_SQL = f"""
    SELECT ingest_date, hour, count(*) AS snapshots, count(*) FILTER (NOT well_formed) AS malformed,
           count(*) FILTER (len(arrays) = 0) AS without_states, count(*) - count(DISTINCT payload) AS repeats,
           CAST(coalesce(sum(len(arrays)), 0) AS BIGINT) AS states,
           CAST(coalesce(sum(unplaced), 0) AS BIGINT) AS no_position, malformed = 0 AND states > 0 AS healthy
    FROM ({PARSED_SNAPSHOTS_SQL}) LEFT JOIN (
        SELECT snapshot_id, count(*) AS unplaced
        FROM ({DECODED_STATES_SQL}) WHERE NOT {HAS_POSITION_SQL} GROUP BY ALL
    ) USING (snapshot_id)
    GROUP BY ingest_date, hour
"""


def stream_match_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each polled position to the nearest-in-time streamed event for the same aircraft."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.empty_lake()
    feed_matches.start(
        replay_snapshots(extracts.landed()), replay_rows(extracts.events()), lake
    ).awaitTermination()
    return feed_matches.table(lake).read().drop("latitude", "longitude", "period")


FEED_MATCHES_SQL = f"""
    SELECT DISTINCT ON (snapshot_id, state_no) snapshot_id, state_no, s.icao24, s.time_position, event_id,
           e.time_position - s.time_position AS offset_s,
           CASE WHEN event_id IS NOT NULL THEN {great_circle_sql("s", "e")} END AS distance_km
    FROM (FROM ({DECODED_STATES_SQL}) WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND {ON_GLOBE_SQL}) AS s
    LEFT JOIN (FROM state_events WHERE {ON_GLOBE_SQL}) AS e
        ON s.icao24 = e.icao24 AND e.time_position BETWEEN s.time_position - 300 AND s.time_position + 300
    ORDER BY abs(offset_s), event_id
"""


def _replay_events(spark: SparkSession, data_dir: str, job, **options) -> DataFrame:
    """Replay all events through the streaming module ``job`` and read its table.

    The ``period`` partition column is dropped from the result.
    """
    extracts = Extracts(spark, data_dir)
    lake = extracts.empty_lake()
    job.start(replay_rows(extracts.events()), lake, **options).awaitTermination()
    return job.table(lake).read().drop("period")


def stream_events_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each event exactly once, deduplicating redeliveries, and return the resulting table."""
    return _replay_events(spark, data_dir, events)


STORED_EVENTS_SQL = f"""
    SELECT * EXCLUDE (ingestion_ts), ingestion_ts, {INGESTION_HOUR_SQL} FROM ({DISTINCT_EVENTS_SQL})
"""


def stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct aircraft per region in one-hour sliding windows over position time."""
    return _replay_events(spark, data_dir, region_windows)


REGION_WINDOWS_SQL = f"""
    SELECT window_start, {REGION_SQL} AS regiao_aprox, count(*) AS events, count(DISTINCT icao24) AS aircraft
    FROM (
        SELECT *, time_position - time_position % 900 - unnest([0, 900, 1800, 2700]) AS window_start
        FROM ({DISTINCT_EVENTS_SQL})
        WHERE {HAS_POSITION_SQL} AND epoch_us(ingestion_ts) // 1000000 - 7200 <= time_position
    ) GROUP BY ALL
"""


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position of each aircraft."""
    return _replay_events(spark, data_dir, latest_state)


LATEST_STATE_SQL = f"""
    SELECT DISTINCT ON (icao24) icao24, event_id, time_position, callsign, latitude, longitude,
           baro_altitude, velocity, true_track, on_ground
    FROM state_events WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND {HAS_POSITION_SQL}
    ORDER BY time_position DESC, event_id DESC
"""


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's events into periods of continuous contact."""
    return _replay_events(spark, data_dir, contact_sessions)


CONTACT_SESSIONS_SQL = f"""
    WITH contacts AS (
        SELECT *, last_contact - lag(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) AS silence
        FROM ({DISTINCT_EVENTS_SQL}) WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
    )
    SELECT icao24, min(last_contact) AS start_time, max(last_contact) AS end_time, count(*) AS events,
           count(*) FILTER ({HAS_POSITION_SQL}) AS with_position
    FROM (
        SELECT *, count(*) FILTER (silence > 900) OVER (PARTITION BY icao24 ORDER BY last_contact) AS session
        FROM contacts
    ) GROUP BY icao24, session
"""


def stream_region_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aircraft crossing from one region into another."""
    return _replay_events(spark, data_dir, region_crossings)


REGION_CROSSINGS_SQL = f"""
    SELECT icao24, time_position, lag(time_position) OVER track AS previous_time,
           lag(to_region) OVER track AS from_region, to_region
    FROM (
        SELECT icao24, time_position, arg_max({REGION_SQL}, event_id) AS to_region
        FROM state_events WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND {HAS_POSITION_SQL}
        GROUP BY ALL
    )
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
    QUALIFY from_region <> to_region AND time_position - previous_time <= 1800
"""


def stream_emergency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per aircraft, emergency squawk code and day, with the area where it was raised."""
    return _replay_events(
        spark, data_dir, emergency_alerts, shapes=Extracts(spark, data_dir).shapes()
    )


EMERGENCY_ALERTS_SQL = f"""
    WITH alerts AS (
        SELECT icao24, squawk, ingest_date AS alert_date, event_id, ingestion_ts AS raised_at,
               count(*) OVER alert AS events, latitude, longitude
        FROM ({STORED_EVENTS_SQL}) WHERE icao24 IS NOT NULL AND squawk IN ('7500', '7600', '7700')
        WINDOW alert AS (PARTITION BY icao24, squawk, ingest_date)
        QUALIFY row_number() OVER (alert ORDER BY ingestion_ts, event_id) = 1
    )
    SELECT * EXCLUDE (latitude, longitude, macro_region) FROM ({point_in_polygon_sql("FROM alerts")})
"""
