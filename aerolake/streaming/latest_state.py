"""The latest known position of each aircraft, for the live map.

A max aggregation is idempotent and needs only one row per aircraft, so this job can use Spark's
state store. Partial aggregation reduces even a shared ICAO address to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aerolake.operators.silver import filter_with_position
from aerolake.schemas import STATE_EVENT
from aerolake.sources.lake import Lake
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table
from aerolake.streaming.journal import create_missing_tables
from aerolake.streaming.runner import start_foreach_batch, with_state_partitions

_STATE_COLUMNS = (
    "callsign",
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
    "true_track",
    "on_ground",
)
LATEST_STATE_SCHEMA = StructType(
    [
        STATE_EVENT[name]
        for name in ("icao24", "event_id", "time_position", *_STATE_COLUMNS)
    ]
)


def table(lake: Lake) -> Table:
    """Return the latest state table: one row per aircraft. Rows never expire."""
    return lake.table("live/latest_state", LATEST_STATE_SCHEMA, sort_by=["icao24"])


def get_latest_positions(events: DataFrame) -> DataFrame:
    """Return each aircraft's latest event with a position, by position time, breaking ties by highest event ID."""
    return (
        filter_with_position(events)
        .filter("icao24 IS NOT NULL AND time_position IS NOT NULL")
        .groupBy("icao24")
        .agg(
            F.max(struct("time_position", "event_id", *_STATE_COLUMNS)).alias("newest")
        )
        .select("icao24", "newest.*")
    )


def start(events: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start the query that upserts each aircraft's latest state. Late events never overwrite a newer position."""

    def upsert_batch(batch: DataFrame) -> None:
        with staged_update(table(lake)) as update:
            update.upsert(table(lake), batch, ["icao24"])

    create_missing_tables(table(lake))
    events = with_state_partitions(
        events, max(lake.spark.sparkContext.defaultParallelism, 8)
    )
    return start_foreach_batch(
        get_latest_positions(events),
        upsert_batch,
        lake.checkpoint_path("latest_state"),
        every,
        mode="update",
    )
