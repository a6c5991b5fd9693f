"""One alert per aircraft, emergency code and UTC day, enriched with the area where it was first raised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.clock import utc_date
from aerolake.functions.flight import is_emergency
from aerolake.operators.areas import AreaIndex
from aerolake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from aerolake.sources.lake import Lake
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table
from aerolake.streaming.journal import create_missing_tables, stage_new_records
from aerolake.streaming.runner import start_foreach_batch

_ALERT_KEY_FIELDS = {"icao24": STRING, "squawk": STRING, "alert_date": DATE}
ALERTS_SCHEMA = schema_of(
    **_ALERT_KEY_FIELDS,
    event_id=LONG,
    raised_at=TIMESTAMP,
    events=LONG,
    area_id=LONG,
    area_name=STRING
)
_JOURNAL_SCHEMA = schema_of(
    **_ALERT_KEY_FIELDS,
    event_id=LONG,
    ingestion_ts=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE
)


def table(lake: Lake) -> Table:
    """Return the alerts table: one row per alert."""
    return lake.table("live/emergency_alerts", ALERTS_SCHEMA, ["alert_date"])


def start(
    events: DataFrame, lake: Lake, every: str | None = None, *, shapes: DataFrame
) -> StreamingQuery:
    """Start the query that updates the alerts table. The polygons in ``shapes`` are indexed once, at startup."""
    area_index = AreaIndex(shapes)
    create_missing_tables(table(lake))
    return start_foreach_batch(
        events,
        lambda batch: fold(batch, lake, area_index),
        lake.checkpoint_path("emergency_alerts"),
        every,
    )


def fold(events: DataFrame, lake: Lake, area_index: AreaIndex) -> None:
    """Journal a micro-batch's emergency events and recompute the alerts for the affected dates."""
    alerts = table(lake)
    journal = lake.table("journals/emergency_alerts", _JOURNAL_SCHEMA, ["alert_date"])
    emergencies = events.filter(col("icao24").isNotNull() & is_emergency(col("squawk")))
    emergencies = emergencies.withColumn("alert_date", utc_date(col("ingestion_ts")))
    with staged_update(alerts) as update:
        delta = stage_new_records(update, journal, emergencies, "event_id")
        if delta.partitions:
            partition_events = journal.read_partitions(delta.partitions).unionByName(
                delta.rows
            )
            update.overwrite_partitions(
                alerts, build_alerts(partition_events, area_index)
            )


def build_alerts(emergencies: DataFrame, area_index: AreaIndex) -> DataFrame:
    """Build alerts from deduplicated emergency events. Each uses its earliest event, breaking ties by lowest ID."""
    earliest = F.min(
        struct(
            col("ingestion_ts").alias("raised_at"), "event_id", "latitude", "longitude"
        )
    )
    alerts = emergencies.groupBy(*_ALERT_KEY_FIELDS).agg(
        earliest.alias("earliest"), count("*").alias("events")
    )
    return area_index.locate(
        alerts.select(*_ALERT_KEY_FIELDS, "earliest.*", "events")
    ).select(*ALERTS_SCHEMA.names)
