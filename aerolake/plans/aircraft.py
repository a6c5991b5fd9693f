"""Maintain the aircraft dimension and the sketches used for distinct aircraft counts over any period."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame

from aerolake.operators.aircraft import combine_summaries, summarize_daily
from aerolake.operators.sketches import aircraft_sketches
from aerolake.schemas import BINARY, DATE, LONG, STRING, TIMESTAMP, schema_of
from aerolake.sources.lake import DAILY_PARTITION_COLUMNS, Lake
from aerolake.sources.staging import publish_pending_updates, staged_update
from aerolake.sources.table import Table

AIRCRAFT_SCHEMA = schema_of(
    icao24=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    states=LONG,
    days_seen=LONG,
    last_callsign=STRING,
    last_country=STRING,
)
SKETCH_SCHEMA = schema_of(
    ingest_date=DATE, hour=STRING, regiao_aprox=STRING, observations=LONG, sketch=BINARY
)


def dimension_table(lake: Lake) -> Table:
    """Return the aircraft dimension table, with one row per aircraft."""
    return lake.table("gold/dim_aeronave", AIRCRAFT_SCHEMA, sort_by=["icao24"])


def sketch_table(lake: Lake) -> Table:
    """Return the aircraft sketch table, with one sketch per date, hour and region."""
    return lake.table(
        "summaries/aircraft_sketches", SKETCH_SCHEMA, DAILY_PARTITION_COLUMNS
    )


def upsert_aircraft(lake: Lake, bronze_batch: DataFrame) -> None:
    """Upsert aircraft from a bronze batch into the dimension. The batch must contain all rows for its dates.

    A separate table stores a summary per aircraft and date, and each batch overwrites its date partitions.
    Loads are therefore idempotent and order-independent, and a date can be reloaded when more data arrives.
    """
    dimension = dimension_table(lake)
    summaries = summarize_daily(bronze_batch)
    daily_table = lake.table(
        "summaries/aircraft_days",
        summaries.schema.toNullable(),
        DAILY_PARTITION_COLUMNS,
    )
    with staged_update(dimension) as update:
        staged = update.overwrite_partitions(daily_table, summaries)
        existing = daily_table.read_or_empty()
        unchanged = existing.filter(
            ~existing.ingest_date.isin(daily_table.partitions_of(staged))
        )
        history = unchanged.join(staged, "icao24", "left_semi").unionByName(staged)
        update.upsert(dimension, combine_summaries(history), ["icao24"])


def store_sketches(
    lake: Lake, silver: DataFrame, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Rebuild sketches for all dates, or only ``dates`` (e.g. those changed by a merge). Return the full table."""
    table = sketch_table(lake)
    if dates is None:
        publish_pending_updates(table)
        table.overwrite(aircraft_sketches(silver))
    else:
        with staged_update(table) as update:
            update.replace_partitions(
                table,
                dates,
                aircraft_sketches(silver.filter(silver.ingest_date.isin(*dates))),
            )
    return table.read()
