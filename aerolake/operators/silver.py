"""Bronze-to-silver cleaning and deduplication: one row per aircraft and position time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from aerolake.functions.flight import impute_ground_flag, speed_kmh
from aerolake.functions.geo import MACRO_REGIONS, RegionMap, has_position
from aerolake.functions.text import empty_to_null
from aerolake.operators.decode import add_partition_columns
from aerolake.schemas import SILVER

KEY = ("icao24", "time_position")

# These can be recomputed from the ingestion time and position, so they are dropped before the shuffle.
_DERIVED_COLUMNS = ("ingest_date", "hour", "regiao_aprox")
_MEASURES = (
    "altitude_m",
    "velocidade_kmh",
    "rumo_graus",
    "taxa_vertical_ms",
    "on_ground",
)
_TIE_BREAK_COLUMNS = [
    name
    for name in SILVER.names
    if name not in (*KEY, "ingestion_ts", *_DERIVED_COLUMNS)
]


def filter_with_position(states: DataFrame) -> DataFrame:
    """Keep states that have both coordinates. Coordinate ranges are not validated."""
    return states.filter(has_position())


def normalize(bronze: DataFrame) -> DataFrame:
    """Convert bronze to silver column names and units, set blank callsigns to null and impute the ground flag."""
    velocity = col("velocity")
    altitude = col("baro_altitude")
    return bronze.select(
        "icao24",
        empty_to_null(col("callsign")).alias("callsign"),
        "origin_country",
        "time_position",
        "longitude",
        "latitude",
        altitude.alias("altitude_m"),
        speed_kmh(velocity).alias("velocidade_kmh"),
        col("true_track").alias("rumo_graus"),
        col("vertical_rate").alias("taxa_vertical_ms"),
        impute_ground_flag(col("on_ground"), velocity, altitude).alias("on_ground"),
        "ingestion_ts",
        "ingest_date",
        "hour",
    )


def deduplicate_states(
    states: DataFrame, within: Sequence[str] = (), then_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the most recently ingested normalized row per key, treating nulls as equal.

    Ties go to the smallest row in column order, so the result never depends on input order. ``within``
    adds columns to the key, and ``then_by`` breaks any remaining ties.

    Spark applies the limit of one row per key both before and after the shuffle, so each task shuffles
    at most one row per key regardless of the number of duplicates.
    """
    # Put time first in the key: its high cardinality lets the sort compare on the prefix alone.
    key_window = Window.partitionBy(*reversed(KEY), *within)
    tie_breakers = [
        asc_nulls_last(name) for name in _TIE_BREAK_COLUMNS if name in states.columns
    ]
    dedup_window = key_window.orderBy(desc("ingestion_ts"), *tie_breakers, *then_by)
    return (
        states.withColumn("_rank", row_number().over(dedup_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def to_silver(
    bronze: DataFrame, regions: RegionMap = MACRO_REGIONS, measures: bool = True
) -> DataFrame:
    """Transform bronze into silver with a single shuffle.

    Rows without a position are filtered out first, so they never replace a row that has one. Deduplication
    spans all history: a position reported again moves to the hour of its latest ingestion.

    Spark cannot prune tie-breaker columns. The five flight measures are the last tie-breakers, so
    ``measures=False`` avoids reading them without affecting any other column.
    """
    excluded_columns = () if measures else _MEASURES
    deduplicated = deduplicate_states(
        normalize(filter_with_position(bronze)).drop(
            *_DERIVED_COLUMNS, *excluded_columns
        )
    )
    enriched = add_partition_columns(deduplicated).withColumn(
        "regiao_aprox", regions.label()
    )
    return enriched.select(
        *(name for name in SILVER.names if name not in excluded_columns)
    )


def join_on_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the silver key using null-safe equality, keeping the key columns of ``left``."""
    right = right.withColumnsRenamed(
        {"icao24": "_icao24", "time_position": "_time_position"}
    )
    join_condition = expr("time_position <=> _time_position AND icao24 <=> _icao24")
    return left.join(right, join_condition, how).drop("_icao24", "_time_position")


def find_superseding_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming silver rows that supersede the existing row for their key. Identical rows are excluded."""
    combined = existing.withColumn("_new", lit(False)).unionByName(
        incoming.withColumn("_new", lit(True)), allowMissingColumns=True
    )
    return (
        deduplicate_states(combined, then_by=[asc("_new")]).filter("_new").drop("_new")
    )


def label_changes(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``change`` column to merged silver: ``inserted``, ``updated`` or ``kept``."""
    change_type = when(col("previous_date").isNull(), "inserted").otherwise("updated")
    return join_on_key(
        silver, changes.select(*KEY, change_type.alias("change")), "left"
    ).fillna("kept", ["change"])
