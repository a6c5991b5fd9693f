"""Filters and summaries over raw states. Rows are never deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from aerolake.functions.flight import speed_kmh
from aerolake.functions.geo import COLLECTION_BOX, MACRO_REGIONS, Box, RegionMap
from aerolake.functions.numeric import finite, round_half_away, whole
from aerolake.operators.decode import add_partition_columns
from aerolake.operators.frames import add_row_number, union_with_label
from aerolake.operators.silver import filter_with_position
from aerolake.schemas import BRONZE, types_of


def filter_by_box(states: DataFrame, box: Box = COLLECTION_BOX) -> DataFrame:
    """Filter states to a bounding box (inclusive). States with a null coordinate are dropped."""
    return states.filter(box.holds())


def classify_positions(
    states: DataFrame, regions: RegionMap = MACRO_REGIONS
) -> DataFrame:
    """Assign a region to each position. ``boxes_matched`` is above 1 where boxes overlap and 0 if none match."""
    return filter_with_position(states).select(
        "icao24",
        "time_position",
        "latitude",
        "longitude",
        regions.label().alias("regiao_aprox"),
        regions.matches().alias("boxes_matched"),
    )


def filter_airborne_with_callsign(states: DataFrame) -> DataFrame:
    """Return airborne states with a callsign. Rows with null ``on_ground`` are dropped; empty callsigns are kept."""
    return states.filter("NOT on_ground AND callsign IS NOT NULL")


def collection_log(bronze: DataFrame) -> DataFrame:
    """Count total and airborne states per collection. A null ``on_ground`` is treated as on the ground."""
    return bronze.groupBy("ingestion_ts", "ingest_date", "hour").agg(
        count("*").alias("states"), count_if(~col("on_ground")).alias("airborne")
    )


def partition_counts(bronze: DataFrame) -> DataFrame:
    """Count rows per ingestion hour, oldest first. The result has at most 8,784 rows per year."""
    hourly_counts = bronze.groupBy("ingest_date", "hour").agg(
        count("*").alias("registros")
    )
    return add_row_number(hourly_counts, ["ingest_date", "hour"])


def top_countries(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` countries by row count. Despite its name, ``aeronaves`` counts rows, not aircraft."""
    country_counts = bronze.groupBy(col("origin_country").alias("top_country")).agg(
        count("*").alias("aeronaves")
    )
    return add_row_number(country_counts, ["-aeronaves", "top_country"], limit=k)


def sample_airborne(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Return ``k`` arbitrary airborne states with a callsign. The unordered limit lets the scan stop early."""
    sample = (
        filter_airborne_with_callsign(bronze)
        .select(
            "icao24",
            "callsign",
            "origin_country",
            round_half_away(col("baro_altitude")).alias("alt_m"),
            speed_kmh(col("velocity")).alias("vel_kmh"),
        )
        .limit(k)
    )
    return add_row_number(sample, sample.columns)


def build_overview(bronze: DataFrame) -> DataFrame:
    """Build the bronze report, with the sections ``total``, ``partition``, ``country`` and ``sample``."""
    hourly_counts = partition_counts(bronze)
    sections = {
        "partition": hourly_counts,
        "total": hourly_counts.selectExpr(
            "1 AS row_no", "coalesce(sum(registros), 0) AS registros"
        ),
        "country": top_countries(bronze),
        "sample": sample_airborne(bronze),
    }
    return union_with_label(sections, "section")


def from_inferred_types(legacy_df: DataFrame) -> DataFrame:
    """Cast rows that were stored with inferred types to the bronze schema.

    NaN and infinite doubles become null, as do fractional or out-of-range doubles in integer columns.
    Missing columns are filled with null. Date and hour are derived from the ingestion timestamp.
    """
    stored_types = types_of(legacy_df.schema)
    columns = []
    for name, target_type in types_of(BRONZE, without=("ingest_date", "hour")).items():
        value = col(name) if name in stored_types else lit(None)
        if isinstance(stored_types.get(name), DoubleType | FloatType):
            value = (
                whole(value, target_type)
                if isinstance(target_type, IntegralType)
                else finite(value)
            )
        columns.append(value.try_cast(target_type).alias(name))
    return add_partition_columns(legacy_df.select(*columns))
