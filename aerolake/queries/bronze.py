"""Queries over raw bronze: filters, labels, summaries and imports."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import bronze
from aerolake.plans import inspection
from aerolake.plans.legacy import import_legacy, read_imported_rows
from aerolake.queries.extracts import Extracts

# The bounding boxes are duplicated on purpose, so an error in ``MACRO_REGIONS`` causes a result mismatch.
_MATCHING_BOXES_SQL = """
    IF(latitude BETWEEN -5.5 AND 6 AND longitude BETWEEN -74 AND -46, 'Norte', NULL),
    IF(latitude BETWEEN -18 AND -1 AND longitude BETWEEN -48 AND -34, 'Nordeste', NULL),
    IF(latitude BETWEEN -25 AND -14 AND longitude BETWEEN -61 AND -50, 'Centro-Oeste', NULL),
    IF(latitude BETWEEN -25.5 AND -14 AND longitude BETWEEN -50 AND -39, 'Sudeste', NULL),
    IF(latitude BETWEEN -34 AND -22 AND longitude BETWEEN -58 AND -48, 'Sul', NULL)
"""
REGION_SQL = f"coalesce({_MATCHING_BOXES_SQL}, 'Fora/Indefinido')"
HAS_POSITION_SQL = "(latitude IS NOT NULL AND longitude IS NOT NULL)"
ON_GLOBE_SQL = "(abs(latitude) <= 90 AND abs(longitude) <= 180)"
GROUND_RULE_SQL = "((velocity >= 1 OR baro_altitude > 0) IS NOT TRUE)"


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states inside the collection bounding box."""
    return bronze.filter_by_box(Extracts(spark, data_dir).bronze())


INSIDE_BOX_SQL = "FROM bronze_states WHERE latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -34"


def classify_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position with its macro-region and the number of bounding boxes that contain it."""
    return bronze.classify_positions(Extracts(spark, data_dir).bronze())


CLASSIFIED_POSITIONS_SQL = f"""
    SELECT icao24, time_position, latitude, longitude, {REGION_SQL} AS regiao_aprox,
           CAST(list_count([{_MATCHING_BOXES_SQL}]) AS INTEGER) AS boxes_matched
    FROM bronze_states WHERE {HAS_POSITION_SQL}
"""


def airborne_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states that are reported as airborne and have a callsign."""
    return bronze.filter_airborne_with_callsign(Extracts(spark, data_dir).bronze())


AIRBORNE_IDENTIFIED_SQL = (
    "FROM bronze_states WHERE NOT on_ground AND callsign IS NOT NULL"
)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and airborne rows per collection."""
    return bronze.collection_log(Extracts(spark, data_dir).bronze())


COLLECTION_LOG_SQL = """
    SELECT ingestion_ts, ingest_date, hour, count(*) AS states, count(*) FILTER (NOT on_ground) AS airborne
    FROM bronze_states GROUP BY ALL
"""


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ingestion hour, oldest first."""
    return bronze.partition_counts(Extracts(spark, data_dir).bronze())


PARTITION_COUNTS_SQL = """
    SELECT row_number() OVER (ORDER BY ingest_date, hour) AS row_no, *
    FROM (SELECT ingest_date, hour, count(*) AS registros FROM bronze_states GROUP BY ALL)
"""


def top_countries_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by bronze row count."""
    return bronze.top_countries(Extracts(spark, data_dir).bronze())


TOP_COUNTRIES_BRONZE_SQL = """
    SELECT row_number() OVER (ORDER BY aeronaves DESC, top_country NULLS LAST) AS row_no, *
    FROM (SELECT origin_country AS top_country, count(*) AS aeronaves FROM bronze_states GROUP BY ALL)
    QUALIFY row_no <= 5
"""


def airborne_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary airborne states that have a callsign."""
    return bronze.sample_airborne(Extracts(spark, data_dir).bronze())


def inspect_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four sections of the bronze report from a table partitioned by date and hour."""
    return inspection.inspect_bronze(Extracts(spark, data_dir).lake_with_bronze())


def import_legacy_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy states into bronze and return the added rows."""
    extracts = Extracts(spark, data_dir)
    table = extracts.lake_with_bronze().bronze
    return read_imported_rows(
        table, import_legacy(extracts.path("legacy_states"), table)
    )


_MEASURES = (
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "geo_altitude",
)

IMPORTED_LEGACY_SQL = f"""
    SELECT * REPLACE (
        {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in _MEASURES)},
        CASE WHEN time_position % 1 = 0 THEN TRY_CAST(time_position AS BIGINT) END AS time_position,
        CASE WHEN position_source % 1 = 0 THEN TRY_CAST(position_source AS INTEGER) END AS position_source,
        CAST(ingestion_ts AS TIMESTAMPTZ) AS ingestion_ts,
        CAST(ingest_date AS DATE) AS ingest_date,
        printf('%02d', hour) AS hour)
    FROM legacy_states
    WHERE CAST(ingestion_ts AS TIMESTAMPTZ) NOT IN (SELECT ingestion_ts FROM bronze_states)
"""
