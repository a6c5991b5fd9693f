"""Queries that build silver: full rebuild, individual transformation steps and incremental merge."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import silver
from aerolake.operators.decode import parse_snapshots, to_bronze
from aerolake.plans.incremental import CHANGE_LOG_SCHEMA, merge_batch
from aerolake.plans.refresh import rebuild_silver
from aerolake.queries.bronze import GROUND_RULE_SQL, HAS_POSITION_SQL, REGION_SQL
from aerolake.queries.extracts import Extracts
from aerolake.queries.feed import COLLECTED_BRONZE_SQL


def _normalized_sql(bronze: str) -> str:
    return f"""
        SELECT icao24, nullif(callsign, '') AS callsign, origin_country, time_position, longitude, latitude,
               baro_altitude AS altitude_m, round(velocity * 36) / 10 AS velocidade_kmh,
               true_track AS rumo_graus, vertical_rate AS taxa_vertical_ms,
               coalesce(on_ground, {GROUND_RULE_SQL}) AS on_ground, ingestion_ts, ingest_date, hour
        FROM {bronze}
    """


def silver_sql(bronze: str, key: str = "icao24, time_position") -> str:
    """Build SQL that derives silver rows from a bronze table or subquery, deduplicated on ``key``."""
    return f"""
        SELECT DISTINCT ON ({key}) *, {REGION_SQL} AS regiao_aprox
        FROM ({_normalized_sql(bronze)}) WHERE {HAS_POSITION_SQL}
        ORDER BY ingestion_ts DESC, callsign, origin_country, longitude, latitude, altitude_m,
                 velocidade_kmh, rumo_graus, taxa_vertical_ms, on_ground
    """


def position_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that have both a latitude and a longitude."""
    return silver.filter_with_position(Extracts(spark, data_dir).bronze())


POSITIONED_SQL = f"FROM bronze_states WHERE {HAS_POSITION_SQL}"


def normalize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bronze rows to silver column names and units, inferring ``on_ground`` where it is null."""
    return silver.normalize(Extracts(spark, data_dir).bronze())


NORMALIZED_SQL = _normalized_sql("bronze_states")


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest record per aircraft and position time, without writing the silver table."""
    return Extracts(spark, data_dir).silver()


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table from the bronze date and hour partitions and return it."""
    return rebuild_silver(Extracts(spark, data_dir).lake_with_bronze())


SILVER_SQL = silver_sql("bronze_states")


def merge_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed snapshots into the silver table and return every row with its change type."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.lake_over_bronze()
    rebuild_silver(lake)
    change_log = lake.table("silver/last_changes", CHANGE_LOG_SCHEMA)
    merge_batch(
        lake,
        to_bronze(parse_snapshots(extracts.landed())),
        update_gold=False,
        change_log=change_log,
    )
    return silver.label_changes(lake.silver.read(), change_log.read())


SILVER_WITH_LANDED_SQL = silver_sql(
    f"(FROM bronze_states UNION ALL BY NAME ({COLLECTED_BRONZE_SQL}))"
)

MERGED_SILVER_SQL = f"""
    SELECT merged.*,
           CASE WHEN stored.ingestion_ts IS NULL THEN 'inserted'
                WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'kept' END AS change
    FROM ({SILVER_WITH_LANDED_SQL}) AS merged
    LEFT JOIN ({SILVER_SQL}) AS stored
        ON merged.icao24 IS NOT DISTINCT FROM stored.icao24
        AND merged.time_position IS NOT DISTINCT FROM stored.time_position
"""
