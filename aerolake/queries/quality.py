"""Queries that validate the layers and audit the pipeline and the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField

from aerolake.operators import audits
from aerolake.plans import validation
from aerolake.queries.bronze import (
    GROUND_RULE_SQL,
    HAS_POSITION_SQL,
    ON_GLOBE_SQL,
    REGION_SQL,
)
from aerolake.queries.extracts import Extracts
from aerolake.queries.gold import LAYERS_SQL
from aerolake.queries.silver import silver_sql
from aerolake.schemas import BRONZE


def validate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null and range checks on bronze, silver and gold and return the stored results."""
    return validation.validate_layers(Extracts(spark, data_dir).lake_with_gold()).rules


def _rules_sql(table: str, required_columns: str, **ranges: str) -> str:
    rules = [
        ("not_null", column, "*", f"{column} IS NULL")
        for column in required_columns.split()
    ]
    rules += [
        ("range", column, column, f"NOT {column} {bounds}")
        for column, bounds in ranges.items()
    ]
    return " UNION ALL ".join(
        f"SELECT '{table}', '{rule}', '{column}', count({count_expr}), count(*) FILTER ({is_invalid}) FROM {table}"
        for rule, column, count_expr, is_invalid in rules
    )


_RULES_SQL = [
    _rules_sql(
        "bronze",
        "icao24 ingestion_ts ingest_date hour",
        latitude="BETWEEN -90 AND 90",
        longitude="BETWEEN -180 AND 180",
        velocity=">= 0",
        true_track="BETWEEN 0 AND 360",
    ),
    _rules_sql(
        "silver",
        "icao24 ingestion_ts ingest_date hour latitude longitude on_ground regiao_aprox",
        latitude="BETWEEN -34 AND 6",
        longitude="BETWEEN -74 AND -34",
        velocidade_kmh=">= 0",
        rumo_graus="BETWEEN 0 AND 360",
    ),
    _rules_sql(
        "trafego_por_hora",
        "ingest_date hour regiao_aprox total_observacoes aeronaves_distintas em_voo em_solo",
        total_observacoes=">= 1",
        aeronaves_distintas=">= 0",
        em_voo=">= 0",
        em_solo=">= 0",
    ),
    _rules_sql(
        "densidade_por_regiao",
        "ingest_date hour regiao_aprox observacoes aeronaves_distintas",
        observacoes=">= 1",
        aeronaves_distintas=">= 0",
    ),
    _rules_sql(
        "ranking_paises",
        "ingest_date regiao_aprox observacoes aeronaves_distintas",
        observacoes=">= 1",
        aeronaves_distintas=">= 0",
    ),
    _rules_sql("dim_data", "ingest_date", dia_semana_num="BETWEEN 0 AND 6"),
    _rules_sql("dim_regiao", "regiao_aprox"),
]

RULE_OUTCOMES_SQL = f"""
    {LAYERS_SQL}, bronze AS (FROM bronze_states)
    SELECT *, failed = 0 AS passed
    FROM ({" UNION ALL ".join(_RULES_SQL)}) AS outcomes(table_name, rule, column_name, checked, failed)
"""


def count_uncastable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column of the legacy files that cannot be cast to the bronze schema."""
    extracts = Extracts(spark, data_dir)
    return validation.validate_casts(
        extracts.empty_lake(), extracts.path("legacy_states"), BRONZE
    )


def quarantine_bad_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that fail validation and return them with their failure reasons."""
    _accepted, rejected_df = validation.quarantine_states(
        Extracts(spark, data_dir).lake_over_bronze()
    )
    return rejected_df


QUARANTINED_STATES_SQL = """
    SELECT *, concat_ws(',',
        CASE WHEN icao24 IS NULL THEN 'icao24' END,
        CASE WHEN abs(latitude) > 90 THEN 'latitude' END,
        CASE WHEN abs(longitude) > 180 THEN 'longitude' END,
        CASE WHEN velocity < 0 THEN 'velocity' END,
        CASE WHEN true_track NOT BETWEEN 0 AND 360 THEN 'true_track' END) AS reasons
    FROM bronze_states WHERE reasons <> ''
"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts per date: break down bronze rows by outcome and check stored fact totals against silver."""
    lake = Extracts(spark, data_dir).lake_with_gold()
    return audits.reconcile_layers(
        lake.bronze.read(), lake.silver.read(), lake.read_gold()
    )


RECONCILIATION_SQL = f"""
    {LAYERS_SQL}, fates AS (
        SELECT ingest_date AS day, count(*) AS bronze_rows, count(*) FILTER (NOT located) AS no_position,
               count(*) FILTER (located AND last_date > ingest_date) AS superseded_later
        FROM (
            SELECT ingest_date, {HAS_POSITION_SQL} AS located,
                   max(ingest_date) OVER (PARTITION BY icao24, time_position, located) AS last_date
            FROM bronze_states
        ) GROUP BY ALL
    ), totals AS (
        SELECT *, (SELECT count(*) FROM silver WHERE ingest_date = day) AS silver_rows,
            (SELECT coalesce(sum(total_observacoes), 0) FROM trafego_por_hora WHERE ingest_date = day) AS traffic,
            (SELECT coalesce(sum(observacoes), 0) FROM densidade_por_regiao WHERE ingest_date = day) AS density,
            (SELECT coalesce(sum(observacoes), 0) FROM ranking_paises WHERE ingest_date = day) AS country
        FROM fates
    )
    SELECT day AS ingest_date, bronze_rows, no_position,
           bronze_rows - no_position - superseded_later - silver_rows AS superseded_same_date,
           superseded_later, silver_rows, CAST(traffic AS BIGINT) AS traffic_total,
           CAST(density AS BIGINT) AS density_total, CAST(country AS BIGINT) AS country_total,
           traffic = silver_rows AND density = silver_rows AND country = silver_rows AS balanced
    FROM totals
"""


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hourly aggregates that were restated by later ingestion runs."""
    return audits.find_gold_restatements(Extracts(spark, data_dir).bronze())


RESTATEMENTS_SQL = f"""
    {LAYERS_SQL}, published AS (
        SELECT ingest_date, hour, regiao_aprox,
               count(*) AS first_observations, count(DISTINCT icao24) AS first_aircraft
        FROM ({silver_sql("bronze_states", key="icao24, time_position, ingest_date, hour")}) GROUP BY ALL
    )
    SELECT ingest_date, hour, regiao_aprox,
           first_observations, coalesce(total_observacoes, 0) AS final_observations,
           first_aircraft, coalesce(aeronaves_distintas, 0) AS final_aircraft
    FROM published LEFT JOIN trafego_por_hora USING (ingest_date, hour, regiao_aprox)
    WHERE first_observations <> final_observations
"""


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly ingestion."""
    return audits.find_collection_gaps(Extracts(spark, data_dir).bronze())


COLLECTION_GAPS_SQL = """
    SELECT to_timestamp(stopped * 3600) AS gap_start, to_timestamp(resumed * 3600) AS gap_end,
           resumed - stopped AS missing_hours, last_before, first_after
    FROM (
        SELECT ingestion_ts AS first_after, lag(ingestion_ts) OVER (ORDER BY ingestion_ts) AS last_before,
               epoch_us(first_after) // 3600000000 AS resumed, epoch_us(last_before) // 3600000000 + 1 AS stopped
        FROM (SELECT DISTINCT ingestion_ts FROM bronze_states)
    ) WHERE resumed > stopped
"""


def position_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize position age at ingestion time, per date and position source."""
    return audits.position_staleness(Extracts(spark, data_dir).bronze())


POSITION_STALENESS_SQL = """
    SELECT ingest_date, position_source, count(*) AS states,
           list(age ORDER BY age)[(count(*) + 1) // 2] AS median_age_s,
           list(age ORDER BY age)[(count(*) * 95 + 99) // 100] AS p95_age_s,
           max(age) AS max_age_s, count(*) FILTER (age > 300) AS stale, count(*) FILTER (age < 0) AS future
    FROM (SELECT *, epoch_us(ingestion_ts) // 1000000 - time_position AS age FROM bronze_states)
    WHERE age IS NOT NULL GROUP BY ingest_date, position_source
"""


def ground_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule-inferred ``on_ground`` flags with those reported by aircraft, per region."""
    return audits.audit_ground_rule(Extracts(spark, data_dir).bronze())


GROUND_RULE_AUDIT_SQL = f"""
    SELECT *, states / sum(states) OVER (PARTITION BY regiao_aprox, reported) AS share FROM (
        SELECT {REGION_SQL} AS regiao_aprox,
               CASE on_ground WHEN true THEN 'ground' WHEN false THEN 'airborne' ELSE 'unknown' END AS reported,
               {GROUND_RULE_SQL} AS inferred_ground, count(*) AS states
        FROM bronze_states WHERE {HAS_POSITION_SQL} GROUP BY ALL
    )
"""


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 17 source columns in bronze, per date."""
    return audits.profile_columns(
        Extracts(spark, data_dir).bronze().drop("ingestion_ts", "hour")
    )


def _profile_sql(field: StructField) -> str:
    name = field.name
    numeric_expr = (
        f"CAST({name if isinstance(field.dataType, NumericType) else 'NULL'} AS DOUBLE)"
    )
    is_blank = f"{name} = ''" if isinstance(field.dataType, StringType) else "false"
    return f"""
        SELECT ingest_date, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS nulls,
               count(*) FILTER ({is_blank}) AS blanks, count(DISTINCT {name}) AS distinct_values,
               min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
        FROM bronze_states GROUP BY ingest_date
    """


COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_profile_sql, BRONZE.fields[:17]))


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ground receiver's coverage, including the events that no other receiver reported."""
    return audits.receiver_coverage(Extracts(spark, data_dir).events())


RECEIVER_COVERAGE_SQL = f"""
    SELECT sensor, count(*) AS events, count(DISTINCT icao24) AS aircraft,
           count(*) FILTER (list_unique(sensors) = 1) AS sole_events,
           count(DISTINCT [floor(latitude) + 0, floor(longitude) + 0]) FILTER ({ON_GLOBE_SQL}) AS cells
    FROM (SELECT *, unnest(list_distinct(sensors)) AS sensor FROM (SELECT DISTINCT * FROM state_events))
    GROUP BY sensor
"""
