"""The star schema: three fact tables and two dimensions built from silver, based on ingestion time.

Distinct counts are exact. Spark computes them in two aggregations, the first keyed on the group and
``icao24`` with a map-side combine, so neither a busy region nor a shared ICAO address causes task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from aerolake.functions.clock import weekday_number
from aerolake.functions.numeric import exact_mean
from aerolake.schemas import COUNTRIES, DATES, DENSITY, GOLD, REGIONS, TRAFFIC

# Sort order of each table in reports. A leading minus means descending.
REPORT_ORDER = {
    TRAFFIC: ("ingest_date", "hour", "regiao_aprox"),
    DENSITY: ("ingest_date", "hour", "-observacoes", "regiao_aprox"),
    COUNTRIES: (
        "ingest_date",
        "-aeronaves_distintas",
        "origin_country",
        "regiao_aprox",
    ),
    DATES: ("ingest_date",),
    REGIONS: ("regiao_aprox",),
}


def hourly_traffic(silver: DataFrame) -> DataFrame:
    """Aggregate traffic counts and mean airborne altitude and speed per date, hour and region."""
    is_airborne = ~col("on_ground")
    altitude = when(is_airborne, col("altitude_m"))
    speed = when(is_airborne, col("velocidade_kmh"))
    return silver.groupBy("ingest_date", "hour", "regiao_aprox").agg(
        count("*").alias("total_observacoes"),
        count_distinct("icao24").alias("aeronaves_distintas"),
        count_if(is_airborne).alias("em_voo"),
        count_if("on_ground").alias("em_solo"),
        exact_mean(altitude, precision=3, digits=0).alias("altitude_media_m"),
        exact_mean(speed, precision=1, digits=1).alias("velocidade_media_kmh"),
    )


def region_density(traffic: DataFrame) -> DataFrame:
    """Derive the density fact from the traffic fact. They share a grain, so silver is not read again."""
    return traffic.withColumnRenamed("total_observacoes", "observacoes").select(
        *GOLD[DENSITY].names
    )


def country_ranking(silver: DataFrame) -> DataFrame:
    """Count observations and aircraft per country of registration (including null), date and region."""
    return silver.groupBy("origin_country", "ingest_date", "regiao_aprox").agg(
        count("*").alias("observacoes"),
        count_distinct("icao24").alias("aeronaves_distintas"),
    )


def date_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct dates in silver or a fact table, with their weekday. Gaps are not filled."""
    date = col("ingest_date")
    return (
        df.select(date)
        .distinct()
        .withColumns({"data": date, "dia_semana_num": weekday_number(date)})
    )


def region_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct regions in silver or a fact table."""
    return df.select("regiao_aprox").distinct()
