"""Seasonal profiles and anomaly detection over the hourly traffic fact, which has one row per hour and region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    median,
    struct,
    when,
)

from aerolake.functions.clock import weekday_number
from aerolake.functions.geo import MACRO_REGIONS, RegionMap


def zero_fill_regions(
    traffic: DataFrame, regions: RegionMap = MACRO_REGIONS
) -> DataFrame:
    """Return ``observations`` and ``aircraft`` for every collected hour and every region that ever has traffic.

    A region with no rows in a collected hour is filled with 0. Hours that were never collected are not
    filled, so that outages are not mistaken for zero traffic.
    """
    counts = struct(
        col("total_observacoes").alias("observations"),
        col("aeronaves_distintas").alias("aircraft"),
    )
    return (
        traffic.groupBy("ingest_date", "hour")
        .agg(
            map_from_entries(collect_list(struct("regiao_aprox", counts))).alias(
                "by_region"
            )
        )
        .withColumn(
            "regiao_aprox",
            explode(array_union(lit(regions.labels), map_keys("by_region"))),
        )
        .withColumn("counts", expr("by_region[regiao_aprox]"))
        .withColumn(
            "hours_with_traffic",
            count("counts").over(Window.partitionBy("regiao_aprox")),
        )
        .filter("hours_with_traffic > 0")
        .select("ingest_date", "hour", "regiao_aprox", "counts.*")
        .fillna(0, ["observations", "aircraft"])
    )


def weekday_hour_profile(
    traffic: DataFrame, regions: RegionMap = MACRO_REGIONS
) -> DataFrame:
    """Compute mean and peak traffic per weekday, hour and region, over the collected hours."""
    weekday = weekday_number(col("ingest_date")).alias("dia_semana_num")
    return (
        zero_fill_regions(traffic, regions)
        .groupBy(weekday, "hour", "regiao_aprox")
        .agg(
            count("*").alias("days"),
            avg("observations").alias("mean_observations"),
            avg("aircraft").alias("mean_aircraft"),
            F.max("aircraft").alias("max_aircraft"),
        )
    )


def traffic_anomalies(
    traffic: DataFrame, deviations: float = 3.0, regions: RegionMap = MACRO_REGIONS
) -> DataFrame:
    """Return the collected hours whose aircraft count is an outlier for that region and hour of the day.

    Distance from the median is measured in median absolute deviations (MAD), which are robust to outliers.
    The MAD has a floor of one aircraft; otherwise any change in a constant series would be flagged.
    """
    region_hour_window = Window.partitionBy("regiao_aprox", "hour")
    residual = expr("aircraft - median_aircraft")
    return (
        zero_fill_regions(traffic, regions)
        .drop("observations")
        .withColumn("median_aircraft", median("aircraft").over(region_hour_window))
        .withColumn("mad", median(F.abs(residual)).over(region_hour_window))
        .filter(F.abs(residual) > greatest("mad", lit(1.0)) * deviations)
        .withColumn("direction", when(residual > 0, "high").otherwise("low"))
    )
