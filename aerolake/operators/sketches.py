"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    try_divide,
    when,
    xxhash64,
)

from aerolake.functions.clock import week_start

TEXT_COLUMNS = ("icao24", "callsign", "origin_country", "squawk")


def aircraft_sketches(silver: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of aircraft per date, hour and region (at most 16 KB, typical error 0.8%)."""
    return silver.groupBy("ingest_date", "hour", "regiao_aprox").agg(
        count("*").alias("observations"),
        hll_sketch_agg(_aircraft_id(), precision_bits).alias("sketch"),
    )


def estimate_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct aircraft from sketches. A null region means all regions."""
    merge_aggs = [
        F.sum("observations").alias("observations"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    period_key = ["grain", "period_start"]
    return (
        sketches.groupBy("ingest_date", "regiao_aprox")
        .agg(*merge_aggs)
        .withColumn("monday", week_start(col("ingest_date")))
        .selectExpr(
            "*",
            "stack(3, 'day', ingest_date, 'week', monday, 'all', NULL) AS (grain, period_start)",
        )
        .groupingSets(
            [[*period_key, "regiao_aprox"], period_key], *period_key, "regiao_aprox"
        )
        .agg(*merge_aggs)
        .select(
            *period_key,
            "regiao_aprox",
            "observations",
            hll_sketch_estimate("sketch").alias("aircraft_estimate"),
        )
    )


def region_overlap(silver: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of aircraft seen in either region and in both, per date and region pair.

    Theta sketches support intersection as well as union. The self-join input has one sketch per
    region label, or fifteen per day with the default regions.
    """
    daily_sketches = (
        silver.filter("icao24 IS NOT NULL")
        .groupBy("ingest_date", "regiao_aprox")
        .agg(theta_sketch_agg(_aircraft_id(), precision_bits).alias("sketch"))
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", precision_bits)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        daily_sketches.toDF("ingest_date", "region_a", "sketch_a")
        .join(daily_sketches.toDF("ingest_date", "region_b", "sketch_b"), "ingest_date")
        .filter("region_a < region_b")
        .select(
            "ingest_date",
            "region_a",
            "region_b",
            union_size.alias("either_estimate"),
            intersection_size.alias("both_estimate"),
        )
        .withColumn("both_estimate", least("both_estimate", "either_estimate"))
    )


def flight_quantiles(silver: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate airborne altitude and speed quantiles per date and region. Rank error is at most 1/``accuracy``."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n"),
            percentile_approx(measure, list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
        for measure in ("altitude_m", "velocidade_kmh")
    ]
    return (
        silver.filter("NOT on_ground")
        .groupBy("ingest_date", "regiao_aprox")
        .agg(array(*summaries).alias("summaries"))
        .select("ingest_date", "regiao_aprox", inline("summaries"))
        .filter("n > 0")
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, min_share: float = 0.005
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of the non-null values of each text column.

    The first pass builds a Misra-Gries summary of ``1.25 / min_share`` counters per column, which has no
    false negatives. The second pass counts only those candidates, so the returned counts are exact.
    Neither pass stores or shuffles a column's full set of distinct values.
    """
    text_df = df.select(*columns)
    # A few summaries per core rather than one per file split keep all cores busy and the final merge small.
    num_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    candidates = dict(
        zip(
            columns,
            text_df.coalesce(num_partitions)
            .freqItems(list(columns), 0.8 * min_share)
            .first(),
        )
    )
    value_structs = [
        struct(
            lit(name).alias("column_name"),
            when(
                col(name).isin([value for value in values if value is not None]),
                col(name),
            ).alias("value"),
            col(name).isNotNull().alias("present"),
        )
        for name, values in candidates.items()
    ]
    return (
        text_df.select(inline(array(*value_structs)))
        .groupBy("column_name", "value")
        .agg(count_if("present").alias("count_estimate"))
        .withColumn(
            "total", F.sum("count_estimate").over(Window.partitionBy("column_name"))
        )
        .filter(
            col("value").isNotNull()
            & (try_divide("count_estimate", "total") >= min_share)
        )
    )


def _aircraft_id() -> Column:
    """Hash the address to a number, because sketches skip the empty string, which counts as an address here."""
    return when(col("icao24").isNotNull(), xxhash64("icao24"))
