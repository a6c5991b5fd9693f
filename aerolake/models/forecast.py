"""Forecast hourly traffic with a multiplicative model: regional level, daily seasonality and weekday effect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    dayofweek,
    dense_rank,
    explode,
    lit,
    try_divide,
    when,
)

# Prior strength: the days of history at which a group's own estimate and the prior have equal weight.
_HOURLY_PRIOR_DAYS = 3.0
_WEEKDAY_PRIOR_DAYS = 1.0


def forecast_latest_date(hourly_traffic: DataFrame) -> DataFrame:
    """Forecast the latest date in the output of ``zero_fill_regions`` from earlier dates, with a flat baseline.

    Hourly counts are noisy in low-traffic regions, so each region's profile is shrunk towards the global one,
    and the weekday factor towards 1. The latest date's values are masked first to prevent data leakage.
    """
    region_window = Window.partitionBy("regiao_aprox")
    region_hour_window = Window.partitionBy("regiao_aprox", "hour")
    hour_window = Window.partitionBy("hour")
    weekday_window = Window.partitionBy(dayofweek("ingest_date"))
    observed = col("known")

    def observed_to_expected_ratio(expected_col: str, window: Window) -> Column:
        expected_total = F.sum(when(observed.isNotNull(), col(expected_col))).over(
            window
        )
        return coalesce(
            try_divide(F.sum(observed).over(window), expected_total), lit(1.0)
        )

    def shrink_to_prior(
        estimate: Column, days: Column, prior: Column, prior_days: float
    ) -> Column:
        return (coalesce(estimate * days, lit(0.0)) + prior * prior_days) / (
            days + prior_days
        )

    is_past = col("ingest_date") < F.max("ingest_date").over(region_window)
    hourly_estimate = shrink_to_prior(
        avg(observed).over(region_hour_window),
        count(observed).over(region_hour_window),
        col("baseline") * observed_to_expected_ratio("baseline", hour_window),
        _HOURLY_PRIOR_DAYS,
    )
    weekday_count = dense_rank().over(weekday_window.orderBy("ingest_date")) - 1
    weekday_effect = shrink_to_prior(
        observed_to_expected_ratio("typical", weekday_window),
        weekday_count,
        lit(1.0),
        _WEEKDAY_PRIOR_DAYS,
    )
    return (
        hourly_traffic.withColumn("known", when(is_past, col("observations")))
        .withColumn("baseline", avg(observed).over(region_window))
        .withColumn("typical", hourly_estimate)
        .withColumn("forecast", col("typical") * weekday_effect)
        .filter("known IS NULL AND baseline IS NOT NULL")
        .selectExpr(
            "ingest_date",
            "hour",
            "regiao_aprox",
            "observations AS actual",
            "baseline",
            "forecast",
        )
    )


def forecast_next_date(hourly_traffic: DataFrame) -> DataFrame:
    """Forecast all 24 hours of the day after the latest date, using the full output of ``zero_fill_regions``."""
    next_day = (
        hourly_traffic.groupBy("regiao_aprox")
        .agg(date_add(F.max("ingest_date"), 1).alias("ingest_date"))
        .withColumn("hour", explode(lit([f"{hour:02}" for hour in range(24)])))
    )
    return forecast_latest_date(
        hourly_traffic.unionByName(next_day, allowMissingColumns=True)
    ).drop("actual")


def mean_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the baseline and the forecast."""
    return forecasts.selectExpr(
        "count(*) AS test_rows",
        "avg(abs(baseline - actual)) AS baseline_error",
        "avg(abs(forecast - actual)) AS model_error",
    )
