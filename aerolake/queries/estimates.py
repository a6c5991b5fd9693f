"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import sketches
from aerolake.operators.sampling import stratified_sample
from aerolake.plans.aircraft import store_sketches
from aerolake.queries.extracts import Extracts


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct aircraft counts from stored hourly sketches."""
    extracts = Extracts(spark, data_dir)
    return sketches.estimate_aircraft(
        store_sketches(extracts.empty_lake(), extracts.silver(measures=False))
    )


def approx_flight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate airborne altitude and speed quantiles per date and region."""
    return sketches.flight_quantiles(Extracts(spark, data_dir).silver())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and heavy hitters among ICAO addresses, callsigns, countries and transponder codes."""
    return sketches.frequent_values(Extracts(spark, data_dir).bronze())


def approx_region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of aircraft common to each pair of regions per day."""
    return sketches.region_overlap(Extracts(spark, data_dir).silver(measures=False))


def stratified_silver_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a weighted sample of up to 100 silver rows per date and region."""
    extracts = Extracts(spark, data_dir)
    return extracts.empty_lake().save(
        "gold/silver_sample", stratified_sample(extracts.silver())
    )
