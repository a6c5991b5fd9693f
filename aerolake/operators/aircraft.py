"""Build the aircraft dimension from daily summaries that can be merged in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, when


def summarize_daily(bronze: DataFrame) -> DataFrame:
    """Aggregate to one row per aircraft and ingestion date, counting duplicates and rows without a position."""
    return (
        bronze.filter("icao24 IS NOT NULL")
        .groupBy("icao24", "ingest_date")
        .agg(
            F.min("ingestion_ts").alias("first_seen"),
            F.max("ingestion_ts").alias("last_seen"),
            count("*").alias("states"),
            F.min(_latest_value_sort_key("callsign")).alias("callsign"),
            F.min(_latest_value_sort_key("origin_country")).alias("country"),
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per aircraft: first and last seen, counts, and latest known callsign and country."""
    return summaries.groupBy("icao24").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("states").alias("states"),
        count("*").alias("days_seen"),
        F.min("callsign")["value"].alias("last_callsign"),
        F.min("country")["value"].alias("last_country"),
    )


def _latest_value_sort_key(column_name: str) -> Column:
    """Build a struct whose minimum holds the most recently ingested non-empty string, with ties to the smallest."""
    value = col(column_name)
    return when(
        value != "",
        struct((-unix_micros("ingestion_ts")).alias("age"), value.alias("value")),
    )
