"""Dashboard-style queries over the star schema. ``gold`` maps table names to DataFrames.

Stored dimensions have one row per date or region label, so Spark broadcasts them based on size statistics.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from aerolake.functions.ordering import build_sort_columns
from aerolake.operators.frames import add_row_number, union_with_label
from aerolake.operators.gold import REPORT_ORDER
from aerolake.schemas import DATES, FACTS, REGIONS

FACT_COLUMNS = (
    "ingest_date",
    "hour",
    "regiao_aprox",
    "origin_country",
    "observacoes",
    "aeronaves_distintas",
    "em_voo",
    "em_solo",
    "altitude_media_m",
    "velocidade_media_kmh",
)
DATE_COLUMNS = ("data", "dia_semana_num")
DIMENSION_KEYS = {DATES: "ingest_date", REGIONS: "regiao_aprox"}


class ReferentialIntegrityError(ValueError):
    """Raised when joining the dimensions would drop or duplicate fact rows."""


def union_facts(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three fact tables, with the table name in ``fact`` and nulls for missing columns."""
    return _union_tables({name: gold[name] for name in FACTS}, "fact").select(
        "fact", *FACT_COLUMNS
    )


def union_gold_tables(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Union all five gold tables, with the table name in ``gold_table``."""
    return _union_tables(gold, "gold_table").select(
        "gold_table", *FACT_COLUMNS, *DATE_COLUMNS
    )


def union_in_report_order(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_gold_tables``, with ``row_no`` numbering each table's rows in its report order.

    Every sort order starts with the date, so rows are numbered within each date in parallel and then
    offset by the row count of earlier dates.
    """
    combined = union_gold_tables(gold)
    partition_key = ["gold_table", "ingest_date"]
    sort_columns = [
        key
        for name in gold
        for key in build_sort_columns(
            REPORT_ORDER[name], only_where=col("gold_table") == name
        )
    ]
    running_count = F.sum("count").over(
        Window.partitionBy("gold_table").orderBy("ingest_date")
    )
    offsets = (
        combined.groupBy(*partition_key)
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    return (
        combined.withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*partition_key).orderBy(*sort_columns)
            ),
        )
        .join(offsets, partition_key, "left")
        .withColumn("row_no", expr("coalesce(earlier, 0) + place"))
        .select("gold_table", "row_no", *FACT_COLUMNS, *DATE_COLUMNS)
    )


def verify_relationships(gold: Mapping[str, DataFrame]) -> None:
    """Raise ``ReferentialIntegrityError`` unless dimension keys are unique and all facts match both dimensions."""
    facts, violations = union_facts(gold), {}
    for name, key in DIMENSION_KEYS.items():
        fact_keys = facts.select(key, lit(0).alias("matches"))
        dimension_keys = gold[name].select(
            key, col(key).isNotNull().cast("int").alias("matches")
        )
        match_counts = (
            fact_keys.union(dimension_keys)
            .groupBy(key)
            .agg(F.sum("matches").alias("matches"))
        )
        violations[name] = match_counts.filter("matches != 1").select(
            col(key).cast("string").alias("key"), "matches"
        )
    examples = union_with_label(violations, "dimension").head(5)
    if examples:
        raise ReferentialIntegrityError(
            "; ".join(
                f"{row.dimension} has {row.matches} rows for {row.key}"
                for row in examples
            )
        )


def join_dimensions(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact rows to the date and region dimensions."""
    denormalized = union_facts(gold)
    for name, key in DIMENSION_KEYS.items():
        denormalized = denormalized.join(gold[name], key)
    return denormalized.select("fact", *FACT_COLUMNS, *DATE_COLUMNS)


def filter_facts(
    gold: Mapping[str, DataFrame],
    dates: Column | None = None,
    regions: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Filter all three fact tables by a predicate on the date dimension and a set of regions.

    Stored facts are partitioned by date, so Spark prunes the partitions that are not selected.
    """
    conditions = {
        DATES: dates,
        REGIONS: None if regions is None else col("regiao_aprox").isin(list(regions)),
    }
    facts = {name: gold[name] for name in FACTS}
    for dimension, condition in conditions.items():
        if condition is not None:
            filtered_dim, join_key = (
                gold[dimension].filter(condition),
                DIMENSION_KEYS[dimension],
            )
            facts = {
                name: df.join(filtered_dim, join_key, "left_semi").select(df.columns)
                for name, df in facts.items()
            }
    return facts


def latest_traffic(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` latest traffic fact rows. The region column is dropped without aggregating across regions."""
    return add_row_number(
        traffic, ["-ingest_date", "-hour", "regiao_aprox"], limit=k
    ).drop("regiao_aprox")


def region_totals(density: DataFrame) -> DataFrame:
    """Return all-time totals per region, ranked by descending observation count."""
    return add_row_number(
        _totals(density, "regiao_aprox"), ["-observacoes", "regiao_aprox"]
    )


def top_countries(countries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by all-time observation count."""
    return add_row_number(
        _totals(countries, "origin_country"),
        ["-observacoes", "origin_country"],
        limit=k,
    )


def _totals(fact: DataFrame, key: str) -> DataFrame:
    """Sum counts by ``key``. ``soma_aeronaves`` sums distinct counts, so an aircraft counts once per fact row."""
    return fact.groupBy(key).agg(
        F.sum("observacoes").alias("observacoes"),
        F.sum("aeronaves_distintas").alias("soma_aeronaves"),
    )


def _union_tables(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    aligned = {
        name: df.withColumnRenamed("total_observacoes", "observacoes")
        for name, df in tables.items()
    }
    return union_with_label(aligned, label_column)
