"""Full rebuilds of silver and gold. Each layer derives from the previous one, so a rerun repairs an interrupted run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from aerolake.concurrency import run_concurrently
from aerolake.operators import gold
from aerolake.operators.frames import union_all
from aerolake.operators.silver import to_silver
from aerolake.schemas import COUNTRIES, DATES, DENSITY, REGIONS, TRAFFIC
from aerolake.sources.lake import Lake
from aerolake.sources.staging import publish_pending_updates
from aerolake.sources.table import MissingTableError

log = logging.getLogger(__name__)

STAGES = ("silver", "gold", "all")


def refresh(lake: Lake, stage: str = "all") -> DataFrame:
    """Rebuild silver, gold or both, and return each written table's row and observation counts from storage."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; use one of {', '.join(STAGES)}")
    summaries = []
    if stage != "gold":
        summaries.append(
            _summarize_table_size(
                "silver", lake.silver.location.name, rebuild_silver(lake), "count(*)"
            )
        )
    if stage != "silver":
        for name, df in rebuild_gold(lake).items():
            count_cols = [
                column for column in df.columns if column.endswith("observacoes")
            ]
            summaries.append(
                _summarize_table_size(
                    "gold",
                    name,
                    df,
                    f"coalesce(sum({count_cols[0]}), 0)" if count_cols else "NULL",
                )
            )
    return union_all(summaries)


def rebuild_silver(lake: Lake) -> DataFrame:
    """Overwrite silver with cleaned, deduplicated bronze data and return the stored result."""
    publish_pending_updates(lake.bronze)
    if not lake.bronze.has_data_files():
        raise MissingTableError(
            f"bronze has no data files at {lake.bronze.location}; collect some first"
        )
    publish_pending_updates(lake.silver)
    lake.silver.overwrite(to_silver(lake.bronze.read()))
    silver_df = lake.silver.read()
    log.info("Silver rebuilt with %d rows", silver_df.count())
    return silver_df


def rebuild_gold(lake: Lake) -> dict[str, DataFrame]:
    """Overwrite the five gold tables and return them by name. Silver is scanned twice rather than once per table."""
    publish_pending_updates(lake.silver)
    if not lake.silver.is_complete():
        raise MissingTableError(
            f"no complete silver table at {lake.silver.location}; run the silver stage first"
        )
    silver_df, tables = lake.silver.read(), lake.gold
    run_concurrently(
        lake.spark,
        lambda: tables[TRAFFIC].overwrite(gold.hourly_traffic(silver_df)),
        lambda: tables[COUNTRIES].overwrite(gold.country_ranking(silver_df)),
    )
    traffic_df = tables[TRAFFIC].read()
    run_concurrently(
        lake.spark,
        lambda: tables[DENSITY].overwrite(gold.region_density(traffic_df)),
        lambda: tables[DATES].overwrite(gold.date_dimension(traffic_df)),
        lambda: tables[REGIONS].overwrite(gold.region_dimension(traffic_df)),
    )
    log.info("Gold rebuilt: %s", ", ".join(tables))
    return lake.read_gold()


def _summarize_table_size(
    layer: str, table_name: str, df: DataFrame, observations_expr: str
) -> DataFrame:
    return df.select(
        lit(layer).alias("layer"),
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        expr(observations_expr).cast("long").alias("observations"),
    )
