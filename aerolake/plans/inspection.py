"""Operational reports that summarize the contents of the lake."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from aerolake.concurrency import map_concurrently
from aerolake.operators import bronze, star
from aerolake.operators.frames import union_all
from aerolake.schemas import (
    COUNTRIES,
    DENSITY,
    GOLD,
    LONG,
    STRING,
    TRAFFIC,
    schema_of,
    types_of,
)
from aerolake.sources.lake import Lake
from aerolake.sources.scratch import materialize
from aerolake.sources.table import MissingTableError, create_empty_df

log = logging.getLogger(__name__)

GOLD_REPORT_SCHEMA = schema_of(
    section=STRING,
    row_no=LONG,
    **types_of(GOLD[TRAFFIC], without=("regiao_aprox",)),
    regiao_aprox=STRING,
    origin_country=STRING,
    observacoes=LONG,
    soma_aeronaves=LONG,
)

_GOLD_SECTIONS = {
    TRAFFIC: ("latest_traffic", star.latest_traffic),
    DENSITY: ("region_totals", star.region_totals),
    COUNTRIES: ("top_countries", star.top_countries),
}


@dataclass(frozen=True)
class GoldReport:
    """The computed report sections and an error message for each unreadable fact table."""

    sections: DataFrame
    unreadable: dict[str, str]


def inspect_bronze(lake: Lake) -> DataFrame:
    """Report total rows, rows per hour, top countries and a sample. An empty table yields only a total of 0."""
    return bronze.build_overview(lake.bronze.read_or_empty())


def inspect_gold(lake: Lake) -> GoldReport:
    """Report the latest traffic, region totals and top countries, skipping sections whose fact table is unreadable."""
    read_errors = {}

    def build_section(fact_name: str) -> DataFrame | None:
        section, summarize = _GOLD_SECTIONS[fact_name]
        try:
            return materialize(
                summarize(lake.gold[fact_name].read()).selectExpr(
                    f"'{section}' AS section", "*"
                )
            )
        except (MissingTableError, PySparkException, Py4JJavaError) as error:
            log.error("Cannot read %s: %s", fact_name, error)
            read_errors[fact_name] = str(error)
            return None

    sections = [
        df
        for df in map_concurrently(lake.spark, build_section, _GOLD_SECTIONS)
        if df is not None
    ]
    return GoldReport(
        union_all([create_empty_df(lake.spark, GOLD_REPORT_SCHEMA), *sections]),
        read_errors,
    )
