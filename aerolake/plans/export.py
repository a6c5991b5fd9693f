"""Export gold tables for desktop BI tools."""

from aerolake.concurrency import map_concurrently
from aerolake.functions.ordering import build_sort_columns
from aerolake.operators.gold import REPORT_ORDER
from aerolake.operators.star import verify_relationships
from aerolake.sources.lake import Lake


def export_gold(lake: Lake) -> list[str]:
    """Check referential integrity, copy the five gold tables to ``exports/`` and return the output paths.

    The exports are unpartitioned because tools that read Parquet files individually miss partition columns
    encoded in directory names. Reading the files in name order yields rows in report order.
    """
    gold = lake.read_gold()
    verify_relationships(gold)

    def export_table(name: str) -> str:
        path = str(lake.root / "exports" / name)
        gold[name].orderBy(*build_sort_columns(REPORT_ORDER[name])).write.mode(
            "overwrite"
        ).parquet(path)
        return path

    return map_concurrently(lake.spark, export_table, gold)
