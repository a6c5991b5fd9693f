"""End-to-end pipeline from landing files to validated gold tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from aerolake.functions.geo import Box
from aerolake.plans.collect import CollectionReport, collect_snapshots
from aerolake.plans.refresh import refresh
from aerolake.plans.validation import ValidationReport, validate_layers
from aerolake.sources.lake import Lake


@dataclass(frozen=True)
class RunReport:
    """Collection counts, rebuilt table sizes and validation results for a pipeline run."""

    collection: CollectionReport
    tables: DataFrame
    validation: ValidationReport


def landing_to_gold(
    lake: Lake, landing_path: str, layout: str = "json", box: Box | None = None
) -> RunReport:
    """Append newly landed snapshots to bronze, rebuild silver and gold, and validate every layer.

    Rerunning after an interruption at any point produces the same tables as an uninterrupted run.
    """
    collection = collect_snapshots(
        lake.spark, landing_path, str(lake.bronze.location), layout=layout, box=box
    )
    return RunReport(collection, refresh(lake), validate_layers(lake))
