"""Import legacy bronze files whose schemas were inferred per collection."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from aerolake.operators.bronze import from_inferred_types
from aerolake.operators.frames import union_all
from aerolake.sources.drifted import read_by_schema
from aerolake.sources.scratch import materialize
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportReport:
    """Imported and skipped collections, with columns ``ingestion_ts``, ``ingest_date``, ``hour`` and ``states``."""

    imported: DataFrame
    skipped: DataFrame


def import_legacy(legacy_path: str, bronze: Table) -> ImportReport:
    """Append the legacy collections whose ingestion timestamp is not yet in bronze. The import is idempotent.

    The bronze scan reads only ingestion timestamps, from the hourly partitions that the legacy files cover.
    """
    legacy_df = union_all(
        map(from_inferred_types, read_by_schema(bronze.spark, legacy_path))
    )
    with staged_update(bronze) as update:
        counts_df = update.keep(
            legacy_df.groupBy("ingestion_ts", *bronze.partition_by).agg(
                count("*").alias("states")
            )
        )
        if not counts_df.filter("ingestion_ts IS NULL").isEmpty():
            raise ValueError(
                f"some rows in {legacy_path} have no readable ingestion_ts"
            )
        existing_df = (
            bronze.read_partitions(bronze.partitions_of(counts_df))
            .select("ingestion_ts")
            .distinct()
        )
        collections_df = materialize(
            counts_df.join(
                existing_df.withColumn("held", lit(True)), "ingestion_ts", "left"
            )
        )
        report = ImportReport(
            collections_df.filter("held IS NULL").drop("held"),
            collections_df.filter("held").drop("held"),
        )
        total, skipped = collections_df.agg(count("*"), count("held")).first()
        if total > skipped:
            update.append(
                bronze, legacy_df.join(report.skipped, "ingestion_ts", "left_anti")
            )
    log.info(
        "Imported %d collections and skipped %d that bronze already holds",
        total - skipped,
        skipped,
    )
    return report


def read_imported_rows(bronze: Table, report: ImportReport) -> DataFrame:
    """Read back the bronze rows added by an import."""
    partitions_df = bronze.read_partitions(bronze.partitions_of(report.imported))
    return partitions_df.join(report.imported, "ingestion_ts", "left_semi").select(
        *bronze.schema.names
    )
