"""Archive raw landed payloads for inspection and replay."""

import logging

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators.decode import parse_snapshots
from aerolake.operators.snapshots import (
    probe_sections,
    schema_drift,
    summarize_snapshots,
)
from aerolake.plans.collect import filter_new_snapshots
from aerolake.schemas import LANDED_SNAPSHOT
from aerolake.sources.files import Location
from aerolake.sources.landing import read_landing
from aerolake.sources.scratch import materialize
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table

log = logging.getLogger(__name__)


def archive_snapshots(landed: DataFrame, archive_path: str) -> None:
    """Append new snapshots to the archive byte for byte, including malformed ones."""
    archive = Table(Location(landed.sparkSession, archive_path), LANDED_SNAPSHOT)
    with staged_update(archive) as update:
        update.append(archive, filter_new_snapshots(landed, archive))


def replay_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived snapshots. An archive is a landing directory in the ``parquet`` layout."""
    return read_landing(spark, archive_path, layout="parquet")


def probe_feed(
    spark: SparkSession, landing_path: str, archive_path: str, layout: str = "json"
) -> DataFrame:
    """Summarize every landed snapshot and archive the payloads so that anomalies can be inspected later."""
    return summarize_snapshots(
        _archive_and_parse(spark, landing_path, archive_path, layout)
    )


def report_on_feed(
    spark: SparkSession, landing_path: str, archive_path: str, layout: str = "json"
) -> DataFrame:
    """Like ``probe_feed``, but include each snapshot's countries, sample and example event. Parses payloads once."""
    return probe_sections(
        materialize(
            _archive_and_parse(spark, landing_path, archive_path, layout).drop(
                "payload"
            )
        )
    )


def check_feed_schema(landed: DataFrame) -> tuple[DataFrame, int]:
    """Return the schema drift per state field and the count of malformed payloads that could not be checked."""
    drift = materialize(schema_drift(parse_snapshots(landed)))
    malformed_count = drift.first().malformed_payloads
    log.info("%d malformed payloads", malformed_count)
    return drift.drop("malformed_payloads"), malformed_count


def _archive_and_parse(
    spark: SparkSession, landing_path: str, archive_path: str, layout: str
) -> DataFrame:
    landed = read_landing(spark, landing_path, layout)
    archive_snapshots(landed, archive_path)
    return parse_snapshots(landed)
