"""Ingest landed snapshots into bronze with exactly-once semantics."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when, xxhash64

from aerolake.concurrency import map_concurrently
from aerolake.functions.geo import Box
from aerolake.operators.decode import (
    count_states,
    parse_snapshots,
    state_field,
    to_bronze,
)
from aerolake.schemas import BOOLEAN, LANDED_SNAPSHOT, LONG, TIMESTAMP, schema_of
from aerolake.sources.files import Location
from aerolake.sources.lake import bronze_table
from aerolake.sources.landing import LANDED_FILE, read_new_files
from aerolake.sources.staging import (
    StagedTableUpdate,
    publish_pending_updates,
    staged_update,
)
from aerolake.sources.table import Table

log = logging.getLogger(__name__)

# ``no_position`` and ``outside`` count states dropped by the bounding box; ``airborne`` counts stored states only.
LEDGER_SCHEMA = schema_of(
    snapshot_id=LONG,
    ingestion_ts=TIMESTAMP,
    well_formed=BOOLEAN,
    states=LONG,
    no_position=LONG,
    outside=LONG,
    stored=LONG,
    airborne=LONG,
)


@dataclass(frozen=True)
class CollectionReport:
    """Counts of new snapshots found and bronze rows written by a collection run."""

    snapshots: int = 0
    malformed: int = 0
    rows: int = 0
    airborne: int = 0


def ledger_table(bronze: Table) -> Table:
    """Return the ledger with one row per ingested snapshot, hidden under bronze so that the two move together."""
    return Table(
        bronze.location / "_ledger" / "snapshots",
        LEDGER_SCHEMA,
        sort_by=["snapshot_id"],
    )


def file_ledger_table(bronze: Table) -> Table:
    """Return the ledger with one row per processed landing file. Later runs skip these files."""
    return Table(bronze.location / "_ledger" / "files", LANDED_FILE)


def quarantine_table(bronze: Table, path: str | None = None) -> Table:
    """Malformed snapshots, unchanged. By default they lie in ``quarantine/snapshots`` beside bronze."""
    location = (
        Location(bronze.spark, path)
        if path
        else bronze.location.parent / "quarantine" / "snapshots"
    )
    return Table(location, LANDED_SNAPSHOT)


def collect_snapshots(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    quarantine_path: str | None = None,
    layout: str = "json",
    box: Box | None = None,
) -> CollectionReport:
    """Append the states of all snapshots not yet ingested to bronze, reading only new landing files."""
    bronze = bronze_table(spark, bronze_path)
    publish_pending_updates(bronze)
    batches = read_new_files(
        spark, landing_path, file_ledger_table(bronze).read_or_empty(), layout
    )
    reports = [
        store_snapshots(landed, bronze, quarantine_path, box, files)
        for files, landed in batches
    ]
    return CollectionReport(*map(sum, zip(*map(astuple, reports))))


def store_snapshots(
    landed: DataFrame,
    bronze: Table,
    quarantine_path: str | None = None,
    box: Box | None = None,
    files: DataFrame | None = None,
) -> CollectionReport:
    """Decode snapshots into bronze and quarantine malformed ones. If ``box`` is set, store only states inside it.

    The states, quarantined payloads, snapshot ledger and ledger of ``files`` are published together,
    so a rerun after either success or an interruption skips exactly the data already stored.
    """
    with staged_update(bronze) as update:
        snapshots = _filter_states_to_box(
            parse_snapshots(filter_new_snapshots(landed, ledger_table(bronze))), box
        )
        snapshots = snapshots.withColumn(
            "payload", when(~col("well_formed"), col("payload"))
        ).persist()
        try:
            report = _stage_collection(
                update,
                snapshots,
                files,
                bronze,
                quarantine_table(bronze, quarantine_path),
            )
        finally:
            snapshots.unpersist()
    log.info("%s", report)
    return report


def filter_new_snapshots(landed: DataFrame, existing_table: Table) -> DataFrame:
    """Return snapshots not in ``existing_table``, deduplicated by ID. Different payloads must have different IDs.

    IDs are scanned first: their range narrows the lookup, and deduplication only shuffles payloads if an ID repeats.
    """
    snapshot_id = col("snapshot_id")
    id_stats = landed.agg(
        F.min(snapshot_id),
        F.max(snapshot_id),
        count("*"),
        count(snapshot_id),
        count_distinct(snapshot_id),
    )
    min_id, max_id, row_count, non_null_count, distinct_count = id_stats.first()
    if non_null_count < row_count:
        raise ValueError(
            f"{row_count - non_null_count} landed records have no snapshot_id; is the layout right?"
        )
    if distinct_count < row_count:
        payload_counts = landed.groupBy(snapshot_id).agg(
            count_distinct(xxhash64("payload")).alias("payloads")
        )
        if conflict := payload_counts.filter("payloads > 1").first():
            raise ValueError(
                f"snapshot {conflict.snapshot_id} landed with {conflict.payloads} different payloads"
            )
        landed = landed.dropDuplicates(["snapshot_id"])
    return landed.join(
        existing_table.read_or_empty().filter(snapshot_id.between(min_id, max_id)),
        "snapshot_id",
        "left_anti",
    )


def _filter_states_to_box(snapshots: DataFrame, box: Box | None) -> DataFrame:
    """Filter ``states`` to the bounding box, if given.

    Adds two pre-filter counts: ``decoded`` (all states) and ``eligible`` (those with coordinates, or all if no box).
    """
    if box is None:
        return snapshots.withColumns(
            {"decoded": count_states(), "eligible": count_states()}
        )

    def get_position(state: Column) -> tuple[Column, Column]:
        return state_field(state, "latitude"), state_field(state, "longitude")

    eligible_count = count_states(
        lambda state: isnotnull(get_position(state)[0])
        & isnotnull(get_position(state)[1])
    )
    states_in_box = F.filter("states", lambda state: box.holds(*get_position(state)))
    return snapshots.withColumns(
        {"decoded": count_states(), "eligible": eligible_count, "states": states_in_box}
    )


def _stage_collection(
    update: StagedTableUpdate,
    snapshots: DataFrame,
    files: DataFrame | None,
    bronze: Table,
    quarantine: Table,
) -> CollectionReport:
    counts = {
        "states": col("decoded"),
        "no_position": col("decoded") - col("eligible"),
        "outside": col("eligible") - count_states(),
        "stored": count_states(),
        "airborne": count_states(lambda state: ~state_field(state, "on_ground")),
    }
    ledger_entries = snapshots.withColumns(counts).fillna(0, list(counts))
    totals = ledger_entries.selectExpr(
        "count(*)", "count_if(NOT well_formed)", "sum(stored)", "sum(airborne)"
    ).first()
    report = CollectionReport(*(total or 0 for total in totals))
    candidate_appends = [
        (report.rows, bronze, to_bronze(snapshots)),
        (report.snapshots, ledger_table(bronze), ledger_entries),
        (report.malformed, quarantine, snapshots.filter("NOT well_formed")),
        (files is not None, file_ledger_table(bronze), files),
    ]
    pending_appends = [
        (table, df) for should_append, table, df in candidate_appends if should_append
    ]
    map_concurrently(
        bronze.spark, lambda append_args: update.append(*append_args), pending_appends
    )
    return report
