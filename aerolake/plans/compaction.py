"""Compact the small files created by repeated appends to a partitioned table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, pmod, xxhash64

from aerolake.concurrency import run_concurrently
from aerolake.schemas import BINARY, LONG, STRING, TIMESTAMP, schema_of
from aerolake.sources.scratch import materialize
from aerolake.sources.staging import publish_pending_updates, staged_update
from aerolake.sources.table import FILE_NUMBER, Table, create_empty_df

log = logging.getLogger(__name__)

# Publish about a month of hourly partitions at a time to limit staging space and the work lost on interruption.
_PARTITIONS_PER_UPDATE = 750


class CompactionError(RuntimeError):
    """Raised when the compacted row counts differ from the stored ones. The failed batch is not published."""


def file_inventory(table: Table) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per partition, without opening any file."""
    partition_types = {name: table.schema[name].dataType for name in table.partition_by}
    schema = schema_of(
        path=STRING,
        modificationTime=TIMESTAMP,
        length=LONG,
        content=BINARY,
        **partition_types,
    )
    reader = (
        table.spark.read.format("binaryFile")
        .schema(schema)
        .option("pathGlobFilter", "*.parquet")
    )
    files = (
        reader.load(str(table.location))
        if table.has_data_files()
        else create_empty_df(table.spark, schema)
    )
    return files.groupBy(*partition_types).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = 256 * 2**20) -> DataFrame:
    """Rewrite partitions that have more files than the target file size requires, without changing any row.

    Returns ``files_before`` and ``files_after`` per partition. Concurrently appended rows are preserved.
    Compaction can shrink a partition enough to fit in even fewer files, so it repeats until no partition qualifies.
    """
    publish_pending_updates(table, compactions=True)
    initial_inventory = inventory = materialize(file_inventory(table))
    target_file_count = ceil(col("bytes") / target_bytes)
    while partitions := table.partitions_of(
        inventory.filter(col("files") > target_file_count)
    ):
        plan = inventory.select(*table.partition_by, target_file_count.alias("wanted"))
        for start in range(0, len(partitions), _PARTITIONS_PER_UPDATE):
            _rewrite_partitions(
                table, partitions[start : start + _PARTITIONS_PER_UPDATE], plan
            )
        log.info("Compacted %d partitions of %s", len(partitions), table.location)
        inventory = materialize(file_inventory(table))
    return initial_inventory.selectExpr(
        *table.partition_by, "files AS files_before"
    ).join(
        inventory.selectExpr(*table.partition_by, "files AS files_after"),
        list(table.partition_by),
    )


def compact_bronze(bronze: Table, target_bytes: int = 256 * 2**20) -> DataFrame:
    """Compact bronze and return row, collection and file counts per hourly partition, read from storage."""
    file_counts = compact(bronze, target_bytes)
    by_partition = bronze.read().groupBy(*bronze.partition_by)
    partition_stats = by_partition.agg(
        count("*").alias("row_count"),
        count_distinct("ingestion_ts").alias("collections"),
    )
    return partition_stats.join(file_counts, list(bronze.partition_by))


def _rewrite_partitions(table: Table, partitions: list, plan: DataFrame) -> None:
    # Hash the source file and row index instead of the row's values, so duplicate rows do not cause skew.
    source_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    with staged_update(table) as update:
        df = (
            table.read_partitions(partitions)
            .withColumn("origin", source_hash)
            .join(plan, list(table.partition_by))
        )
        df = df.select(*table.schema.names, pmod("origin", "wanted").alias(FILE_NUMBER))
        staged = update.compact_partitions(table, partitions, df)
        staged_counts, stored_counts = run_concurrently(
            table.spark,
            lambda: table.count_by_partition(staged),
            lambda: table.count_by_partition(table.read_partitions(partitions)),
        )
        if staged_counts != stored_counts:
            raise CompactionError(
                f"row counts in {table.location} changed during compaction"
            )
