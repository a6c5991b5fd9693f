"""Helpers for reading streaming sources and running ``foreachBatch`` queries."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolake.schemas import STATE_EVENT
from aerolake.sources.landing import file_stream
from aerolake.sources.table import Table


def stream_events(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream decoded state events from a directory of Parquet files.

    The jobs accept any streaming DataFrame with this schema, so a message queue source can be used instead.
    """
    return file_stream(spark, files_per_batch).schema(STATE_EVENT).parquet(path)


def stream_table(table: Table, files_per_batch: int | None = None) -> DataFrame:
    """Stream the existing and newly appended rows of an append-only table.

    Missing files are ignored because, after a compaction, their rows are redelivered in the new files.
    """
    reader = (
        file_stream(table.spark, files_per_batch)
        .schema(table.schema)
        .option("ignoreMissingFiles", True)
    )
    return reader.parquet(str(table.location)).select(*table.schema.names)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: str | None,
    mode: str = "append",
    extra_rows: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. It must be idempotent, since a restart can replay a batch.

    ``extra_rows`` returns rows that the source cannot deliver. They are unioned with each batch.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )

    def run_batch(batch: DataFrame, _batch_id: int) -> None:
        process_batch(batch.unionByName(extra_rows()) if extra_rows else batch)

    return writer.foreachBatch(run_batch).start()


def with_state_partitions(stream: DataFrame, num_partitions: int) -> DataFrame:
    """Rebind the stream to a new session where stateful queries use ``num_partitions`` state store partitions.

    The count is fixed for the lifetime of the query. It would otherwise default to the number of shuffle
    partitions, which is sized for the largest batch job.
    """
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
