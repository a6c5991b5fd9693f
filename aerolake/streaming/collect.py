"""Streaming ingestion of snapshots from the landing directory into bronze."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerolake.plans.collect import store_snapshots
from aerolake.sources.lake import Lake
from aerolake.streaming.runner import start_foreach_batch


def start(
    snapshots: DataFrame,
    lake: Lake,
    every: str | None = None,
    extra_rows: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Ingest a stream of raw snapshots exactly once, quarantining the malformed ones.

    This job shares its ledger with batch ingestion, so the two can alternate writing to the same bronze table.
    Spark's built-in file sink would not allow that: its metadata log hides files from other writers.
    """
    write_batch = partial(store_snapshots, bronze=lake.bronze)
    return start_foreach_batch(
        snapshots,
        write_batch,
        lake.checkpoint_path("collect"),
        every,
        extra_rows=extra_rows,
    )
