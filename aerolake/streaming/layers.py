"""Incremental updates of the silver and gold layers from bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerolake.plans.incremental import merge_batch
from aerolake.sources.lake import Lake
from aerolake.streaming.runner import start_foreach_batch


def start(bronze: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Merge a bronze stream into silver and gold. After each batch, both match a full rebuild from the rows so far."""
    return start_foreach_batch(
        bronze,
        lambda batch: merge_batch(lake, batch),
        lake.checkpoint_path("layers"),
        every,
    )
