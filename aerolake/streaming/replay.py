"""Replay of stored rows as a stream, for backfilling a new live table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from aerolake.sources.landing import file_stream, land, stream_landing
from aerolake.sources.scratch import scratch_folder

DEFAULT_NUM_BATCHES = 3


def replay_rows(df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES) -> DataFrame:
    """Replay ``df`` unchanged as a Parquet file stream of roughly ``num_batches`` micro-batches."""
    path, files_per_batch = _write_replay_files(
        df, num_batches, lambda output_df, path: output_df.write.parquet(path)
    )
    return file_stream(df.sparkSession, files_per_batch).schema(df.schema).parquet(path)


def replay_snapshots(
    snapshots: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay snapshots like ``replay_rows``, but through a landing directory of JSON files."""
    path, files_per_batch = _write_replay_files(snapshots, num_batches, land)
    return stream_landing(snapshots.sparkSession, path, files_per_batch=files_per_batch)


def _write_replay_files(
    df: DataFrame, num_batches: int, write: Callable[[DataFrame, str], None]
) -> tuple[str, int]:
    """Write files range-partitioned by ingestion time. The stream reads them in no particular order."""
    spark = df.sparkSession
    replay_dir = scratch_folder(spark) / "inbox"
    num_files = num_batches * spark.sparkContext.defaultParallelism
    write(
        df.repartitionByRange(num_files, "ingestion_ts", xxhash64(*df.columns)),
        str(replay_dir),
    )
    return str(replay_dir), max(
        1, math.ceil(len(replay_dir.visible_children()) / num_batches)
    )
