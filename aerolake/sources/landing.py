"""Batch and streaming readers that load unparsed feed responses as (snapshot_id, ingestion_ts, payload).

A landing directory has one of three layouts:

``json``     JSON Lines, each an object with those three fields and the response as a string.
``parquet``  Parquet files with those three columns. The raw archive uses this layout.
``raw``      One unmodified response per file, in any subdirectory. The file's modification time is the
             ingestion time. A top-level file such as ``1042.json`` uses that number as its snapshot ID.
             Any other file uses a hash of its relative path and modification time.
"""

import itertools
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    timestamp_millis,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from aerolake.schemas import LANDED_SNAPSHOT, LONG, STRING, TIMESTAMP, schema_of
from aerolake.sources.files import Location, escape_glob_paths
from aerolake.sources.table import create_literal_df, create_empty_df

LAYOUTS = ("json", "parquet", "raw")

# A landed file is identified by its path relative to the landing directory, its size and its modification time.
LANDED_FILE = schema_of(name=STRING, length=LONG, modified=TIMESTAMP)

# Spark writes milliseconds by default, but distinguishing snapshots requires microsecond precision.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"


def read_landing(spark: SparkSession, path: str, layout: str = "json") -> DataFrame:
    """Read all snapshots currently in the landing directory."""
    snapshots = _load_snapshots(spark.read, Location(spark, path), path, layout)
    return snapshots.union(empty_answers(spark, path)) if layout == "raw" else snapshots


def read_new_files(
    spark: SparkSession,
    path: str,
    processed_files_df: DataFrame,
    layout: str = "json",
    files_per_batch: int = 10_000,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (file metadata, snapshots) for each batch of landed files not in ``processed_files_df``.

    The whole directory is listed, but processed files are never opened.
    """
    root = Location(spark, path)
    files_df = _list_files(spark, path).selectExpr(
        "path", "length", "modificationTime AS modified"
    )
    files_df = (
        files_df.union(_list_empty_files(spark, path)) if layout == "raw" else files_df
    )
    new_files_df = files_df.withColumn("name", _relative_path(root, col("path"))).join(
        processed_files_df, LANDED_FILE.names, "left_anti"
    )
    # Spark's file listing already holds every path on the driver, so collecting the new ones is safe.
    file_iter = iter(
        sorted(
            new_files_df.select(
                unix_millis("modified").alias("millis"), "name", "length", "path"
            ).collect()
        )
    )
    while batch := list(itertools.islice(file_iter, files_per_batch)):
        metadata_df = create_literal_df(
            spark, batch, schema_of(millis=LONG, name=STRING, length=LONG)
        )
        metadata_df = metadata_df.select(
            "name", "length", timestamp_millis("millis").alias("modified")
        )
        non_empty_paths = escape_glob_paths(file.path for file in batch if file.length)
        snapshots = (
            _load_snapshots(spark.read, root, non_empty_paths, layout)
            if non_empty_paths
            else create_empty_df(spark, LANDED_SNAPSHOT)
        )
        if len(non_empty_paths) < len(batch):
            snapshots = snapshots.union(
                _raw_snapshots(metadata_df.filter("length = 0"), lit(""))
            )
        yield metadata_df, snapshots


def empty_answers(spark: SparkSession, path: str) -> DataFrame:
    """Return empty-payload snapshots for the zero-byte files in a ``raw`` directory, which Spark's scans skip."""
    files_df = _list_empty_files(spark, path).withColumn(
        "name", _relative_path(Location(spark, path), col("path"))
    )
    return _raw_snapshots(files_df, lit(""))


def stream_landing(
    spark: SparkSession,
    path: str,
    layout: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream snapshots as they land. Files must appear atomically, so write them elsewhere and move them in.

    A zero-byte file triggers a micro-batch but yields no row, so jobs on a ``raw`` directory add ``empty_answers``.
    """
    return _load_snapshots(
        file_stream(spark, files_per_batch), Location(spark, path), path, layout
    )


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that also accepts files older than Spark's default one-week limit."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def land(snapshots: DataFrame, path: str) -> None:
    """Append snapshots to a landing directory in the ``json`` layout."""
    snapshots.select(*LANDED_SNAPSHOT.names).write.options(**JSON_WRITE_OPTIONS).mode(
        "append"
    ).json(path)


def _load_snapshots(
    reader, root: Location, paths: str | Sequence[str], layout: str
) -> DataFrame:
    if layout not in LAYOUTS:
        raise ValueError(
            f"unknown landing layout {layout!r}; use one of {', '.join(LAYOUTS)}"
        )
    if layout != "raw":
        # Malformed payloads come from the feed and are quarantined; a malformed envelope is our bug, so fail fast.
        return reader.load(
            paths, layout, LANDED_SNAPSHOT, mode="FAILFAST", maxStringLen=2**31 - 1
        )
    # The metadata path is percent-encoded. Escape plus signs so they are not decoded as spaces.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    files_df = reader.text(paths, wholetext=True, recursiveFileLookup=True).select(
        _relative_path(root, path).alias("name"),
        col("_metadata.file_modification_time").alias("modified"),
        "value",
    )
    return _raw_snapshots(files_df, col("value"))


def _raw_snapshots(files_df: DataFrame, payload: Column) -> DataFrame:
    filename_id = regexp_extract("name", r"^(0|[1-9]\d*)\.json$", 1).try_cast("long")
    snapshots = files_df.select(
        coalesce(filename_id, xxhash64("name", "modified")), "modified", payload
    )
    return snapshots.toDF(*LANDED_SNAPSHOT.names)


def _relative_path(root: Location, path: Column) -> Column:
    """Return the path relative to the landing directory, or the file name if ``root`` is the file itself."""
    prefix = regexp_replace(lit(f"{root.absolute()}/"), _SCHEME_AND_HOST, "")
    relative_path = substr(
        regexp_replace(path, _SCHEME_AND_HOST, ""), length(prefix) + 1
    )
    return when(relative_path != "", relative_path).otherwise(
        substring_index(path, "/", -1)
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the zero-byte files, which Spark lists but does not scan."""
    listing_df = _list_files(spark, path)
    # Build a DataFrame from the full file listing without leaving the JVM.
    jvm_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        listing_df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        jvm_paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    join_condition = regexp_replace("value", _SCHEME_AND_HOST, "") == regexp_replace(
        "file_path", _SCHEME_AND_HOST, ""
    )
    skipped_df = DataFrame(paths_dataset.toDF(), spark).join(
        listing_df.select("_metadata.file_path"), join_condition, "left_anti"
    )
    empty_files = [Location(spark, unquote(row.value)) for row in skipped_df.collect()]
    metadata_df = create_literal_df(
        spark,
        [(str(file), file.modified_millis()) for file in empty_files],
        schema_of(path=STRING, at=LONG),
    )
    return metadata_df.selectExpr(
        "path", "0L AS length", "timestamp_millis(at) AS modified"
    )
