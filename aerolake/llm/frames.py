"""DataFrame helpers for passthrough columns, intermediate tables and broadcast joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct

from aerolake.sources.files import TempFolder
from aerolake.sources.scratch import materialize, scratch_folder

MAX_BROADCAST_ROWS = 1_000_000


def wrap_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unwrap_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse ``wrap_rows`` and append ``result_cols``, which replace any input columns of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("row").getField(name).alias(name) for name in passthrough_cols),
        *result_cols,
    )


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small enough; otherwise its join shuffles.

    Pass ``size`` to override the row count when it is already known or when rows contain arrays.
    """
    size = df.count() if size is None else size
    return broadcast(df) if size <= MAX_BROADCAST_ROWS else df


class Workspace:
    """Context manager that stores intermediate tables in the shared checkpoint folder and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = scratch_folder(spark)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, TempFolder(self._folder, "table"))
