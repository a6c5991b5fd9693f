"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor, ends the lineage of iterative jobs, and gives the
planner a measured size to choose joins by.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake.sources.files import Location, TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_FOLDER = "rows"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to the system temp directory."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession) -> TempFolder:
    """Create a scratch directory that is deleted when the Spark application exits."""
    folder = TempFolder(Location(spark, shared_folder(spark)), "aerolake")
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` (a new scratch directory by default) and read it back."""
    folder = folder or scratch_folder(df.sparkSession)
    df.write.parquet(str(folder / ROWS_FOLDER))
    return read_materialized(folder, df.schema)


def read_materialized(folder: Location, schema: StructType) -> DataFrame:
    """Read the rows that ``materialize`` wrote to ``folder``."""
    return folder.spark.read.schema(schema).parquet(str(folder / ROWS_FOLDER))


class LoopCheckpointer:
    """Checkpoints each iteration of a loop, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._folder: TempFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and delete the previous checkpoint, invalidating the previously returned DataFrame."""
        previous_folder, self._folder = self._folder, scratch_folder(df.sparkSession)
        checkpointed_df = materialize(df, self._folder)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df
