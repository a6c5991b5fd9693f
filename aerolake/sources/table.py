"""Plain Parquet tables with an explicit schema and Hive-style ``name=value`` partition directories."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, expr, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from aerolake.functions.ordering import build_sort_columns
from aerolake.sources.files import Location

# Optional column that assigns rows to output files: each partition gets at most one file per value.
FILE_NUMBER = "file_number"

_SMALL_WRITE_BYTES = 32 * 2**20
_SMALL_WRITE_TASKS = 64


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been written."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from rows of strings, numbers and booleans without starting Python workers."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table. Partitions are identified by a value, or by a tuple for multi-level partitioning.

    ``derived`` maps partition columns that are not in the schema to the SQL expressions that compute them.
    """

    location: Location
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def has_data_files(self) -> bool:
        """Return whether the table contains any Parquet files."""
        return self.location.holds_parquet()

    def is_complete(self) -> bool:
        """Return whether a write, even an empty one, has completed since the table was last replaced."""
        return (self.location / "_SUCCESS").exists()

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty or was written by another tool."""
        return self.is_complete() or self.has_data_files()

    def read(self) -> DataFrame:
        """Read the whole table. The explicit schema preserves partition values as written, such as the hour ``03``."""
        if not self.exists():
            raise MissingTableError(f"no table at {self.location}")
        return self._read_folders([self.location])

    def read_or_empty(self) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if it does not exist yet."""
        return self._read_folders([self.location] if self.exists() else [])

    def read_partitions(self, partitions: Iterable) -> DataFrame:
        """Read the given partitions, which must have the same depth. Only their top-level directories are listed."""
        requested = set(map(_to_partition_tuple, partitions))
        folders = map(self.partition_folder, {values[0] for values in requested})
        partition_cols = self.partition_by[: max(map(len, requested), default=0)]
        predicate = (
            _build_partition_filter(partition_cols, requested)
            if len(partition_cols) > 1
            else None
        )
        return self._read_folders(
            [folder for folder in folders if folder.exists()], predicate
        )

    def belongs_to(self, partitions: Iterable) -> Column:
        """Build a predicate matching rows in the given partitions. It also works on rows not yet written."""
        partition_cols = (
            expr(self.derived.get(name, name)) for name in self.partition_by
        )
        return _build_partition_filter(
            partition_cols, map(_to_partition_tuple, partitions)
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(self.count_by_partition(df))

    def count_by_partition(self, df: DataFrame) -> dict:
        """Count the rows of ``df`` per partition. Partitions are calendar periods, so the collected result is small."""
        counts = self._with_derived(df).groupBy(*self.partition_by).count().collect()
        return {
            tuple(values) if len(values) > 1 else values[0]: count
            for *values, count in counts
        }

    def partition_folder(self, partition) -> Location:
        """Return a partition's directory, whether or not it exists."""
        partition_spec = zip(self.partition_by, _to_partition_tuple(partition))
        return self.location / "/".join(
            f"{name}={value}" for name, value in partition_spec
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Use ``staged_update`` instead if a restart must not write duplicates."""
        self._writer(df).mode("append").parquet(str(self.location))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from it."""
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(str(self.location))
        self.mark_complete()

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, which must not read from them."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(str(self.location))
        self.mark_complete()

    def empty_partitions(self, partitions: Iterable) -> None:
        """Truncate the given partitions, leaving one empty file in each directory."""
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        for partition in partitions:
            empty_df.write.mode("overwrite").parquet(
                str(self.partition_folder(partition))
            )

    def mark_complete(self) -> None:
        """Write the ``_SUCCESS`` marker, which Spark omits after some kinds of write."""
        marker = self.location / "_SUCCESS"
        if not marker.exists():
            marker.write_text("")

    def _read_folders(
        self, folders: list[Location], predicate: Column | None = None
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if folders != [self.location]:
            reader = reader.option("basePath", str(self.location))
        df = reader.parquet(*map(str, folders))
        return (df if predicate is None else df.filter(predicate)).select(
            *self.schema.names
        )

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: expr(sql) for name, sql in self.derived.items()})

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if FILE_NUMBER in df.columns:
            df = df.repartition(
                self._shuffle_partitions(), *self.partition_by, FILE_NUMBER
            ).drop(FILE_NUMBER)
        else:
            df = self._spread(
                self._with_derived(df.select(*self.schema.names).to(self.schema))
            )
        if self.sort_by:
            df = df.sortWithinPartitions(
                *self.partition_by, *build_sort_columns(self.sort_by)
            )
        return df.write.partitionBy(*self.partition_by)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition to write few files per table partition, splitting any that are too large for one task.

        Rebalancing would coalesce a small write into a single task, which then creates hundreds of directories
        sequentially. Input known to be small is therefore repartitioned across several cores instead.
        """
        if not self.partition_by:
            return df.hint("rebalance")
        parallelism = self.spark.sparkContext.defaultParallelism
        if _estimate_size_bytes(df) <= _SMALL_WRITE_BYTES:
            return df.repartition(
                min(parallelism, _SMALL_WRITE_TASKS), *self.partition_by
            )
        return df.hint(
            "rebalance",
            max(self._shuffle_partitions(), 4 * parallelism),
            *self.partition_by,
        )

    def _shuffle_partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))


def _to_partition_tuple(partition) -> tuple:
    return tuple(partition) if isinstance(partition, tuple | list) else (partition,)


def _build_partition_filter(
    partition_cols: Iterable[Column | str], partitions: Iterable[tuple]
) -> Column:
    return concat_ws("/", *partition_cols).isin(
        ["/".join(map(str, values)) for values in partitions]
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
