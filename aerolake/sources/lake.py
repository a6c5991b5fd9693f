"""Storage layout of the data lake tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake import schemas
from aerolake.operators.gold import REPORT_ORDER
from aerolake.sources.files import Location
from aerolake.sources.table import Table

HOURLY_PARTITION_COLUMNS = ("ingest_date", "hour")
DAILY_PARTITION_COLUMNS = ("ingest_date",)

# A merge rewrites every (date, segment) partition in which it replaces a row. Reports with stuck clocks recur
# indefinitely, so they get their own segment; the remaining rows are split into six-hour segments.
_SILVER_SEGMENT = """
    IF(time_position BETWEEN unix_seconds(ingestion_ts) - 3600 AND unix_seconds(ingestion_ts) + 3600,
       concat('q', pmod(unix_seconds(ingestion_ts), 86400) DIV 21600 + 1), 'stuck')
"""


def bronze_table(spark: SparkSession, path: str) -> Table:
    """Return the append-only table of decoded states, partitioned by ``ingest_date`` and ``hour``."""
    return Table(Location(spark, path), schemas.BRONZE, HOURLY_PARTITION_COLUMNS)


class Lake:
    """The bronze, silver and gold layers under one root directory. The bronze path can be overridden."""

    def __init__(self, spark: SparkSession, root: str, bronze_path: str | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        self.bronze = bronze_table(spark, bronze_path or str(self.root / "bronze"))
        # Sorting by position time lets a merge skip Parquet pages that cannot contain its keys.
        self.silver = Table(
            self.root / "silver/aircraft_states",
            schemas.SILVER,
            partition_by=(*DAILY_PARTITION_COLUMNS, "segment"),
            sort_by=["time_position"],
            derived={"segment": _SILVER_SEGMENT},
        )
        self.gold = {
            name: self.table(
                f"gold/{name}",
                schema,
                DAILY_PARTITION_COLUMNS if name in schemas.FACTS else (),
                REPORT_ORDER[name],
            )
            for name, schema in schemas.GOLD.items()
        }

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Return the table stored in directory ``name`` under the lake root."""
        return Table(self.root / name, schema, partition_by, sort_by)

    def read_gold(self) -> dict[str, DataFrame]:
        """Read the three fact tables and two dimension tables, keyed by table name."""
        return {name: table.read() for name, table in self.gold.items()}

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a derived table, such as a report, and return its new contents."""
        table = self.table(name, df.schema.toNullable(), partition_by)
        table.overwrite(df)
        return table.read()

    def model_path(self, name: str) -> str:
        """Return the storage path of a trained model."""
        return str(self.root / "models" / name)

    def checkpoint_path(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return str(self.root / "_checkpoints" / name)
