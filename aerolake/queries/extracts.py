"""Read a directory of Parquet extracts, one per source table, and seed temporary lakes from it."""

from pyspark.sql import DataFrame, SparkSession

from aerolake import schemas
from aerolake.operators.silver import to_silver
from aerolake.plans.refresh import rebuild_gold, rebuild_silver
from aerolake.sources.lake import Lake
from aerolake.sources.landing import land
from aerolake.sources.scratch import scratch_folder


class Extracts:
    """Reader that loads the ``NAME.parquet`` tables in ``data_dir`` with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def bronze(self) -> DataFrame:
        return self.spark.read.schema(schemas.BRONZE).parquet(
            self.path("bronze_states")
        )

    def landed(self) -> DataFrame:
        return self.spark.read.schema(schemas.LANDED_SNAPSHOT).parquet(
            self.path("landed_snapshots")
        )

    def events(self) -> DataFrame:
        return self.spark.read.schema(schemas.STATE_EVENT).parquet(
            self.path("state_events")
        )

    def shapes(self) -> DataFrame:
        return self.spark.read.schema(schemas.AREA_SHAPE).parquet(
            self.path("area_shapes")
        )

    def silver(self, measures: bool = True) -> DataFrame:
        """Compute silver on the fly for read-only analyses. See ``to_silver`` for ``measures``."""
        return to_silver(self.bronze(), measures=measures)

    def landing_folder(self) -> str:
        """Write the landed snapshots as JSON files to a temporary directory and return its path."""
        path = str(scratch_folder(self.spark) / "landing")
        land(self.landed(), path)
        return path

    def empty_lake(self) -> Lake:
        return Lake(self.spark, str(scratch_folder(self.spark)))

    def lake_over_bronze(self) -> Lake:
        """Create a lake that reads bronze directly from the extract, for jobs that never write to bronze."""
        return Lake(
            self.spark,
            str(scratch_folder(self.spark)),
            bronze_path=self.path("bronze_states"),
        )

    def lake_with_bronze(self) -> Lake:
        """Create a lake with its own copy of bronze, partitioned by date and hour."""
        lake = self.empty_lake()
        lake.bronze.append(self.bronze())
        return lake

    def lake_with_gold(self) -> Lake:
        """Create a lake backed by the bronze extract, with silver and gold materialized."""
        lake = self.lake_over_bronze()
        rebuild_silver(lake)
        rebuild_gold(lake)
        return lake
