"""Graph queries over aircraft positions and callsigns."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import networks
from aerolake.queries.extracts import Extracts
from aerolake.sources.scratch import materialize


def ground_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields as connected clusters of on-ground positions."""
    return networks.cluster_ground_sites(Extracts(spark, data_dir).silver())


def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily take-offs and landings at each detected airfield."""
    columns = (
        "icao24",
        "time_position",
        "latitude",
        "longitude",
        "on_ground",
        "ingest_date",
    )
    return networks.airfield_movements(
        materialize(Extracts(spark, data_dir).silver().select(*columns))
    )


def aircraft_callsign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify fleets as connected components of aircraft linked by shared callsigns."""
    return networks.callsign_groups(Extracts(spark, data_dir).silver(measures=False))


def airspace_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank quarter-degree grid cells by their centrality in the traffic flow graph."""
    return networks.rank_cells(Extracts(spark, data_dir).silver(measures=False))
