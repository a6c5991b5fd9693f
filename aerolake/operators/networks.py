"""Graph analytics over aircraft positions: airfields, fleets and traffic hubs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
)

from aerolake.functions.geo import GLOBE, grid_index
from aerolake.functions.numeric import floor_div
from aerolake.operators.frames import join_aggregates
from aerolake.operators.graph import connected_components, pagerank
from aerolake.operators.tracks import filter_valid_fixes, steps
from aerolake.sources.scratch import materialize


@dataclass(frozen=True)
class _Grid:
    """A global grid with zero-based cell IDs in row-major order (latitude, then longitude)."""

    cells_per_degree: int

    @property
    def width(self) -> int:
        """Cell IDs per row, including one for longitude 180 and one of padding so adjacency never wraps across rows."""
        return 360 * self.cells_per_degree + 2

    def cell(self) -> Column:
        row = (
            grid_index(col("latitude"), self.cells_per_degree)
            + 90 * self.cells_per_degree
        )
        column = (
            grid_index(col("longitude"), self.cells_per_degree)
            + 180 * self.cells_per_degree
        )
        return row.cast("long") * self.width + column

    def y(self, cell_col: str) -> Column:
        return (floor_div(col(cell_col), self.width) - 90 * self.cells_per_degree).cast(
            "int"
        )

    def x(self, cell_col: str) -> Column:
        return (col(cell_col) % self.width - 180 * self.cells_per_degree).cast("int")


def cluster_ground_sites(
    silver: DataFrame, cells_per_degree: int = 64, min_rows: int = 3
) -> DataFrame:
    """Detect airfields by clustering grid cells that have on-ground observations and share a side or corner.

    Each site is identified by its smallest cell and located at the mean of its positions.
    """
    grid = _Grid(cells_per_degree)
    ground_stats = materialize(
        silver.filter(col("on_ground") & GLOBE.holds())
        .groupBy(grid.cell().alias("node"), "icao24")
        .agg(
            count("*").alias("rows"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
        )
    )
    sites = _label_dense_cells(ground_stats, grid, min_rows)
    return (
        join_aggregates(ground_stats, sites, "node")
        .groupBy(
            grid.y("component").alias("site_y"), grid.x("component").alias("site_x")
        )
        .agg(
            count_distinct("node").alias("cells"),
            F.sum("rows").alias("observations"),
            count_distinct("icao24").alias("aircraft"),
            (F.sum("latitudes") / F.sum("rows")).alias("latitude"),
            (F.sum("longitudes") / F.sum("rows")).alias("longitude"),
        )
    )


def airfield_movements(
    silver: DataFrame, cells_per_degree: int = 64, min_rows: int = 3
) -> DataFrame:
    """Count take-offs and landings per date at each site from ``cluster_ground_sites``.

    A movement is a change in ``on_ground`` between two consecutive fixes. It uses the position and date
    of the on-ground fix. Movements outside every site are counted under a null site.
    """
    grid = _Grid(cells_per_degree)
    grouped_by_cell = silver.filter(col("on_ground") & GLOBE.holds()).groupBy(
        grid.cell().alias("node")
    )
    sites = _label_dense_cells(
        materialize(grouped_by_cell.agg(count("*").alias("rows"))), grid, min_rows
    )
    movements = (
        steps(
            filter_valid_fixes(silver).withColumn("node", grid.cell()),
            "node",
            "ingest_date",
            "on_ground",
        )
        .filter("on_ground != previous.on_ground")
        .groupBy(
            expr("IF(on_ground, node, previous.node) AS node"),
            expr("IF(on_ground, ingest_date, previous.ingest_date) AS ingest_date"),
            "icao24",
        )
        .agg(
            count_if(~col("on_ground")).alias("takeoffs"),
            count_if("on_ground").alias("landings"),
        )
    )
    return (
        join_aggregates(movements, sites, "node", how="left")
        .groupBy(
            grid.y("component").alias("site_y"),
            grid.x("component").alias("site_x"),
            "ingest_date",
        )
        .agg(
            F.sum("takeoffs").alias("takeoffs"),
            F.sum("landings").alias("landings"),
            count_distinct("icao24").alias("aircraft"),
        )
    )


def callsign_groups(silver: DataFrame) -> DataFrame:
    """Group aircraft into fleets that are connected, directly or transitively, by a shared callsign.

    Each aircraft is linked only to the smallest ``icao24`` that used the same callsign, which yields the
    same components as linking every pair.
    """
    aircraft_callsigns = materialize(
        silver.filter("icao24 IS NOT NULL").select("icao24", "callsign").distinct()
    )
    min_icao24_by_callsign = aircraft_callsigns.groupBy("callsign").agg(
        F.min("icao24").alias("b")
    )
    edges = join_aggregates(
        aircraft_callsigns, min_icao24_by_callsign, "callsign"
    ).withColumnRenamed("icao24", "a")
    labels = connected_components(edges)
    component_sizes = labels.groupBy("component").agg((count("*") + 1).alias("members"))
    aircraft = _with_component(
        aircraft_callsigns.select(col("icao24").alias("node")).distinct(), labels
    )
    return join_aggregates(
        aircraft, component_sizes, "component", how="left"
    ).selectExpr(
        "node AS icao24",
        "component AS group_icao24",
        "coalesce(members, 1) AS group_size",
    )


def rank_cells(
    silver: DataFrame,
    cells_per_degree: int = 4,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank of airspace cells, treating each aircraft transition between cells as an edge."""
    grid = _Grid(cells_per_degree)
    transitions = (
        steps(filter_valid_fixes(silver).withColumn("cell", grid.cell()), "cell")
        .filter("previous.cell != cell")
        .groupBy(col("previous.cell").alias("source"), col("cell").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return pagerank(transitions, iterations, damping).select(
        grid.y("node").alias("cell_y"),
        grid.x("node").alias("cell_x"),
        col("incoming").alias("arrivals"),
        "score",
    )


def _label_dense_cells(counts: DataFrame, grid: _Grid, min_rows: int) -> DataFrame:
    """Return cells whose ``rows`` total at least ``min_rows``, with their cluster's smallest cell as ``component``."""
    dense_cells = (
        counts.groupBy("node")
        .agg(F.sum("rows").alias("total"))
        .filter(col("total") >= min_rows)
        .select("node")
    )
    forward_neighbours = array(
        *(
            col("node") + offset
            for offset in (1, grid.width - 1, grid.width, grid.width + 1)
        )
    )
    edges = dense_cells.select(
        col("node").alias("a"), explode(forward_neighbours).alias("b")
    ).join(dense_cells.toDF("b"), "b")
    return _with_component(dense_cells, connected_components(edges))


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
