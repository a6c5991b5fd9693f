"""Time and distance flown over each area, including areas that lie between two reported positions.

Each step of a leg is a straight line in the longitude-latitude plane. It is split at every border intersection,
so each segment lies in one area, which is looked up at the segment's midpoint. Steps are matched to borders
with an equi-join on the grid cells that they pass through.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    sort_array,
    try_divide,
)

from aerolake.operators.areas import AreaIndex, extract_border_edges
from aerolake.operators.tracks import is_jump, collect_leg_chunks
from aerolake.sources.scratch import materialize

_CELLS_PER_DEGREE = 2
_MAX_BROADCAST_EDGES = 1_000_000
_EPSILON = 1e-9


def area_overflights(silver: DataFrame, shapes: DataFrame) -> DataFrame:
    """Aggregate overflying ``legs`` and ``aircraft``, and seconds and kilometres flown, per ingestion date and area.

    A step is prorated across areas by the fraction of its length in each, and is assigned the date of its later
    fix. Steps with an implausibly high speed are excluded. Outside all areas, ``area_id`` is null.
    """
    steps = (
        collect_leg_chunks(
            silver, "latitude", "longitude", "previous", "step_km", "ingest_date"
        )
        .select("icao24", "start_time", inline("points"))
        .filter("time_position > start_time")
        .selectExpr(
            *("icao24", "start_time", "time_position", "ingest_date", "step_km"),
            "time_position - previous.time_position AS seconds",
            *(
                "previous.longitude AS x1",
                "previous.latitude AS y1",
                "longitude AS x2",
                "latitude AS y2",
            ),
        )
        .filter(~is_jump(col("step_km"), col("seconds")))
    )
    area_fractions = (
        AreaIndex(shapes)
        .locate(_split_steps_at_borders(steps, shapes))
        .groupBy(*steps.columns, "area_id")
        .agg(F.sum("fraction").alias("fraction"))
        .filter(col("fraction") >= _EPSILON)
    )
    leg_totals = area_fractions.groupBy(
        "ingest_date", "area_id", "icao24", "start_time"
    ).agg(
        expr("sum(seconds * fraction) AS seconds"),
        expr("sum(step_km * fraction) AS km"),
    )
    return leg_totals.groupBy("ingest_date", "area_id").agg(
        count("*").alias("legs"),
        count_distinct("icao24").alias("aircraft"),
        F.sum("seconds").alias("flown_seconds"),
        F.sum("km").alias("distance_km"),
    )


def _split_steps_at_borders(steps: DataFrame, shapes: DataFrame) -> DataFrame:
    """Split steps at borders, returning one row per segment with its ``fraction`` of the step and its midpoint."""
    edges = _explode_grid_cells(extract_border_edges(shapes)).selectExpr(
        "cell", "x1 AS x", "y1 AS y", "x2 - x1 AS dx", "y2 - y1 AS dy"
    )
    edges = materialize(edges)
    edges = edges.hint(
        "broadcast" if edges.count() <= _MAX_BROADCAST_EDGES else "merge"
    )
    # Parallel lines yield null. A step collinear with an edge is split at its vertices by the adjacent edges.
    determinant = expr("(x2 - x1) * dy - (y2 - y1) * dx")
    step_fraction = try_divide(expr("(x - x1) * dy - (y - y1) * dx"), determinant)
    edge_fraction = try_divide(
        expr("(x - x1) * (y2 - y1) - (y - y1) * (x2 - x1)"), determinant
    )
    intersects = (
        (step_fraction > 0)
        & (step_fraction < 1)
        & edge_fraction.between(-_EPSILON, 1 + _EPSILON)
    )

    split_fractions = sort_array(
        array_union(collect_set(step_fraction), lit([0.0, 1.0]))
    )
    midpoint_fraction = expr("(cuts[part] + cuts[part + 1]) / 2")
    return (
        _explode_grid_cells(steps)
        .withColumnRenamed("cell", "step_cell")
        .join(edges, expr("step_cell = cell") & intersects, "left")
        .groupBy(*steps.columns)
        .agg(split_fractions.alias("cuts"))
        .withColumn("part", expr("explode(sequence(0, size(cuts) - 2))"))
        .select(
            *steps.columns,
            expr("cuts[part + 1] - cuts[part] AS fraction"),
            (col("x1") + expr("x2 - x1") * midpoint_fraction).alias("longitude"),
            (col("y1") + expr("y2 - y1") * midpoint_fraction).alias("latitude"),
        )
    )


def _explode_grid_cells(segments: DataFrame) -> DataFrame:
    """Explode each segment (x1, y1)-(x2, y2) into one row per grid ``cell`` it touches, one grid column at a time."""

    def explode_cell_range(start_expr: str, end_expr: str) -> str:
        low = f"least({start_expr}, {end_expr}) - {_EPSILON}D"
        high = f"greatest({start_expr}, {end_expr}) + {_EPSILON}D"
        return f"explode(sequence(floor(({low}) * {_CELLS_PER_DEGREE}), floor(({high}) * {_CELLS_PER_DEGREE})))"

    def interpolate_y(x_offset: int) -> str:
        fraction = f"coalesce(try_divide((grid_x + {x_offset}) / {_CELLS_PER_DEGREE} - x1, x2 - x1), {x_offset})"
        return f"y1 + (y2 - y1) * least(greatest({fraction}, 0), 1)"

    return (
        segments.withColumn("grid_x", expr(explode_cell_range("x1", "x2")))
        .withColumn(
            "grid_y", expr(explode_cell_range(interpolate_y(0), interpolate_y(1)))
        )
        .selectExpr(
            *segments.columns, f"grid_x * {1_000 * _CELLS_PER_DEGREE} + grid_y AS cell"
        )
    )
