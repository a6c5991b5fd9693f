"""Discover air corridors by clustering whole flight tracks by shape.

Each leg is resampled to equally spaced waypoints. Legs with nearly identical shapes are pre-aggregated
into buckets, so downstream cost does not grow with a route's traffic. Each bucket is then linked to
its highest-density neighbour (see Vedaldi and Soatto, "Quick Shift and Kernel Methods for Mode
Seeking"), and each density mode defines a corridor. The number of corridors need not be known in advance.

Shapes are compared in the longitude-latitude plane, and opposite directions are different corridors.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    radians,
    sequence,
    sqrt,
    struct,
    to_json,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from aerolake.functions.geo import EARTH_RADIUS_KM
from aerolake.functions.numeric import clamp
from aerolake.operators.graph import connected_components
from aerolake.operators.tracks import collect_leg_chunks
from aerolake.sources.scratch import materialize


def build_track_shapes(silver: DataFrame, waypoints: int = 7) -> DataFrame:
    """Resample each leg of non-zero length to a shape by interpolating along all of its fixes.

    A shape is a row with columns x0, y0, x1, y1 and so on: the longitude and latitude of each of its
    ``waypoints``. Using more waypoints distinguishes tracks that differ over shorter segments.
    """
    if waypoints < 2:
        raise ValueError("a shape needs at least its two ends as waypoints")
    chunks = collect_leg_chunks(
        silver, "latitude", "longitude", "previous", "step_km", "odometer_km"
    )
    spacing = col("distance_km") / (waypoints - 1)
    step_end = col("reached")
    waypoint_index = col("number")
    step_start = step_end - col("step_km") / spacing
    # The epsilon makes a waypoint on the boundary between two steps match both rather than neither.
    first = ceil(step_start - 1e-6)
    last = floor(step_end + 1e-6)
    fraction = coalesce(
        try_divide(waypoint_index - step_start, step_end - step_start), lit(0.0)
    )

    def interpolate_waypoint(index: int, coordinate: str, name: str) -> Column:
        start = col(f"previous.{coordinate}")
        end = col(coordinate)
        return F.min(
            when(waypoint_index == index, start + (end - start) * fraction)
        ).alias(name)

    return (
        chunks.select(
            "icao24", "start_time", "distance_km", "offset_km", inline("points")
        )
        .filter("step_km > 0")
        .withColumn(
            "reached", try_divide(col("odometer_km") + col("offset_km"), spacing)
        )
        .withColumn("number", explode(when(first <= last, sequence(first, last))))
        .groupBy("icao24", "start_time")
        .agg(
            F.max("distance_km").alias("distance_km"),
            *(
                interpolate_waypoint(index, coordinate, name)
                for index in range(waypoints)
                for coordinate, name in (
                    ("longitude", f"x{index}"),
                    ("latitude", f"y{index}"),
                )
            ),
        )
    )


def assign_corridors(shapes: DataFrame, radius: float = 0.75) -> DataFrame:
    """Add a ``corridor_id`` to every shape.

    Two shapes are neighbours if each waypoint is within ``radius`` degrees of its counterpart. Short tracks
    use a smaller tolerance; otherwise all movements around a hub would merge regardless of direction.
    """
    cell_size = when(
        _tolerance(col("distance_km"), radius) < radius, radius / 2
    ).otherwise(radius)
    waypoint_cols, endpoint_cols = _waypoint_column_names(shapes)
    start_x, start_y, end_x, end_y = map(col, endpoint_cols)
    octant = floor(degrees(atan2(end_y - start_y, end_x - start_x)) / 45)
    key_cols = [
        *endpoint_cols,
        *waypoint_cols[len(waypoint_cols) // 3],
        *waypoint_cols[2 * len(waypoint_cols) // 3],
    ]
    bucket_id = xxhash64(
        cell_size, octant, *(floor(col(axis) / cell_size) for axis in key_cols)
    )
    shapes = materialize(shapes.withColumn("node", bucket_id))
    means = [
        avg(name).alias(name)
        for name in ("distance_km", *itertools.chain(*waypoint_cols))
    ]
    buckets = materialize(shapes.groupBy("node").agg(count("*").alias("legs"), *means))
    neighbours = materialize(_find_neighbour_pairs(buckets, radius))
    density = neighbours.groupBy(col("a").alias("b")).agg(
        F.sum("legs").alias("density")
    )
    parent_edges = (
        neighbours.join(density, "b")
        .groupBy("a")
        .agg(F.max(struct("density", "b"))["b"].alias("b"))
    )
    labelled = shapes.join(connected_components(parent_edges), "node", "left")
    return labelled.withColumn("corridor_id", coalesce("component", "node")).drop(
        "node", "component"
    )


def describe_corridors(assigned_shapes: DataFrame, min_flights: int = 5) -> DataFrame:
    """Return one row per corridor with its traffic and GeoJSON centre line. Every flight belongs to a corridor.

    A corridor is ``established`` if at least ``min_flights`` used it. ``spread_km`` is the root mean square
    distance between the flights' waypoints and those of the centre line.
    """
    waypoint_cols, endpoint_cols = _waypoint_column_names(assigned_shapes)
    line = array(
        *(array(F.round(avg(x), 4), F.round(avg(y), 4)) for x, y in waypoint_cols)
    )
    variance = sum(
        var_pop(x) * F.pow(cos(radians(avg(y))), 2) + var_pop(y)
        for x, y in waypoint_cols
    )
    endpoint_aliases = (
        "start_longitude",
        "start_latitude",
        "end_longitude",
        "end_latitude",
    )
    return (
        assigned_shapes.groupBy("corridor_id")
        .agg(
            count("*").alias("flights"),
            count_distinct("icao24").alias("aircraft"),
            avg("distance_km").alias("mean_distance_km"),
            (radians(sqrt(variance / len(waypoint_cols))) * EARTH_RADIUS_KM).alias(
                "spread_km"
            ),
            *(
                avg(axis).alias(name)
                for axis, name in zip(endpoint_cols, endpoint_aliases)
            ),
            to_json(
                struct(lit("LineString").alias("type"), line.alias("coordinates"))
            ).alias("centre_line"),
        )
        .withColumn("established", col("flights") >= min_flights)
    )


def _waypoint_column_names(
    shapes: DataFrame,
) -> tuple[list[tuple[str, str]], list[str]]:
    """Return the (x, y) column names of each waypoint, and a flat list of the two endpoints' column names."""
    pairs = [
        (f"x{index}", f"y{index}")
        for index in range(len(shapes.columns))
        if f"x{index}" in shapes.columns
    ]
    return pairs, [*pairs[0], *pairs[-1]]


def _tolerance(length_km: Column, radius: float) -> Column:
    """Return one third of the track length in degrees, clamped to ``[radius / 4, radius]``."""
    return clamp(degrees(length_km / EARTH_RADIUS_KM) / 3, radius / 4, radius)


def _find_neighbour_pairs(buckets: DataFrame, radius: float) -> DataFrame:
    """Return neighbouring bucket pairs (``a``, ``b``), including self-pairs, with the ``legs`` count of ``b``.

    Only buckets whose endpoints lie in the same or adjacent grid cells are compared. A cell is two radii
    wide, so on each axis it is enough to probe a bucket's own cell and the nearer adjacent cell.
    """
    waypoint_cols, endpoint_cols = _waypoint_column_names(buckets)
    keys = [f"cell_{axis}" for axis in endpoint_cols]
    indexed = buckets.withColumns(
        {key: floor(col(axis) / (2 * radius)) for key, axis in zip(keys, endpoint_cols)}
    )
    probes = buckets
    for key, axis in zip(keys, endpoint_cols):
        lower_cell = floor((col(axis) - radius) / (2 * radius))
        probes = probes.withColumn(key, explode(array(lower_cell, lower_cell + 1)))
    distances_sql = ", ".join(
        f"hypot(a.{x} - b.{x}, a.{y} - b.{y})" for x, y in waypoint_cols
    )
    return (
        probes.alias("a")
        .join(indexed.alias("b").hint("merge"), keys)
        .filter(
            expr(f"greatest({distances_sql})")
            <= _tolerance(least("a.distance_km", "b.distance_km"), radius)
        )
        .selectExpr("a.node AS a", "b.node AS b", "b.legs AS legs")
    )
