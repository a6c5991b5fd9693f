"""Point-in-polygon lookups against GeoJSON boundaries, and the analyses built on them.

Each polygon is split into thin latitude strips. Within a strip, the boundary is confined to a few narrow
longitude ranges (zones), and each gap between them is entirely inside or outside the polygon. A lookup is a
single equi-join on grid cell. Only points within a zone need ray casting, and only against that zone's edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    get,
    get_json_object,
    greatest,
    inline,
    lead,
    least,
    lit,
    octet_length,
    posexplode,
    radians,
    sequence,
    sin,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from aerolake.functions.geo import EARTH_RADIUS_KM, MACRO_REGIONS
from aerolake.operators.frames import share_of_total
from aerolake.sources.scratch import materialize

AREA_COLUMNS = ("area_id", "area_name", "macro_region")

_ROWS_PER_DEGREE = 16
_COLUMNS_PER_DEGREE = 1

# Upper bounds on the size of an edge and a zone (excluding its names) in a broadcast table.
_EDGE_BYTES = 56
_ZONE_BYTES = 200


class AreaIndex:
    """A spatial index of area boundaries, built once and reused across lookups.

    The index size is estimated at build time. Up to ``max_broadcast_bytes`` it is broadcast to avoid shuffling
    the points. Larger indexes use a sort-merge join on grid cell, where adaptive query execution handles skew.
    """

    def __init__(self, shapes: DataFrame, max_broadcast_bytes: int = 128 * 2**20):
        cells = materialize(_build_cell_index(shapes))
        name_bytes = octet_length(concat("area.area_name", "area.macro_region"))
        zone_bytes = size("edges").cast("long") * _EDGE_BYTES + name_bytes + _ZONE_BYTES
        index_bytes = (
            cells.select(inline("zones")).agg(F.sum(zone_bytes)).first()[0] or 0
        )
        self._cells = cells.hint(
            "broadcast" if index_bytes <= max_broadcast_bytes else "merge"
        )

    def locate(
        self,
        df: DataFrame,
        latitude_col: str = "latitude",
        longitude_col: str = "longitude",
        prefix: str = "",
    ) -> DataFrame:
        """Add ``area_id``, ``area_name`` and ``macro_region`` to every row, or nulls if no area contains the point.

        Points on a boundary count as inside. Where areas overlap, the smallest id takes precedence.
        """
        x, y = col(longitude_col), col(latitude_col)
        join_condition = (col("cell_row") == _cell_row(y)) & (
            col("cell_column") == _cell_column(x)
        )
        matching_zones = F.filter("zones", lambda zone: _zone_contains(zone, x, y))
        return (
            df.join(self._cells, join_condition, "left")
            .select(*df.columns, get(matching_zones, 0)["area"].alias("_area"))
            .select(
                *df.columns,
                *(col("_area")[name].alias(prefix + name) for name in AREA_COLUMNS),
            )
        )


def compute_surface_areas(shapes: DataFrame) -> DataFrame:
    """Compute each area's ``area_km2`` using the shoelace formula on a cylindrical equal-area projection."""
    mean_height = (sin(radians("y1")) + sin(radians("y2"))) / 2
    trapezoid = radians(expr("x2 - x1")) * mean_height * EARTH_RADIUS_KM**2
    rings = (
        extract_border_edges(shapes)
        .groupBy("area_id", "polygon", "ring")
        .agg(F.abs(F.sum(trapezoid)).alias("km2"))
    )
    areas = rings.groupBy("area_id").agg(
        expr("sum(IF(ring = 0, km2, -km2)) AS area_km2")
    )
    return (
        shapes.select("area_id", "area_name")
        .join(areas, "area_id", "left")
        .fillna(0.0, ["area_km2"])
    )


def area_density(silver: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute observations per 1,000 square kilometres for every area, including those without traffic."""
    traffic = (
        AreaIndex(shapes)
        .locate(silver)
        .groupBy("area_id")
        .agg(
            count("*").alias("observations"), count_distinct("icao24").alias("aircraft")
        )
        .withColumnRenamed("area_id", "located_in")
    )
    # Use null-safe equality, or Spark would infer a not-null filter on the join key and run the lookup twice.
    return (
        compute_surface_areas(shapes)
        .join(traffic, expr("area_id <=> located_in"), "left")
        .drop("located_in")
        .fillna(0, ["observations", "aircraft"])
        .withColumn("per_1000_km2", try_divide(1000 * col("observations"), "area_km2"))
    )


def audit_region_boxes(
    silver: DataFrame, area_index: AreaIndex, fallback: str = MACRO_REGIONS.fallback
) -> DataFrame:
    """Compare each position's bounding-box region with the region of the polygon that contains it."""
    box_region = col("regiao_aprox")
    true_region = col("macro_region")
    return (
        area_index.locate(silver)
        .groupBy(box_region, true_region)
        .agg(
            count("*").alias("observations"), count_distinct("icao24").alias("aircraft")
        )
        .withColumn("share", share_of_total("observations", "regiao_aprox"))
        .withColumn("agrees", box_region == coalesce(true_region, lit(fallback)))
    )


def flow_matrix(legs: DataFrame, area_index: AreaIndex) -> DataFrame:
    """Build an origin-destination matrix from legs with at least two fixes. A null id means outside all areas."""
    legs = area_index.locate(
        legs.filter("fixes >= 2"), "start_latitude", "start_longitude", prefix="origin_"
    )
    legs = area_index.locate(
        legs, "end_latitude", "end_longitude", prefix="destination_"
    )
    return legs.groupBy("origin_area_id", "destination_area_id").agg(
        count("*").alias("legs"),
        count_distinct("icao24").alias("aircraft"),
        avg(expr("end_time - start_time")).alias("mean_duration_s"),
        avg("distance_km").alias("mean_distance_km"),
    )


def extract_border_edges(shapes: DataFrame) -> DataFrame:
    """Return one row per edge, from (x1, y1) to (x2, y2). Ring 0 is a polygon's exterior; the rest are holes."""

    def parse_coordinates(depth: int) -> Column:
        return from_json(
            "geometry", f"coordinates {'array<' * depth}double{'>' * depth}"
        )["coordinates"]

    is_polygon = get_json_object("geometry", "$.type") == "Polygon"
    polygons = when(is_polygon, array(parse_coordinates(3))).otherwise(
        parse_coordinates(4)
    )
    # GeoJSON repeats a ring's first point at its end, so consecutive points give all of its edges.
    edges = transform(
        F.slice("points", 2, size("points")),
        lambda end, index: struct(
            col("points")[index][0].alias("x1"),
            col("points")[index][1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        ),
    )
    return (
        shapes.select(*AREA_COLUMNS, posexplode(polygons).alias("polygon", "rings"))
        .select(*AREA_COLUMNS, "polygon", posexplode("rings").alias("ring", "points"))
        .select(*AREA_COLUMNS, "polygon", "ring", inline(edges))
    )


def _build_cell_index(shapes: DataFrame) -> DataFrame:
    """Return one row per grid cell with its candidate ``zones``, sorted by area id.

    A zone groups a strip's edges whose longitude ranges overlap, and spans ``west`` to ``east``. ``crossed``
    counts the edges west of it that cross the strip's southern boundary; an odd count means the strip is
    inside the polygon there. ``reach`` extends a zone to the next one when the gap between them is inside.
    """
    strip_keys = [*AREA_COLUMNS, "polygon", "cell_row"]
    strip_window = Window.partitionBy(*strip_keys).orderBy("west")
    preceding_window = strip_window.rowsBetween(Window.unboundedPreceding, -1)
    south = col("cell_row") / _ROWS_PER_DEGREE
    is_zone_start = coalesce(
        col("west") > F.max("east").over(preceding_window), lit(True)
    )
    ends_inside = (col("crossed") + col("cuts")) % 2 == 1
    zone = struct(
        struct(*AREA_COLUMNS).alias("area"), "west", "east", "reach", "crossed", "edges"
    )
    return (
        extract_border_edges(
            shapes.repartition(
                shapes.sparkSession.sparkContext.defaultParallelism, "area_id"
            )
        )
        .withColumns({"west": least("x1", "x2"), "east": greatest("x1", "x2")})
        .withColumn(
            "cell_row", explode(sequence(_cell_row(col("y1")), _cell_row(col("y2"))))
        )
        .withColumn("opening", when(is_zone_start, col("west")))
        .withColumn("west", F.max("opening").over(strip_window))
        .groupBy(*strip_keys, "west")
        .agg(
            F.max("east").alias("east"),
            count_if((col("y1") > south) != (col("y2") > south)).alias("cuts"),
            collect_list(struct("x1", "y1", "x2", "y2")).alias("edges"),
        )
        .withColumn("crossed", coalesce(F.sum("cuts").over(preceding_window), lit(0)))
        .withColumn(
            "reach",
            coalesce(when(ends_inside, lead("west").over(strip_window)), col("east")),
        )
        .withColumn(
            "cell_column",
            explode(sequence(_cell_column(col("west")), _cell_column(col("reach")))),
        )
        .groupBy("cell_row", "cell_column")
        .agg(sort_array(collect_list(zone)).alias("zones"))
    )


def _zone_contains(zone: Column, x: Column, y: Column) -> Column:
    """Test whether a point is in the interior gap after a zone, on one of its edges, or inside by the even-odd rule."""

    def update_crossings(crossings: Column, edge: Column) -> Column:
        cross_product = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (
            x - edge.x1
        )
        return (
            when((edge.y1 - y) * (edge.y2 - y) > 0, crossings)
            .when((cross_product == 0) & ((edge.x1 - x) * (edge.x2 - x) <= 0), None)
            .when(
                ((edge.y1 > y) != (edge.y2 > y))
                & ((cross_product < 0) == (edge.y2 > y)),
                crossings + 1,
            )
            .otherwise(crossings)
        )

    # A point on an edge sets the count to null, which propagates through the remaining edges.
    is_inside = coalesce(
        aggregate(zone.edges, zone.crossed, update_crossings) % 2 == 1, lit(True)
    )
    return x.between(zone.west, zone.reach) & ((x > zone.east) | is_inside)


def _cell_row(latitude: Column) -> Column:
    return floor(latitude * _ROWS_PER_DEGREE)


def _cell_column(longitude: Column) -> Column:
    return floor(longitude * _COLUMNS_PER_DEGREE)
