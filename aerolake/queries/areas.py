"""Spatial queries that match traffic to administrative area boundaries."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import areas, overflights
from aerolake.operators.areas import AreaIndex
from aerolake.operators.tracks import flight_legs
from aerolake.queries.extracts import Extracts
from aerolake.queries.silver import SILVER_SQL
from aerolake.queries.tracks import FLIGHT_LEGS_SQL, LEG_FIXES_SQL

AREA_EDGES_SQL = """
    WITH shapes AS (
        SELECT area_id, CAST(CAST(
            CASE WHEN (geometry ->> 'type') = 'Polygon' THEN '[' || (geometry ->> 'coordinates') || ']'
                 ELSE geometry ->> 'coordinates' END AS JSON) AS DOUBLE[][][][]) AS polygons
        FROM area_shapes
    ), polygons AS (
        SELECT area_id, generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings FROM shapes
    ), rings AS (
        SELECT area_id, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points FROM polygons
    )
    SELECT area_id, polygon, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT area_id, polygon, ring, unnest(points[:-2]) AS a, unnest(points[2:]) AS b FROM rings)
"""


def point_in_polygon_sql(positions_sql: str) -> str:
    """Build SQL that adds the containing area to each row of a query. Boundary points may fall on either side."""
    return f"""
        WITH positions AS ({positions_sql}), enclosing_rings AS (
            SELECT latitude, longitude, area_id, polygon, ring
            FROM (SELECT DISTINCT latitude, longitude FROM positions)
            JOIN ({AREA_EDGES_SQL}) ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
            GROUP BY ALL
            HAVING count(*) FILTER (longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
        ), holders AS (
            SELECT latitude, longitude, min(area_id) AS area_id
            FROM (SELECT latitude, longitude, area_id, polygon FROM enclosing_rings GROUP BY ALL HAVING max(ring) = 1)
            GROUP BY ALL
        )
        SELECT positions.*, area_id, area_name, macro_region
        FROM positions LEFT JOIN holders USING (latitude, longitude) LEFT JOIN area_shapes USING (area_id)
    """


LOCATED_SILVER_SQL = point_in_polygon_sql(SILVER_SQL)


def assign_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver position with its containing area."""
    extracts = Extracts(spark, data_dir)
    positions_df = extracts.silver(measures=False).select(
        "icao24", "time_position", "latitude", "longitude"
    )
    return AreaIndex(extracts.shapes()).locate(positions_df)


ASSIGNED_AREAS_SQL = f"""
    SELECT icao24, time_position, latitude, longitude, area_id, area_name, macro_region
    FROM ({LOCATED_SILVER_SQL})
"""


def area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observations per 1,000 square kilometres for each area."""
    extracts = Extracts(spark, data_dir)
    return areas.area_density(extracts.silver(measures=False), extracts.shapes())


AREA_DENSITY_SQL = f"""
    SELECT area_id, area_name, area_km2, count(latitude) AS observations, count(DISTINCT icao24) AS aircraft,
           1000 * observations / area_km2 AS per_1000_km2
    FROM area_shapes JOIN (
        SELECT area_id, 6371 * 6371 * sum(CASE WHEN ring = 1 THEN surface ELSE -surface END) AS area_km2
        FROM (
            SELECT area_id, polygon, ring,
                   abs(sum(radians(x1) * sin(radians(y2)) - radians(x2) * sin(radians(y1)))) / 2 AS surface
            FROM ({AREA_EDGES_SQL}) GROUP BY ALL
        ) GROUP BY area_id
    ) USING (area_id)
    LEFT JOIN ({LOCATED_SILVER_SQL}) USING (area_id, area_name)
    GROUP BY area_id, area_name, area_km2
"""


def box_region_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the region bounding boxes disagree with the actual boundaries."""
    extracts = Extracts(spark, data_dir)
    return areas.audit_region_boxes(
        extracts.silver(measures=False), AreaIndex(extracts.shapes())
    )


BOX_REGION_AUDIT_SQL = f"""
    SELECT regiao_aprox, macro_region, count(*) AS observations, count(DISTINCT icao24) AS aircraft,
           count(*) / sum(count(*)) OVER (PARTITION BY regiao_aprox) AS share,
           regiao_aprox = coalesce(macro_region, 'Fora/Indefinido') AS agrees
    FROM ({LOCATED_SILVER_SQL}) GROUP BY regiao_aprox, macro_region
"""


def area_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight legs by origin and destination area, with their mean duration and distance."""
    extracts = Extracts(spark, data_dir)
    return areas.flow_matrix(
        flight_legs(extracts.silver()), AreaIndex(extracts.shapes())
    )


AREA_FLOW_MATRIX_SQL = f"""
    WITH located AS ({LOCATED_SILVER_SQL})
    SELECT origin.area_id AS origin_area_id, destination.area_id AS destination_area_id, count(*) AS legs,
           count(DISTINCT leg.icao24) AS aircraft, avg(end_time - start_time) AS mean_duration_s,
           avg(distance_km) AS mean_distance_km
    FROM ({FLIGHT_LEGS_SQL}) AS leg
    JOIN located AS origin ON origin.icao24 = leg.icao24 AND origin.time_position = start_time
    JOIN located AS destination ON destination.icao24 = leg.icao24 AND destination.time_position = end_time
    WHERE fixes >= 2 GROUP BY ALL
"""


def area_overflights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate legs, aircraft, seconds flown and kilometres flown per area and date."""
    extracts = Extracts(spark, data_dir)
    return overflights.area_overflights(extracts.silver(), extracts.shapes())


_STEP_PARTS_SQL = f"""
    WITH steps AS (
        SELECT icao24, start_time, time_position, ingest_date, gap, step_km,
               previous.longitude AS x, previous.latitude AS y, longitude - x AS dx, latitude - y AS dy
        FROM ({LEG_FIXES_SQL}) WHERE time_position > start_time AND NOT (step_km > 10 AND step_km * 3600 / gap > 1500)
    ), cuts AS (
        SELECT *, unnest([0.0, 1.0]) AS cut FROM steps
        UNION
        SELECT steps.*, ((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1)) / (dx * (y2 - y1) - dy * (x2 - x1)) AS cut
        FROM steps JOIN ({AREA_EDGES_SQL})
            ON least(x1, x2) <= greatest(x, x + dx) AND greatest(x1, x2) >= least(x, x + dx)
        WHERE (dx * (y1 - y) - dy * (x1 - x)) * (dx * (y2 - y) - dy * (x2 - x)) <= 0 AND cut BETWEEN 0 AND 1
    )
    SELECT *, cut - lag(cut) OVER (PARTITION BY icao24, time_position ORDER BY cut) AS fraction,
           x + dx * (cut - fraction / 2) AS longitude, y + dy * (cut - fraction / 2) AS latitude
    FROM cuts QUALIFY fraction >= 1e-9
"""

AREA_OVERFLIGHTS_SQL = f"""
    SELECT ingest_date, area_id, count(DISTINCT (icao24, start_time)) AS legs, count(DISTINCT icao24) AS aircraft,
           sum(gap * fraction) AS flown_seconds, sum(step_km * fraction) AS distance_km
    FROM ({point_in_polygon_sql(_STEP_PARTS_SQL)}) GROUP BY ALL
"""
