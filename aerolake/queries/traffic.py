"""Traffic queries by time, location, altitude, country and operator."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import gold, seasonality, traffic
from aerolake.queries.bronze import ON_GLOBE_SQL
from aerolake.queries.extracts import Extracts
from aerolake.queries.gold import LAYERS_SQL
from aerolake.queries.silver import SILVER_SQL


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and exact distinct aircraft counts over a cube of date, region and country."""
    return traffic.traffic_cube(Extracts(spark, data_dir).silver())


TRAFFIC_CUBE_SQL = f"""
    SELECT CAST(grouping(ingest_date, regiao_aprox, origin_country) AS INTEGER) AS level,
           ingest_date, regiao_aprox, origin_country, count(*) AS observations,
           count(*) FILTER (NOT on_ground) AS airborne, count(DISTINCT icao24) AS aircraft
    FROM ({SILVER_SQL}) GROUP BY CUBE (ingest_date, regiao_aprox, origin_country) HAVING count(*) > 0
"""


def _hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.hourly_traffic(Extracts(spark, data_dir).silver())


COLLECTED_HOURS_SQL = f"""
    {LAYERS_SQL}
    SELECT ingest_date, hour, regiao_aprox,
           coalesce(total_observacoes, 0) AS observations, coalesce(aeronaves_distintas, 0) AS aircraft
    FROM (
        SELECT *, unnest((SELECT list(regiao_aprox) FROM dim_regiao)) AS regiao_aprox
        FROM (SELECT DISTINCT ingest_date, hour FROM trafego_por_hora)
    ) LEFT JOIN trafego_por_hora USING (ingest_date, hour, regiao_aprox)
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean traffic per weekday, hour and region."""
    return seasonality.weekday_hour_profile(_hourly_traffic(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
    SELECT dayofweek(ingest_date) AS dia_semana_num, hour, regiao_aprox, count(*) AS days,
           avg(observations) AS mean_observations, avg(aircraft) AS mean_aircraft, max(aircraft) AS max_aircraft
    FROM ({COLLECTED_HOURS_SQL}) GROUP BY ALL
"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose traffic is an outlier for that region and hour of day."""
    return seasonality.traffic_anomalies(_hourly_traffic(spark, data_dir))


TRAFFIC_ANOMALIES_SQL = f"""
    SELECT *, median(abs(aircraft - median_aircraft)) OVER (PARTITION BY regiao_aprox, hour) AS mad,
           CASE WHEN aircraft > median_aircraft THEN 'high' ELSE 'low' END AS direction
    FROM (
        SELECT * EXCLUDE (observations),
               median(CAST(aircraft AS DOUBLE)) OVER (PARTITION BY regiao_aprox, hour) AS median_aircraft
        FROM ({COLLECTED_HOURS_SQL})
    ) QUALIFY abs(aircraft - median_aircraft) > 3 * greatest(mad, 1)
"""


def daily_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour for each region and day."""
    return traffic.daily_peak_hours(Extracts(spark, data_dir).silver(measures=False))


DAILY_PEAK_HOURS_SQL = f"""
    {LAYERS_SQL}
    SELECT DISTINCT ON (ingest_date, regiao_aprox)
           ingest_date, regiao_aprox, hour AS peak_hour, aeronaves_distintas AS peak_aircraft, day_aircraft,
           total_observacoes / day_rows AS peak_share
    FROM trafego_por_hora JOIN (
        SELECT ingest_date, regiao_aprox, count(DISTINCT icao24) AS day_aircraft, count(*) AS day_rows
        FROM silver GROUP BY ALL
    ) USING (ingest_date, regiao_aprox)
    ORDER BY peak_aircraft DESC, peak_hour
"""


def rolling_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling seven-day, cumulative and first-seen distinct aircraft per region."""
    return traffic.rolling_active_aircraft(
        Extracts(spark, data_dir).silver(measures=False)
    )


ROLLING_ACTIVE_AIRCRAFT_SQL = f"""
    {LAYERS_SQL}, calendar AS (
        SELECT regiao_aprox, CAST(unnest(
            (SELECT generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY) FROM silver)
        ) AS DATE) AS day
        FROM dim_regiao
    )
    SELECT regiao_aprox, day AS ingest_date,
           count(DISTINCT icao24) FILTER (seen = day) AS active_1d,
           count(DISTINCT icao24) FILTER (seen BETWEEN day - 6 AND day) AS active_7d,
           count(DISTINCT icao24) FILTER (seen <= day) AS seen_so_far,
           seen_so_far - count(DISTINCT icao24) FILTER (seen < day) AS new_aircraft
    FROM calendar JOIN (SELECT DISTINCT regiao_aprox, icao24, ingest_date AS seen FROM silver) USING (regiao_aprox)
    GROUP BY regiao_aprox, day
"""


def country_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries per day, including their traffic share and previous rank."""
    return traffic.country_share_trend(Extracts(spark, data_dir).silver(measures=False))


COUNTRY_SHARE_TREND_SQL = f"""
    WITH ranked AS (
        SELECT *, observations / sum(observations) OVER (PARTITION BY ingest_date) AS share,
               CAST(rank() OVER (PARTITION BY ingest_date ORDER BY aircraft DESC) AS INTEGER) AS place,
               dense_rank() OVER (ORDER BY ingest_date) AS day_no
        FROM (
            SELECT ingest_date, origin_country, count(DISTINCT icao24) AS aircraft, count(*) AS observations
            FROM ({SILVER_SQL}) GROUP BY ALL
        )
    )
    SELECT today.* EXCLUDE (day_no), earlier.place AS previous_place
    FROM ranked AS today LEFT JOIN ranked AS earlier
        ON earlier.day_no = today.day_no - 1 AND earlier.origin_country IS NOT DISTINCT FROM today.origin_country
"""


def operator_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten operators in each region."""
    return traffic.operator_ranking(Extracts(spark, data_dir).silver(measures=False))


OPERATOR_RANKING_SQL = f"""
    SELECT regiao_aprox,
           CAST(row_number() OVER (region ORDER BY aircraft DESC, observations DESC, operator) AS INTEGER) AS place,
           operator, aircraft, observations, observations / sum(observations) OVER region AS share
    FROM (
        SELECT regiao_aprox, upper(left(callsign, 3)) AS operator,
               count(DISTINCT icao24) AS aircraft, count(*) AS observations
        FROM ({SILVER_SQL}) WHERE regexp_matches(callsign, '^[A-Za-z]{{3}}[0-9]') GROUP BY ALL
    ) WINDOW region AS (PARTITION BY regiao_aprox) QUALIFY place <= 10
"""


def altitude_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, speed, climbs and descents by region and 1,000 m altitude band."""
    return traffic.altitude_bands(Extracts(spark, data_dir).silver())


ALTITUDE_BANDS_SQL = f"""
    SELECT regiao_aprox, CAST(floor(altitude_m / 1000) AS BIGINT) * 1000 AS band_m,
           count(*) AS observations, count(DISTINCT icao24) AS aircraft,
           count(*) FILTER (taxa_vertical_ms > 1) AS climbing, count(*) FILTER (taxa_vertical_ms < -1) AS descending,
           avg(velocidade_kmh) AS mean_speed_kmh
    FROM ({SILVER_SQL}) WHERE NOT on_ground GROUP BY ALL
"""


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a traffic heat map at 1, 4 and 16 cells per degree."""
    return traffic.density_grid(Extracts(spark, data_dir).silver())


DENSITY_GRID_SQL = f"""
    SELECT cells_per_degree, CAST(floor(latitude * cells_per_degree) AS INTEGER) AS cell_y,
           CAST(floor(longitude * cells_per_degree) AS INTEGER) AS cell_x, count(*) AS observations,
           count(*) FILTER (NOT on_ground) AS airborne, count(DISTINCT icao24) AS aircraft,
           max(altitude_m) FILTER (NOT on_ground) AS max_altitude_m
    FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM ({SILVER_SQL}) WHERE {ON_GLOBE_SQL})
    GROUP BY ALL
"""


def event_time_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic by event time rather than ingestion time."""
    return traffic.event_time_traffic(Extracts(spark, data_dir).silver())


EVENT_TIME_TRAFFIC_SQL = f"""
    SELECT hour_epoch, regiao_aprox, count(*) AS observations, count(DISTINCT icao24) AS aircraft,
           count(*) FILTER (NOT on_ground) AS airborne,
           count(*) FILTER (epoch(ingestion_ts) - 3600 >= hour_epoch) AS ingested_later,
           count(*) FILTER (epoch(ingestion_ts) < hour_epoch) AS ingested_earlier
    FROM (SELECT *, time_position - (time_position % 3600 + 3600) % 3600 AS hour_epoch FROM ({SILVER_SQL}))
    WHERE time_position IS NOT NULL GROUP BY ALL
"""
