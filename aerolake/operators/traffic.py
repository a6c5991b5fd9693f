"""Traffic analyses over silver. Aircraft counts are exact distinct counts of non-null ICAO addresses.

All window functions run on pre-aggregated rows, never directly on silver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    get,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    sort_array,
    struct,
    try_multiply,
    unix_seconds,
    when,
)

from aerolake.functions.clock import SECONDS_PER_HOUR
from aerolake.functions.geo import GLOBE, grid_index
from aerolake.functions.numeric import floor_div
from aerolake.functions.text import operator_code
from aerolake.operators.frames import share_of_total
from aerolake.sources.scratch import materialize


def traffic_cube(silver: DataFrame) -> DataFrame:
    """Compute totals and exact distinct aircraft counts for every grouping of date, region and country.

    ``level`` is the grouping ID: bits 4, 2 and 1 are set when date, region and country are rolled up. Rows are
    pre-aggregated per aircraft at the finest grain before the cube expands them eightfold.
    """
    dimensions = ["ingest_date", "regiao_aprox", "origin_country"]
    return (
        silver.groupBy(*dimensions, "icao24")
        .agg(_count_observations(), _count_airborne())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("observations").alias("observations"),
            F.sum("airborne").alias("airborne"),
            _count_distinct_aircraft(),
        )
        .select("level", *dimensions, "observations", "airborne", "aircraft")
    )


def daily_peak_hours(silver: DataFrame) -> DataFrame:
    """Find each region's daily peak hour by aircraft count (earliest on ties) and its share of observations."""
    daily_keys = ["ingest_date", "regiao_aprox"]
    hourly_and_daily_totals = (
        silver.groupBy(*daily_keys, "hour", "icao24")
        .agg(_count_observations())
        .groupingSets([[*daily_keys, "hour"], daily_keys], *daily_keys, "hour")
        .agg(F.sum("observations").alias("observations"), _count_distinct_aircraft())
    )
    is_daily_total = col("hour").isNull()
    peak = F.min(
        when(
            ~is_daily_total,
            struct(-col("aircraft"), "hour", "aircraft", "observations"),
        )
    )
    total = F.max(when(is_daily_total, struct("aircraft", "observations")))
    return hourly_and_daily_totals.groupBy(*daily_keys).agg(
        peak["hour"].alias("peak_hour"),
        peak["aircraft"].alias("peak_aircraft"),
        total["aircraft"].alias("day_aircraft"),
        (peak["observations"] / total["observations"]).alias("peak_share"),
    )


def rolling_active_aircraft(silver: DataFrame, window_days: int = 7) -> DataFrame:
    """Count daily, rolling ``window_days``, cumulative and new aircraft per region and calendar date.

    To avoid a distinct count per window, each sighting emits a +1 delta, then a -1 delta when it expires
    or the aircraft is seen again. Running sums of the deltas give exact counts.
    """
    date = col("ingest_date")
    aircraft_window = Window.partitionBy("regiao_aprox", "icao24").orderBy(date)
    has_address = col("icao24").isNotNull()
    daily_deltas = materialize(
        silver.select("regiao_aprox", "icao24", date)
        .distinct()
        .select(
            "regiao_aprox",
            date,
            has_address.cast("int").alias("known"),
            (has_address & lag(date).over(aircraft_window).isNull())
            .cast("int")
            .alias("new"),
            least(lead(date).over(aircraft_window), date_add(date, window_days)).alias(
                "expiry"
            ),
        )
        .selectExpr(
            "regiao_aprox",
            "stack(2, ingest_date, known, new, known, expiry, NULL, 0, -known) AS (ingest_date, seen, new, change)",
        )
        .groupBy("regiao_aprox", date)
        .agg(*(F.sum(name).alias(name) for name in ("seen", "new", "change")))
    )
    calendar = (
        daily_deltas.filter("seen IS NOT NULL")
        .agg(
            collect_set("regiao_aprox").alias("regions"),
            sequence(F.min(date), F.max(date)).alias("dates"),
        )
        .select(explode("regions").alias("regiao_aprox"), "dates")
        .select("regiao_aprox", explode("dates").alias("ingest_date"))
    )
    cumulative_window = Window.partitionBy("regiao_aprox").orderBy(date)
    return (
        calendar.join(daily_deltas, ["regiao_aprox", "ingest_date"], "left")
        .fillna(0)
        .select(
            "regiao_aprox",
            date,
            col("seen").alias("active_1d"),
            F.sum("change").over(cumulative_window).alias(f"active_{window_days}d"),
            F.sum("new").over(cumulative_window).alias("seen_so_far"),
            col("new").alias("new_aircraft"),
        )
    )


def country_share_trend(silver: DataFrame) -> DataFrame:
    """Rank countries by aircraft count per date, including their rank on the previous date with data."""
    rank_window = Window.partitionBy("ingest_date").orderBy(desc("aircraft"))
    ranked = materialize(
        silver.groupBy("ingest_date", "origin_country")
        .agg(_count_distinct_aircraft(), _count_observations())
        .withColumns(
            {
                "share": share_of_total("observations", "ingest_date"),
                "place": rank().over(rank_window),
            }
        )
    )
    calendar = (
        ranked.agg(sort_array(collect_set("ingest_date")).alias("dates"))
        .select("dates", posexplode("dates").alias("number", "ingest_date"))
        .select("ingest_date", get("dates", col("number") - 1).alias("previous_date"))
    )
    country_window = Window.partitionBy("origin_country").orderBy("ingest_date")
    has_previous_rank = lag("ingest_date").over(country_window) == col("previous_date")
    return ranked.join(calendar, "ingest_date", "left").select(
        *ranked.columns,
        when(has_previous_rank, lag("place").over(country_window)).alias(
            "previous_place"
        ),
    )


def operator_ranking(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return each region's top ``k`` operators by aircraft, then observations, out of at most 26^3 codes."""
    rank_window = Window.partitionBy("regiao_aprox").orderBy(
        desc("aircraft"), desc("observations"), "operator"
    )
    return (
        silver.withColumn("operator", operator_code(col("callsign")))
        .filter("operator IS NOT NULL")
        .groupBy("regiao_aprox", "operator")
        .agg(_count_distinct_aircraft(), _count_observations())
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "share": share_of_total("observations", "regiao_aprox"),
            }
        )
        .filter(col("place") <= k)
        .select(
            "regiao_aprox", "place", "operator", "aircraft", "observations", "share"
        )
    )


def altitude_bands(
    silver: DataFrame, band_m: int = 1_000, rate_threshold: float = 1.0
) -> DataFrame:
    """Aggregate airborne traffic per region and altitude band.

    Vertical rates within ``rate_threshold`` m/s of zero count as level flight.
    """
    band = try_multiply(floor_div(floor("altitude_m"), band_m), lit(band_m))
    vertical_rate = col("taxa_vertical_ms")
    return (
        silver.filter("NOT on_ground")
        .groupBy("regiao_aprox", band.alias("band_m"))
        .agg(
            _count_observations(),
            _count_distinct_aircraft(),
            count_if(vertical_rate > rate_threshold).alias("climbing"),
            count_if(vertical_rate < -rate_threshold).alias("descending"),
            avg("velocidade_kmh").alias("mean_speed_kmh"),
        )
    )


def density_grid(
    silver: DataFrame, resolutions: tuple[int, ...] = (1, 4, 16)
) -> DataFrame:
    """Build a heat map of traffic per occupied grid cell at each resolution, given in cells per degree."""
    resolution = col("cells_per_degree")
    return (
        silver.filter(GLOBE.holds())
        .withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .groupBy(
            resolution,
            grid_index(col("latitude"), resolution).alias("cell_y"),
            grid_index(col("longitude"), resolution).alias("cell_x"),
        )
        .agg(
            _count_observations(),
            _count_airborne(),
            _count_distinct_aircraft(),
            F.max(when(~col("on_ground"), col("altitude_m"))).alias("max_altitude_m"),
        )
    )


def event_time_traffic(silver: DataFrame) -> DataFrame:
    """Aggregate hourly traffic by event time, counting rows that the ingestion-time facts put in another hour."""
    event_hour = floor_div(col("time_position"), SECONDS_PER_HOUR)
    ingestion_hour = floor_div(unix_seconds("ingestion_ts"), SECONDS_PER_HOUR)
    return (
        silver.filter("time_position IS NOT NULL")
        .groupBy(
            try_multiply(event_hour, lit(SECONDS_PER_HOUR)).alias("hour_epoch"),
            "regiao_aprox",
        )
        .agg(
            _count_observations(),
            _count_distinct_aircraft(),
            _count_airborne(),
            count_if(ingestion_hour > event_hour).alias("ingested_later"),
            count_if(ingestion_hour < event_hour).alias("ingested_earlier"),
        )
    )


def _count_observations() -> Column:
    return count("*").alias("observations")


def _count_distinct_aircraft() -> Column:
    return count_distinct("icao24").alias("aircraft")


def _count_airborne() -> Column:
    return count_if(~col("on_ground")).alias("airborne")
