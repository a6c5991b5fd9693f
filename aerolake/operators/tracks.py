"""Per-aircraft trajectory transformations.

A fix is a silver row with an ICAO address, a position time and valid coordinates. Addresses are matched
exactly, and the placeholder ``000000`` gets no special handling.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    try_add,
    unix_micros,
    when,
)

from aerolake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_to_date,
    is_valid_epoch,
)
from aerolake.functions.flight import MAX_SPEED_KMH, is_emergency
from aerolake.functions.geo import EARTH_RADIUS_KM, GLOBE, haversine_km
from aerolake.functions.numeric import floor_div
from aerolake.operators.sequences import (
    LANE_COLUMN,
    SLICE_COLUMN,
    RunRule,
    aggregate_partial_runs,
    aggregate_runs,
    merge_partial_runs,
    with_previous,
)
from aerolake.sources.scratch import materialize

# Maximum gap, in seconds, between consecutive fixes of a continuous track.
MAX_GAP_S = 1_800
MIN_JUMP_KM = 10.0


def filter_valid_fixes(silver: DataFrame) -> DataFrame:
    """Return silver rows that have an ICAO address, a position time and valid coordinates."""
    return silver.filter("icao24 IS NOT NULL AND time_position IS NOT NULL").filter(
        GLOBE.holds()
    )


def steps(positions: DataFrame, *columns: str, max_gap: int = MAX_GAP_S) -> DataFrame:
    """Add a ``previous`` struct with the aircraft's preceding position, if within ``max_gap`` seconds."""
    return with_previous(positions, ["icao24"], "time_position", columns, max_gap)


def is_jump(
    distance_km: Column,
    elapsed_s: Column,
    min_km: float = MIN_JUMP_KM,
    max_kmh: float = MAX_SPEED_KMH,
) -> Column:
    """Check whether a move exceeds both the position noise threshold and the maximum plausible speed."""
    return (distance_km > min_km) & (
        distance_km * SECONDS_PER_HOUR > elapsed_s * max_kmh
    )


def position_jumps(
    silver: DataFrame, min_km: float = MIN_JUMP_KM, max_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Find fixes implausibly far from the previous fix, e.g. due to decoding errors or shared addresses."""
    # Bound the lookback: after this long any point on Earth is reachable, so older fixes cannot produce a jump.
    max_lookback_s = math.ceil(math.pi * EARTH_RADIUS_KM / max_kmh * SECONDS_PER_HOUR)
    return (
        steps(
            filter_valid_fixes(silver), "latitude", "longitude", max_gap=max_lookback_s
        )
        .select(
            "icao24",
            "time_position",
            col("previous.time_position").alias("previous_time"),
            _step_km().alias("distance_km"),
        )
        .withColumn(
            "implied_kmh",
            col("distance_km")
            * SECONDS_PER_HOUR
            / expr("time_position - previous_time"),
        )
        .filter(
            is_jump(
                col("distance_km"),
                expr("time_position - previous_time"),
                min_km,
                max_kmh,
            )
        )
    )


def flight_legs(silver: DataFrame, max_gap: int = MAX_GAP_S) -> DataFrame:
    """Sessionize airborne fixes into one row per leg. A ground fix or a gap over ``max_gap`` ends a leg."""
    position_time = col("time_position")
    position = struct(position_time, "latitude", "longitude")
    measures = {
        "fixes": (F.sum, lit(1)),
        "first": (F.min, position),
        "last": (F.max, position),
        "named": (
            F.min,
            when(col("callsign").isNotNull(), struct(position_time, "callsign")),
        ),
        "max_altitude_m": (F.max, col("altitude_m")),
        "distance_km": (F.sum, col("step_km")),
    }
    legs = aggregate_runs(
        _with_step_distance(silver, max_gap), _leg_rule(max_gap), measures
    )
    return legs.filter("NOT on_ground").selectExpr(
        "icao24",
        "run_start AS start_time",
        "run_end AS end_time",
        "named.callsign AS callsign",
        "fixes",
        "first.latitude AS start_latitude",
        "first.longitude AS start_longitude",
        "last.latitude AS end_latitude",
        "last.longitude AS end_longitude",
        "max_altitude_m",
        "distance_km",
    )


def collect_leg_chunks(
    silver: DataFrame, *columns: str, max_gap: int = MAX_GAP_S
) -> DataFrame:
    """Collect each leg's fixes into arrays spanning at most one day.

    ``points`` holds the position time and the given ``columns`` of each fix in time order. ``columns``
    may include ``previous``, ``step_km`` and ``odometer_km`` as well as silver columns. Adding the chunk's
    ``offset_km`` to ``odometer_km`` gives the distance flown since the start of the leg. ``start_time``,
    ``fixes`` and ``distance_km`` describe the whole leg.

    The arrays are materialized in the partitions that build them. Only chunk metadata is shuffled to merge
    legs across midnight, so the fixes of an arbitrarily long leg are never collected in a single task.
    """
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    rule = _leg_rule(max_gap)
    slice_window = (
        Window.partitionBy("icao24", SLICE_COLUMN)
        .orderBy("time_position")
        .rowsBetween(*cumulative_frame)
    )
    fixes = _with_step_distance(silver, max_gap).withColumn(
        "odometer_km", F.sum("step_km").over(slice_window)
    )
    point = when(~col("on_ground"), struct("time_position", *columns))
    aggregates = [
        count("*").alias("fixes"),
        F.sum("step_km").alias("distance_km"),
        (F.sum("step_km") - F.max("odometer_km")).alias("offset_km"),
        sort_array(collect_list(point)).alias("points"),
    ]
    chunks = materialize(aggregate_partial_runs(fixes, rule, aggregates))

    leg_window = Window.partitionBy("icao24", LANE_COLUMN, "run_start")
    preceding_km = F.sum("distance_km").over(
        leg_window.orderBy("piece_start").rowsBetween(*cumulative_frame)
    ) - col("distance_km")
    leg_summary = struct(
        col("run_start").alias("start_time"),
        F.sum("fixes").over(leg_window).alias("fixes"),
        F.sum("distance_km").over(leg_window).alias("distance_km"),
        (col("offset_km") + preceding_km).alias("offset_km"),
    )
    chunk_metadata = merge_partial_runs(chunks.drop("points"), rule).filter(
        col(LANE_COLUMN).isNull() & ~col("on_ground")
    )
    multi_chunk_legs = (
        chunk_metadata.withColumn("leg", leg_summary)
        .filter("leg.fixes > fixes")
        .select("icao24", "piece_start", "leg")
    )
    single_chunk_summary = struct(
        col("piece_start").alias("start_time"), "fixes", "distance_km", "offset_km"
    )
    return (
        chunks.filter("NOT on_ground")
        .join(materialize(multi_chunk_legs), ["icao24", "piece_start"], "left")
        .withColumn("leg", coalesce("leg", single_chunk_summary))
        .select("icao24", "leg.*", "points")
    )


def daily_utilization(legs: DataFrame) -> DataFrame:
    """Aggregate legs started, airborne seconds and distance per aircraft and UTC date of position time.

    All legs are counted. Legs that cross midnight are prorated by time across their days, and single-fix legs
    contribute zero seconds. The date is null for invalid timestamps outside the years 1 to 9999.
    """
    # Use offsets from the midnight before the leg so that extreme timestamps cannot overflow.
    duration = expr("end_time - start_time")
    day_offset = col("day")
    start = pmod("start_time", lit(SECONDS_PER_DAY))
    end = start + duration
    airborne_s = least(end, (day_offset + 1) * SECONDS_PER_DAY) - greatest(
        start, day_offset * SECONDS_PER_DAY
    )
    shifted_start_time = try_add("start_time", day_offset * SECONDS_PER_DAY)
    return (
        legs.withColumn(
            "day",
            explode(
                sequence(lit(0), floor_div(greatest(end - 1, start), SECONDS_PER_DAY))
            ),
        )
        .groupBy(
            "icao24",
            when(
                is_valid_epoch(shifted_start_time), epoch_to_date(shifted_start_time)
            ).alias("flight_date"),
        )
        .agg(
            count_if(day_offset == 0).alias("legs"),
            F.sum(airborne_s).alias("airborne_s"),
            F.sum(col("distance_km") * airborne_s / greatest(duration, lit(1))).alias(
                "distance_km"
            ),
        )
    )


def callsign_history(silver: DataFrame) -> DataFrame:
    """Build each aircraft's callsign history as contiguous, non-overlapping validity intervals (SCD Type 2)."""
    with_callsign = silver.filter(
        "icao24 IS NOT NULL AND time_position IS NOT NULL AND callsign IS NOT NULL"
    )
    callsign_rule = RunRule(["icao24"], "time_position", same=["callsign"])
    return aggregate_runs(
        with_callsign, callsign_rule, {"observations": (F.sum, lit(1))}
    ).selectExpr(
        "icao24",
        "callsign",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "run_end AS last_seen",
        "observations",
    )


def region_transitions(silver: DataFrame, max_gap: int = MAX_GAP_S) -> DataFrame:
    """Aggregate daily transitions between regions. For same-region rows, ``total_seconds`` is dwell time."""
    return (
        steps(filter_valid_fixes(silver), "regiao_aprox", max_gap=max_gap)
        .filter("previous IS NOT NULL")
        .groupBy(
            "ingest_date",
            col("previous.regiao_aprox").alias("from_region"),
            col("regiao_aprox").alias("to_region"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("icao24").alias("aircraft"),
            F.sum(expr("time_position - previous.time_position")).alias(
                "total_seconds"
            ),
        )
    )


def region_crossings(positions: DataFrame, max_gap: int = MAX_GAP_S) -> DataFrame:
    """Return positions where the aircraft changed region. Expects one input row per aircraft and time."""
    return (
        steps(positions, "regiao_aprox", max_gap=max_gap)
        .filter("previous.regiao_aprox != regiao_aprox")
        .selectExpr(
            "icao24",
            "time_position",
            "previous.time_position AS previous_time",
            "previous.regiao_aprox AS from_region",
            "regiao_aprox AS to_region",
        )
    )


def resample(
    silver: DataFrame, interval_s: int = 300, max_gap: int = MAX_GAP_S
) -> DataFrame:
    """Resample tracks every ``interval_s`` seconds, interpolating linearly across gaps of up to ``max_gap``."""
    current_time = col("time_position")
    previous_time = col("previous.time_position")
    # Each fix generates the ticks in the interval (previous_time, current_time].
    last_tick_number = floor_div(current_time, interval_s)
    first_tick_number = coalesce(
        floor_div(previous_time, interval_s) + 1,
        when(current_time % interval_s == 0, last_tick_number),
    )
    tick_numbers = when(
        first_tick_number <= last_tick_number,
        sequence(first_tick_number, last_tick_number),
    )
    is_interpolated = col("tick") != current_time
    fraction = (col("tick") - previous_time) / (current_time - previous_time)

    def interpolate(name: str) -> Column:
        start = col(f"previous.{name}")
        end = col(name)
        return (
            when(is_interpolated, start + (end - start) * fraction)
            .otherwise(end)
            .alias(name)
        )

    measures = ("latitude", "longitude", "altitude_m")
    return (
        steps(filter_valid_fixes(silver), *measures, max_gap=max_gap)
        .withColumn("tick_number", explode(tick_numbers))
        .withColumn("tick", col("tick_number") * interval_s)
        .select(
            "icao24",
            "tick",
            *map(interpolate, measures),
            is_interpolated.alias("interpolated"),
        )
    )


def emergency_episodes(
    bronze: DataFrame, max_gap: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionize emergency squawks per aircraft and code. ``confirmed`` requires at least two collections."""
    emergency_squawks = (
        bronze.filter(col("icao24").isNotNull() & is_emergency(col("squawk")))
        .select("icao24", "squawk", unix_micros("ingestion_ts").alias("instant"))
        .distinct()
    )
    episode_rule = RunRule(
        ["icao24", "squawk"],
        "instant",
        max_gap=max_gap * MICROS_PER_SECOND,
        slice_length=SECONDS_PER_DAY * MICROS_PER_SECOND,
    )
    return aggregate_runs(
        emergency_squawks, episode_rule, {"collections": (F.sum, lit(1))}
    ).select(
        "icao24",
        "squawk",
        timestamp_micros("run_start").alias("first_seen"),
        timestamp_micros("run_end").alias("last_seen"),
        "collections",
        (col("collections") >= 2).alias("confirmed"),
    )


def _leg_rule(max_gap: int) -> RunRule:
    return RunRule(["icao24"], "time_position", same=["on_ground"], max_gap=max_gap)


def _with_step_distance(silver: DataFrame, max_gap: int) -> DataFrame:
    """Return valid fixes with ``step_km``: the distance from the previous fix in the same leg, or 0 if none."""
    within_leg = ~col("on_ground") & ~col("previous.on_ground")
    fix_pairs = steps(
        filter_valid_fixes(silver),
        "latitude",
        "longitude",
        "on_ground",
        max_gap=max_gap,
    )
    return fix_pairs.withColumn("step_km", when(within_leg, _step_km()).otherwise(0.0))


def _step_km() -> Column:
    return haversine_km(
        *map(col, ("previous.latitude", "previous.longitude", "latitude", "longitude"))
    )
