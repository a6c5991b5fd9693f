"""Estimate an airborne aircraft's time to landing from its current fix alone.

The model is a lookup table of median time to landing for increasingly specific groups: first by altitude and
vertical rate, then by position and heading, which imply the destination on a regular route. A prediction
starts at the global median and is blended with each level's median, weighted by the group's number of fixes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from aerolake.functions.numeric import clamp
from aerolake.operators.quantiles import exact_percentiles
from aerolake.operators.tracks import filter_valid_fixes, collect_leg_chunks, steps

_INPUTS = ("latitude", "longitude", "altitude_m", "rumo_graus", "taxa_vertical_ms")
_LEG_KEY = ["icao24", "start_time"]

# (position, heading) bin widths in degrees, from coarse to fine.
_ROUTE_GRIDS = ((6, 45), (3, 20), (1, 10))
# Prior strength: with this many fixes, a group's median has the same weight as the coarser estimate.
_PRIOR_FIXES = 8
_LEVEL_FLIGHT_MS = 2.0


def label_airborne_fixes(silver: DataFrame) -> DataFrame:
    """Label each leg's fixes with ``landing_time`` and ``actual_s`` (seconds to landing), excluding address 000000.

    A leg's landing is the ground fix that immediately follows it. Both columns are null if there is none.
    """
    silver = silver.filter("icao24 != '000000'")
    chunks = collect_leg_chunks(silver, *_INPUTS)
    touchdowns = steps(filter_valid_fixes(silver), "on_ground").filter(
        "on_ground AND NOT previous.on_ground"
    )
    landings = chunks.selectExpr(
        *_LEG_KEY, "element_at(points, -1).time_position AS last_time"
    ).join(
        touchdowns.selectExpr(
            "icao24",
            "previous.time_position AS last_time",
            "time_position AS landing_time",
        ),
        ["icao24", "last_time"],
    )
    airborne_fixes = chunks.join(landings, _LEG_KEY, "left").select(
        "icao24", "landing_time", inline("points")
    )
    return airborne_fixes.withColumn("actual_s", expr("landing_time - time_position"))


def train(labelled_fixes: DataFrame) -> DataFrame:
    """Compute the ``fixes`` count and exact ``median_s`` per ``level`` and ``situation``. Level 0 is global."""
    group_keys = posexplode(array(lit(0).cast("long"), *_level_keys())).alias(
        "level", "situation"
    )
    # Taking the 50th percentile in both sort directions gives the two middle values, whose mean is the median.
    exploded = labelled_fixes.select(group_keys, "actual_s").selectExpr(
        "*", "explode(array(1, -1)) AS direction"
    )
    middle_values = exact_percentiles(
        exploded.withColumn("signed", expr("actual_s * direction")),
        ["level", "situation", "direction"],
        "signed",
        {"middle": 50},
        {"fixes": (F.sum, col("occurrences"))},
    )
    return middle_values.groupBy("level", "situation").agg(
        F.max("fixes").alias("fixes"), expr("avg(middle * direction) AS median_s")
    )


def predict(airborne_fixes: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``baseline_s`` (global median) and ``predicted_s``. Return no rows if the training data had no landings."""
    global_stats = model.filter("level = 0").first()
    baseline = lit(global_stats and global_stats.median_s).cast("double")
    scored = airborne_fixes.filter(baseline.isNotNull()).withColumns(
        {"baseline_s": baseline, "predicted_s": baseline}
    )
    smoothed_estimate = expr(
        f"(fixes * median_s + {_PRIOR_FIXES} * predicted_s) / (fixes + {_PRIOR_FIXES})"
    )
    for level, join_key in enumerate(_level_keys(), start=1):
        medians = model.filter(col("level") == level).drop("level")
        # Clamping limits level 1 to under a thousand groups, so broadcast it to avoid shuffling all fixes.
        joined = scored.join(
            broadcast(medians) if level == 1 else medians,
            join_key == col("situation"),
            "left",
        )
        scored = joined.withColumn(
            "predicted_s", coalesce(smoothed_estimate, "predicted_s")
        ).select(*scored.columns)
    return scored


def mean_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error, in seconds, of the baseline and the model on labelled fixes."""
    return predictions.selectExpr(
        "count(actual_s) AS test_rows",
        "avg(abs(baseline_s - actual_s)) AS baseline_error_s",
        "avg(abs(predicted_s - actual_s)) AS model_error_s",
    )


def _level_keys() -> list[Column]:
    """Return a hash key per level. Nulls get their own bin, and route levels key descents by altitude only."""
    vertical_rate = col("taxa_vertical_ms")
    altitude_bin = floor(clamp(col("altitude_m"), -1, 15_000) / 750)
    is_descending = vertical_rate < -_LEVEL_FLIGHT_MS
    vertical_bins = [
        altitude_bin,
        floor(clamp(vertical_rate, -20, 20) / _LEVEL_FLIGHT_MS),
    ]
    levels = [vertical_bins]
    for position_degrees, heading_degrees in _ROUTE_GRIDS:
        route_bins = [
            floor(col(axis) / position_degrees) for axis in ("latitude", "longitude")
        ]
        route_bins.append(floor(pmod("rumo_graus", lit(360)) / heading_degrees))
        levels.append(
            [when(is_descending, altitude_bin).otherwise(part) for part in route_bins]
            + [is_descending]
        )
    return [
        xxhash64(*(coalesce(part.cast("long"), lit(-1_000)) for part in parts))
        for parts in levels
    ]
