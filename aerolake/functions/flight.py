"""Unit conversions and heuristics for aircraft measurements."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from aerolake.functions.numeric import round_half_away

# Transponder codes for hijack, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")

# Maximum plausible ground speed for a civil aircraft, including tailwind.
MAX_SPEED_KMH = 1_500.0


def speed_kmh(metres_per_second: Column) -> Column:
    """Convert m/s to km/h, rounded to one decimal. Uses tenths because 3.6 is not exact as a double."""
    return round_half_away(metres_per_second * 36) / 10


def infer_on_ground(velocity: Column, altitude: Column) -> Column:
    """Infer the on-ground flag: under 1 m/s and at or below sea level. Nulls are treated as 0."""
    zero = lit(0.0)
    return (coalesce(velocity, zero) < 1) & (coalesce(altitude, zero) <= 0)


def impute_ground_flag(
    reported_flag: Column, velocity: Column, altitude: Column
) -> Column:
    """Return the reported on-ground flag, falling back to ``infer_on_ground``. The result is never null."""
    return coalesce(reported_flag, infer_on_ground(velocity, altitude))


def is_emergency(squawk: Column) -> Column:
    """Check whether a transponder code exactly matches an emergency code."""
    return squawk.isin(*EMERGENCY_SQUAWKS)
