"""Decode landed payloads into typed states, entirely in the JVM and without a shuffle.

A payload is ``{"time": epoch seconds, "states": [[17 values], ...]}``. The inner arrays mix types, so
they are parsed into tokens (see ``json_values``) and cast field by field.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from aerolake.functions import json_values
from aerolake.functions.clock import utc_date, utc_hour
from aerolake.functions.text import strip_blanks
from aerolake.schemas import BRONZE, LONG, STATE

# Spark stops parsing after the first JSON value. Wrapping the payload in an array, followed by a sentinel,
# lets it detect trailing text. The payload's own keys are prefixed with the space that marks strings.
_BEFORE = '{"answers":['
_AFTER = ',{"end":true}]}'
_WRAPPER_SCHEMA = "answers array<struct<` time`: string, ` states`: array<array<string>>, end: boolean>>, fault string"


def parse_snapshots(raw_snapshots: DataFrame) -> DataFrame:
    """Parse landed snapshots, adding ``well_formed``, ``api_time`` and ``states`` (arrays of tokens).

    A payload is well-formed if it is a JSON object whose ``states`` is missing, null or an array of
    arrays. The output ``states`` is null if and only if the payload is malformed.
    """
    wrapped = concat(
        lit(_BEFORE), json_values.mark_strings(col("payload")), lit(_AFTER)
    )
    parsed = from_json(
        wrapped,
        _WRAPPER_SCHEMA,
        {**json_values.STRICT_JSON, "columnNameOfCorruptRecord": "fault"},
    )
    response = get("parsed.answers", 0)
    sentinel = get("parsed.answers", 1)["end"]
    states = coalesce(response[" states"], array())
    well_formed = (
        col("parsed.fault").isNull()
        & sentinel
        & response.isNotNull()
        & forall(states, isnotnull)
    )
    return (
        raw_snapshots.withColumn("parsed", parsed)
        .withColumn("well_formed", coalesce(well_formed, lit(False)))
        .select(
            *raw_snapshots.columns,
            "well_formed",
            when(
                col("well_formed"), json_values.cast_token(response[" time"], LONG)
            ).alias("api_time"),
            when(col("well_formed"), states).alias("states"),
        )
    )


def explode_states(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per ``state`` (an array of tokens), with its 1-based payload position as ``state_no``.

    With ``keep_empty``, a snapshot without states produces one row in which both columns are null.
    """
    passthrough_cols = [
        name for name in snapshots.columns if name not in ("payload", "states")
    ]
    # Exploding a bare column makes Spark infer a filter, which re-evaluates the whole parse expression.
    states = coalesce("states", array())
    explode = posexplode_outer if keep_empty else posexplode
    exploded = snapshots.select(
        *passthrough_cols, explode(states).alias("state_no", "state")
    )
    return exploded.withColumn("state_no", col("state_no") + 1)


def state_field(state: Column, name: str) -> Column:
    """Extract a typed field from a state's tokens. Returns null if the element is missing or cannot be cast."""
    token = get(state, STATE.names.index(name))
    if name == "callsign":
        return when(json_values.is_string(token), strip_blanks(token))
    return json_values.cast_token(token, STATE[name].dataType)


def count_states(condition: Callable[[Column], Column] | None = None) -> Column:
    """Count a parsed snapshot's states whose tokens satisfy ``condition``. Returns null for a malformed snapshot."""
    return array_size(F.filter("states", condition) if condition else "states").cast(
        "long"
    )


def decode_states(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots as ``explode_states`` does, replacing the tokens with the 17 typed fields."""
    fields = {name: state_field(col("state"), name) for name in STATE.names}
    return explode_states(snapshots).withColumns(fields).drop("state")


def add_partition_columns(df: DataFrame) -> DataFrame:
    """Add ``ingest_date`` and ``hour``, the UTC date and hour of each row's ``ingestion_ts``."""
    ingestion_ts = col("ingestion_ts")
    return df.withColumns(
        {"ingest_date": utc_date(ingestion_ts), "hour": utc_hour(ingestion_ts)}
    )


def to_bronze(snapshots: DataFrame) -> DataFrame:
    """Convert parsed snapshots to bronze rows. Duplicates and states without a position are kept."""
    return decode_states(add_partition_columns(snapshots)).select(*BRONZE.names)
