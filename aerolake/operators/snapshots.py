"""Data quality checks on the source feed, using parsed snapshots and their decoded states."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    posexplode_outer,
    row_number,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, IntegralType, StringType

from aerolake.functions import json_values
from aerolake.functions.clock import epoch_to_iso
from aerolake.functions.numeric import round_half_even, round_tenths_half_even
from aerolake.functions.text import truncate_label
from aerolake.operators.decode import (
    count_states,
    decode_states,
    explode_states,
    state_field,
)
from aerolake.operators.frames import union_with_label
from aerolake.schemas import STATE

_JSON_TYPES = {StringType: "string", BooleanType: "boolean", ArrayType: "array"}

# The index past the last field, plus sentinels to count empty arrays and malformed payloads in the same pass.
_EXTRA = len(STATE)
_EMPTY_ARRAY = -1
_MALFORMED = -2


def filter_airborne_with_position(states: DataFrame) -> DataFrame:
    """Keep decoded states that have a latitude and are not flagged ``on_ground``. A null flag counts as airborne."""
    return states.filter(_is_airborne(col("latitude"), col("on_ground")))


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's source time and its total, positioned and airborne state counts, without a shuffle.

    Counts are zero for a snapshot without states and null for a malformed one.
    """
    return snapshots.select(
        "snapshot_id",
        "well_formed",
        when(col("well_formed"), epoch_to_iso(col("api_time"))).alias("api_time_iso"),
        count_states().alias("states"),
        count_states(lambda state: state_field(state, "latitude").isNotNull()).alias(
            "with_position"
        ),
        count_states(_has_airborne_tokens).alias("airborne"),
    )


def top_countries(states: DataFrame, k: int = 5) -> DataFrame:
    """Return each snapshot's top ``k`` countries by count of states with a latitude. Ties go to the first seen."""
    rank_window = Window.partitionBy("snapshot_id").orderBy(
        desc("states"), "first_seen"
    )
    return (
        states.filter("latitude IS NOT NULL")
        .groupBy("snapshot_id", "origin_country")
        .agg(count("*").alias("states"), F.min("state_no").alias("first_seen"))
        .select(
            "snapshot_id",
            row_number().over(rank_window).alias("place"),
            "origin_country",
            "states",
        )
        .filter(col("place") <= k)
    )


def sample_airborne_states(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Return each snapshot's first ``k`` airborne states, with labels truncated and measures rounded half to even.

    Filtering within the payload array avoids a shuffle and skips fully decoding the other states.
    """
    sampled = snapshots.withColumn(
        "states", F.slice(F.filter("states", _has_airborne_tokens), 1, k)
    )
    return decode_states(sampled).select(
        "snapshot_id",
        col("state_no").alias("place"),
        "icao24",
        truncate_label(col("callsign"), 8, if_null="").alias("callsign"),
        truncate_label(col("origin_country"), 13, if_null="None").alias(
            "origin_country"
        ),
        round_half_even(col("baro_altitude")).alias("alt_m"),
        round_tenths_half_even(col("velocity") * 3.6).alias("vel_kmh"),
    )


def to_json_events(states: DataFrame) -> DataFrame:
    """Serialize each state as a JSON object with all 17 named fields, including nulls, for a message stream."""
    event = to_json(struct(*STATE.names), {"ignoreNullFields": "false"})
    return states.select("snapshot_id", "state_no", "icao24", event.alias("event"))


def probe_sections(snapshots: DataFrame) -> DataFrame:
    """Build a per-snapshot report with ``summary``, ``country``, ``sample`` and ``event`` sections.

    ``row_no`` numbers the rows within each section. The event is the payload's first state. Columns
    missing from a section are null.
    """
    first_states = decode_states(
        snapshots.withColumn("states", F.slice("states", 1, 1))
    )
    sections = {
        "summary": summarize_snapshots(snapshots).select(lit(1).alias("place"), "*"),
        "country": top_countries(decode_states(snapshots)),
        "sample": sample_airborne_states(snapshots),
        "event": to_json_events(first_states).withColumnRenamed("state_no", "place"),
    }
    report = union_with_label(sections, "section").withColumnRenamed("place", "row_no")
    key = ["snapshot_id", "section", "row_no"]
    return report.select(*key, *report.drop(*key).columns)


def payload_digests(raw_payloads: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each payload's UTF-8 bytes, for verifying a copy against its original."""
    return raw_payloads.select(
        "snapshot_id",
        "ingestion_ts",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_sha256"),
    )


def schema_drift(snapshots: DataFrame) -> DataFrame:
    """Count the state arrays in which each field is missing, null or of an unexpected JSON type.

    A final row, ``extra``, counts the arrays with more elements than the schema has fields. Every row also
    reports the number of ``malformed_payloads``, which could not be checked.
    """
    field_index = col("place")
    counts = struct("present", "nulls", "mistyped")

    def get_count(index: Column | int, metric: str) -> Column:
        return coalesce(col("by_place")[index][metric], lit(0))

    checked_count = get_count(_EMPTY_ARRAY, "present") + get_count(0, "present")
    return (
        _count_elements(snapshots)
        .agg(
            map_from_entries(collect_list(struct(field_index, counts))).alias(
                "by_place"
            )
        )
        .select(
            "by_place",
            posexplode(lit([*STATE.names, "extra"])).alias("place", "field_name"),
        )
        .select(
            (field_index + 1).alias("field_no"),
            "field_name",
            checked_count.alias("checked"),
            when(field_index == _EXTRA, 0)
            .otherwise(checked_count - get_count(field_index, "present"))
            .alias("missing"),
            get_count(field_index, "nulls").alias("nulls"),
            get_count(field_index, "mistyped").alias("mistyped"),
            get_count(_MALFORMED, "present").alias("malformed_payloads"),
        )
        .withColumn("passed", expr("missing = 0 AND mistyped = 0"))
    )


def _count_elements(snapshots: DataFrame) -> DataFrame:
    """Count present, null and mistyped elements per state array index (``place``), in at most twenty rows."""
    field_index = col("place")
    actual_type = col("kind")
    expected_types = lit(
        [_JSON_TYPES.get(type(field.dataType), "number") for field in STATE]
    )
    integer_indices = [
        index
        for index, field in enumerate(STATE)
        if isinstance(field.dataType, IntegralType)
    ]
    has_fraction = col("token").try_cast("double") % 1 != 0
    is_mistyped = (actual_type != get(expected_types, field_index)) | (
        field_index.isin(integer_indices) & has_fraction
    )
    status = (
        when(field_index == _EXTRA, "mistyped")
        .when(actual_type == "null", "null")
        .when(is_mistyped, "mistyped")
    )
    sentinel_index = when(col("well_formed"), _EMPTY_ARRAY).otherwise(_MALFORMED)
    return (
        explode_states(snapshots, keep_empty=True)
        .filter("state IS NOT NULL OR NOT well_formed")
        .select("well_formed", posexplode_outer("state").alias("place", "token"))
        .filter(field_index.isNull() | (field_index <= _EXTRA))
        .withColumn("kind", json_values.json_type(col("token")))
        .select(
            coalesce(field_index, sentinel_index).alias("place"),
            status.alias("verdict"),
        )
        .groupBy(field_index)
        .agg(
            count("*").alias("present"),
            count_if(col("verdict") == "null").alias("nulls"),
            count_if(col("verdict") == "mistyped").alias("mistyped"),
        )
    )


def _is_airborne(latitude: Column, on_ground: Column) -> Column:
    return latitude.isNotNull() & ~coalesce(on_ground, lit(False))


def _has_airborne_tokens(state: Column) -> Column:
    return _is_airborne(state_field(state, "latitude"), state_field(state, "on_ground"))
