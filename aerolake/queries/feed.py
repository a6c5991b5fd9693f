"""Queries that decode, ingest, archive and validate the landed feed snapshots."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.geo import COLLECTION_BOX
from aerolake.operators import snapshots
from aerolake.operators.decode import (
    decode_states,
    parse_snapshots,
    add_partition_columns,
)
from aerolake.plans.archive import (
    archive_snapshots,
    check_feed_schema,
    probe_feed,
    replay_archive,
    report_on_feed,
)
from aerolake.plans.collect import collect_snapshots, ledger_table
from aerolake.queries.extracts import Extracts
from aerolake.schemas import STATE
from aerolake.sources.landing import read_landing
from aerolake.sources.scratch import scratch_folder


def _number_sql(expr: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def _integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return (
        f"CASE WHEN {_number_sql(expr)} % 1 = 0 THEN TRY_CAST({expr} AS {sql_type}) END"
    )


def _boolean_sql(expr: str) -> str:
    return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"


INGESTION_HOUR_SQL = """
    CAST(make_timestamp(epoch_us(ingestion_ts)) AS DATE) AS ingest_date,
    strftime(make_timestamp(epoch_us(ingestion_ts)), '%H') AS hour
"""

PARSED_SNAPSHOTS_SQL = f"""
    SELECT snapshot_id, ingestion_ts, {INGESTION_HOUR_SQL}, payload, well_formed,
           CASE WHEN well_formed THEN {_integer_sql("(doc ->> '$.time')")} END AS api_time,
           CASE WHEN well_formed THEN json_extract(doc, '$.states[*]') END AS arrays
    FROM (
        SELECT *, coalesce(
            json_type(doc) = 'OBJECT'
            AND coalesce(json_type(doc, '$.states'), 'NULL') IN ('NULL', 'ARRAY')
            AND len(list_filter(json_type(doc, '$.states[*]'), lambda kind: kind <> 'ARRAY')) = 0,
            false) AS well_formed
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM landed_snapshots)
    )
"""

STATE_ARRAYS_SQL = f"""
    SELECT * EXCLUDE (payload, well_formed, arrays),
           CAST(generate_subscripts(arrays, 1) AS INTEGER) AS state_no, unnest(arrays) AS s
    FROM ({PARSED_SNAPSHOTS_SQL})
"""

DECODED_STATES_SQL = rf"""
    SELECT snapshot_id, state_no,
           s ->> 0 AS icao24,
           CASE WHEN json_type(s, '$[1]') = 'VARCHAR' THEN regexp_replace(
               s ->> 1, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') END AS callsign,
           s ->> 2 AS origin_country,
           {_integer_sql("(s ->> 3)")} AS time_position,
           {_integer_sql("(s ->> 4)")} AS last_contact,
           {_number_sql("(s ->> 5)")} AS longitude,
           {_number_sql("(s ->> 6)")} AS latitude,
           {_number_sql("(s ->> 7)")} AS baro_altitude,
           {_boolean_sql("(s ->> 8)")} AS on_ground,
           {_number_sql("(s ->> 9)")} AS velocity,
           {_number_sql("(s ->> 10)")} AS true_track,
           {_number_sql("(s ->> 11)")} AS vertical_rate,
           {_number_sql("(s ->> 13)")} AS geo_altitude,
           s ->> 14 AS squawk,
           {_boolean_sql("(s ->> 15)")} AS spi,
           {_integer_sql("(s ->> 16)", "INTEGER")} AS position_source,
           api_time, ingestion_ts, ingest_date, hour
    FROM ({STATE_ARRAYS_SQL})
"""


def _read_decoded_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_states(parse_snapshots(Extracts(spark, data_dir).landed()))


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion hour, parse status, API time and state count of each landed JSON snapshot."""
    landed_df = read_landing(spark, Extracts(spark, data_dir).landing_folder())
    return parse_snapshots(add_partition_columns(landed_df)).selectExpr(
        "snapshot_id",
        "ingest_date",
        "hour",
        "well_formed",
        "api_time",
        "bigint(array_size(states)) AS states",
    )


SNAPSHOT_SCAN_SQL = f"""
    SELECT snapshot_id, ingest_date, hour, well_formed, api_time, len(arrays) AS states
    FROM ({PARSED_SNAPSHOTS_SQL})
"""


def state_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each state into a typed row with its snapshot ID and its index in that snapshot."""
    return (
        _read_decoded_states(spark, data_dir)
        .select("snapshot_id", "state_no", *STATE.names, "api_time")
        .drop("sensors")
    )


STATE_DECODE_SQL = (
    f"SELECT * EXCLUDE (ingestion_ts, ingest_date, hour) FROM ({DECODED_STATES_SQL})"
)


def airborne_positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded states that have a latitude and are not flagged as on the ground."""
    return snapshots.filter_airborne_with_position(state_decode(spark, data_dir))


AIRBORNE_POSITIONED_SQL = (
    f"FROM ({STATE_DECODE_SQL}) WHERE latitude IS NOT NULL AND on_ground IS NOT TRUE"
)


def collect_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed snapshots and return the resulting bronze table."""
    extracts = Extracts(spark, data_dir)
    bronze = extracts.empty_lake().bronze
    collect_snapshots(spark, extracts.landing_folder(), str(bronze.location))
    return bronze.read_or_empty()


COLLECTED_BRONZE_SQL = (
    f"SELECT * EXCLUDE (snapshot_id, state_no) FROM ({DECODED_STATES_SQL})"
)


def collect_within_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the states inside the bounding box and return the ingestion log."""
    extracts = Extracts(spark, data_dir)
    bronze = extracts.empty_lake().bronze
    collect_snapshots(
        spark, extracts.landing_folder(), str(bronze.location), box=COLLECTION_BOX
    )
    return ledger_table(bronze).read_or_empty()


BOXED_COLLECTION_LOG_SQL = f"""
    SELECT snapshot_id, ingestion_ts, well_formed, count(state_no) AS states,
           count(state_no) - count(inside) AS no_position,
           count(*) FILTER (NOT inside) AS outside, count(*) FILTER (inside) AS stored,
           count(*) FILTER (inside AND NOT on_ground) AS airborne
    FROM ({PARSED_SNAPSHOTS_SQL}) LEFT JOIN (
        SELECT snapshot_id, state_no, on_ground, CASE WHEN latitude + longitude IS NOT NULL
               THEN latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -34 END AS inside
        FROM ({DECODED_STATES_SQL})
    ) USING (snapshot_id)
    GROUP BY snapshot_id, ingestion_ts, well_formed
"""


def raw_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and digest of each payload after a round trip through the raw archive."""
    archive_path = str(scratch_folder(spark) / "archive")
    archive_snapshots(Extracts(spark, data_dir).landed(), archive_path)
    return snapshots.payload_digests(replay_archive(spark, archive_path))


PAYLOAD_DIGESTS_SQL = """
    SELECT snapshot_id, ingestion_ts, strlen(payload) AS payload_bytes, sha256(payload) AS payload_sha256
    FROM landed_snapshots
"""


def probe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's API time and state counts: total, with a position and airborne."""
    return probe_feed(
        spark,
        Extracts(spark, data_dir).landing_folder(),
        str(scratch_folder(spark) / "archive"),
    )


SNAPSHOT_SUMMARY_SQL = f"""
    SELECT snapshot_id, well_formed,
           CASE WHEN api_time <> 0 AND api_time BETWEEN -62135596800 AND 253402300799
                THEN strftime(make_timestamp(api_time * 1000000), '%Y-%m-%dT%H:%M:%S+00:00')
                WHEN well_formed THEN '?' END AS api_time_iso,
           len(arrays) AS states,
           CASE WHEN well_formed THEN coalesce(located, 0) END AS with_position,
           CASE WHEN well_formed THEN coalesce(flying, 0) END AS airborne
    FROM ({PARSED_SNAPSHOTS_SQL})
    LEFT JOIN (
        SELECT snapshot_id, count(latitude) AS located, count(latitude) FILTER (on_ground IS NOT TRUE) AS flying
        FROM ({DECODED_STATES_SQL}) GROUP BY ALL
    ) USING (snapshot_id)
"""


def top_countries_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent countries of registration in each snapshot."""
    return snapshots.top_countries(_read_decoded_states(spark, data_dir))


TOP_COUNTRIES_SNAPSHOT_SQL = f"""
    SELECT snapshot_id,
           CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY count(*) DESC, min(state_no)) AS INTEGER)
               AS place,
           origin_country, count(*) AS states
    FROM ({DECODED_STATES_SQL}) WHERE latitude IS NOT NULL
    GROUP BY snapshot_id, origin_country QUALIFY place <= 5
"""


def snapshot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five airborne aircraft in each snapshot."""
    return snapshots.sample_airborne_states(
        parse_snapshots(Extracts(spark, data_dir).landed())
    )


SNAPSHOT_SAMPLE_SQL = f"""
    SELECT snapshot_id, CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY state_no) AS INTEGER) AS place,
           icao24, left(coalesce(callsign, ''), 8) AS callsign,
           left(coalesce(origin_country, 'None'), 13) AS origin_country,
           round_even(baro_altitude, 0) AS alt_m, CAST(printf('%.1f', velocity * 3.6) AS DOUBLE) AS vel_kmh
    FROM ({AIRBORNE_POSITIONED_SQL}) QUALIFY place <= 5
"""


def state_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each state as a self-describing JSON event."""
    return snapshots.to_json_events(_read_decoded_states(spark, data_dir))


def probe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed report: each snapshot's summary, top countries, airborne sample and an example event."""
    return report_on_feed(
        spark,
        Extracts(spark, data_dir).landing_folder(),
        str(scratch_folder(spark) / "archive"),
    )


def check_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift as counts of missing, null, mistyped and extra elements per state field."""
    drift_df, _malformed = check_feed_schema(Extracts(spark, data_dir).landed())
    return drift_df


PAYLOAD_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT field_no, json_type(s, '$[' || (field_no - 1) || ']') AS kind,
               TRY_CAST(s ->> ('$[' || (field_no - 1) || ']') AS DOUBLE) AS number
        FROM (SELECT s, unnest(range(1, 19)) AS field_no FROM ({STATE_ARRAYS_SQL}))
    ), tallies AS (
        SELECT field_no, count(*) AS checked,
               count(*) FILTER (field_no < 18 AND kind IS NULL) AS missing,
               count(*) FILTER (field_no < 18 AND kind = 'NULL') AS nulls,
               count(kind) FILTER (field_no = 18 OR kind <> 'NULL' AND NOT CASE
                   WHEN field_no IN (1, 2, 3, 15) THEN kind = 'VARCHAR'
                   WHEN field_no IN (9, 16) THEN kind = 'BOOLEAN'
                   WHEN field_no = 13 THEN kind = 'ARRAY'
                   ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (field_no NOT IN (4, 5, 17) OR number % 1 = 0)
               END) AS mistyped
        FROM cells GROUP BY ALL
    )
    SELECT CAST(field_no AS INTEGER) AS field_no, {[*STATE.names, "extra"]}[field_no] AS field_name,
           coalesce(checked, 0) AS checked, coalesce(missing, 0) AS missing, coalesce(nulls, 0) AS nulls,
           coalesce(mistyped, 0) AS mistyped, coalesce(missing + mistyped, 0) = 0 AS passed
    FROM range(1, 19) AS fields(field_no) LEFT JOIN tallies USING (field_no)
"""
