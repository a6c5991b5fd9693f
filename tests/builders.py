"""Test data builders. All aircraft, callsigns and places in the tests are synthetic."""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolake import schemas
from aerolake.operators.silver import to_silver

DAY = 86_400
# Sunday 2024-01-07 at 00:00 UTC.
MIDNIGHT = 1_704_585_600


def to_utc_datetime(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.UTC)


def date(day_offset: int = 0) -> dt.date:
    return to_utc_datetime(MIDNIGHT + day_offset * DAY).date()


def make_state(
    icao24="e40001", time=MIDNIGHT, ingested=MIDNIGHT + 5, **overrides
) -> dict:
    """Build a state vector for a cruising aircraft, for the bronze or event schema, with ``overrides`` applied."""
    ingestion_ts = to_utc_datetime(ingested)
    return {
        "icao24": icao24,
        "callsign": "AAA100",
        "origin_country": "Valdoria",
        "time_position": time,
        "last_contact": time,
        "longitude": -46.5,
        "latitude": -23.5,
        "baro_altitude": 10_000.0,
        "on_ground": False,
        "velocity": 250.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "sensors": None,
        "geo_altitude": 10_030.0,
        "squawk": "0123",
        "spi": False,
        "position_source": 0,
        "api_time": int(ingested),
        "ingestion_ts": ingestion_ts,
        "ingest_date": ingestion_ts.date(),
        "hour": f"{ingestion_ts:%H}",
    } | overrides


def make_snapshot(
    snapshot_id: int, states: list[dict] | str, ingested: float = MIDNIGHT + 5
) -> dict:
    """Build a landed snapshot from a list of states, or from a raw payload string used verbatim."""
    if not isinstance(states, str):
        state_arrays = [[row[name] for name in schemas.STATE.names] for row in states]
        states = json.dumps({"time": int(ingested), "states": state_arrays})
    return {
        "snapshot_id": snapshot_id,
        "ingestion_ts": to_utc_datetime(ingested),
        "payload": states,
    }


def make_square(west: float, south: float, side: float) -> list[list[float]]:
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def make_area(area_id: int, *polygons: list, region: str = "Sul") -> dict:
    """Build an area record from one or more polygons, each a list of rings."""
    geometry_type, coordinates = (
        ("Polygon", polygons[0]) if len(polygons) == 1 else ("MultiPolygon", polygons)
    )
    geometry = json.dumps({"coordinates": coordinates, "type": geometry_type})
    return {
        "area_id": area_id,
        "area_name": f"Area {area_id}",
        "macro_region": region,
        "geometry": geometry,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.BRONZE
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_landed_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.LANDED_SNAPSHOT)


def make_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return to_silver(make_df(spark, rows))


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def get_data_file_mtimes(location) -> dict[str, int]:
    """Map each Parquet file visible to readers of a local table to its modification time."""
    root = Path(str(location).removeprefix("file:"))
    mtimes = {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }
    return {
        name: mtime for name, mtime in mtimes.items() if not name.startswith(("_", "."))
    }


def great_circle_km(a: dict, b: dict) -> float:
    """Compute great-circle distance from the chord length, to stay independent of ``geo.haversine_km``."""

    def to_unit_vector(point: dict) -> tuple[float, float, float]:
        lat = math.radians(point["latitude"])
        lon = math.radians(point["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1.0, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def make_edge_case_states(count: int, seed: int = 1) -> list[dict]:
    """Generate states with boundary values, nulls, ties, duplicates and key skew (a third share one ``icao24``)."""
    choice = random.Random(seed).choice
    rows = []
    for event_id in range(count):
        time = (
            MIDNIGHT
            + choice([0, 1, 2, 10]) * DAY
            + choice(range(-6, 6)) * 900
            + choice([0, 0, 1, 60])
        )
        ingested = (
            time - time % 1800 + choice([0.25, 0.25, 1800, 7200, 9000.5, 2 * DAY])
        )
        row = make_state(
            icao24=choice(
                ["000000"] * 4
                + ["a00001", "A00001", "b00002", "c00003", "d00004", "é00005", "", None]
            ),
            time=choice([time] * 14 + [None, 0, -1, -1801, time + 400 * DAY, 2**40]),
            ingested=ingested,
            event_id=event_id,
            last_contact=choice([time] * 8 + [None, 0]),
            callsign=choice(["AAA100", "aaa2", "BBB7", "ÁGUA1", "PT-XYZ", "", None]),
            origin_country=choice(
                [
                    "Valdoria",
                    "Valdoria",
                    "valdoria",
                    "Ñandara",
                    "\U0001f6e9",
                    "Ａ",
                    "",
                    None,
                ]
            ),
            latitude=choice(
                [
                    -23.5,
                    -23.5,
                    -23.49,
                    -25.0,
                    -14.0,
                    -5.5,
                    -34.0,
                    -8.8,
                    -0.0,
                    97.25,
                    None,
                ]
            ),
            longitude=choice(
                [-46.5, -46.5, -46.51, -50.0, -48.0, -58.0, -63.9, 0.0, 313.4, None]
            ),
            baro_altitude=choice(
                [10_000.0, 10_000.5, 10_300.0, 0.0, -0.0, -5.0, 749.5, None]
            ),
            velocity=choice([250.0, 0.99, 1.0, 0.125, 100.375, -12.35, None]),
            vertical_rate=choice([0.0, 1.0, -1.0, 5.2, -7.1, None]),
            true_track=choice([0.0, 360.0, 361.5, None]),
            on_ground=choice([False] * 5 + [True, None]),
            squawk=choice(["0123", "7500", "7700", "77000", None]),
            position_source=choice([0, 2, None]),
            sensors=choice([None, [], [1], [1, 1], [1, 2, None], [None], [3, 2]]),
        )
        rows += [row] * choice([1, 1, 1, 2])
    random.Random(seed).shuffle(rows)
    return rows


EDGE_CASE_AREAS = [
    make_area(
        9,
        [make_square(-60.3, -30.3, 20), make_square(-50.3, -25.3, 1)],
        region="Sudeste",
    ),
    make_area(
        4,
        [make_square(-48.2, -14.2, 1)],
        [make_square(-64.2, -9.2, 1)[::-1]],
        region="Nordeste",
    ),
    make_area(7, [make_square(20.5, 20.5, 1)]),
]


def write_extracts(output_dir: Path, states: list[dict]) -> str:
    """Write all five Parquet extracts for the given states and return the directory path."""
    legacy_types = {
        "time_position": schemas.DOUBLE,
        "position_source": schemas.DOUBLE,
        "hour": schemas.LONG,
    }
    legacy_types |= {"ingestion_ts": schemas.STRING, "ingest_date": schemas.STRING}
    legacy_rows = []
    for i, row in enumerate(states[:60]):
        ingestion_ts = row["ingestion_ts"] - dt.timedelta(days=i % 2 * 30)
        drifted_fields = {
            "time_position": [5.0, 5.5, math.nan, 1e30, None][i % 5],
            "velocity": [1.5, math.inf, math.nan][i % 3],
            "ingestion_ts": ingestion_ts.isoformat(),
            "ingest_date": str(ingestion_ts.date()),
            "hour": ingestion_ts.hour,
        }
        legacy_rows.append(row | drifted_fields)
    # Include deliberately malformed and empty synthetic payloads alongside the valid ones.
    payloads = [states[start : start + 12] for start in (0, 0, 12, 24)]
    payloads += ['{"time": 0}', '{"states": [[', "", '{"states": [[]]}']
    snapshots = [
        make_snapshot(i, payload, MIDNIGHT + i // 2 * DAY)
        for i, payload in enumerate(payloads)
    ]
    write_table(output_dir / "bronze_states.parquet", states, schemas.BRONZE)
    write_table(output_dir / "state_events.parquet", states, schemas.STATE_EVENT)
    legacy_schema = schemas.schema_of(**schemas.types_of(schemas.BRONZE) | legacy_types)
    write_table(output_dir / "legacy_states.parquet", legacy_rows, legacy_schema)
    write_table(
        output_dir / "landed_snapshots.parquet",
        snapshots if states else [],
        schemas.LANDED_SNAPSHOT,
    )
    write_table(output_dir / "area_shapes.parquet", EDGE_CASE_AREAS, schemas.AREA_SHAPE)
    return str(output_dir)
