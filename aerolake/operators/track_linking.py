"""Link events into single-aircraft tracks without using the address, which many aircraft may share.

Callsign and squawk together almost always identify one aircraft in an area. If an event lacks one of them,
it is imputed from a nearby event that matches on the other, provided that neighbour's speed and heading
predict the event's position. Events with the same identity then form a track as long as each position
is plausibly reachable from the previous one.

All sorting happens within time slices, which limits skew even when many aircraft send the same placeholder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    cos,
    count_if,
    desc,
    explode,
    expr,
    floor,
    hypot,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    pmod,
    radians,
    sin,
    struct,
    try_subtract,
    when,
)

from aerolake.functions.clock import SECONDS_PER_HOUR
from aerolake.functions.geo import EARTH_RADIUS_KM, GLOBE, haversine_km
from aerolake.functions.numeric import floor_div
from aerolake.functions.text import empty_to_null
from aerolake.operators.graph import connected_components
from aerolake.operators.tracks import MAX_GAP_S, is_jump
from aerolake.sources.scratch import materialize

_SLICE_S = 4 * SECONDS_PER_HOUR
_FILL_RANGE_DEGREES = 15
_MAX_PREDICTION_ERROR_KM = 40.0
_EVALUATION_GAP_S = 600

_ORDER_COLUMNS = ("time_position", "event_id")
_POSITION_COLUMNS = (*_ORDER_COLUMNS, "latitude", "longitude")


def link_tracks(events: DataFrame) -> DataFrame:
    """Assign a ``track_id`` to each distinct event that has a timestamp and a valid position.

    ``track_id`` is the track's smallest event id. ``icao24`` is passed through but not used for linking.
    """
    identifiers = {name: empty_to_null(col(name)) for name in ("callsign", "squawk")}
    valid_events = (
        events.filter("time_position IS NOT NULL")
        .filter(GLOBE.holds())
        .withColumns(identifiers)
    )
    valid_events = valid_events.select(
        *_POSITION_COLUMNS, "velocity", "true_track", *identifiers, "icao24"
    ).distinct()
    imputed = _fill_from_neighbours(
        _fill_from_neighbours(valid_events, "callsign", by="squawk"),
        "squawk",
        by="callsign",
    )
    # An event with neither callsign nor squawk cannot be matched, so it forms its own track.
    imputed = imputed.withColumn(
        "stray", when(isnull("callsign") & isnull("squawk"), col("event_id"))
    )

    identity_key = ["callsign", "squawk", "stray"]
    break_count = count_if(~_is_plausible_step(MAX_GAP_S)).over(
        Window.partitionBy(*identity_key, "slice").orderBy(*_ORDER_COLUMNS)
    )
    segments = materialize(
        _slice_with_overlap(imputed, identity_key, _POSITION_COLUMNS)
        .withColumn("breaks", break_count)
        .withColumn(
            "node",
            F.min("event_id").over(
                Window.partitionBy(*identity_key, "slice", "breaks")
            ),
        )
        .select(*_POSITION_COLUMNS, "icao24", "node", "at_home")
    )
    originals = segments.filter("at_home")
    overlap_copies = segments.filter("NOT at_home").selectExpr("event_id", "node AS b")
    edges = originals.selectExpr("event_id", "node AS a").join(
        overlap_copies, "event_id"
    )
    return originals.join(connected_components(edges), "node", "left").selectExpr(
        "event_id",
        "icao24",
        "time_position",
        "coalesce(component, node) AS track_id",
        "latitude",
        "longitude",
    )


def linking_quality(tracks: DataFrame) -> DataFrame:
    """Return one row of linking metrics, using events with a real address as ground truth.

    ``purity`` is the fraction of consecutive event pairs in a track that share an address. ``completeness`` is the
    fraction of an address's plausible consecutive pairs, at most ten minutes apart, that share a track.
    """
    ground_truth = tracks.filter("icao24 != '000000'")
    track_pairs = _slice_with_overlap(ground_truth, ["track_id"], ["icao24"]).filter(
        "at_home AND previous IS NOT NULL"
    )
    address_pairs = _slice_with_overlap(
        ground_truth, ["icao24"], [*_POSITION_COLUMNS, "track_id"]
    ).filter("at_home")
    pairs = track_pairs.selectExpr("int(icao24 = previous.icao24) AS pure").unionByName(
        address_pairs.filter(_is_plausible_step(_EVALUATION_GAP_S)).selectExpr(
            "int(track_id = previous.track_id) AS whole"
        ),
        allowMissingColumns=True,
    )
    return pairs.selectExpr("avg(pure) AS purity", "avg(whole) AS completeness")


def _fill_from_neighbours(events: DataFrame, column: str, by: str) -> DataFrame:
    """Fill nulls in ``column`` from the previous or next nearby event with a non-null value and the same ``by``."""
    grid_cell = [
        floor(col(axis) / _FILL_RANGE_DEGREES) for axis in ("latitude", "longitude")
    ]
    null_key_salt = when(isnull(by), col("event_id"))
    window = Window.partitionBy(
        by, null_key_salt, floor_div(col("time_position"), _SLICE_S), *grid_cell
    )
    candidate = when(
        isnotnull(column),
        struct(
            *_POSITION_COLUMNS, "velocity", "true_track", col(column).alias("value")
        ),
    )
    neighbours = {
        side: last(candidate, ignorenulls=True).over(
            window.orderBy(*map(direction, _ORDER_COLUMNS))
        )
        for side, direction in (("earlier", asc), ("later", desc))
    }

    def score_neighbour(neighbour: Column) -> Column:
        error_km = _prediction_error_km(neighbour)
        return when(
            error_km <= _MAX_PREDICTION_ERROR_KM,
            struct(error_km.alias("miss"), neighbour.value.alias("value")),
        )

    best_match = least(*(score_neighbour(col(side)) for side in neighbours))
    return (
        events.withColumns(neighbours)
        .withColumn(column, coalesce(column, best_match.value))
        .drop(*neighbours)
    )


def _prediction_error_km(origin: Column) -> Column:
    """Return the row's distance from the dead-reckoned position of ``origin``, or from ``origin`` itself if closer."""
    km_per_degree = radians(lit(EARTH_RADIUS_KM))
    flown_km = (
        origin.velocity * try_subtract("time_position", origin.time_position) / 1_000
    )
    heading = radians(origin.true_track)
    north_km = (col("latitude") - origin.latitude) * km_per_degree
    east_km = (
        (col("longitude") - origin.longitude) * km_per_degree * cos(radians("latitude"))
    )
    return least(
        hypot(north_km - flown_km * cos(heading), east_km - flown_km * sin(heading)),
        hypot(north_km, east_km),
    )


def _slice_with_overlap(
    events: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``slice`` and a ``previous`` struct with the preceding event's ``columns``.

    Events near the end of a slice are copied into the next one, with ``at_home`` set to false.
    """
    event_time = col("time_position")
    slice_id = floor_div(event_time, _SLICE_S)
    slices = when(
        pmod(event_time, _SLICE_S) >= _SLICE_S - MAX_GAP_S,
        array(slice_id, slice_id + 1),
    ).otherwise(array(slice_id))
    previous = lag(struct(*columns)).over(
        Window.partitionBy(*keys, "slice").orderBy(*_ORDER_COLUMNS)
    )
    sliced = events.withColumn("slice", explode(slices))
    return sliced.withColumns(
        {"previous": previous, "at_home": col("slice") == slice_id}
    )


def _is_plausible_step(max_gap: int) -> Column:
    elapsed_s = expr("time_position - previous.time_position")
    distance_km = haversine_km(
        *map(col, ("previous.latitude", "previous.longitude", "latitude", "longitude"))
    )
    return ((elapsed_s <= max_gap) & ~is_jump(distance_km, elapsed_s)).eqNullSafe(True)
