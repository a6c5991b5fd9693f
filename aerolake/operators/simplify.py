"""Douglas-Peucker simplification of flight legs of any length.

Typical legs are simplified whole with NumPy, in batches of thousands. A shared address can produce an
unbounded leg, so legs too long for one task are first split with Spark aggregations until their spans
are short enough. The split points are those the algorithm would choose, so both paths give the same result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from aerolake.functions.numeric import clamp
from aerolake.operators.frames import join_aggregates, union_all
from aerolake.operators.kernels import douglas_peucker
from aerolake.operators.tracks import collect_leg_chunks
from aerolake.sources.scratch import LoopCheckpointer, materialize

_LEG_KEY = ["icao24", "start_time"]
_RESULT_SCHEMA = "icao24 string, start_time bigint, time_position bigint, latitude double, longitude double"


def simplify_tracks(
    silver: DataFrame, tolerance: float = 0.02, max_task_fixes: int = 1_000_000
) -> DataFrame:
    """Return the fixes that preserve each leg's shape within ``tolerance`` degrees. Ties go to the earliest fix."""
    chunks = collect_leg_chunks(silver, "latitude", "longitude").select(
        *_LEG_KEY, "fixes", "points"
    )
    fits_in_task = col("fixes") <= max_task_fixes
    is_single_chunk = col("fixes") == size("points")
    merged_points = flatten(sort_array(collect_list("points"))).alias("points")
    legs = chunks.filter(fits_in_task & is_single_chunk).drop("fixes")
    legs = legs.unionByName(
        chunks.filter(fits_in_task & ~is_single_chunk)
        .groupBy(*_LEG_KEY)
        .agg(merged_points)
    )
    spans = [legs.withColumn("ends_leg", lit(True))]
    if not chunks.filter(~fits_in_task).isEmpty():
        spans.extend(
            _split_long_legs(chunks.filter(~fits_in_task), tolerance, max_task_fixes)
        )
    return _simplify_spans(union_all(spans), tolerance)


def _simplify_spans(spans: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each span's point array. Its last point is emitted by the next span, unless it ends the leg."""

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["points"].flatten()
            sizes = batch["points"].value_lengths().to_numpy()
            x, y = (points.field(name).to_numpy() for name in ("longitude", "latitude"))
            keep_mask = douglas_peucker(x, y, sizes, tolerance)
            keep_mask[np.cumsum(sizes) - 1] = batch["ends_leg"].to_numpy(
                zero_copy_only=False
            )
            leg_keys = batch.select(_LEG_KEY).take(
                np.repeat(np.arange(len(batch)), sizes)[keep_mask]
            )
            simplified = pa.RecordBatch.from_struct_array(points.filter(keep_mask))
            yield pa.record_batch(
                leg_keys.columns + simplified.columns,
                names=_LEG_KEY + simplified.schema.names,
            )

    return spans.mapInArrow(simplify_batches, _RESULT_SCHEMA)


def _split_long_legs(
    chunks: DataFrame, tolerance: float, max_fixes: int
) -> Iterator[DataFrame]:
    """Split legs into spans of at most ``max_fixes`` interior points, with endpoints the algorithm retains.

    Every point except a leg's last carries its span's endpoints, ``head`` and ``tail``. Each iteration finds
    every span's farthest point with a partial aggregation, then emits the span if it is short enough,
    drops its interior points if they are within tolerance, or splits it.
    """
    points = chunks.select(*_LEG_KEY, explode("points").alias("point"))
    endpoints = points.groupBy(*_LEG_KEY).agg(
        F.min("point").alias("head"), F.max("point").alias("tail")
    )
    remaining = (
        join_aggregates(points, endpoints, *_LEG_KEY)
        .filter("point < tail")
        .withColumn("ends_leg", lit(True))
    )
    span_key = ["icao24", "head_time"]
    checkpointer = LoopCheckpointer()
    while not (remaining := checkpointer.advance(remaining)).isEmpty():
        keyed = remaining.withColumn("head_time", col("head.time_position"))
        farthest = F.min(struct((-_distance_to_span()).alias("nearness"), "point"))
        split_decisions = keyed.groupBy(*span_key).agg(
            (count("*") <= max_fixes).alias("short"),
            when(-farthest["nearness"] > tolerance, farthest["point"]).alias("cut"),
        )
        annotated = keyed.join(materialize(split_decisions), span_key)
        finished_spans = annotated.filter(
            "short OR (cut IS NULL AND point = head)"
        ).groupBy(*_LEG_KEY, "tail", "ends_leg")
        span_points = sort_array(array_append(collect_list("point"), col("tail")))
        yield materialize(finished_spans.agg(span_points.alias("points")).drop("tail"))
        remaining = annotated.filter("NOT short AND cut IS NOT NULL").selectExpr(
            *_LEG_KEY,
            "point",
            "IF(point < cut, head, cut) AS head",
            "IF(point < cut, cut, tail) AS tail",
            "ends_leg AND point >= cut AS ends_leg",
        )


def _distance_to_span() -> Column:
    """Return the planar distance from ``point`` to the ``head``-``tail`` segment, matching the NumPy kernel."""
    x, head_x, tail_x = (col(f"{name}.longitude") for name in ("point", "head", "tail"))
    y, head_y, tail_y = (col(f"{name}.latitude") for name in ("point", "head", "tail"))
    dx, dy = tail_x - head_x, tail_y - head_y
    projection = coalesce(
        clamp(
            try_divide((x - head_x) * dx + (y - head_y) * dy, dx * dx + dy * dy), 0, 1
        ),
        lit(0),
    )
    offset_x = x - (head_x + projection * dx)
    offset_y = y - (head_y + projection * dy)
    return sqrt(offset_x * offset_x + offset_y * offset_y)
