"""Time-ordered window operations that avoid collecting all rows of a key in one task.

A window over an aircraft's full history would be skewed: a shared address, accounting for a large share
of all rows, would land in a single task. Instead, each history is partitioned into time slices that are
sorted independently. Timestamps must be unique per key, so a one-day slice holds at most 86,400 rows
per key at second precision.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    try_subtract,
    when,
)

from aerolake.functions.clock import SECONDS_PER_DAY
from aerolake.functions.numeric import floor_div

SLICE_COLUMN = "_slice"
LANE_COLUMN = "_lane"

# An aggregate function that can be reapplied to its partial results (sum, min or max), and its input column.
Measure = tuple[Callable[[Column], Column], Column]


@dataclass(frozen=True)
class RunRule:
    """Defines a run: consecutive rows of a key with equal ``same`` columns and no time gap above ``max_gap``.

    Rows are instants, or intervals from ``time`` to ``until`` that each stay within one slice.
    """

    keys: Sequence[str]
    time: str
    same: Sequence[str] = ()
    max_gap: int | None = None
    until: str | None = None
    slice_length: int = SECONDS_PER_DAY


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    max_gap: int,
) -> DataFrame:
    """Add a ``previous`` struct with the time and ``columns`` of the key's preceding row.

    The struct is null if that row is more than ``max_gap`` earlier. Rows near the end of a slice are
    temporarily copied into the next one so the lag works across slice boundaries. The result stays
    partitioned by key and slice, so a subsequent ``aggregate_runs`` or ``aggregate_partial_runs``
    reuses the shuffle.
    """
    slice_length = max(SECONDS_PER_DAY, 4 * max_gap)
    event_time = col(time_column)
    slice_id = floor_div(event_time, slice_length)
    slices = when(
        pmod(event_time, slice_length) >= slice_length - max_gap,
        array(slice_id, slice_id + 1),
    ).otherwise(array(slice_id))
    previous = col("previous")
    return (
        df.withColumn(SLICE_COLUMN, explode(slices))
        .withColumn(
            "previous",
            lag(struct(time_column, *columns)).over(
                Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_column)
            ),
        )
        .filter(col(SLICE_COLUMN) == slice_id)
        .withColumn(
            "previous", when(event_time - previous[time_column] <= max_gap, previous)
        )
    )


def aggregate_runs(
    df: DataFrame, rule: RunRule, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per maximal run, with its aggregated measures.

    ``run_start`` and ``run_end`` bound the run, and ``next_start`` is the start of the key's next run.
    """
    partial_aggs = [
        agg_func(value).alias(name) for name, (agg_func, value) in measures.items()
    ]
    return (
        merge_partial_runs(aggregate_partial_runs(df, rule, partial_aggs), rule)
        .groupBy(*rule.keys, LANE_COLUMN, "run_start", *rule.same)
        .agg(
            F.max("piece_end").alias("run_end"),
            max_by("next_start", "piece_start").alias("next_start"),
            *(
                agg_func(col(name)).alias(name)
                for name, (agg_func, _) in measures.items()
            ),
        )
        .drop(LANE_COLUMN)
    )


def aggregate_partial_runs(
    df: DataFrame, rule: RunRule, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate runs within each slice into partial runs bounded by ``piece_start`` and ``piece_end``."""
    if SLICE_COLUMN not in df.columns:
        df = df.withColumn(SLICE_COLUMN, floor_div(col(rule.time), rule.slice_length))
    slice_window = Window.partitionBy(*rule.keys, SLICE_COLUMN).orderBy(rule.time)
    end_column = rule.until or rule.time
    return (
        df.withColumn(
            "_continues", _continues_run(rule, slice_window, rule.time, end_column)
        )
        .withColumn("piece_start", _latest_run_start(slice_window, rule.time))
        .groupBy(*rule.keys, SLICE_COLUMN, "piece_start", *rule.same)
        .agg(F.max(end_column).alias("piece_end"), *aggregates)
    )


def merge_partial_runs(partial_runs: DataFrame, rule: RunRule) -> DataFrame:
    """Add ``run_start``, the start of the full run, and ``next_start``, the start of the key's next partial run.

    Only the first and last partial run of a slice can cross a slice boundary. These get a null
    ``LANE_COLUMN`` and share one window partition per key, with at most two rows from each slice.
    The others stay partitioned by slice.
    """
    slice_window = Window.partitionBy(*rule.keys, SLICE_COLUMN).orderBy("piece_start")
    lane_window = Window.partitionBy(*rule.keys, LANE_COLUMN).orderBy("piece_start")
    is_first = col("_first")
    next_start = lead("piece_start")
    return (
        partial_runs.withColumns(
            {
                "_first": row_number().over(slice_window) == 1,
                "next_start": next_start.over(slice_window),
            }
        )
        .withColumn(
            LANE_COLUMN,
            when(~is_first & col("next_start").isNotNull(), col(SLICE_COLUMN)),
        )
        .withColumns(
            {
                "_continues": is_first
                & _continues_run(rule, lane_window, "piece_start", "piece_end"),
                "next_start": coalesce("next_start", next_start.over(lane_window)),
            }
        )
        .withColumn("run_start", _latest_run_start(lane_window, "piece_start"))
        .drop(SLICE_COLUMN, "_first", "_continues")
    )


def _continues_run(
    rule: RunRule, window: WindowSpec, start_column: str, end_column: str
) -> Column:
    max_prior_end = F.max(end_column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues = (
        max_prior_end.isNotNull()
        if rule.max_gap is None
        else try_subtract(col(start_column), max_prior_end) <= rule.max_gap
    )
    for name in rule.same:
        continues &= lag(name).over(window).eqNullSafe(col(name))
    return coalesce(continues, lit(False))


def _latest_run_start(window: WindowSpec, start_column: str) -> Column:
    """Return the start of the current run. The frame includes rows tied on start time, so their order is irrelevant."""
    return F.max(when(~col("_continues"), col(start_column))).over(window)
