"""Detection of aircraft crossing between regions. Late positions can insert, update or delete crossings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, max_by
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.clock import epoch_to_period
from aerolake.functions.geo import MACRO_REGIONS
from aerolake.operators.silver import KEY, filter_with_position
from aerolake.operators.tracks import region_crossings
from aerolake.schemas import LONG, STRING, schema_of
from aerolake.sources.lake import Lake
from aerolake.sources.staging import staged_update
from aerolake.sources.table import Table
from aerolake.streaming.journal import (
    PERIOD_S,
    create_missing_tables,
    stage_new_records,
)
from aerolake.streaming.runner import start_foreach_batch

CROSSINGS_SCHEMA = schema_of(
    icao24=STRING,
    time_position=LONG,
    previous_time=LONG,
    from_region=STRING,
    to_region=STRING,
    period=LONG,
)
_JOURNAL_SCHEMA = schema_of(
    event_id=LONG, icao24=STRING, time_position=LONG, regiao_aprox=STRING, period=LONG
)
_AIRCRAFT_PERIOD_KEY = ["icao24", "period"]


def table(lake: Lake) -> Table:
    """Return the crossings table: one row per crossing, keyed by aircraft and first position time in the new region."""
    return lake.table("live/region_crossings", CROSSINGS_SCHEMA, ["period"])


def start(events: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start the query that updates the crossings table, using the event with the highest ID per aircraft and time."""
    create_missing_tables(table(lake))
    return start_foreach_batch(
        events,
        lambda batch: fold(batch, lake),
        lake.checkpoint_path("region_crossings"),
        every,
    )


def fold(events: DataFrame, lake: Lake) -> None:
    """Journal a micro-batch and recompute crossings for only the affected aircraft and periods."""
    crossings = table(lake)
    journal = lake.table("journals/region_crossings", _JOURNAL_SCHEMA, ["period"])
    period = epoch_to_period(col("time_position"), PERIOD_S)
    valid_events = filter_with_position(events).filter(
        "icao24 IS NOT NULL AND time_position IS NOT NULL"
    )
    valid_events = valid_events.withColumns(
        {"regiao_aprox": MACRO_REGIONS.label(), "period": period}
    )
    with staged_update(crossings) as update:
        delta = stage_new_records(update, journal, valid_events, "event_id")
        if not delta.partitions:
            return
        # A position affects its own crossing and that of the next position, which may be in the next period.
        # Recomputing them also requires the previous period as lookback.
        new_event_keys = update.keep(
            delta.rows.select(*_AIRCRAFT_PERIOD_KEY).distinct()
        )
        affected_keys, affected_periods = _expand_periods(
            new_event_keys, delta.partitions, (0, 1)
        )
        input_keys, input_periods = _expand_periods(
            new_event_keys, delta.partitions, (-1, 0, 1)
        )
        positions = (
            journal.read_partitions(input_periods)
            .join(input_keys, _AIRCRAFT_PERIOD_KEY, "left_semi")
            .unionByName(delta.rows)
            .groupBy(*KEY)
            .agg(max_by("regiao_aprox", "event_id").alias("regiao_aprox"))
        )
        updated = (
            region_crossings(positions)
            .withColumn("period", period)
            .join(affected_keys, _AIRCRAFT_PERIOD_KEY, "left_semi")
        )
        unchanged = crossings.read_partitions(affected_periods).join(
            affected_keys, _AIRCRAFT_PERIOD_KEY, "left_anti"
        )
        update.replace_partitions(
            crossings, affected_periods, unchanged.unionByName(updated)
        )


def _expand_periods(
    keys: DataFrame, periods: list[int], offsets: tuple[int, ...]
) -> tuple[DataFrame, set[int]]:
    """Return the (aircraft, period) keys and the set of periods, both shifted by each of ``offsets``."""
    shifted = explode(array(*(col("period") + offset for offset in offsets))).alias(
        "period"
    )
    return keys.select("icao24", shifted), {
        period + offset for period in periods for offset in offsets
    }
