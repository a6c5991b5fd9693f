"""Incremental merges and backfills that update only the affected dates in silver and gold."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aerolake.concurrency import run_concurrently
from aerolake.functions.clock import SECONDS_PER_DAY, epoch_to_period
from aerolake.operators import gold
from aerolake.operators.frames import union_all
from aerolake.operators.silver import (
    KEY,
    join_on_key,
    filter_with_position,
    find_superseding_rows,
    to_silver,
)
from aerolake.plans.refresh import rebuild_gold
from aerolake.schemas import (
    COUNTRIES,
    DATE,
    DATES,
    DENSITY,
    FACTS,
    LONG,
    REGIONS,
    STRING,
    TRAFFIC,
    schema_of,
)
from aerolake.sources.lake import Lake
from aerolake.sources.staging import (
    StagedTableUpdate,
    publish_pending_updates,
    staged_update,
)
from aerolake.sources.table import Table

log = logging.getLogger(__name__)

CHANGE_LOG_SCHEMA = schema_of(
    icao24=STRING, time_position=LONG, ingest_date=DATE, previous_date=DATE
)

_MAX_TIME_RANGES = 16


class BackfillClashError(RuntimeError):
    """The backfill range contains keys that silver stores under other dates. No data was changed."""


def merge_dates(lake: Lake, first: dt.date, last: dt.date) -> list[dt.date]:
    """Upsert the bronze rows ingested from ``first`` to ``last`` inclusive, and return the changed dates."""
    publish_pending_updates(lake.bronze)
    return merge_batch(
        lake, lake.bronze.read().filter(col("ingest_date").between(first, last))
    )


def merge_batch(
    lake: Lake,
    bronze_df: DataFrame,
    update_gold: bool = True,
    change_log: Table | None = None,
) -> list[dt.date]:
    """Upsert bronze rows into silver and return the changed dates. The result matches a full rebuild.

    A position can be re-ingested after any delay, which moves it out of its earlier date partition. The
    lookup scans only silver's key columns, filtered to the batch's position times. Only partitions that
    lose a row are rewritten; others gain at most one file. ``change_log`` is overwritten with the changed
    keys. If ``update_gold`` is false, gold stays stale for those dates until it is rebuilt.
    """
    silver = lake.silver
    with staged_update(silver) as update:
        incoming_df = update.keep(to_silver(bronze_df))
        changes_df, superseded_df = _find_changes(update, silver, incoming_df)
        upsert_partitions, rewrite_partitions = run_concurrently(
            lake.spark,
            lambda: silver.partitions_of(changes_df),
            lambda: silver.partitions_of(superseded_df),
        )
        dates = sorted({date for date, _ in upsert_partitions + rewrite_partitions})
        if change_log:
            update.overwrite(change_log, changes_df.select(*CHANGE_LOG_SCHEMA.names))

        upserts_df = changes_df.drop("previous_date")
        needs_rewrite = silver.belongs_to(rewrite_partitions)
        retained_df = join_on_key(
            silver.read_partitions(rewrite_partitions),
            superseded_df.select(*KEY),
            "left_anti",
        )
        tasks = []
        if rewrite_partitions:
            replacement_df = retained_df.unionByName(upserts_df.filter(needs_rewrite))
            tasks.append(
                lambda: update.replace_partitions(
                    silver, rewrite_partitions, replacement_df
                )
            )
        if set(upsert_partitions) - set(rewrite_partitions):
            tasks.append(
                lambda: update.append(silver, upserts_df.filter(~needs_rewrite))
            )
        if dates and update_gold:
            untouched_df = silver.read_partitions(dates).filter(~needs_rewrite)
            tasks.append(
                lambda: _stage_gold(
                    update,
                    lake,
                    union_all([untouched_df, retained_df, upserts_df]),
                    dates,
                )
            )
        run_concurrently(lake.spark, *tasks)
    log.info(
        "Merge changed %d dates and rewrote %d segments",
        len(dates),
        len(rewrite_partitions),
    )
    return dates


def backfill(lake: Lake, first: dt.date, last: dt.date) -> None:
    """Rebuild ingestion dates ``first`` to ``last`` in silver and the fact tables, and update the dimensions.

    Later bronze keys are read to exclude positions re-ingested after the range. Earlier bronze rows cannot
    supersede rows in the range and are not read. Other dates are never modified, so superseding a row
    outside the range raises ``BackfillClashError``; run ``merge_dates`` first in that case.
    """
    if first > last:
        raise ValueError(f"the range starts on {first}, after its end on {last}")
    publish_pending_updates(lake.bronze)
    bronze_df = lake.bronze.read()
    silver = lake.silver
    date = col("ingest_date")
    with staged_update(silver) as update:
        in_range_df = bronze_df.filter(date.between(first, last))
        time_filter = _build_time_range_filter(in_range_df)
        later_keys = (
            filter_with_position(bronze_df.filter(date > last))
            .filter(time_filter)
            .select(*KEY)
            .distinct()
        )
        dates = [first + dt.timedelta(days) for days in range((last - first).days + 1)]
        staged_df = update.overwrite_partitions(
            silver,
            join_on_key(to_silver(in_range_df), later_keys, "left_anti"),
            among=dates,
        )

        out_of_range_df = silver.read_or_empty().filter(
            ~date.between(first, last) & time_filter
        )
        if conflict := join_on_key(
            out_of_range_df.select(*KEY, date), staged_df.select(*KEY), "left_semi"
        ).first():
            raise BackfillClashError(
                f"the range repeats a position stored on {conflict.ingest_date}; merge it first"
            )
        stale_partitions = set(
            silver.partitions_of(silver.read_partitions(dates))
        ) - set(silver.partitions_of(staged_df))
        update.empty_partitions(silver, stale_partitions)
        _stage_gold(update, lake, staged_df, dates)
    log.info("Backfilled %s to %s", first, last)


def _find_changes(
    update: StagedTableUpdate, silver: Table, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to upsert, with ``previous_date``, and the keys and partitions of the rows they supersede."""
    if not silver.exists():
        return incoming_df.withColumn(
            "previous_date", lit(None).cast(DATE)
        ), incoming_df.limit(0)
    stored_keys = (
        silver.read()
        .filter(_build_time_range_filter(incoming_df))
        .select(*KEY, "ingest_date", "ingestion_ts")
    )
    matched_keys = update.keep(
        join_on_key(stored_keys, incoming_df.select(*KEY), "left_semi")
    )
    existing_df = join_on_key(
        silver.read_partitions(silver.partitions_of(matched_keys)),
        matched_keys.select(*KEY),
        "left_semi",
    )
    candidates_df = join_on_key(
        incoming_df,
        matched_keys.selectExpr(*KEY, "ingest_date AS previous_date"),
        "inner",
    )
    updates_df = update.keep(find_superseding_rows(existing_df, candidates_df))
    inserts_df = join_on_key(incoming_df, matched_keys.select(*KEY), "left_anti")
    return union_all([updates_df, inserts_df]), join_on_key(
        matched_keys, updates_df.select(*KEY), "left_semi"
    )


def _stage_gold(
    update: StagedTableUpdate,
    lake: Lake,
    silver_df: DataFrame,
    dates: Sequence[dt.date],
) -> None:
    """Stage the fact partitions for ``dates`` from ``silver_df``, and both dimensions from traffic across all dates."""
    if lake.silver.exists() and not all(
        table.is_complete() for table in lake.gold.values()
    ):
        rebuild_gold(lake)

    def stage_fact(name: str, df: DataFrame) -> DataFrame:
        return update.overwrite_partitions(lake.gold[name], df, among=dates)

    traffic_df, _ = run_concurrently(
        lake.spark,
        lambda: stage_fact(TRAFFIC, gold.hourly_traffic(silver_df)),
        lambda: stage_fact(COUNTRIES, gold.country_ranking(silver_df)),
    )
    empty_dates = set(dates) - set(lake.gold[TRAFFIC].partitions_of(traffic_df))
    for name in FACTS:
        update.empty_partitions(lake.gold[name], empty_dates)
    all_traffic_df = (
        lake.gold[TRAFFIC]
        .read_or_empty()
        .filter(~col("ingest_date").isin(*dates))
        .unionByName(traffic_df)
    )
    run_concurrently(
        lake.spark,
        lambda: stage_fact(DENSITY, gold.region_density(traffic_df)),
        lambda: update.overwrite(lake.gold[DATES], gold.date_dimension(all_traffic_df)),
        lambda: update.overwrite(
            lake.gold[REGIONS], gold.region_dimension(all_traffic_df)
        ),
    )


def _build_time_range_filter(df: DataFrame) -> Column:
    """Build a predicate covering every position time in ``df`` with a few ranges, for Parquet data skipping.

    A single min-to-max range would skip nothing, because there is always some clock stuck at 0.
    The range is therefore split at the largest gaps between days.
    """
    time = col("time_position")
    daily_df = (
        df.filter(time.isNotNull())
        .groupBy(epoch_to_period(time, SECONDS_PER_DAY))
        .agg(F.min(time), F.max(time))
    )
    daily_ranges = sorted((low, high) for _, low, high in daily_df.collect())
    if not daily_ranges:
        return time.isNull()
    gaps = [
        (earlier[1], later[0]) for earlier, later in zip(daily_ranges, daily_ranges[1:])
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    bounds = [
        daily_ranges[0][0],
        *(bound for gap in largest_gaps for bound in gap),
        daily_ranges[-1][1],
    ]
    condition = time.isNull()
    for low, high in zip(bounds[::2], bounds[1::2]):
        condition |= time.between(low, high)
    return condition
