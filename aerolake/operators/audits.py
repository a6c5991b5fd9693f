"""Pipeline audits: row count reconciliation, restatements, collection gaps and source data quality."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    size,
    timestamp_micros,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from aerolake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
)
from aerolake.functions.flight import infer_on_ground
from aerolake.functions.geo import (
    GLOBE,
    MACRO_REGIONS,
    RegionMap,
    grid_index,
    has_position,
)
from aerolake.functions.numeric import floor_div
from aerolake.operators.frames import share_of_total, union_all
from aerolake.operators.quantiles import exact_percentiles
from aerolake.operators.sequences import RunRule, aggregate_runs
from aerolake.operators.silver import (
    KEY,
    join_on_key,
    deduplicate_states,
    normalize,
    filter_with_position,
)
from aerolake.schemas import COUNTRIES, DENSITY, TRAFFIC


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: Mapping[str, DataFrame]
) -> DataFrame:
    """Count dropped, superseded and retained bronze rows per date, and reconcile gold totals with silver.

    Each count is computed from its own layer, so a row missing from silver shows up as a shortfall in the totals.
    """
    date = col("ingest_date")
    bronze_counts = bronze.groupBy(date).agg(
        count("*").alias("bronze_rows"), count_if(~has_position()).alias("no_position")
    )
    report_counts = (
        filter_with_position(bronze)
        .groupBy(*KEY, date)
        .agg(count("*").alias("reports"))
    )
    superseded = (
        join_on_key(report_counts, silver.select(*KEY, date.alias("kept_on")), "inner")
        .groupBy(date)
        .agg(
            expr(
                "sum(reports - 1) FILTER (WHERE kept_on = ingest_date) AS superseded_same_date"
            ),
            expr(
                "sum(reports) FILTER (WHERE kept_on > ingest_date) AS superseded_later"
            ),
        )
    )
    layer_counts = union_all(
        [
            bronze_counts,
            superseded,
            silver.groupBy(date).agg(count("*").alias("silver_rows")),
            gold[TRAFFIC].select(date, col("total_observacoes").alias("traffic_total")),
            gold[DENSITY].select(date, col("observacoes").alias("density_total")),
            gold[COUNTRIES].select(date, col("observacoes").alias("country_total")),
        ]
    )
    balanced_sql = "traffic_total = silver_rows AND density_total = silver_rows AND country_total = silver_rows"
    return (
        layer_counts.groupBy(date)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in layer_counts.columns[1:]
            )
        )
        .filter("bronze_rows > 0")
        .withColumn("balanced", expr(balanced_sql))
    )


def find_gold_restatements(
    bronze: DataFrame, regions: RegionMap = MACRO_REGIONS
) -> DataFrame:
    """Find hourly counts that decreased after first publication because a later hour superseded their rows.

    When an hour closes, it contains one deduplicated row per key. That row remains in the final result
    only if no later hour has the same key, so no historical snapshots need to be rebuilt.
    """
    group_keys = ["ingest_date", "hour", "regiao_aprox"]
    last_ingested = F.max("ingestion_ts").over(Window.partitionBy(*reversed(KEY)))
    return (
        deduplicate_states(
            normalize(filter_with_position(bronze)), within=["ingest_date", "hour"]
        )
        .withColumn("regiao_aprox", regions.label())
        .withColumn("lasted", col("ingestion_ts") == last_ingested)
        .groupBy(*group_keys, "icao24")
        .agg(count("*").alias("first"), count_if("lasted").alias("final"))
        .groupBy(*group_keys)
        .agg(
            F.sum("first").alias("first_observations"),
            F.sum("final").alias("final_observations"),
            count("icao24").alias("first_aircraft"),
            count(when(col("final") > 0, col("icao24"))).alias("final_aircraft"),
        )
        .filter("first_observations != final_observations")
    )


def find_collection_gaps(bronze: DataFrame) -> DataFrame:
    """Find ingestion outages: gaps between runs of consecutive UTC hours that contain bronze rows."""
    hour_micros = SECONDS_PER_HOUR * MICROS_PER_SECOND
    ingestion_micros = unix_micros("ingestion_ts")
    hours = bronze.groupBy(
        ((floor_div(ingestion_micros, hour_micros) + 1) * hour_micros).alias("hour_end")
    ).agg(
        F.min(ingestion_micros).alias("first_instant"),
        F.max("ingestion_ts").alias("last_ts"),
    )
    run_rule = RunRule(
        [],
        "first_instant",
        until="hour_end",
        max_gap=hour_micros - 1,
        slice_length=30 * SECONDS_PER_DAY * MICROS_PER_SECOND,
    )
    gap_end_micros = floor_div(col("next_start"), hour_micros) * hour_micros
    return (
        aggregate_runs(hours, run_rule, {"last_before": (F.max, col("last_ts"))})
        .filter("next_start IS NOT NULL")
        .select(
            timestamp_micros("run_end").alias("gap_start"),
            timestamp_micros(gap_end_micros).alias("gap_end"),
            floor_div(gap_end_micros - col("run_end"), hour_micros).alias(
                "missing_hours"
            ),
            "last_before",
            timestamp_micros("next_start").alias("first_after"),
        )
    )


def position_staleness(bronze: DataFrame, stale_after_s: int = 300) -> DataFrame:
    """Summarize position age at ingestion per date and position source, with exact percentiles."""
    group_keys = ["ingest_date", "position_source"]
    age = col("age")
    age_s = coalesce(
        try_subtract(unix_seconds("ingestion_ts"), "time_position"), lit(2**63 - 1)
    )
    ages = bronze.filter("time_position IS NOT NULL").select(
        *group_keys, age_s.alias("age")
    )
    occurrences = col("occurrences")
    measures = {
        "states": (F.sum, occurrences),
        "max_age_s": (F.max, age),
        "stale": (F.sum, when(age > stale_after_s, occurrences).otherwise(0)),
        "future": (F.sum, when(age < 0, occurrences).otherwise(0)),
    }
    summary = exact_percentiles(
        ages, group_keys, "age", {"median_age_s": 50, "p95_age_s": 95}, measures
    )
    return summary.select(
        *group_keys,
        "states",
        "median_age_s",
        "p95_age_s",
        "max_age_s",
        "stale",
        "future"
    )


def audit_ground_rule(
    bronze: DataFrame, regions: RegionMap = MACRO_REGIONS
) -> DataFrame:
    """Build a per-region confusion matrix of the fixed ground rule against the reported ``on_ground`` flag."""
    on_ground = col("on_ground")
    return (
        filter_with_position(bronze)
        .groupBy(
            regions.label().alias("regiao_aprox"),
            when(on_ground, "ground")
            .when(~on_ground, "airborne")
            .otherwise("unknown")
            .alias("reported"),
            infer_on_ground(col("velocity"), col("baro_altitude")).alias(
                "inferred_ground"
            ),
        )
        .agg(count("*").alias("states"))
        .withColumn("share", share_of_total("states", "regiao_aprox", "reported"))
    )


def profile_columns(df: DataFrame, group_col: str = "ingest_date") -> DataFrame:
    """Group by ``group_col`` and profile the other columns: null, blank and exact distinct counts, numeric min/max.

    Columns of the same type are unpivoted together, which avoids lossy casts and keeps aggregation keys narrow.
    Each column is scanned once, and partial aggregation means a task shuffles each distinct value only once.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        if field.name != group_col:
            columns_by_type[field.dataType].append(field.name)

    def count_values(data_type: DataType, names: list[str]) -> DataFrame:
        value = col("value")
        counts = (
            df.unpivot(group_col, names, "column_name", "value")
            .groupBy(group_col, "column_name", value)
            .count()
        )
        return counts.select(
            group_col,
            "column_name",
            "count",
            value.isNull().alias("is_null"),
            (value == "" if isinstance(data_type, StringType) else lit(False)).alias(
                "is_blank"
            ),
            (value if isinstance(data_type, NumericType) else lit(None))
            .cast("double")
            .alias("number"),
        )

    return (
        union_all(
            count_values(data_type, names)
            for data_type, names in columns_by_type.items()
        )
        .groupBy(group_col, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(IF(is_null, count, 0)) AS nulls"),
            expr("sum(IF(is_blank, count, 0)) AS blanks"),
            expr("count_if(NOT is_null) AS distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def receiver_coverage(events: DataFrame) -> DataFrame:
    """Count each ground receiver's events, aircraft and one-degree cells, plus events no other receiver captured."""
    cell = when(
        GLOBE.holds(),
        grid_index(col("latitude"), 1) * 361 + grid_index(col("longitude"), 1),
    )
    receivers = array_distinct(array_compact("sensors"))
    return (
        events.filter(size("sensors") > 0)
        .select("event_id", "icao24", cell.alias("cell"), "sensors")
        .distinct()
        .select("icao24", "cell", receivers.alias("receivers"))
        .select("icao24", "cell", (size("receivers") == 1).alias("alone"), "receivers")
        .select("icao24", "cell", "alone", explode("receivers").alias("sensor"))
        .groupBy("sensor")
        .agg(
            count("*").alias("events"),
            count_distinct("icao24").alias("aircraft"),
            count_if("alone").alias("sole_events"),
            count_distinct("cell").alias("cells"),
        )
    )
