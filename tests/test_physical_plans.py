"""Tests for physical plan properties that determine whether a query scales to a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id
from aerolake.operators import star, tracks
from aerolake.operators.decode import parse_snapshots, to_bronze
from aerolake.operators.frames import join_aggregates
from aerolake.operators.sampling import stratified_sample
from aerolake.queries import bronze, feed, traffic
from aerolake.queries.extracts import Extracts
from aerolake.schemas import TRAFFIC
from aerolake.sources.scratch import materialize

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture(scope="module")
def extracts(spark, data_root) -> Extracts:
    return Extracts(spark, str(data_root / "sf0.001"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_decoding_parses_each_payload_once_without_shuffle(extracts):
    plan = get_executed_plan(to_bronze(parse_snapshots(extracts.landed())))
    assert plan.count("from_json(StructField(answers") == 1 and "Exchange" not in plan


def test_decoder_codegen_stays_under_jit_method_size_limit(spark, extracts):
    plan = (
        to_bronze(parse_snapshots(extracts.landed()))
        ._jdf.queryExecution()
        .executedPlan()
    )
    stages = getattr(
        spark._jvm, "org.apache.spark.sql.execution.debug.package"
    ).codegenStringSeq(plan)
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_silver_partially_deduplicates_before_single_shuffle(extracts, capsys):
    plan = get_executed_plan(extracts.silver())
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert (
        "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]"
        in capture_explain_output(extracts.silver(), capsys)
    )


def test_silver_without_measures_prunes_measure_columns(extracts, capsys):
    assert "velocity" not in capture_explain_output(
        extracts.silver(measures=False), capsys
    )


def test_bbox_filter_is_pushed_down_to_scan(spark, extracts, capsys):
    assert "GreaterThanOrEqual(longitude,-74.0)" in capture_explain_output(
        bronze.bbox_filter(spark, extracts.data_dir), capsys
    )


def test_date_filter_uses_dynamic_partition_pruning(extracts):
    facts = star.filter_facts(
        extracts.lake_with_gold().read_gold(), dates=col("dia_semana_num") == 0
    )
    assert "dynamicpruning" in get_executed_plan(facts[TRAFFIC])


def test_skewed_icao24_is_distributed_across_partitions(spark):
    positions = spark.range(0, 6_000_000, 3).selectExpr(
        "'000000' AS icao24", "id AS time_position", "1.0 AS latitude"
    )
    by_partition = (
        tracks.steps(positions, "latitude")
        .withColumn("task", spark_partition_id())
        .groupBy("task")
    )
    step_counts = [
        row[1] for row in by_partition.agg(count("previous.latitude")).collect()
    ]
    assert sum(step_counts) == 2_000_000 - 1
    assert max(step_counts) < sum(step_counts) / 3


def test_join_aggregates_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, id, 1) AS key", "hash(id) AS value"
    )
    joined_df = join_aggregates(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.max("value"), F.max("count")
    )
    assert joined_df.collect()[0][1] == 190_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "query",
    [feed.probe_snapshots, feed.snapshot_sample],
    ids=lambda query: query.__name__,
)
def test_per_snapshot_queries_do_not_shuffle(spark, extracts, query):
    assert "Exchange" not in get_executed_plan(query(spark, extracts.data_dir))


@pytest.fixture
def silver_without_auto_broadcast(spark, extracts) -> DataFrame:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return materialize(Extracts(session, extracts.data_dir).silver())


def test_stratified_sample_limits_before_shuffle_without_forcing_broadcast(
    silver_without_auto_broadcast,
):
    plan = get_executed_plan(stratified_sample(silver_without_auto_broadcast))
    assert (
        re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
        and "Broadcast" not in plan
    )
