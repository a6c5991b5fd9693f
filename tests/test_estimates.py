"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import rand

from aerolake.operators import sketches
from aerolake.operators.sampling import stratified_sample
from aerolake.queries import estimates
from aerolake.queries.extracts import Extracts
from aerolake.queries.silver import SILVER_SQL
from tests.builders import make_edge_case_states, make_state, write_extracts
from tests.compare import assert_same_rows, to_records, run_sql


@pytest.fixture(scope="module", params=["sample", "crowded"])
def extracts(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return data_dir
    # Generate enough aircraft in two regions (15,000 in both) to force the sketches into estimation mode.
    states = [make_state(f"{i:06x}", 1, velocity=i % 997 / 3) for i in range(45_000)]
    states += [
        make_state(f"{i:06x}", 2, latitude=0.0, baro_altitude=i**0.5)
        for i in range(30_000, 70_000)
    ]
    return write_extracts(
        tmp_path_factory.mktemp("crowded"), make_edge_case_states(600) + states
    )


@pytest.fixture(scope="module")
def silver(extracts) -> list[dict]:
    return to_records(run_sql(SILVER_SQL, extracts))


def test_distinct_aircraft_per_period(spark, extracts, silver):
    aircraft_by_group = defaultdict(list)
    for row in silver:
        day = row["ingest_date"]
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            for region in (row["regiao_aprox"], None):
                aircraft_by_group[*period, region].append(row["icao24"])
    actual = estimates.approx_distinct_aircraft(spark, extracts).collect()
    assert Counter(row[:3] for row in actual) == Counter(aircraft_by_group.keys())
    for row in actual:
        assert row.observations == len(aircraft_by_group[row[:3]])
        assert row.aircraft_estimate == pytest.approx(
            len(set(aircraft_by_group[row[:3]]) - {None}), rel=0.05
        )


def test_overlap_between_regions(spark, extracts, silver):
    aircraft_by_group = defaultdict(set)
    for row in silver:
        if row["icao24"] is not None:
            aircraft_by_group[row["ingest_date"], row["regiao_aprox"]].add(
                row["icao24"]
            )
    actual = estimates.approx_region_overlap(spark, extracts).collect()
    assert sorted(row[:3] for row in actual) == [
        (*a, b[1])
        for a, b in combinations(sorted(aircraft_by_group), 2)
        if a[0] == b[0]
    ]
    for day, region_a, region_b, union_size, intersection_size in actual:
        a, b = aircraft_by_group[day, region_a], aircraft_by_group[day, region_b]
        assert (union_size, intersection_size) == pytest.approx(
            (len(a | b), len(a & b)), abs=0.05 * len(a | b)
        )
        assert 0 <= intersection_size <= union_size


def test_quantiles_are_observed_values_within_rank_tolerance(spark, extracts, silver):
    groups = defaultdict(list)
    for row in silver:
        for measure in ("altitude_m", "velocidade_kmh"):
            if not row["on_ground"] and row[measure] is not None:
                groups[row["ingest_date"], row["regiao_aprox"], measure].append(
                    row[measure]
                )
    actual = estimates.approx_flight_quantiles(spark, extracts).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in actual:
        values, tolerance = sorted(groups[row[:3]]), 0.005 * row.n + 1
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), row[4:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )


def test_frequent_values_match_exact_heavy_hitters(spark, extracts):
    bronze = run_sql("FROM bronze_states", extracts)
    expected = []
    for name in sketches.TEXT_COLUMNS:
        values = bronze[name].drop_null().to_pylist()
        frequent = {
            value: count
            for value, count in Counter(values).items()
            if count * 200 >= len(values)
        }
        expected += [
            (name, value, count, len(values)) for value, count in frequent.items()
        ]
    assert_same_rows(estimates.approx_frequent_values(spark, extracts), expected)


def test_finds_frequent_value_in_sparse_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 4000 = 0 THEN 'often' WHEN id % 20 = 0 THEN string(id) END AS rare"
    df = spark.range(400_000, numPartitions=20).selectExpr(
        value_expr, "string(NULL) AS never"
    )
    assert sketches.frequent_values(df, ["rare", "never"]).collect() == [
        ("rare", "often", 100, 20_000)
    ]


def test_stratified_sample_is_unbiased_with_expected_size_and_weights(
    spark, extracts, silver
):
    strata = defaultdict(list)
    samples = defaultdict(list)
    for groups, rows in (
        (strata, silver),
        (samples, to_records(estimates.stratified_silver_sample(spark, extracts))),
    ):
        for row in rows:
            groups[row["ingest_date"], row["regiao_aprox"]].append(row)
    for key, rows in strata.items():
        assert sum(row.pop("weight") for row in samples[key]) == pytest.approx(
            len(rows)
        )
        sampled_rows = {tuple(row.values()) for row in samples[key]}
        assert len(sampled_rows) == len(samples[key]) == min(100, len(rows))
        assert sampled_rows <= {tuple(row.values()) for row in rows}
    for predicate in (lambda row: row["on_ground"], lambda row: row["hour"] < "12"):
        deviation = variance = 0
        for key, rows in strata.items():
            proportion = sum(map(predicate, rows)) / len(rows)
            stratum_size = len(rows)
            sample_size = len(samples[key])
            deviation += sum(map(predicate, samples[key])) - sample_size * proportion
            variance += (
                sample_size
                * proportion
                * (1 - proportion)
                * (stratum_size - sample_size)
                / max(stratum_size - 1, 1)
            )
        assert abs(deviation) <= 4 * math.sqrt(variance) + 1e-6


def test_stratified_sample_depends_on_seed_but_not_input_order(spark, data_dir):
    silver_df = Extracts(spark, data_dir).silver()
    sample_df = stratified_sample(silver_df, per_stratum=5)
    assert_same_rows(
        stratified_sample(silver_df.repartition(3, rand(1)), per_stratum=5), sample_df
    )
    assert (
        not stratified_sample(silver_df, per_stratum=5, seed=1)
        .subtract(sample_df)
        .isEmpty()
    )
