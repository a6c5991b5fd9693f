"""Tests for the silver and gold layers and the jobs that write them, using hand-computed expected results."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from aerolake import Lake, MissingTableError
from aerolake.functions.geo import Box, RegionMap
from aerolake.operators import audits, bronze, star
from aerolake.operators.silver import to_silver
from aerolake.plans import inspection
from aerolake.plans.export import export_gold
from aerolake.plans.refresh import refresh
from aerolake.queries import bronze as bronze_queries
from aerolake.schemas import COUNTRIES, DATES, DENSITY, GOLD, REGIONS, TRAFFIC
from tests.builders import (
    MIDNIGHT,
    make_edge_case_states,
    get_data_file_mtimes,
    date,
    make_df,
    make_silver_df,
    make_state,
)
from tests.compare import assert_same_rows, assert_same_table, rows_of, run_sql

BEFORE = MIDNIGHT - 3_595
AFTER = MIDNIGHT + 5
LATER = MIDNIGHT + 1_805
FIELDS = "ingested icao24 callsign origin_country time longitude latitude baro_altitude on_ground velocity".split()
STATES = [
    make_state(**dict(zip(FIELDS, values)))
    for values in [
        (BEFORE, "e1", "AAA100", "Valdoria", 90, -46.5, -23.5, 10000.0, False, 250.0),
        (BEFORE, "e2", "", "Valdoria", 91, -46.5, -23.5, None, None, None),
        (BEFORE, "e3", None, "Norrvik", 92, -47.0, -3.0, 0.0, None, 1.0),
        (BEFORE, "e4", "BBB200", "Valdoria", 93, -47.9, -15.8, 0.0, None, 0.99),
        (BEFORE, "e5", "CCC300", "Valdoria", 94, -50.0, -20.0, 750.0, None, 0.0),
        (BEFORE, "e6", "DDD400", "Zuvena", 95, None, -10.0, 9000.0, False, 200.0),
        (BEFORE, "e7", "EEE500", "Zuvena", None, None, None, None, True, 0.0),
        (BEFORE, "e8", "FFF600", "Norrvik", 96, -63.9, -8.8, 11000.5, False, 230.0),
        (BEFORE, "e9", "GGG700", "Valdoria", None, -51.0, -30.0, 3000.0, False, 100.0),
        (BEFORE, "ea", "", "Valdoria", 97, -58.0, -34.0, 5000.0, False, 150.0),
        (AFTER, "e1", "AAA100", "Valdoria", 90, -46.5, -23.5, 10000.0, False, 250.0),
        (AFTER, "e9", "GGG700", "Valdoria", None, -54.0, -23.0, 3500.0, False, 110.0),
        (AFTER, "e8", "FFF600", "Norrvik", 96, None, None, 11000.5, False, 230.0),
        (LATER, "e1", "AAA100", "Valdoria", 990, -49.3, -25.4, 10001.0, False, 240.0),
        (LATER, "eb", "HHH800", None, 991, -43.0, -22.0, 900.0, True, 80.0),
    ]
]


def build_lake(lake: Lake, states: list[dict] = STATES) -> Lake:
    lake.bronze.overwrite(make_df(lake.spark, states))
    refresh(lake)
    return lake


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Lake:
    return build_lake(Lake(spark, str(tmp_path_factory.mktemp("built"))))


def test_traffic_fact(built):
    assert rows_of(built.gold[TRAFFIC].read()) == [
        (date(-1), "23", "Centro-Oeste", 1, 1, 1, 0, 750.0, 0.0),
        (date(-1), "23", "Fora/Indefinido", 1, 1, 1, 0, 11001.0, 828.0),
        (date(-1), "23", "Nordeste", 1, 1, 0, 1, None, None),
        (date(-1), "23", "Norte", 1, 1, 1, 0, 0.0, 3.6),
        (date(-1), "23", "Sudeste", 1, 1, 0, 1, None, None),
        (date(-1), "23", "Sul", 1, 1, 1, 0, 5000.0, 540.0),
        (date(0), "00", "Centro-Oeste", 1, 1, 1, 0, 3500.0, 396.0),
        (date(0), "00", "Sudeste", 3, 2, 2, 1, 10001.0, 882.0),
    ]


def test_dimensions_and_country_totals(built):
    assert rows_of(built.gold[DATES].read()) == [
        (date(-1), date(-1), 6),
        (date(0), date(0), 0),
    ]
    assert built.gold[REGIONS].read().count() == 6
    totals_df = star.top_countries(built.gold[COUNTRIES].read())
    assert rows_of(totals_df) == [
        (1, "Valdoria", 7, 6),
        (2, "Norrvik", 2, 2),
        (3, None, 1, 1),
    ]


def test_gold_tables_store_only_declared_columns(spark, built):
    for name, table in built.gold.items():
        assert sorted(spark.read.parquet(str(table.location)).columns) == sorted(
            GOLD[name].names
        )


def test_deduplication_breaks_ties_ascending_with_nulls_last_and_code_point_order(
    spark,
):
    variants = [("", 1), ("\U0001f6e9", 2), ("Ａ", None), ("Ａ", 4)]
    duplicates = [
        make_state(callsign=callsign, velocity=speed) for callsign, speed in variants
    ]
    assert make_silver_df(spark, duplicates).select(
        "callsign", "velocidade_kmh"
    ).collect() == [("Ａ", 14.4)]


def test_silver_is_invariant_to_row_order_partitioning_and_duplicates(spark):
    states = make_edge_case_states(400)
    shuffled_df = make_df(
        spark, random.Random(2).sample(states * 2, 2 * len(states))
    ).repartition(5)
    assert_same_rows(to_silver(shuffled_df), make_silver_df(spark, states))


def test_omitting_measures_preserves_other_columns(spark):
    states_df = make_df(spark, make_edge_case_states(400))
    no_measures_df = to_silver(states_df, measures=False)
    assert_same_rows(
        no_measures_df, to_silver(states_df).select(no_measures_df.columns)
    )


def test_region_boxes_and_fallback_are_configurable(spark):
    regions = RegionMap(
        {"inner": Box(0, 1, 0, 1), "outer": Box(0, 2, 0, 2)}, fallback="sea"
    )
    states_df = make_df(
        spark,
        [
            make_state(time=step, latitude=float(step), longitude=1.0)
            for step in (1, 2, 3)
        ],
    )
    labels = [
        row[-2:] for row in rows_of(bronze.classify_positions(states_df, regions))
    ]
    assert labels == [("inner", 2), ("outer", 1), ("sea", 0)]
    assert bronze.filter_by_box(states_df, regions.boxes["outer"]).count() == 2


def test_refresh_rejects_unknown_stage_and_missing_layers(lake):
    with pytest.raises(ValueError, match="unknown stage"):
        refresh(lake, "platinum")
    assert not lake.root.exists()
    lake.bronze.append(make_df(lake.spark, []))
    for stage in ("silver", "gold"):
        with pytest.raises(MissingTableError):
            refresh(lake, stage)


def test_single_stage_refresh_fully_overwrites_only_its_layer(lake):
    build_lake(lake).bronze.overwrite(make_df(lake.spark, STATES[-1:]))
    gold_mtimes = get_data_file_mtimes(lake.root / "gold")
    assert rows_of(refresh(lake, "silver")) == [("silver", "aircraft_states", 1, 1)]
    assert get_data_file_mtimes(lake.root / "gold") == gold_mtimes
    silver_mtimes = get_data_file_mtimes(lake.silver.location)
    assert {row.row_count for row in refresh(lake, "gold").collect()} == {1}
    assert get_data_file_mtimes(lake.silver.location) == silver_mtimes


def test_bronze_without_positions_produces_empty_tables(lake):
    lake.bronze.append(make_df(lake.spark, [make_state(latitude=None)]))
    assert [row[2:] for row in refresh(lake).collect()] == [(0, 0)] * 4 + [
        (0, None)
    ] * 2


def test_partially_written_silver_is_rejected_until_rebuilt(lake):
    Path(str(build_lake(lake).silver.location), "_SUCCESS").unlink()
    with pytest.raises(MissingTableError):
        refresh(lake, "gold")
    assert refresh(lake).filter("observations = 10").count() == 4


def test_filters_apply_consistently_to_all_fact_tables(built):
    sunday_facts = star.filter_facts(
        built.read_gold(), dates=col("dia_semana_num") == 0, regions=["Sudeste"]
    )
    assert dict(
        star.union_facts(sunday_facts).groupBy("fact").sum("observacoes").collect()
    ) == dict.fromkeys(sunday_facts, 3)
    assert star.union_facts(star.filter_facts(built.read_gold(), regions=[])).isEmpty()


@pytest.mark.parametrize("name", [DATES, REGIONS])
@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(1), lambda df: df.union(df)], ids=["lost", "doubled"]
)
def test_integrity_check_detects_missing_or_duplicate_dimension_keys(
    built, name, damage
):
    gold = built.read_gold()
    with pytest.raises(star.ReferentialIntegrityError, match=name):
        star.verify_relationships(gold | {name: damage(gold[name])})


def test_export_files_contain_all_columns_with_rows_in_report_order(built):
    export_gold(built)
    density = pq.read_table(str(built.root / "exports" / DENSITY))
    assert_same_table(density, built.gold[DENSITY].read())
    assert density["observacoes"].to_pylist() == [1] * 6 + [3, 1]


def test_reconciliation_detects_missing_fact_rows(built):
    gold = built.read_gold()
    gold[DENSITY] = gold[DENSITY].filter("regiao_aprox != 'Sul'")
    assert rows_of(
        audits.reconcile_layers(built.bronze.read(), built.silver.read(), gold)
    ) == [
        (date(-1), 10, 2, 0, 2, 6, 6, 5, 6, False),
        (date(0), 5, 1, 0, 0, 4, 4, 4, 4, True),
    ]


def test_restatements_report_hour_with_superseded_positions(built):
    assert rows_of(audits.find_gold_restatements(built.bronze.read())) == [
        (date(-1), "23", "Sudeste", 2, 1, 2, 1),
        (date(-1), "23", "Sul", 2, 1, 2, 1),
    ]


def test_empty_bronze_report_has_zero_total(lake):
    assert rows_of(
        inspection.inspect_bronze(lake).select("section", "row_no", "registros")
    ) == [("total", 1, 0)]


def test_bronze_report_matches_reference_sql_on_sample_extracts(spark, data_dir):
    report = bronze_queries.inspect_bronze(spark, data_dir)
    for section, sql in {
        "total": "SELECT 1 AS row_no, count(*) AS registros FROM bronze_states",
        "partition": bronze_queries.PARTITION_COUNTS_SQL,
        "country": bronze_queries.TOP_COUNTRIES_BRONZE_SQL,
    }.items():
        expected = run_sql(sql, data_dir)
        assert_same_rows(
            report.filter(report.section == section).select(expected.column_names),
            expected,
        )

    select_list = "icao24, callsign, origin_country, round(baro_altitude), round(velocity * 36) / 10"
    eligible_rows = set(
        rows_of(
            run_sql(
                f"SELECT {select_list} {bronze_queries.AIRBORNE_IDENTIFIED_SQL}",
                data_dir,
            )
        )
    )
    standalone_df = bronze_queries.airborne_sample(spark, data_dir)
    for sample in map(
        rows_of,
        (
            standalone_df,
            report.filter("section = 'sample'").select(standalone_df.columns),
        ),
    ):
        assert [row[0] for row in sample] == [1, 2, 3, 4, 5]
        assert {row[1:] for row in sample} <= eligible_rows


def test_gold_report_omits_only_section_of_unreadable_fact_table(lake):
    density_location = build_lake(lake).gold[DENSITY].location
    # Write a deliberately corrupt, synthetic Parquet file.
    Path(str(density_location), f"ingest_date={date(0)}", "broken.parquet").write_text(
        "not a table"
    )
    report = inspection.inspect_gold(lake)
    assert list(report.unreadable) == [DENSITY]
    assert dict(report.sections.groupBy("section").count().collect()) == {
        "latest_traffic": 8,
        "top_countries": 3,
    }
