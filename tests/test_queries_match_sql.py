"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aerolake.queries import (
    areas,
    bronze,
    feed,
    gold,
    quality,
    silver,
    streams,
    traffic,
)
from tests.builders import make_edge_case_states, write_extracts
from tests.compare import assert_same_table, run_sql

REFERENCE_SQL = {
    feed.snapshot_scan: feed.SNAPSHOT_SCAN_SQL,
    feed.state_decode: feed.STATE_DECODE_SQL,
    feed.airborne_positioned: feed.AIRBORNE_POSITIONED_SQL,
    feed.collect_to_bronze: feed.COLLECTED_BRONZE_SQL,
    feed.collect_within_box: feed.BOXED_COLLECTION_LOG_SQL,
    feed.raw_archive_replay: feed.PAYLOAD_DIGESTS_SQL,
    feed.probe_snapshots: feed.SNAPSHOT_SUMMARY_SQL,
    feed.top_countries_snapshot: feed.TOP_COUNTRIES_SNAPSHOT_SQL,
    feed.snapshot_sample: feed.SNAPSHOT_SAMPLE_SQL,
    feed.check_payload_schema: feed.PAYLOAD_DRIFT_SQL,
    bronze.bbox_filter: bronze.INSIDE_BOX_SQL,
    bronze.classify_region: bronze.CLASSIFIED_POSITIONS_SQL,
    bronze.airborne_identified: bronze.AIRBORNE_IDENTIFIED_SQL,
    bronze.ingest_summary: bronze.COLLECTION_LOG_SQL,
    bronze.partition_counts: bronze.PARTITION_COUNTS_SQL,
    bronze.top_countries_bronze: bronze.TOP_COUNTRIES_BRONZE_SQL,
    bronze.import_legacy_bronze: bronze.IMPORTED_LEGACY_SQL,
    silver.position_filter: silver.POSITIONED_SQL,
    silver.normalize_states: silver.NORMALIZED_SQL,
    silver.dedup_latest: silver.SILVER_SQL,
    silver.build_silver: silver.SILVER_SQL,
    silver.merge_into_silver: silver.MERGED_SILVER_SQL,
    gold.hourly_traffic: gold.HOURLY_TRAFFIC_SQL,
    gold.region_density: gold.REGION_DENSITY_SQL,
    gold.country_ranking: gold.COUNTRY_RANKING_SQL,
    gold.date_dimension: gold.DATE_DIMENSION_SQL,
    gold.region_dimension: gold.REGION_DIMENSION_SQL,
    gold.build_gold: gold.ORDERED_GOLD_SQL,
    gold.refresh_layers: gold.LAYER_SIZES_SQL,
    gold.landing_to_gold: gold.TRAFFIC_WITH_LANDED_SQL,
    gold.star_join: gold.STAR_JOIN_SQL,
    gold.star_slice: gold.STAR_SLICE_SQL,
    gold.latest_traffic: gold.LATEST_TRAFFIC_SQL,
    gold.region_totals: gold.REGION_TOTALS_SQL,
    gold.top_countries_gold: gold.TOP_COUNTRIES_GOLD_SQL,
    gold.inspect_gold: gold.GOLD_REPORT_SQL,
    quality.validate_layers: quality.RULE_OUTCOMES_SQL,
    quality.quarantine_bad_states: quality.QUARANTINED_STATES_SQL,
    quality.reconcile_layers: quality.RECONCILIATION_SQL,
    quality.gold_restatements: quality.RESTATEMENTS_SQL,
    quality.collection_gaps: quality.COLLECTION_GAPS_SQL,
    quality.position_staleness: quality.POSITION_STALENESS_SQL,
    quality.ground_rule_audit: quality.GROUND_RULE_AUDIT_SQL,
    quality.profile_bronze_columns: quality.COLUMN_PROFILE_SQL,
    quality.receiver_coverage: quality.RECEIVER_COVERAGE_SQL,
    traffic.traffic_cube: traffic.TRAFFIC_CUBE_SQL,
    traffic.weekday_hour_profile: traffic.WEEKDAY_HOUR_PROFILE_SQL,
    traffic.traffic_anomalies: traffic.TRAFFIC_ANOMALIES_SQL,
    traffic.daily_peak_hours: traffic.DAILY_PEAK_HOURS_SQL,
    traffic.rolling_active_aircraft: traffic.ROLLING_ACTIVE_AIRCRAFT_SQL,
    traffic.country_share_trend: traffic.COUNTRY_SHARE_TREND_SQL,
    traffic.operator_ranking: traffic.OPERATOR_RANKING_SQL,
    traffic.altitude_band_profile: traffic.ALTITUDE_BANDS_SQL,
    traffic.density_grid: traffic.DENSITY_GRID_SQL,
    traffic.event_time_traffic: traffic.EVENT_TIME_TRAFFIC_SQL,
    areas.assign_areas: areas.ASSIGNED_AREAS_SQL,
    areas.area_density: areas.AREA_DENSITY_SQL,
    areas.box_region_audit: areas.BOX_REGION_AUDIT_SQL,
    areas.area_overflights: areas.AREA_OVERFLIGHTS_SQL,
    areas.area_flow_matrix: areas.AREA_FLOW_MATRIX_SQL,
    streams.stream_collect_to_bronze: feed.COLLECTED_BRONZE_SQL,
    streams.stream_refresh_layers: streams.GOLD_ROWS_SQL,
    streams.stream_feed_health: streams.FEED_HEALTH_SQL,
    streams.stream_match_feeds: streams.FEED_MATCHES_SQL,
    streams.stream_events_to_bronze: streams.STORED_EVENTS_SQL,
    streams.stream_region_windows: streams.REGION_WINDOWS_SQL,
    streams.stream_latest_state: streams.LATEST_STATE_SQL,
    streams.stream_contact_sessions: streams.CONTACT_SESSIONS_SQL,
    streams.stream_region_crossings: streams.REGION_CROSSINGS_SQL,
    streams.stream_emergency_alerts: streams.EMERGENCY_ALERTS_SQL,
}


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": data_dir,
        "awkward": write_extracts(
            tmp_path_factory.mktemp("awkward"), make_edge_case_states(1_200)
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected test cases, run concurrently because a single query leaves most cores idle."""

    def run_query(query, data: str):
        return query(spark, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folders, query, data):
    expected = run_sql(REFERENCE_SQL[query], folders[data])
    assert expected.num_rows > 0
    assert_same_table(results[query, data].result(), expected)
