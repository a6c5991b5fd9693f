"""Boundary tests for each rule, using small synthetic inputs and hand-computed expected results."""

import math

from aerolake.functions.geo import MACRO_REGIONS
from aerolake.operators import audits, seasonality, tracks, traffic
from aerolake.operators.gold import hourly_traffic
from aerolake.schemas import STATE_EVENT
from tests.builders import (
    DAY,
    MIDNIGHT,
    date,
    make_df,
    to_utc_datetime,
    make_silver_df,
    make_state,
)
from tests.compare import assert_same_rows

HOUR = 3_600
DEGREE_KM = math.radians(6_371)
SOUTH = {"latitude": -30.0, "longitude": -51.0}

# Bounding box of each region as (south, north, west, east).
REGION_BOUNDS = {
    "Norte": (-5.5, 6, -74, -46),
    "Nordeste": (-18, -1, -48, -34),
    "Centro-Oeste": (-25, -14, -61, -50),
    "Sudeste": (-25.5, -14, -50, -39),
    "Sul": (-34, -22, -58, -48),
}


def make_state_at(
    icao24: str | None, day: int = 0, hour: int = 0, second: int = 0, **fields
) -> dict:
    """Build a state whose ingestion time equals its event time."""
    event_time = MIDNIGHT + day * DAY + hour * HOUR + second
    return make_state(icao24, event_time, event_time, **fields)


def make_equator_state(second: int, longitude: float, **fields) -> dict:
    return make_state_at(
        "a", second=second, latitude=0.0, longitude=longitude, **fields
    )


def test_region_bboxes_include_edges_and_exclude_points_just_outside(spark):
    for name, (south, north, west, east) in REGION_BOUNDS.items():
        y, x = (south + north) / 2, (west + east) / 2
        points = [
            (south - eps, x, north + eps, x, y, west - eps, y, east + eps)
            for eps in (0.0, 1e-9)
        ]
        states = [
            make_state(latitude=row[i], longitude=row[i + 1])
            for row in points
            for i in range(0, 8, 2)
        ]
        in_bbox = (
            make_df(spark, states).select(MACRO_REGIONS.boxes[name].holds()).collect()
        )
        assert in_bbox == [(True,)] * 4 + [(False,)] * 4
    assert list(MACRO_REGIONS.boxes) == list(REGION_BOUNDS)


def test_cube_counts_distinct_aircraft_and_separates_null_country_from_totals(spark):
    states = [
        make_state_at("a"),
        make_state_at("a", day=1, **SOUTH),
        make_state_at(None, origin_country=None, on_ground=True),
    ]
    cube = traffic.traffic_cube(make_silver_df(spark, states)).collect()
    assert len(cube) == 18
    assert_same_rows(
        [row for row in cube if row.level >= 5],
        [
            *[
                (5, None, "Sudeste", None, 2, 1, 1),
                (5, None, "Sul", None, 1, 1, 1),
                (7, None, None, None, 3, 2, 1),
            ],
            *[(6, None, None, "Valdoria", 2, 2, 1), (6, None, None, None, 1, 0, 0)],
        ],
    )


def test_weekday_hour_profile_zero_fills_missing_regions_and_excludes_outages(spark):
    states = [
        make_state_at("a"),
        make_state_at("a", second=1),
        make_state_at("b"),
        make_state_at("c", day=14, **SOUTH),
    ]
    profile = seasonality.weekday_hour_profile(
        hourly_traffic(make_silver_df(spark, states))
    )
    assert_same_rows(
        profile,
        [(0, "00", "Sudeste", 2, 1.5, 1.0, 2), (0, "00", "Sul", 2, 0.5, 0.5, 1)],
    )


def test_anomaly_requires_more_than_three_deviations(spark):
    daily_counts = [5, 5, 5, 5, 8, 9, 1]
    states = [
        make_state_at(str(i), day)
        for day, count in enumerate(daily_counts)
        for i in range(count)
    ]
    assert_same_rows(
        seasonality.traffic_anomalies(hourly_traffic(make_silver_df(spark, states))),
        [
            (date(5), "00", "Sudeste", 9, 5.0, 0.0, "high"),
            (date(6), "00", "Sudeste", 1, 5.0, 0.0, "low"),
        ],
    )


def test_daily_peak_breaks_ties_by_earliest_hour(spark):
    states = [
        make_state_at(icao24, 0, hour, i)
        for hour, addresses in ((3, "ab"), (5, "bcc"))
        for i, icao24 in enumerate(addresses)
    ]
    assert_same_rows(
        traffic.daily_peak_hours(make_silver_df(spark, states)),
        [(date(0), "Sudeste", "03", 2, 3, 0.4)],
    )


def test_aircraft_stays_active_for_seven_days_across_missing_dates(spark):
    active_aircraft = traffic.rolling_active_aircraft(
        make_silver_df(
            spark,
            [make_state_at("a"), make_state_at("a", day=8), make_state_at("b", day=8)],
        )
    )
    expected_counts = [(1, 1, 1, 1), *[(0, 1, 1, 0)] * 6, (0, 0, 1, 0), (2, 2, 2, 1)]
    assert_same_rows(
        active_aircraft,
        [("Sudeste", date(day), *row) for day, row in enumerate(expected_counts)],
    )


def test_tied_countries_share_rank_and_previous_rank_skips_missing_dates(spark):
    countries_by_day = {0: "XXYYZ", 2: "ZW"}
    states = [
        make_state_at(str(i), day, origin_country=country)
        for day, countries in countries_by_day.items()
        for i, country in enumerate(countries)
    ]
    assert_same_rows(
        traffic.country_share_trend(
            make_silver_df(spark, [*states, make_state_at("0", 3, origin_country="X")])
        ),
        [
            *[(date(0), "X", 2, 2, 0.4, 1, None), (date(0), "Y", 2, 2, 0.4, 1, None)],
            (date(0), "Z", 1, 1, 0.2, 3, None),
            *[
                (date(2), "Z", 1, 1, 0.5, 1, 3),
                (date(2), "W", 1, 1, 0.5, 1, None),
                (date(3), "X", 1, 1, 1.0, 1, None),
            ],
        ],
    )


def test_operators_rank_by_aircraft_count_then_row_count_then_name(spark):
    aircraft_callsigns = [
        ("a", "zzz1"),
        ("b", "ZZZ2"),
        ("c", "YYY1"),
        ("c", "YYY1"),
        ("d", "BBB1"),
        ("e", "AAA1X"),
    ]
    aircraft_callsigns += [("f", "AAAA1"), ("g", "ÁAA1"), ("h", None)]
    states = [
        make_state_at(icao24, second=i, callsign=callsign)
        for i, (icao24, callsign) in enumerate(aircraft_callsigns)
    ]
    assert_same_rows(
        traffic.operator_ranking(make_silver_df(spark, states)).drop("regiao_aprox"),
        [
            (1, "ZZZ", 2, 2, 2 / 6),
            (2, "YYY", 1, 2, 2 / 6),
            (3, "AAA", 1, 1, 1 / 6),
            (4, "BBB", 1, 1, 1 / 6),
        ],
    )


def test_altitude_bands_round_down_and_vertical_rate_of_one_is_level_flight(spark):
    rows = [
        (-5.0, 1.0, 10.0),
        (0.0, 1.1, 10.0),
        (999.9, -1.1, 20.0),
        (1_000.0, -1.0, None),
        (None, None, 5.0),
    ]
    states = [
        make_state_at(
            "a", second=i, baro_altitude=altitude, vertical_rate=rate, velocity=speed
        )
        for i, (altitude, rate, speed) in enumerate(rows)
    ]
    assert_same_rows(
        traffic.altitude_bands(
            make_silver_df(spark, [*states, make_state_at("b", on_ground=True)])
        ).drop("regiao_aprox"),
        [
            (-1_000, 1, 1, 0, 0, 36.0),
            (0, 2, 1, 1, 1, 54.0),
            (1_000, 1, 1, 0, 0, None),
            (None, 1, 1, 0, 0, 18.0),
        ],
    )


def test_density_grid_floors_cell_indices(spark):
    position = {"latitude": -0.01, "longitude": 0.25}
    states = [
        make_state_at("a", **position),
        make_state_at("b", on_ground=True, baro_altitude=2e4, **position),
        make_state_at("c", latitude=90.5),
    ]
    cells = [(1, -1, 0), (4, -1, 1), (16, -1, 4)]
    assert_same_rows(
        traffic.density_grid(make_silver_df(spark, states)),
        [(*cell, 2, 1, 2, 10_000.0) for cell in cells],
    )


def test_ingestion_at_end_boundary_of_event_hour_counts_as_late(spark):
    delays = {"a": -0.5, "b": 0, "c": HOUR - 0.5, "d": HOUR}
    states = [
        make_state(icao24, MIDNIGHT + 10, MIDNIGHT + delay)
        for icao24, delay in delays.items()
    ]
    assert_same_rows(
        traffic.event_time_traffic(
            make_silver_df(spark, [*states, make_state(time=-1), make_state(time=None)])
        ),
        [(MIDNIGHT, "Sudeste", 4, 4, 4, 1, 1), (-HOUR, "Sudeste", 1, 1, 1, 1, 0)],
    )


def test_flight_legs_span_midnight_and_split_on_landing_or_gap_over_1800_seconds(spark):
    states = [
        make_equator_state(-600, 0, callsign=""),
        make_equator_state(1_200, 3, baro_altitude=11e3),
        make_equator_state(3_001, 4),
    ]
    states += [
        make_equator_state(3_002, 4, on_ground=True),
        make_equator_state(3_003, 4, callsign=None, baro_altitude=None),
    ]
    legs = tracks.flight_legs(
        make_silver_df(
            spark, [*states, make_state("old", -1), make_state("broken", 2**62)]
        )
    )
    assert_same_rows(
        legs.filter("icao24 = 'a'").drop("icao24", "start_latitude", "end_latitude"),
        [
            (
                MIDNIGHT - 600,
                MIDNIGHT + 1_200,
                "AAA100",
                2,
                0.0,
                3.0,
                11e3,
                3 * DEGREE_KM,
            ),
            (MIDNIGHT + 3_001, MIDNIGHT + 3_001, "AAA100", 1, 4.0, 4.0, 10e3, 0.0),
            (MIDNIGHT + 3_003, MIDNIGHT + 3_003, None, 1, 4.0, 4.0, None, 0.0),
        ],
    )
    assert_same_rows(
        tracks.daily_utilization(legs),
        [
            *[
                ("a", date(-1), 1, 600, DEGREE_KM),
                ("a", date(0), 2, 1_200, 2 * DEGREE_KM),
            ],
            *[
                ("old", to_utc_datetime(-1).date(), 1, 0, 0.0),
                ("broken", None, 1, 0, 0.0),
            ],
        ],
    )


def test_position_jump_must_exceed_distance_and_speed_thresholds(spark):
    positions = [(0, 0.0), (1, 0.08), (2, 0.18), (269, 1.18), (535, 2.18)]
    jumps = tracks.position_jumps(
        make_silver_df(spark, [make_equator_state(*position) for position in positions])
    ).drop("icao24")
    assert_same_rows(
        jumps,
        [
            (MIDNIGHT + 2, MIDNIGHT + 1, DEGREE_KM / 10, DEGREE_KM * 360),
            (MIDNIGHT + 535, MIDNIGHT + 269, DEGREE_KM, DEGREE_KM * HOUR / 266),
        ],
    )


def test_resample_interpolates_gaps_up_to_1800_seconds(spark):
    states = [
        make_equator_state(-1_500, 0),
        make_equator_state(300, 6, baro_altitude=None),
        make_equator_state(2_101, 7),
    ]
    resampled_df = tracks.resample(make_silver_df(spark, states)).select(
        "tick", "longitude", "altitude_m", "interpolated"
    )
    interpolated_rows = [
        (MIDNIGHT - 1_500 + 300 * step, float(step), None, True) for step in range(1, 6)
    ]
    assert_same_rows(
        resampled_df,
        [
            (MIDNIGHT - 1_500, 0.0, 10e3, False),
            *interpolated_rows,
            (MIDNIGHT + 300, 6.0, None, False),
        ],
    )


def test_region_transitions_allow_gaps_up_to_1800_seconds_and_use_end_date(spark):
    states = [
        make_state_at("a", second=-70),
        make_state_at("a", second=-60),
        make_state_at("a", second=1_740, **SOUTH),
        make_state_at("a", second=3_541),
    ]
    assert_same_rows(
        tracks.region_transitions(make_silver_df(spark, states)),
        [
            (date(-1), "Sudeste", "Sudeste", 1, 1, 10),
            (date(0), "Sudeste", "Sul", 1, 1, 1_800),
        ],
    )


def test_callsign_history_starts_new_interval_on_each_change_but_not_on_gap(spark):
    callsigns_by_time = {
        1: "A",
        2: None,
        9 * DAY: "A",
        9 * DAY + 1: "a",
        9 * DAY + 2: "A",
    }
    states = [
        make_state(time=timestamp, callsign=callsign)
        for timestamp, callsign in callsigns_by_time.items()
    ]
    history = tracks.callsign_history(make_silver_df(spark, states))
    assert_same_rows(
        history.drop("icao24"),
        [
            ("A", 1, 9 * DAY + 1, 9 * DAY, 2),
            ("a", 9 * DAY + 1, 9 * DAY + 2, 9 * DAY + 1, 1),
            ("A", 9 * DAY + 2, None, 9 * DAY + 2, 1),
        ],
    )


def test_emergency_episodes_split_on_gap_over_two_hours(spark):
    first = MIDNIGHT - HOUR
    second = MIDNIGHT + HOUR
    third = MIDNIGHT + 3 * HOUR + 0.000001
    states = [
        make_state(ingested=timestamp, squawk="7700")
        for timestamp in (first, first, second, third)
    ] + [make_state(ingested=MIDNIGHT)]
    assert_same_rows(
        tracks.emergency_episodes(make_df(spark, states)).drop("icao24", "squawk"),
        [
            (to_utc_datetime(first), to_utc_datetime(second), 2, True),
            (to_utc_datetime(third), to_utc_datetime(third), 1, False),
        ],
    )


def test_collection_gaps_count_only_full_clock_hours(spark):
    times = [
        MIDNIGHT - 3 * HOUR,
        MIDNIGHT - HOUR - 1,
        MIDNIGHT + HOUR,
        MIDNIGHT + HOUR + 5,
    ]
    gaps = audits.find_collection_gaps(
        make_df(
            spark,
            [make_state(ingested=timestamp, latitude=None) for timestamp in times],
        )
    )
    assert_same_rows(
        gaps,
        [
            (
                to_utc_datetime(MIDNIGHT - HOUR),
                to_utc_datetime(times[2]),
                2,
                to_utc_datetime(times[1]),
                to_utc_datetime(times[2]),
            )
        ],
    )


def test_ground_rule_audit_at_speed_and_altitude_thresholds(spark):
    rows = [
        (True, 0.99, 0.0),
        (True, 0.99, 0.0),
        (True, 1.0, 0.0),
        (True, 0.0, 0.1),
        (None, None, None),
    ]
    states = [
        make_state(on_ground=on_ground, velocity=speed, baro_altitude=altitude)
        for on_ground, speed, altitude in rows
    ]
    audit = audits.audit_ground_rule(
        make_df(spark, [*states, make_state(longitude=None)])
    ).drop("regiao_aprox")
    assert_same_rows(
        audit,
        [
            ("ground", True, 2, 0.5),
            ("ground", False, 2, 0.5),
            ("unknown", True, 1, 1.0),
        ],
    )


def test_column_profile_counts_empty_strings_as_values_and_signed_zeros_as_equal(spark):
    values = [("", 0.0), ("a", -0.0), ("A", -2.5), (None, None)]
    bronze = make_df(
        spark,
        [
            make_state(callsign=callsign, velocity=speed, spi=None)
            for callsign, speed in values
        ],
    )
    assert_same_rows(
        audits.profile_columns(
            bronze.select("ingest_date", "callsign", "velocity", "spi")
        ).drop("ingest_date"),
        [
            ("callsign", 4, 1, 1, 3, None, None),
            ("velocity", 4, 1, 0, 2, -2.5, 0.0),
            ("spi", 4, 4, 0, 0, None, None),
        ],
    )


def test_receiver_coverage_counts_each_event_once_per_receiver(spark):
    events = [make_state("a", event_id=1, sensors=[7, 7, None])] * 2 + [
        make_state("b", event_id=4, sensors=[])
    ]
    events += [
        make_state("a", event_id=2, sensors=[7, 8], latitude=95.0),
        make_state(None, event_id=3, sensors=[7], **SOUTH),
    ]
    assert_same_rows(
        audits.receiver_coverage(make_df(spark, events, STATE_EVENT)),
        [(7, 3, 1, 2, 2), (8, 1, 1, 0, 0)],
    )
