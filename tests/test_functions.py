import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from aerolake.functions import clock, flight, geo, numeric, text
from aerolake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from tests.builders import MIDNIGHT, date, make_df, great_circle_km, to_utc_datetime

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

CASES = {
    "halves go away from zero": (
        numeric.round_half_away,
        DOUBLE,
        {0.5: 1, 2.5: 3, -2.5: -3, 0.49999999999999994: 0, 1e300: 1e300, None: None},
    ),
    "halves go to the even number": (
        numeric.round_half_even,
        DOUBLE,
        {0.5: 0, 2.5: 2, -3.5: -4, None: None},
    ),
    "floor division": (
        lambda value: numeric.floor_div(value, 10),
        LONG,
        {value: value // 10 for value in (0, 9, 10, -1, -10, -11, LONG_MIN, LONG_MAX)},
    ),
    "finite": (
        numeric.finite,
        DOUBLE,
        {1.5: 1.5, float("nan"): None, float("-inf"): None, None: None},
    ),
    "whole": (
        numeric.whole,
        DOUBLE,
        {5.0: 5, 5.5: None, 2.0**63: None, -(2.0**63): LONG_MIN, float("nan"): None},
    ),
    "speed": (
        flight.speed_kmh,
        DOUBLE,
        {250.0: 900, 0.125: 0.5, -0.125: -0.5, 0.99: 3.6, None: None},
    ),
    "UTC date": (
        clock.utc_date,
        TIMESTAMP,
        {
            to_utc_datetime(MIDNIGHT): date(0),
            to_utc_datetime(MIDNIGHT - 0.001): date(-1),
        },
    ),
    "UTC hour": (
        clock.utc_hour,
        TIMESTAMP,
        {to_utc_datetime(MIDNIGHT + 3 * 3600): "03", to_utc_datetime(-0.5): "23"},
    ),
    "weekday": (clock.weekday_number, DATE, {date(0): 0, date(-1): 6}),
    "week start": (clock.week_start, DATE, {date(0): date(-6), date(1): date(1)}),
    "ISO time": (
        clock.epoch_to_iso,
        LONG,
        {
            1_709_511_081: "2024-03-04T00:11:21+00:00",
            -1: "1969-12-31T23:59:59+00:00",
            -62_135_596_800: "0001-01-01T00:00:00+00:00",
            253_402_300_799: "9999-12-31T23:59:59+00:00",
            **dict.fromkeys([0, None, 253_402_300_800, LONG_MIN], "?"),
        },
    ),
    "periods are bounded": (
        lambda value: clock.epoch_to_period(value, clock.SECONDS_PER_DAY),
        LONG,
        {LONG_MIN: 0, clock.SECONDS_PER_DAY: 1, LONG_MAX: 47_482},
    ),
    "empty text": (text.empty_to_null, STRING, {"": None, " ": " ", None: None}),
    "labels are cut by code point": (
        lambda value: text.truncate_label(value, 2, "None"),
        STRING,
        {"\U0001f6e9ÁB": "\U0001f6e9Á", "a": "a", None: "No"},
    ),
    "operator": (
        text.operator_code,
        STRING,
        {"abc1": "ABC", "ABCD1": None, "ÁBC1": None, "ABC١": None, None: None},
    ),
}


def apply(spark, column_fn, data_type, values) -> list:
    df = make_df(
        spark, [{"value": value} for value in values], schema_of(value=data_type)
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize("case", CASES)
def test_column_function(spark, case):
    column_fn, data_type, expected = CASES[case]
    assert apply(spark, column_fn, data_type, expected) == list(expected.values())


def test_strip_blanks_matches_python_strip_for_all_whitespace(spark):
    values = [
        f"{chr(code) * 2}A{chr(code)}B{chr(code)} " for code in range(1, 0x3100)
    ] + ["", " \t\n"]
    assert apply(spark, text.strip_blanks, STRING, values) == [
        value.strip() for value in values
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_mean_matches_decimal_mean_regardless_of_partitioning(spark, partitions):
    rng, groups = random.Random(3), defaultdict(list)
    for _ in range(3_000):
        groups[rng.randrange(1_000)].append(Decimal(rng.randrange(-9_000, 9_000)) / 10)
    rows = [
        {"key": key, "value": float(value)}
        for key, values in groups.items()
        for value in values
    ]
    grouped = (
        make_df(spark, rows, schema_of(key=LONG, value=DOUBLE))
        .repartition(partitions)
        .groupBy("key")
    )
    assert dict(grouped.agg(numeric.exact_mean(col("value"), 1, 1)).collect()) == {
        key: float((sum(values) / len(values)).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for key, values in groups.items()
    }


@pytest.mark.parametrize(
    "values, mean",
    [([None], None), ([1e200, 3e200, None], pytest.approx(2e200)), ([-1.0, -2.0], -2)],
)
def test_exact_mean_handles_nulls_and_extreme_values(spark, values, mean):
    assert apply(
        spark, lambda value: numeric.exact_mean(value, 3, 0), DOUBLE, values
    ) == [mean]


@pytest.mark.parametrize(
    "ends",
    [
        (0, 0, 0, 0),
        (-23.5, -46.5, -3.1, -60),
        (10, 179.9, 10, -179.9),
        (-12, 30, 12, -150),
    ],
)
def test_haversine_distance(spark, ends):
    a, b = (
        dict(zip(("latitude", "longitude"), point)) for point in (ends[:2], ends[2:])
    )
    distance = spark.range(1).select(geo.haversine_km(*map(lit, ends))).first()[0]
    assert distance == pytest.approx(great_circle_km(a, b))


def test_box_rejects_inverted_bounds():
    with pytest.raises(ValueError):
        geo.Box(south=1, north=0, west=0, east=1)
