"""Tests for payload decoding. The malformed and edge-case payloads are synthetic."""

import json

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerolake.operators import snapshots
from aerolake.operators.decode import decode_states, parse_snapshots
from aerolake.queries import feed
from aerolake.schemas import STATE
from tests.builders import make_landed_df, make_snapshot, make_state
from tests.compare import to_records

WELL_FORMED = {
    "{}": 0,
    '{"time": 5}': 0,
    '{"states": null}': 0,
    '{"states": []}': 0,
    '\n {"note": {"a": [1]},\n"states": [[], ["x"]], "time": "soon", "fault": 1, "end": 2}\n': 2,
    '{"st\\u0061tes": [[]], " states": 1}': 1,
}
MALFORMED = [
    "",
    " ",
    "null",
    "5",
    '""',
    "<html>busy</html>",
    '[{"states": []}]',
    '{"states": [["a", 1',
    '{"states": "none"}',
    '{"states": ""}',
    '{"states": {}}',
    '{"states": [[], null]}',
    '{"states": [[], 1]}',
    '{"states": ["[]"]}',
    '{"states": [[NaN]]}',
    "{'states': []}",
    '{"states": []} and more',
    '{"states": []},{"states": []}',
    '{"states": []},{"end":true}]}',
]

ELEMENTS = {
    "icao24": {
        '"e4 "': "e4 ",
        '""': "",
        "null": None,
        "[1]": None,
        r'"a\" \\\" \\"': 'a" \\" \\',
    },
    "callsign": {
        '"\\t AB 1\\u00a0\\n"': "AB 1",
        '"  "': "",
        '"123"': "123",
        '"true"': "true",
        **dict.fromkeys(["123", "true"]),
    },
    "time_position": {
        "5.0": 5,
        "1.709511081e9": 1_709_511_081,
        '"7"': 7,
        '"7.0"': 7,
        "9007199254740993": 9_007_199_254_740_993,
        **dict.fromkeys(["5.5", '"pending"', "true", "1e30"]),
    },
    "latitude": {
        "-3": -3.0,
        '"-3.25"': -3.25,
        **dict.fromkeys(
            [
                '""',
                '"NaN"',
                '"Infinity"',
                '"inf"',
                '"3D"',
                "1e999",
                '"1e999"',
                "true",
                "[1]",
            ]
        ),
    },
    "on_ground": {
        "true": True,
        "false": False,
        '"unknown"': None,
        '"no"': None,
        "2": None,
    },
    "sensors": {
        "[1, 2.0, null]": [1, 2, None],
        "[]": [],
        '"[1]"': None,
        '[1, "x"]': None,
        "7": None,
    },
    "squawk": {'"0123"': "0123", "7700": "7700"},
    "position_source": {"2": 2, "3000000000": None, '"MLAT"': None},
}


def parse_payloads(spark, payloads):
    return parse_snapshots(
        make_landed_df(
            spark,
            [
                make_snapshot(snapshot_id, payload)
                for snapshot_id, payload in enumerate(payloads)
            ],
        )
    )


def test_classifies_well_formed_and_malformed_payloads(spark):
    payloads = [*WELL_FORMED, *MALFORMED]
    summary_df = snapshots.summarize_snapshots(parse_payloads(spark, payloads))
    actual = {
        payloads[row.snapshot_id]: (row.well_formed, row.states)
        for row in summary_df.collect()
    }
    assert actual == {
        payload: (payload in WELL_FORMED, WELL_FORMED.get(payload))
        for payload in payloads
    }


def test_elements_are_cast_to_field_type_or_null(spark):
    cases = [(name, token) for name, tokens in ELEMENTS.items() for token in tokens]
    payloads = [
        f'{{"states": [[{"null, " * STATE.names.index(name)}{token}]]}}'
        for name, token in cases
    ]
    decoded_rows = (
        decode_states(parse_payloads(spark, payloads)).orderBy("snapshot_id").collect()
    )
    assert {
        case: row[case[0]] for case, row in zip(cases, decoded_rows, strict=True)
    } == {(name, token): ELEMENTS[name][token] for name, token in cases}


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text(alphabet='"\\ u02[{,\n\té\U0001f6e9', max_size=12),
        min_size=40,
        max_size=80,
    ),
    st.booleans(),
)
def test_decoding_preserves_special_characters(spark, texts, ensure_ascii):
    payload = json.dumps(
        {"states": [[value, value] for value in texts]}, ensure_ascii=ensure_ascii
    )
    decoded_df = (
        decode_states(parse_payloads(spark, [payload]))
        .orderBy("state_no")
        .select("icao24", "callsign")
    )
    assert decoded_df.collect() == [(value, value.strip()) for value in texts]


def test_schema_drift_is_counted_per_field(spark):
    short_state = ["a", 7, None, 5.0, 5.5, "1.5"]
    long_state = [None] * 19
    drift_df = snapshots.schema_drift(
        parse_payloads(
            spark, [json.dumps({"states": [short_state, long_state, []]}), "oops", "{}"]
        )
    )
    rows = {row.field_name: row for row in drift_df.collect()}
    assert {(row.checked, row.malformed_payloads) for row in rows.values()} == {(3, 1)}
    drift_counts = {
        name: (row.missing, row.nulls, row.mistyped) for name, row in rows.items()
    }
    assert drift_counts["icao24"] == drift_counts["time_position"] == (1, 1, 0)
    assert (
        drift_counts["callsign"]
        == drift_counts["last_contact"]
        == drift_counts["longitude"]
        == (1, 1, 1)
    )
    assert drift_counts["origin_country"] == (1, 2, 0)
    assert drift_counts["latitude"] == (2, 1, 0)
    assert drift_counts["extra"] == (0, 0, 1)


def test_schema_drift_without_states_passes_every_field(spark):
    assert (
        snapshots.schema_drift(parse_payloads(spark, []))
        .select("checked", "passed")
        .collect()
        == [(0, True)] * 18
    )


def test_top_countries_breaks_ties_by_first_counted_state(spark):
    states = [make_state(origin_country="A", latitude=None)]
    states += [make_state(origin_country=name) for name in ("Z", "A", None, None)]
    top_countries_df = snapshots.top_countries(
        decode_states(parse_payloads(spark, [states])), k=2
    )
    assert sorted(
        top_countries_df.select("place", "origin_country", "states").collect()
    ) == [(1, None, 2), (2, "Z", 1)]


def test_snapshot_sample_rounds_half_to_even(spark):
    edge_case_state = make_state(
        callsign=None,
        origin_country=None,
        on_ground=None,
        longitude=None,
        baro_altitude=10.5,
        velocity=0.125,
    )
    sample_df = snapshots.sample_airborne_states(
        parse_payloads(spark, [[make_state(on_ground=True), edge_case_state]])
    )
    assert sample_df.collect() == [(0, 1, "e40001", "", "None", 10.0, 0.5)]


def test_sampled_speed_is_rounded_on_exact_binary_value(spark):
    speeds = [eighths / 8 for eighths in range(-40, 2_400)] + [1e300, 2.0**46 + 0.125]
    sample_df = snapshots.sample_airborne_states(
        parse_payloads(spark, [[make_state(velocity=speed) for speed in speeds]]),
        k=len(speeds),
    )
    assert [row.vel_kmh for row in sorted(sample_df.collect())] == [
        round(speed * 3.6, 1) for speed in speeds
    ]


def test_probe_report_has_four_sections_with_states_and_only_summary_otherwise(spark):
    on_ground_state = make_state(
        "first", on_ground=True, latitude=None, origin_country="Norrvik"
    )
    report = snapshots.probe_sections(
        parse_payloads(spark, [[on_ground_state, make_state(), make_state()], [], "{"])
    ).collect()
    non_null_values = {
        tuple(row[:3]): [value for value in row[3:] if value is not None]
        for row in report
    }
    assert (
        json.loads(non_null_values[0, "event", 1].pop())["origin_country"] == "Norrvik"
    )
    assert non_null_values == {
        (0, "summary", 1): [True, "2024-01-07T00:00:05+00:00", 3, 2, 2],
        (0, "country", 1): [2, "Valdoria"],
        (0, "sample", 1): ["Valdoria", "e40001", "AAA100", 10_000.0, 900.0],
        (0, "sample", 2): ["Valdoria", "e40001", "AAA100", 10_000.0, 900.0],
        (0, "event", 1): ["first"],
        (1, "summary", 1): [True, "2024-01-07T00:00:05+00:00", 0, 0, 0],
        (2, "summary", 1): [False],
    }


def test_json_events_match_stdlib_decoding(spark, data_dir):
    python_types = {"string": str, "boolean": bool, "array<int>": list}
    python_types |= dict.fromkeys(["bigint", "int", "double"], int | float)
    expected = {}
    for snapshot in pq.read_table(f"{data_dir}/landed_snapshots.parquet").to_pylist():
        try:
            states = json.loads(snapshot["payload"]).get("states")
        except json.JSONDecodeError:
            continue
        for state_no, values in enumerate(
            states if isinstance(states, list) else [], start=1
        ):
            event = {
                field.name: (
                    value
                    if isinstance(value, python_types[field.dataType.simpleString()])
                    else None
                )
                for field, value in zip(STATE, values + [None] * len(STATE))
            }
            event["callsign"] = event["callsign"] and event["callsign"].strip()
            expected[snapshot["snapshot_id"], state_no] = event

    rows = to_records(feed.state_to_json(spark, data_dir))
    events = {
        (row["snapshot_id"], row["state_no"]): json.loads(row["event"]) for row in rows
    }
    assert len(rows) == len(expected) and events == expected
    assert all(list(event) == STATE.names for event in events.values())
    assert not all(row["event"].isascii() for row in rows)
