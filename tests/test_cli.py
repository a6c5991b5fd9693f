"""Integration tests for the command-line interface."""

import pytest

from aerolake import Lake
from aerolake.cli import main
from aerolake.concurrency import map_concurrently
from aerolake.plans import end_to_end
from aerolake.plans.analyses import ANALYSES
from aerolake.queries.extracts import Extracts
from aerolake.schemas import STATE_EVENT, TRAFFIC
from aerolake.streaming import emergency_alerts, feed_matches
from tests.builders import make_state, write_table


@pytest.fixture(scope="module")
def extracts(spark, data_root) -> Extracts:
    return Extracts(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def stocked(extracts) -> Lake:
    return extracts.lake_with_gold()


def run(lake: Lake, *args: str) -> int:
    return main(
        ["--root", str(lake.root), "--bronze", str(lake.bronze.location), *args],
        lake.spark,
    )


def test_batch_commands_run_end_to_end(lake, extracts, capsys):
    landing = extracts.landing_folder()
    assert run(lake, "refresh") == 1
    assert run(lake, "inspect", "gold") == 1
    for *args, expected_output in [
        ("probe", landing, "position_source"),
        ("probe", landing, '{"icao24":'),
        ("check-casts", str(lake.root / "archive"), "uncastable"),
        ("collect", landing, "snapshots=20"),
        ("run", landing, "snapshots=0"),
        ("import-legacy", extracts.path("legacy_states"), "ingestion_ts"),
        ("merge", "2024-02-14", "2024-02-17", "Changed dates: 2024-02-14"),
        ("backfill", "2024-02-15", "2024-02-16", ""),
        ("load-aircraft", "2024-02-14", "2024-03-05", ""),
        ("compact", "files_after"),
        ("quarantine", "reasons"),
        ("inspect", "bronze", "total"),
        ("inspect", "gold", "top_countries"),
        ("export", "exports/dim_data"),
        (
            "slice",
            "--dates",
            "dia_semana_num = 1",
            "--regions",
            "Sudeste",
            "2024-03-04",
        ),
    ]:
        assert run(lake, *args) == 0
        assert expected_output in capsys.readouterr().out
    assert run(lake, "analyze", "reconcile_layers") == 0
    assert "false" not in capsys.readouterr().out


def test_validate_fails_on_rule_violation(stocked, capsys):
    assert run(stocked, "validate") == 1
    assert "range" in capsys.readouterr().out


def test_run_fails_on_unreadable_layer(lake, extracts, monkeypatch, capsys):
    original_validate = end_to_end.validate_layers

    def corrupt_then_validate(lake: Lake):
        # Inject a deliberately corrupt Parquet file.
        (
            lake.bronze.location.glob("ingest_date=*/hour=*")[0] / "broken.parquet"
        ).write_text("not a table")
        return original_validate(lake)

    monkeypatch.setattr(end_to_end, "validate_layers", corrupt_then_validate)
    assert (
        run(lake, "run", extracts.landing_folder(), "--box", "-34", "6", "-74", "-34")
        == 1
    )
    assert "unreadable" in capsys.readouterr().out


def test_streams_process_available_data_and_stop(lake, extracts, tmp_path):
    assert run(lake, "stream-landing", "collect", extracts.landing_folder()) == 0
    assert run(lake, "stream-layers") == 0
    assert not lake.gold[TRAFFIC].read().isEmpty()
    write_table(
        tmp_path / "inbox" / "events.parquet",
        [make_state(event_id=1, squawk="7700")],
        STATE_EVENT,
    )
    shapes_path = extracts.path("area_shapes")
    assert (
        run(
            lake,
            "stream-events",
            "emergency_alerts",
            str(tmp_path / "inbox"),
            "--shapes",
            shapes_path,
        )
        == 0
    )
    assert emergency_alerts.table(lake).read().count() == 1
    assert (
        run(lake, "stream-matches", extracts.landing_folder(), str(tmp_path / "inbox"))
        == 0
    )
    assert not feed_matches.table(lake).read().isEmpty()


def test_every_analysis_runs_on_stored_layers(spark, stocked, extracts):
    extra_table_args = [
        "--shapes",
        extracts.path("area_shapes"),
        "--events",
        extracts.path("state_events"),
    ]
    exit_codes = map_concurrently(
        spark, lambda name: run(stocked, "analyze", name, *extra_table_args), ANALYSES
    )
    assert exit_codes == [0] * len(ANALYSES)
    assert {
        marker.parent.name for marker in stocked.root.glob("analyses/*/_SUCCESS")
    } == set(ANALYSES)


def test_analysis_fails_cleanly_without_required_table(stocked):
    assert run(stocked, "analyze", "area_density") == 1
