"""Command line for the jobs and analyses of an air-traffic lake."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from aerolake.functions.geo import Box
from aerolake.operators import star
from aerolake.plans import (
    aircraft,
    archive,
    compaction,
    end_to_end,
    incremental,
    inspection,
    legacy,
    validation,
)
from aerolake.plans.analyses import ANALYSES, AnalysisInputs
from aerolake.plans.collect import collect_snapshots
from aerolake.plans.export import export_gold
from aerolake.plans.refresh import STAGES, refresh
from aerolake.session import create_session
from aerolake.sources.lake import Lake
from aerolake.sources.landing import (
    LAYOUTS,
    empty_answers,
    read_landing,
    stream_landing,
)
from aerolake.sources.staging import TableBusyError, publish_pending_updates
from aerolake.sources.table import MissingTableError
from aerolake.streaming import (
    collect,
    contact_sessions,
    emergency_alerts,
    events,
    feed_health,
    feed_matches,
    latest_state,
    layers,
    region_crossings,
    region_windows,
)
from aerolake.streaming.runner import stream_events, stream_table

log = logging.getLogger("aerolake")

Arguments = argparse.Namespace
Option = tuple[str, dict]

LANDING_STREAMS = {"collect": collect, "feed_health": feed_health}
EVENT_STREAMS = {
    "events": events,
    "latest_state": latest_state,
    "region_windows": region_windows,
    "region_crossings": region_crossings,
    "contact_sessions": contact_sessions,
    "emergency_alerts": emergency_alerts,
}

_LANDING = [
    ("landing", {"help": "folder of landed snapshots"}),
    (
        "--layout",
        {"choices": LAYOUTS, "default": "json", "help": "how that folder is laid out"},
    ),
]
_BOX = (
    "--box",
    {
        "nargs": 4,
        "type": float,
        "metavar": ("SOUTH", "NORTH", "WEST", "EAST"),
        "help": "store only states in this box",
    },
)
_DATES = [
    (name, {"type": dt.date.fromisoformat, "help": f"{name} ingestion date"})
    for name in ("first", "last")
]
_INBOX = ("inbox", {"help": "folder where Parquet files of state events arrive"})
_SHAPES = ("--shapes", {"help": "Parquet table of area outlines"})
_SCHEDULE = [
    (
        "--every",
        {
            "help": "keep running at this interval, such as '1 hour', instead of draining and stopping"
        },
    ),
    ("--files-per-batch", {"type": int, "help": "most files to take into one batch"}),
]

_COMMANDS: dict[
    str, tuple[Callable[[Lake, Arguments], int | None], Sequence[Option]]
] = {}


def _register_command(name: str, *options: Option):
    def register(handler):
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("collect", *_LANDING, _BOX)
def _collect(lake: Lake, args: Arguments) -> None:
    """append newly landed snapshots to bronze"""
    print(
        collect_snapshots(
            lake.spark,
            args.landing,
            str(lake.bronze.location),
            layout=args.layout,
            box=_parse_box(args),
        )
    )


@_register_command(
    "refresh", ("stage", {"nargs": "?", "choices": STAGES, "default": "all"})
)
def _refresh(lake: Lake, args: Arguments) -> None:
    """rebuild silver, gold or both"""
    _show_results(args, refresh(lake, args.stage))


@_register_command("run", *_LANDING, _BOX)
def _run(lake: Lake, args: Arguments) -> int:
    """collect, rebuild silver and gold, and validate; fails if a layer cannot be checked"""
    report = end_to_end.landing_to_gold(
        lake, args.landing, args.layout, _parse_box(args)
    )
    print(report.collection)
    _show_results(
        args,
        report.tables,
        report.validation.rules.where("NOT passed"),
        report.validation.schema_faults,
    )
    return int(bool(report.validation.unchecked_tables()))


@_register_command("merge", *_DATES)
def _merge(lake: Lake, args: Arguments) -> None:
    """upsert the bronze rows of some dates into silver and gold"""
    print("Changed dates:", *incremental.merge_dates(lake, args.first, args.last))


@_register_command("backfill", *_DATES)
def _backfill(lake: Lake, args: Arguments) -> None:
    """rebuild some dates of silver and gold from bronze"""
    incremental.backfill(lake, args.first, args.last)


@_register_command("load-aircraft", *_DATES)
def _load_aircraft(lake: Lake, args: Arguments) -> None:
    """upsert the aircraft of some dates into the aircraft dimension"""
    publish_pending_updates(lake.bronze)
    aircraft.upsert_aircraft(
        lake,
        lake.bronze.read().where(col("ingest_date").between(args.first, args.last)),
    )


@_register_command(
    "compact",
    ("--target-mb", {"type": int, "default": 256, "help": "file size to aim for"}),
)
def _compact(lake: Lake, args: Arguments) -> None:
    """merge bronze's small files"""
    _show_results(
        args,
        compaction.compact(lake.bronze, args.target_mb * 2**20).where(
            "files_after < files_before"
        ),
    )


@_register_command(
    "import-legacy", ("path", {"help": "Parquet files written with inferred types"})
)
def _import_legacy(lake: Lake, args: Arguments) -> None:
    """add old bronze files, and list the collections that were already there"""
    _show_results(
        args,
        legacy.import_legacy(args.path, lake.bronze).skipped.orderBy("ingestion_ts"),
    )


@_register_command("probe", *_LANDING)
def _probe(lake: Lake, args: Arguments) -> None:
    """archive landed snapshots, summarize them, check them for schema drift, and show the last one in detail"""
    report_df = archive.report_on_feed(
        lake.spark, args.landing, str(lake.root / "archive"), args.layout
    )
    landing_df = read_landing(lake.spark, args.landing, args.layout)
    drift_df, _malformed = archive.check_feed_schema(landing_df)
    summary_df = report_df.where("section = 'summary'").join(landing_df, "snapshot_id")
    summary_df = summary_df.orderBy(desc("ingestion_ts"), desc("snapshot_id"))
    metrics_df = summary_df.select(
        "snapshot_id",
        "well_formed",
        "api_time_iso",
        "states",
        "with_position",
        "airborne",
    )
    _show_results(args, metrics_df, drift_df)
    if latest_snapshot := summary_df.where("states > 0").select("snapshot_id").first():
        _show_sections(
            args, report_df.where(col("snapshot_id") == latest_snapshot.snapshot_id)
        )


@_register_command("inspect", ("layer", {"choices": ["bronze", "gold"]}))
def _inspect(lake: Lake, args: Arguments) -> int:
    """print the report on a layer; fails if a fact is unreadable"""
    if args.layer == "bronze":
        _show_sections(args, inspection.inspect_bronze(lake))
        return 0
    report = inspection.inspect_gold(lake)
    _show_sections(args, report.sections)
    return int(bool(report.unreadable))


@_register_command("validate")
def _validate(lake: Lake, args: Arguments) -> int:
    """check schemas, nulls and ranges in every layer; fails if anything is broken"""
    report = validation.validate_layers(lake)
    failed_rules_df = report.rules.where("NOT passed")
    _show_results(args, failed_rules_df, report.schema_faults)
    return int(not (failed_rules_df.isEmpty() and report.schema_faults.isEmpty()))


@_register_command(
    "check-casts", ("path", {"help": "Parquet files that are to become bronze"})
)
def _check_casts(lake: Lake, args: Arguments) -> int:
    """count the values that bronze's types cannot hold; fails if there are any"""
    report_df = validation.validate_casts(lake, args.path, lake.bronze.schema)
    _show_results(args, report_df.orderBy("passed", "column_name"))
    return int(not report_df.where("NOT passed").isEmpty())


@_register_command("quarantine")
def _quarantine(lake: Lake, args: Arguments) -> None:
    """split bronze into accepted and quarantined rows"""
    _accepted_df, rejected_df = validation.quarantine_states(lake)
    _show_results(args, rejected_df.groupBy("reasons").count())


@_register_command("export")
def _export(lake: Lake, args: Arguments) -> None:
    """copy gold to flat, sorted files for a desktop dashboard"""
    print(*export_gold(lake), sep="\n")


@_register_command(
    "slice",
    (
        "--dates",
        {
            "help": "SQL condition on the date dimension, such as 'dia_semana_num IN (0, 6)'"
        },
    ),
    ("--regions", {"nargs": "+", "help": "region labels"}),
)
def _slice(lake: Lake, args: Arguments) -> None:
    """apply one selection of dates and regions to all three facts"""
    _show_results(
        args,
        *star.filter_facts(
            lake.read_gold(), expr(args.dates) if args.dates else None, args.regions
        ).values(),
    )


@_register_command(
    "analyze",
    (
        "name",
        {
            "choices": sorted(ANALYSES),
            "metavar": "NAME",
            "help": ", ".join(sorted(ANALYSES)),
        },
    ),
    _SHAPES,
    ("--events", {"help": "Parquet table of state events"}),
)
def _analyze(lake: Lake, args: Arguments) -> None:
    """run an analysis or model on the stored layers, and store it under analyses/NAME"""
    _show_results(
        args,
        lake.save(
            f"analyses/{args.name}",
            ANALYSES[args.name](AnalysisInputs(lake, args.shapes, args.events)),
        ),
    )


@_register_command(
    "stream-landing", ("job", {"choices": LANDING_STREAMS}), *_LANDING, *_SCHEDULE
)
def _stream_landing(lake: Lake, args: Arguments) -> None:
    """run a streaming job on a landing folder"""
    landing_df = stream_landing(
        lake.spark, args.landing, args.layout, args.files_per_batch
    )
    extra_rows = (
        partial(empty_answers, lake.spark, args.landing)
        if args.layout == "raw"
        else None
    )
    LANDING_STREAMS[args.job].start(
        landing_df, lake, args.every, extra_rows
    ).awaitTermination()


@_register_command("stream-layers", *_SCHEDULE)
def _stream_layers(lake: Lake, args: Arguments) -> None:
    """keep silver and gold current as bronze grows"""
    layers.start(
        stream_table(lake.bronze, args.files_per_batch), lake, args.every
    ).awaitTermination()


@_register_command(
    "stream-events",
    ("job", {"choices": EVENT_STREAMS}),
    _INBOX,
    _SHAPES,
    *_SCHEDULE,
)
def _stream_events(lake: Lake, args: Arguments) -> None:
    """run a streaming job on state events"""
    job = EVENT_STREAMS[args.job]
    events_df = stream_events(lake.spark, args.inbox, args.files_per_batch)
    options = (
        {"shapes": AnalysisInputs(lake, args.shapes).shapes}
        if job is emergency_alerts
        else {}
    )
    job.start(events_df, lake, args.every, **options).awaitTermination()


@_register_command("stream-matches", *_LANDING, _INBOX, *_SCHEDULE)
def _stream_matches(lake: Lake, args: Arguments) -> None:
    """check polled positions against state events as both arrive"""
    landing_df = stream_landing(
        lake.spark, args.landing, args.layout, args.files_per_batch
    )
    events_df = stream_events(lake.spark, args.inbox, args.files_per_batch)
    feed_matches.start(landing_df, events_df, lake, args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand help text."""
    parser = argparse.ArgumentParser(prog="aerolake", description=__doc__)
    parser.add_argument("--root", required=True, help="folder or URI of the lake")
    parser.add_argument("--bronze", help="where bronze lies, if not in ROOT/bronze")
    parser.add_argument(
        "--rows", type=int, default=30, help="rows of each result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            args.run(Lake(spark or create_session(), args.root, args.bronze), args) or 0
        )
    except (MissingTableError, TableBusyError, incremental.BackfillClashError) as error:
        log.error("%s", error)
        return 1


def _parse_box(args: Arguments) -> Box | None:
    return Box(*args.box) if args.box else None


def _show_results(args: Arguments, *results: DataFrame) -> None:
    for df in results:
        df.show(args.rows, truncate=40)


def _show_sections(args: Arguments, report_df: DataFrame) -> None:
    """Print the first rows of each report section, omitting all-null columns."""
    preview_pdf = (
        report_df.where(col("row_no") <= args.rows).toPandas().convert_dtypes()
    )
    for section, section_pdf in preview_pdf.sort_values("row_no").groupby("section"):
        display_pdf = section_pdf.drop(columns="section").dropna(
            axis="columns", how="all"
        )
        print(section, display_pdf.to_string(index=False), sep="\n", end="\n\n")
