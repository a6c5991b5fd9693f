"""Validate the stored layers and quarantine invalid bronze rows."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every
from pyspark.sql.types import StructType

from aerolake.concurrency import map_concurrently, run_concurrently
from aerolake.operators import quality
from aerolake.operators.frames import union_all
from aerolake.schemas import BOOLEAN, BRONZE, LONG, STRING, schema_of, types_of
from aerolake.sources.drifted import read_by_schema
from aerolake.sources.lake import DAILY_PARTITION_COLUMNS, Lake
from aerolake.sources.table import Table, create_literal_df

log = logging.getLogger(__name__)

RULE_REPORT_SCHEMA = schema_of(
    table_name=STRING,
    rule=STRING,
    column_name=STRING,
    checked=LONG,
    failed=LONG,
    passed=BOOLEAN,
)
DRIFT_REPORT_SCHEMA = schema_of(
    table_name=STRING,
    column_name=STRING,
    fault=STRING,
    declared=STRING,
    found=STRING,
    uncastable=LONG,
)

# Spark and Parquet error messages that indicate bad data files rather than a cluster failure.
_DATA_ERROR_PATTERN = re.compile(
    "CANNOT_READ_FILE_FOOTER|CONFLICTING_(DIRECTORY|PARTITION)|UNABLE_TO_INFER_SCHEMA|PARQUET_(TYPE|COLUMN)"
    "|not a Parquet file|ParquetDecodingException|ArrowInvalid|ChecksumException|can not read class"
    "|FAILED_TO_UNCOMPRESS"
)


@dataclass(frozen=True)
class ValidationReport:
    """Validation results: one row per rule, and one per column that does not match its declared schema.

    For a type mismatch, ``uncastable`` counts the values that cannot be cast to the declared type.
    """

    rules: DataFrame
    schema_faults: DataFrame

    def unchecked_tables(self) -> list[str]:
        """Return the names of missing or unreadable tables."""
        return sorted(
            row.table_name
            for row in self.schema_faults.filter("column_name IS NULL").collect()
        )


def validate_layers(
    lake: Lake, rules: Mapping[str, Sequence[quality.Rule]] = quality.LAYER_RULES
) -> ValidationReport:
    """Run schema and data quality checks on each table named in ``rules``, and save both reports.

    A table that matches its declared types is scanned once. A missing or unreadable table fails all its rules with
    null counts, and the remaining tables are still checked. Errors not caused by the data files are re-raised.
    """
    tables = {"bronze": lake.bronze, "silver": lake.silver, **lake.gold}
    rule_results, mismatches = [], []
    results = map_concurrently(
        lake.spark, lambda name: _validate_table(tables[name], rules[name]), rules
    )
    for name, (table_results, table_mismatches) in zip(rules, results):
        rule_results += [(name, *result) for result in table_results]
        mismatches += [(name, *mismatch) for mismatch in table_mismatches]
    failed_count = sum(not passed for *_, passed in rule_results)
    log.info(
        "%d of %d rules failed; %d schema faults",
        failed_count,
        len(rule_results),
        len(mismatches),
    )
    report_dfs = run_concurrently(
        lake.spark,
        lambda: lake.save(
            "quality/rules",
            create_literal_df(lake.spark, rule_results, RULE_REPORT_SCHEMA),
        ),
        lambda: lake.save(
            "quality/schema_faults",
            create_literal_df(lake.spark, mismatches, DRIFT_REPORT_SCHEMA),
        ),
    )
    return ValidationReport(*report_dfs)


def validate_casts(lake: Lake, path: str, declared_schema: StructType) -> DataFrame:
    """Count the values in the table at ``path`` that cannot be cast to their declared types, and save the report.

    The report has one row per column and stored type.
    """
    results_df = union_all(
        quality.check_casts(df, declared_schema)
        for df in read_by_schema(lake.spark, path)
    )
    totals_df = results_df.groupBy("column_name", "stored_type", "declared_type").agg(
        F.sum("checked").alias("checked"),
        F.sum("uncastable").alias("uncastable"),
        every("passed").alias("passed"),
    )
    return lake.save("quality/casts", totals_df)


def quarantine_states(
    lake: Lake, rules: Sequence[quality.Rule] = quality.STATE_RULES
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the accepted and quarantine tables from bronze, and return both. Bronze is not modified."""
    accepted = lake.table(
        "accepted/states", BRONZE, DAILY_PARTITION_COLUMNS, sort_by=["ingestion_ts"]
    )
    rejected = lake.table(
        "quarantine/states",
        schema_of(**types_of(BRONZE), reasons=STRING),
        DAILY_PARTITION_COLUMNS,
    )
    valid_df, invalid_df = quality.split_by_rules(lake.bronze.read(), rules)
    run_concurrently(
        lake.spark,
        lambda: accepted.overwrite(valid_df),
        lambda: rejected.overwrite(invalid_df),
    )
    return accepted.read(), rejected.read()


def _validate_table(
    table: Table, rules: Sequence[quality.Rule]
) -> tuple[list[tuple], list[tuple]]:
    """Return a table's rule results and schema mismatches, based on the actual schemas of its files."""
    unchecked_results = [(rule.kind, rule.column, None, None, False) for rule in rules]
    if not table.exists():
        return unchecked_results, [(None, "absent")]
    try:
        dfs = (
            read_by_schema(table.spark, str(table.location))
            if table.has_data_files()
            else [table.read()]
        )
        # Directory names are untyped, so the types Spark infers for partition columns are not schema mismatches.
        partition_cols = [
            name for name in table.partition_by if name not in table.derived
        ]
        casts = {
            name: col(name).try_cast(table.schema[name].dataType)
            for name in partition_cols
        }
        dfs = [
            df.withColumns(
                {name: casts[name] for name in partition_cols if name in df.columns}
            )
            for df in dfs
        ]
        conformed_df = union_all(
            quality.conform_to_schema(df, table.schema) for df in dfs
        )
        return (
            quality.check_rules(conformed_df, rules).collect() if rules else []
        ), _find_schema_mismatches(table, dfs)
    except (PySparkException, Py4JJavaError) as error:
        if not _DATA_ERROR_PATTERN.search(str(error)):
            raise
        log.error("Cannot read %s: %s", table.location, error)
        return unchecked_results, [(None, "unreadable")]


def _find_schema_mismatches(table: Table, dfs: Sequence[DataFrame]) -> list[tuple]:
    """Return the distinct schema mismatches, summing each type mismatch's uncastable count across ``dfs``."""
    uncastable_totals = {}
    for df in dfs:
        mismatches = quality.schema_faults(df.drop(*table.derived).schema, table.schema)
        mistyped_fields = StructType(
            [table.schema[name] for name, kind, *_ in mismatches if kind == "mistyped"]
        )
        cast_results = (
            quality.check_casts(df, mistyped_fields).collect()
            if mistyped_fields
            else []
        )
        counts = {result.column_name: result.uncastable for result in cast_results}
        for mismatch in mismatches:
            uncastable_totals[mismatch] = (
                uncastable_totals.get(mismatch, 0) + counts[mismatch[0]]
                if mismatch[0] in counts
                else None
            )
    return [(*mismatch, count) for mismatch, count in uncastable_totals.items()]
