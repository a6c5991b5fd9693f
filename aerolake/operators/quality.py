"""Declarative data quality rules for counting violations and quarantining invalid rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from aerolake.functions.geo import COLLECTION_BOX, GLOBE, Box
from aerolake.functions.numeric import whole
from aerolake.schemas import GOLD, types_of

# Spark's casts also accept bare years, one-digit months and trailing text, which are not ISO 8601 dates.
_ISO_PATTERNS = {
    DateType: r"\A\d{4}-\d\d-\d\d\z",
    TimestampType: r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z",
}


@dataclass(frozen=True)
class NotNull:
    """The column must be non-null in every row."""

    column: str
    kind = "not_null"

    def applies(self) -> Column:
        return lit(True)

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class InRange:
    """Non-null values must lie within inclusive bounds."""

    column: str
    low: float = float("-inf")
    high: float = float("inf")
    kind = "range"

    def applies(self) -> Column:
        return col(self.column).isNotNull()

    def broken(self) -> Column:
        return ~col(self.column).between(self.low, self.high)


Rule = NotNull | InRange


def _bounding_box_rules(box: Box) -> tuple[Rule, ...]:
    return InRange("latitude", box.south, box.north), InRange(
        "longitude", box.west, box.east
    )


# Row-level validation rules for a state, in the order that failure reasons are reported.
STATE_RULES = (
    NotNull("icao24"),
    *_bounding_box_rules(GLOBE),
    InRange("velocity", 0),
    InRange("true_track", 0, 360),
)

_INGESTION_RULES = tuple(map(NotNull, ("ingestion_ts", "ingest_date", "hour")))
_MIN_COUNTS = {
    "total_observacoes": 1,
    "observacoes": 1,
    "aeronaves_distintas": 0,
    "em_voo": 0,
    "em_solo": 0,
}
_GOLD_RULES = (
    *map(NotNull, ("ingest_date", "hour", "regiao_aprox", *_MIN_COUNTS)),
    *(InRange(column, min_count) for column, min_count in _MIN_COUNTS.items()),
    InRange("dia_semana_num", 0, 6),
)

LAYER_RULES: dict[str, Sequence[Rule]] = {
    "bronze": (*STATE_RULES, *_INGESTION_RULES),
    "silver": (
        *map(NotNull, ("icao24", "latitude", "longitude", "on_ground", "regiao_aprox")),
        *_INGESTION_RULES,
        *_bounding_box_rules(COLLECTION_BOX),
        InRange("velocidade_kmh", 0),
        InRange("rumo_graus", 0, 360),
    ),
    **{
        name: [rule for rule in _GOLD_RULES if rule.column in schema.names]
        for name, schema in GOLD.items()
    },
}


def check_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in a single scan, returning one row per rule with ``checked`` and ``failed`` counts."""
    rule_results = [
        struct(
            lit(rule.kind).alias("rule"),
            lit(rule.column).alias("column_name"),
            count_if(rule.applies()).alias("checked"),
            count_if(rule.broken()).alias("failed"),
        )
        for rule in rules
    ]
    totals = rows.agg(array(*rule_results).alias("outcomes"))
    return totals.select(inline_outer("outcomes")).withColumn(
        "passed", col("failed") == 0
    )


def schema_faults(
    found: StructType, declared: StructType
) -> list[tuple[str, str, str | None, str | None]]:
    """Return (column, mismatch, declared type, found type) for each ``missing``, ``extra`` or ``mistyped`` column."""
    actual, expected = (
        {name: dtype.simpleString() for name, dtype in types_of(s).items()}
        for s in (found, declared)
    )
    mismatches = []
    for name in expected | actual:
        if expected.get(name) != actual.get(name):
            mismatch = (
                "missing"
                if name not in actual
                else "extra" if name not in expected else "mistyped"
            )
            mismatches.append((name, mismatch, expected.get(name), actual.get(name)))
    return mismatches


def check_casts(rows: DataFrame, declared: StructType) -> DataFrame:
    """Report each declared column's stored and declared types, and its ``checked`` (non-null) and ``uncastable`` counts.

    Values are validated as stored, in a single scan. A missing column has a null stored type and zero counts.
    """
    stored_types = types_of(rows.schema)

    def check_column(name: str, wanted: DataType) -> Column:
        value = col(name) if name in stored_types else lit(None)
        stored_type = stored_types.get(name)
        return struct(
            lit(name).alias("column_name"),
            lit(stored_type and stored_type.simpleString())
            .cast("string")
            .alias("stored_type"),
            lit(wanted.simpleString()).alias("declared_type"),
            count(value).alias("checked"),
            count_if(
                value.isNotNull()
                & _safe_cast(value, stored_type or wanted, wanted).isNull()
            ).alias("uncastable"),
        )

    totals = rows.agg(
        array(*(check_column(*column) for column in types_of(declared).items())).alias(
            "outcomes"
        )
    )
    return totals.select(inline_outer("outcomes")).withColumn(
        "passed", col("uncastable") == 0
    )


def conform_to_schema(rows: DataFrame, declared: StructType) -> DataFrame:
    """Cast rows to the declared schema so that rules can run. Missing columns and uncastable values become null."""
    stored_types = types_of(rows.schema)

    def cast_column(name: str, wanted: DataType) -> Column:
        return (
            _safe_cast(col(name), stored_types[name], wanted)
            if name in stored_types
            else lit(None).cast(wanted)
        )

    return rows.select(
        *(
            cast_column(name, dtype).alias(name)
            for name, dtype in types_of(declared).items()
        )
    )


def split_by_rules(
    rows: DataFrame, rules: Sequence[Rule] = STATE_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid). Invalid rows get ``reasons``, a comma-separated list of the failing columns."""
    with_reasons = rows.withColumn(
        "reasons", concat_ws(",", *(when(rule.broken(), rule.column) for rule in rules))
    )
    return with_reasons.filter("reasons = ''").drop("reasons"), with_reasons.filter(
        "reasons != ''"
    )


def _safe_cast(value: Column, found: DataType, wanted: DataType) -> Column:
    """Cast a value to ``wanted``, or null if it is not representable. Casting via string works for any pair of types."""
    if found == wanted:
        return value
    text = value.cast(StringType())
    if isinstance(wanted, IntegralType):
        return coalesce(text.try_cast(wanted), whole(text.try_cast("double"), wanted))
    if type(wanted) in _ISO_PATTERNS:
        return when(text.rlike(_ISO_PATTERNS[type(wanted)]), text.try_cast(wanted))
    return text.try_cast(wanted)
