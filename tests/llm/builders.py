"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "key",
    "node",
    "root",
    "rank",
    "count",
    "doc",
    "text_key",
    "place",
    "label",
    "a.b",
)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    columns = list(zip(*rows)) or [[] for _ in column_types]
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=pa.schema(column_types))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [(*row, "web")[:3] for row in rows]
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def assert_preserves_conflicting_columns(
    records: list[dict], but: Iterable[str] = ()
) -> None:
    assert records and all(
        row[name] == f"my {name}"
        for row in records
        for name in set(CONFLICTING_COLUMNS) - set(but)
    )


def make_random_text(rng: random.Random, num_words: int) -> str:
    """Generate words from random syllables, so that any two texts have negligible overlap."""
    return " ".join(
        "".join(
            rng.choice("bdfgkmnprstvz") + rng.choice("aeiouäé")
            for _ in range(rng.randint(2, 4))
        )
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = make_random_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
