"""Small helpers for combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from aerolake.functions.ordering import build_sort_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back onto a DataFrame that may be skewed on the join keys.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle, which an
    aggregation on the join key does not. Adding a hash of the key to the join keys forces that shuffle.
    """
    key_hash = F.hash(*join_keys)
    joined = df.withColumn("_route", key_hash).join(
        aggregates.withColumn("_route", key_hash), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def add_row_number(
    df: DataFrame, order_by: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Prepend a ``row_no`` column. The window runs in a single task, so the input must be small or limited."""
    sort_cols = build_sort_columns(order_by)
    if limit is not None:
        df = df.orderBy(*sort_cols).limit(limit)
    return df.select(
        row_number().over(Window.orderBy(*sort_cols)).cast("long").alias("row_no"), "*"
    )


def share_of_total(count_col: str, *group_cols: str) -> Column:
    """Return an aggregated row's ``count_col`` as a fraction of its group total."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
