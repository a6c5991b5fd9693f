"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from aerolake.functions.numeric import floor_div
from aerolake.operators.sequences import Measure


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    measures: Mapping[str, Measure] | None = None,
    band_width: int = 4_096,
) -> DataFrame:
    """Compute exact nearest-rank ``percentiles`` (given as percentages) of ``value_col`` per group.

    Values must be non-null integers. Spark's built-in exact percentile collects a group's values in one task.
    This instead builds a histogram, takes cumulative counts within bands of ``band_width`` values, and offsets
    them by the totals of the lower bands. ``measures`` are computed over the histogram, which has one row per
    distinct value with its count in ``occurrences``.
    """
    # Wrapping the group keys in a struct makes the join below null-safe.
    histogram = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("occurrences"))
        .withColumn(
            "band",
            struct(*group_cols, floor_div(col(value_col), band_width).alias("number")),
        )
    )
    group_window = Window.partitionBy(*(f"band.{name}" for name in group_cols))
    band_offsets = (
        histogram.groupBy("band")
        .agg(F.sum("occurrences").alias("size"))
        .select(
            "band",
            (
                F.sum("size").over(group_window.orderBy("band.number")) - col("size")
            ).alias("below"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    ranked = histogram.withColumn(
        "in_band",
        F.sum("occurrences").over(Window.partitionBy("band").orderBy(value_col)),
    )
    scaled_rank = expr("(below + in_band) * 100")
    return (
        ranked.join(band_offsets, "band")
        .groupBy(*group_cols)
        .agg(
            *(
                F.min(
                    when(scaled_rank >= col("total") * percentile, col(value_col))
                ).alias(name)
                for name, percentile in percentiles.items()
            ),
            *(
                aggregate(column).alias(name)
                for name, (aggregate, column) in (measures or {}).items()
            ),
        )
    )
