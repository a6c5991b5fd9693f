"""Reduce training data to weighted examples by binning rather than sampling."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count

from aerolake.sources.scratch import materialize


def aggregate_examples(
    df: DataFrame,
    bins: Sequence[Column],
    features: Sequence[Column],
    label: Column | None = None,
) -> DataFrame:
    """Aggregate each bin into one example: mean ``features``, mean ``label`` and the row count as ``weight``.

    The input is scanned once. The number of bins depends on bin width rather than input size,
    so iterative training on the result is cheap.
    """
    aggregations = [
        array_to_vector(array(*map(avg, features))).alias("features"),
        count("*").alias("weight"),
    ]
    if label is not None:
        aggregations.append(avg(label).alias("label"))
    group_keys = {f"cell_{index}": key for index, key in enumerate(bins)}
    return materialize(
        df.withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(*aggregations)
        .drop(*group_keys)
    )
