"""Mix sources to target weights using Efraimidis-Spirakis sampling.

A source first contributes as many complete epochs as fit in its target. The remainder is a weighted
sample without replacement: each document gets an exponentially distributed key divided by its quality
weight, and documents are selected in key order until the target is reached.

To avoid sorting a whole source, keys are binned on a log scale and a cumulative sum runs over the bins.
This resolves every bin except the cutoff bin, where the target falls, so only that bin is shuffled and
sorted. The log of an exponential variable has a density of at most 1/e, so regardless of the weights,
a bin's expected fraction of its source is at most 1 / (e * ``bins_per_unit``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    row_number,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from aerolake.llm.frames import Workspace, broadcast_if_small, unwrap_rows, wrap_rows
from aerolake.sources.scratch import materialize

_QUALITY_RANGE = (1e-12, 1e12)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` size to each row of ``source`` and ``source_size``.

    The fraction ``share`` of the total size is allocated by weight. Each source is capped at ``max_epochs`` times
    its size, and the excess is redistributed to the others. A source without a positive weight gets a target of 0.
    """
    weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    sources = sizes.join(weights, expr("source <=> weighted"), "left").select(
        "source",
        "source_size",
        greatest("weight", lit(0.0)).alias("weight"),
        when(col("weight") > 0, col("source_size") * float(max_epochs))
        .otherwise(0.0)
        .alias("cap"),
    )
    # Water-filling: sources reach their caps in this order. Each row's level is the remaining budget per unit
    # of remaining weight, assuming all preceding sources are capped. The highest level is the solution.
    cap_order = Window.orderBy(try_divide("cap", "weight"), "source")
    all_sources = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = F.sum("source_size").over(all_sources) * share - coalesce(
        F.sum("cap").over(preceding), lit(0)
    )
    remaining_weight = F.sum("weight").over(all_sources) - coalesce(
        F.sum("weight").over(preceding), lit(0)
    )
    levels = sources.withColumn(
        "level", coalesce(try_divide(remaining_budget, remaining_weight), lit(0))
    )
    target = least("cap", F.max("level").over(all_sources) * col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    bins_per_unit: int = 1024,
) -> DataFrame:
    """Return every row of ``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and its ``copies`` in the mix.

    ``weights`` has ``source`` and ``weight``; see ``compute_source_targets``. A source misses its target by at
    most half a document. The result depends on ``seed`` but not on row order or partitioning.

    A null source is treated like any other. A null or negative size counts as 0, a null quality counts as 1,
    and documents with zero or negative quality are sampled last. Duplicate rows are counted separately.
    Empty input gives an empty result.
    """
    size = greatest(size.cast("long"), lit(0))
    key = _log_sampling_key(xxhash64(lit(seed), "doc_id", size, quality), quality)
    # The bin is never null. Marking it non-nullable stops Spark from recomputing size and quality for a null check.
    bin_number = coalesce(floor(key * bins_per_unit), lit(0))
    rows = wrap_rows(docs, source=col("source"), size=size, key=key, bin=bin_number)
    with Workspace(docs.sparkSession) as workspace:
        bins = workspace.store(
            rows.groupBy("source", "bin").agg(F.sum("size").alias("size"))
        )
        sizes = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
        cutoffs = materialize(
            _compute_cutoffs(
                bins, compute_source_targets(sizes, weights, share, max_epochs)
            )
        )

    rows = rows.join(broadcast_if_small(cutoffs), expr("source <=> cut_source"))
    resolved_rows = rows.filter("bin != cut_bin").withColumn(
        "drawn", expr("bin < cut_bin AND budget > 0")
    )
    cumulative_window = (
        Window.partitionBy("source")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.sum("size").over(cumulative_window) - col("size") / 2
    cutoff_rows = rows.filter("bin = cut_bin").withColumn(
        "drawn", midpoint < col("budget")
    )
    copies = col("epochs") + col("drawn").cast("int")
    mix = resolved_rows.union(cutoff_rows).withColumns(
        {"taken": copies * col("size"), "copies": copies}
    )
    return unwrap_rows(mix, "size", "source_size", "target", "taken", "copies")


def repeat_by_copies(mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times, with a zero-based ``epoch`` number."""
    rows = wrap_rows(
        mix.filter("copies > 0"), epoch=explode(sequence(lit(0), col("copies") - 1))
    )
    return unwrap_rows(rows, "epoch")


def _log_sampling_key(random_bits: Column, quality: Column) -> Column:
    uniform = (shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52
    min_quality, max_quality = map(lit, _QUALITY_RANGE)
    imputed_quality = nanvl(coalesce(quality.cast("double"), lit(1.0)), lit(1.0))
    return log(
        -log(uniform) / least(greatest(imputed_quality, min_quality), max_quality)
    )


def _compute_cutoffs(bins: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's complete epochs, the bin where it reaches its target, and the budget left for that bin."""
    targets = targets.selectExpr(
        "source AS cut_source",
        "source_size",
        "target",
        "int(coalesce(floor(try_divide(target, source_size)), 0)) AS epochs",
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bin")
    ) - col("size")
    return (
        bins.withColumn("before", preceding_size)
        .join(targets, expr("source <=> cut_source"))
        .withColumn("budget", expr("target - epochs * source_size - before"))
        .filter("budget <= size")
        .groupBy(*targets.columns)
        .agg(F.min("bin").alias("cut_bin"), F.max("budget").alias("budget"))
    )
