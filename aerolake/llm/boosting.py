"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one column expression."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: number of trees, maximum depth, learning rate, L2 leaf penalty and minimum split gain."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 0.5


@dataclass
class Tree:
    """A decision tree with nodes indexed from 1. Node n has children 2n (feature <= threshold) and 2n + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_numbers: bool = False, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf index if ``leaf_numbers`` is set."""
        if node not in self.splits:
            return str(node) if leaf_numbers else f"{self.values.get(node, 0.0)!r}D"
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold}, {self.sql(leaf_numbers, 2 * node)}, {self.sql(leaf_numbers, 2 * node + 1)})"


@dataclass
class BoostedTrees:
    prior: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive class probability, computed from the feature columns used in training."""
        margin = " + ".join([f"{self.prior!r}D", *(tree.sql() for tree in self.trees)])
        return expr(f"1 / (1 + exp(-({margin})))")


def fit_boosted_trees(
    binned_df: DataFrame,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model using Newton boosting on the logistic loss.

    ``binned_df`` is a materialized table of non-null features with at most a few hundred integer bins, plus
    ``examples`` and ``positives`` counts for each feature combination. Each tree level runs one aggregation
    and collects only the gradient histograms. With no training examples, the model always predicts 0.5.
    """
    num_examples, num_positives = binned_df.selectExpr(
        "coalesce(sum(examples), 0)", "coalesce(sum(positives), 0)"
    ).first()
    model = BoostedTrees(
        math.log((num_positives + 0.5) / (num_examples - num_positives + 0.5))
    )
    for _ in range(params.trees):
        tree = Tree()
        for level in range(params.depth):
            if not _split_leaves(
                tree,
                _compute_histograms(binned_df, features, model, tree, level),
                params,
            ):
                break
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _compute_histograms(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    tree: Tree,
    level: int,
) -> list[Row]:
    """Sum gradients and hessians by leaf, feature and bin for the leaves at ``level``."""
    return (
        binned_df.withColumns(
            {"chance": model.probability(), "leaf": expr(tree.sql(leaf_numbers=True))}
        )
        .filter(col("leaf") >= 2**level)
        .selectExpr(
            "leaf",
            "examples * chance - positives AS gradient",
            "examples * chance * (1 - chance) AS hessian",
            "explode(map({})) AS (feature, bin)".format(
                ", ".join(f"'{name}', `{name}`" for name in features)
            ),
        )
        .groupBy("leaf", "feature", "bin")
        # Decimal sums are order-independent, so ties between splits are resolved deterministically.
        .agg(
            *(
                expr(f"double(sum(cast({name} AS decimal(28, 9)))) AS {name}")
                for name in ("gradient", "hessian")
            )
        )
        .collect()
    )


def _split_leaves(
    tree: Tree, histograms: Iterable[Row], params: BoostingParams
) -> bool:
    """Apply each leaf's best split if its gain exceeds ``min_gain``. Return whether any leaf was split."""

    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + params.penalty) / 2

    bins_by_leaf_feature = defaultdict(list)
    for row in sorted(histograms):
        bins_by_leaf_feature[row.leaf, row.feature].append(row)
    best_gains = {}
    for (leaf, feature), bins in bins_by_leaf_feature.items():
        parent = sum(row.gradient for row in bins), sum(row.hessian for row in bins)
        left = 0.0, 0.0
        for row in bins[:-1]:
            left = left[0] + row.gradient, left[1] + row.hessian
            right = parent[0] - left[0], parent[1] - left[1]
            gain = score_leaf(*left) + score_leaf(*right) - score_leaf(*parent)
            if gain > best_gains.get(leaf, params.min_gain):
                best_gains[leaf], tree.splits[leaf] = gain, (feature, row.bin)
                for child, (gradient, hessian) in enumerate((left, right), 2 * leaf):
                    tree.values[child] = (
                        -params.learning_rate * gradient / (hessian + params.penalty)
                    )
    return bool(best_gains)
