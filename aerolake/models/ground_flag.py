"""Predict whether an aircraft is on the ground, using reported ``on_ground`` flags as labels.

The fixed rule misclassifies aircraft parked above sea level as airborne. A shallow decision tree avoids this
by learning typical taxi speeds, and that altitude and vertical rate tend to be null on the ground.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, coalesce, col, floor, lit

from aerolake.functions.flight import infer_on_ground
from aerolake.functions.numeric import clamp
from aerolake.models.condense import aggregate_examples

INPUTS = (
    "velocity",
    "baro_altitude",
    "geo_altitude",
    "vertical_rate",
    "latitude",
    "longitude",
)

_SENTINEL_MAGNITUDE = 1e9
_CELLS_PER_LOG_UNIT = 3


def train(states: DataFrame, max_depth: int = 6) -> DecisionTreeRegressionModel:
    """Fit a regression tree on labelled states. Each leaf predicts the fraction of its states on the ground."""
    features = _feature_columns()
    label = col("on_ground").cast("double")
    # Log-like bins are narrowest at low speeds and altitudes, where the decision boundary lies.
    bins = [floor(asinh(name) * _CELLS_PER_LOG_UNIT) for name in INPUTS]
    tree = DecisionTreeRegressor(
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=5,
        weightCol="weight",
        predictionCol="p_ground",
        seed=0,
    )
    return tree.fit(aggregate_examples(states, [*bins, label], features, label))


def load(path: str) -> DecisionTreeRegressionModel:
    """Load a saved ground-flag model."""
    return DecisionTreeRegressionModel.load(path)


def predict(states: DataFrame, model: DecisionTreeRegressionModel | None) -> DataFrame:
    """Add the rule-based flag, model probability and predicted flag. Fall back to the rule if ``model`` is None."""
    states = states.withColumn(
        "rule_ground", infer_on_ground(col("velocity"), col("baro_altitude"))
    )
    if model is None:
        scored = states.withColumn("p_ground", col("rule_ground").cast("double"))
    else:
        scored = model.transform(
            states.withColumn("features", array_to_vector(array(*_feature_columns())))
        ).drop("features")
    return scored.withColumn("predicted_ground", col("p_ground") >= 0.5)


def error_rates(predictions: DataFrame) -> DataFrame:
    """Return one row with the error rates of the rule and the model against the reported flag."""
    return predictions.selectExpr(
        "count(*) AS test_rows",
        "avg(int(rule_ground != on_ground)) AS rule_error_rate",
        "avg(int(predicted_ground != on_ground)) AS model_error_rate",
    )


def _feature_columns() -> list[Column]:
    """Return the clamped inputs and their null indicators. Nulls are filled with a sentinel below all other values."""
    limit = _SENTINEL_MAGNITUDE
    values = [
        coalesce(clamp(col(name), -limit, limit), lit(-2 * limit)) for name in INPUTS
    ]
    return values + [col(name).isNull().cast("double") for name in INPUTS]
