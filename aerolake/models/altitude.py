"""Estimate barometric altitude from satellite (geometric) altitude.

The two diverge as conditions deviate from the standard atmosphere, roughly in proportion to altitude
and depending on location. The model predicts that difference as a correction, so when there is no
signal the estimate falls back to the satellite altitude.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    percentile,
)

from aerolake.functions.numeric import clamp
from aerolake.models.condense import aggregate_examples

# (min, max, bin width) per input: its physically plausible range and its training resolution. Clamping
# faulty readings to this range limits their leverage.
INPUT_RANGES = {
    "geo_altitude": (-500.0, 20_000.0, 500.0),
    "velocity": (0.0, 400.0, 100.0),
    "vertical_rate": (-50.0, 50.0, 10.0),
    "latitude": (-90.0, 90.0, 10.0),
    "longitude": (-180.0, 180.0, 10.0),
}

_DIFFERENCE_STEP_M = 50.0
_LARGEST_DIFFERENCE_M = 5_000.0
# The standard Tukey biweight cutoff of 4.685 standard deviations, in units of median absolute error.
_OUTLIER_CUTOFF = 7.0


def train(states: DataFrame) -> LinearRegressionModel:
    """Fit a two-pass weighted least squares regression on states that have both altitudes.

    The second pass downweights examples with large first-pass residuals to reject altitude spikes.
    """
    difference = clamp(
        expr("baro_altitude - geo_altitude"),
        -_LARGEST_DIFFERENCE_M,
        _LARGEST_DIFFERENCE_M,
    )
    bins = [
        floor(clamp(col(name), low, high) / step)
        for name, (low, high, step) in INPUT_RANGES.items()
    ]
    examples = aggregate_examples(
        states,
        [*bins, floor(difference / _DIFFERENCE_STEP_M)],
        _feature_columns(),
        difference,
    )
    regression = LinearRegression(
        solver="normal", regParam=1e-3, weightCol="weight", predictionCol="correction"
    )
    scored = (
        regression.fit(examples)
        .transform(examples)
        .withColumn("error", expr("abs(label - correction)"))
    )
    median_error = max(
        scored.agg(percentile(ceil("error"), 0.5, col("weight"))).first()[0], 1.0
    )
    tukey_weight = F.pow(
        1 - F.pow(least(col("error") / (_OUTLIER_CUTOFF * median_error), lit(1.0)), 2),
        2,
    )
    return regression.fit(
        scored.select(
            "features", "label", (col("weight") * tukey_weight).alias("weight")
        )
    )


def load(path: str) -> LinearRegressionModel:
    """Load a saved altitude model."""
    return LinearRegressionModel.load(path)


def predict(states: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add ``predicted_m`` to states that have a satellite altitude. Any other input may be null."""
    if model is None:
        return states.withColumn("predicted_m", col("geo_altitude"))
    scored = model.transform(
        states.withColumn("features", array_to_vector(array(*_feature_columns())))
    )
    return scored.select(
        *states.columns, expr("geo_altitude + correction AS predicted_m")
    )


def median_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the median absolute error, in metres, of the satellite altitude and the model."""
    return predictions.selectExpr(
        "count(*) AS test_rows",
        "percentile_approx(abs(geo_altitude - baro_altitude), 0.5) AS satellite_error_m",
        "percentile_approx(abs(predicted_m - baro_altitude), 0.5) AS model_error_m",
    )


def _feature_columns() -> list[Column]:
    """Return the clamped, zero-filled inputs, null indicators and altitude-position interaction terms."""
    values = {
        name: coalesce(clamp(col(name), low, high), lit(0.0))
        for name, (low, high, _) in INPUT_RANGES.items()
    }
    null_flags = {
        name: col(name).isNull().cast("double")
        for name in INPUT_RANGES
        if name != "geo_altitude"
    }
    position_terms = [
        terms[name]
        for terms in (values, null_flags)
        for name in ("latitude", "longitude")
    ]
    return [
        *values.values(),
        *null_flags.values(),
        *(values["geo_altitude"] * term for term in position_terms),
    ]
