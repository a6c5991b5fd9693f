"""Identify flight phases, such as climb, cruise and descent, using k-means on standardized measures."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    signum,
    stddev_pop,
    struct,
)

from aerolake.concurrency import map_concurrently
from aerolake.functions.numeric import finite
from aerolake.models.condense import aggregate_examples

MEASURES = ("altitude_m", "velocidade_kmh", "taxa_vertical_ms")

_CELLS_PER_DEVIATION = 8


@dataclass(frozen=True)
class PhaseModel:
    """Per-measure standard deviations and cluster centres in original units, sorted by ascending altitude."""

    deviations: list[float]
    centres: list[list[float]]

    def cluster(self) -> Column:
        """Return the index of the cluster centre nearest to the row's measures."""

        def squared_distance(centre: list[float]) -> Column:
            terms = zip(MEASURES, centre, self.deviations)
            return sum(
                F.pow((col(name) - value) / stddev, 2) for name, value, stddev in terms
            )

        distances = array(*map(squared_distance, self.centres))
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def select_airborne_measures(silver: DataFrame) -> DataFrame:
    """Select the key and measure columns of airborne rows where all three measures are non-null."""
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)
    return silver.filter(f"NOT on_ground AND {not_null_sql}").select(
        "icao24", "time_position", *MEASURES
    )


def train(df: DataFrame, num_clusters: int = 5, restarts: int = 4) -> PhaseModel:
    """Fit k-means on all rows of ``df`` using two passes over the data.

    The second pass aggregates rows into small bins weighted by row count. K-means iterations and restarts
    then run on a few thousand bins, regardless of input size. Bin edges combine a regular grid with each
    measure's quantiles, so an outlier cannot collapse all other rows into a single bin.
    """
    probabilities = [index / num_clusters for index in range(1, num_clusters)]
    summaries = [
        struct(_safe_stddev(col(name)), percentile_approx(name, probabilities))
        for name in MEASURES
    ]
    raw_stddevs, quantiles = zip(*df.agg(*summaries).first())
    stddevs = [stddev or 1.0 for stddev in raw_stddevs]
    scaled = [col(name) / stddev for name, stddev in zip(MEASURES, stddevs)]
    grid_bins = [floor(value * _CELLS_PER_DEVIATION) for value in scaled]
    quantile_bins = [
        signum(col(name) - edge)
        for name, edges in zip(MEASURES, quantiles)
        for edge in edges or []
    ]
    examples = aggregate_examples(df, grid_bins + quantile_bins, scaled)

    def fit(seed: int) -> KMeansModel:
        # An initialization step may pick only a single distant outlier, so use one step per cluster.
        return KMeans(
            k=num_clusters,
            weightCol="weight",
            initSteps=num_clusters,
            maxIter=25,
            tol=0.01,
            seed=seed,
        ).fit(examples)

    centres = [
        example.features.toArray() for example in examples.head(num_clusters + 1)
    ]
    if len(centres) > num_clusters:
        models = map_concurrently(df.sparkSession, fit, range(restarts))
        centres = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    unscaled_centres = sorted((centre * stddevs).tolist() for centre in centres)
    return PhaseModel(stddevs, unscaled_centres or [[0.0] * len(MEASURES)])


def model_to_table(model: PhaseModel, clustered: DataFrame) -> DataFrame:
    """Serialize the model to one row per cluster: ``size``, centre (one column per measure) and ``deviations``."""
    centre = lit(model.centres)[col("cluster")]
    return (
        clustered.groupBy("cluster")
        .agg(count("*").alias("size"))
        .withColumns({name: centre[index] for index, name in enumerate(MEASURES)})
        .withColumn("deviations", lit(model.deviations))
    )


def model_from_table(model_table: DataFrame) -> PhaseModel:
    """Deserialize a model from the output of ``model_to_table``."""
    clusters = model_table.orderBy("cluster").collect()
    return PhaseModel(
        clusters[0].deviations, [[row[name] for name in MEASURES] for row in clusters]
    )


def _safe_stddev(measure: Column) -> Column:
    """Return the population standard deviation, rescaling the values if squaring an outlier overflows."""
    scale = 2.0**600
    return coalesce(finite(stddev_pop(measure)), stddev_pop(measure / scale) * scale)
