"""Deterministic sampling of the silver layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from aerolake.operators.silver import KEY

STRATUM = ["ingest_date", "regiao_aprox"]


def stratified_sample(
    silver: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` rows from each stratum, with ``weight`` set to stratum size over sample size.

    Rows with the smallest key hashes are selected, so the result is independent of input order. Each task
    shuffles only its local top rows per stratum, as long as ``per_stratum`` is within Spark's
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    stratum_sizes = silver.groupBy(*STRATUM).agg(count("*").alias("size"))
    sample_window = Window.partitionBy(*STRATUM).orderBy(
        xxhash64(lit(seed), *KEY), *KEY
    )
    return (
        silver.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= per_stratum)
        .join(stratum_sizes, STRATUM)
        .select(
            *silver.columns,
            (col("size") / least("size", lit(per_stratum))).alias("weight")
        )
    )
