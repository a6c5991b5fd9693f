"""Hold out the latest date for out-of-time model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def split_on_latest_date(
    df: DataFrame, label_col: str, reference_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the training rows (labelled, before the latest date in ``reference_df``) and the rows to score.

    Rows to score have a ``split`` column: ``missing`` if the label is null, otherwise ``test`` (the latest date).
    """
    latest_date = lit(reference_df.agg(F.max("ingest_date")).first()[0])
    date = col("ingest_date")
    is_unlabelled = col(label_col).isNull()
    split = when(is_unlabelled, "missing").otherwise("test")
    scoring_df = df.filter(is_unlabelled | (date == latest_date)).withColumn(
        "split", split
    )
    return df.filter(~is_unlabelled & (date < latest_date)), scoring_df
