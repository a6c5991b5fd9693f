"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but
the last preserve the ``documents`` schema. Each result is checkpointed as Parquet in the shared checkpoint
directory and read back, so an executor failure recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from aerolake.llm.frames import unwrap_rows, wrap_rows
from aerolake.llm.jaccard_join import drop_near_duplicates
from aerolake.llm.line_dedup import dedup_lines
from aerolake.llm.mixing import assign_cyclic_weights, mix_sources, repeat_by_copies
from aerolake.llm.packing import chunk_documents, pack_pieces
from aerolake.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    default_tokenizer,
    read_table,
)
from aerolake.llm.text import in_fold, prose_weight, word_count
from aerolake.llm.toxicity import learn_lexicon, score_toxicity
from aerolake.sources.scratch import LoopCheckpointer


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on ``labels``. Null and empty texts are kept.

    A third of the labels is held out from training so the filter can be evaluated on them.
    """
    _trigger_executor_gc(spark)
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold("doc_id", 1, 3))
    )
    return unwrap_rows(
        score_toxicity(_with_row_struct(docs), lexicon).filter("predicted = 0")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping one per cluster, and update ``n_chars``.

    Documents left with only blank lines are dropped. Those that were already null or blank are kept.
    """
    has_removed_lines = col("n_removed") > 0
    deduped_df = dedup_lines(_with_row_struct(docs)).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(has_removed_lines, length("text")).otherwise(col("row.n_chars")),
        )
    return unwrap_rows(deduped_df.withColumn("row", row))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicate documents (Jaccard similarity of at least 0.8 on five-word shingles).

    The smallest id in each cluster is kept, as are null and blank texts.
    """
    _trigger_executor_gc(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their weights, preserving the total word count. Each document appears 0 to 3 times."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return unwrap_rows(
        repeat_by_copies(
            mix_sources(
                _with_row_struct(docs),
                weights,
                word_count("text"),
                prose_weight("text"),
            )
        )
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ids and packed position.

    See ``packing.assemble_sequences``.
    """
    _trigger_executor_gc(spark)
    chunks_df = chunk_documents(
        docs, default_tokenizer(), END_OF_DOCUMENT, SEQUENCE_LENGTH, max_words=150_000
    )
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = read_table(spark, data_dir, "documents")
    checkpointer = LoopCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, data_dir))
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus the original row as a struct, so outputs cannot overwrite its columns."""
    return wrap_rows(docs, doc_id=col("doc_id"), text=col("text"), source=col("source"))


def _trigger_executor_gc(spark: SparkSession) -> None:
    """Request garbage collection on the executors before a stage that needs memory for Python workers.

    The JVM retains heap allocated by earlier shuffles until a full GC, and the workers share its
    container. This is best effort and does not affect results.
    """
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    gc_df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "java_method('java.lang.System', 'gc')"
    )
    gc_df.write.format("noop").mode("overwrite").save()
