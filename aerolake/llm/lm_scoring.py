"""Score documents with a byte-level context tree model and a word unigram baseline."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log10

from aerolake.llm.arrays import word_hashes
from aerolake.llm.context_tree import fit_context_tree
from aerolake.llm.lookup import MAX_HEAD_ENTRIES, KeyedModel, count_keys, sum_over_keys
from aerolake.sources.scratch import materialize


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 5,
    smoothing: float = 0.1,
    max_head_entries: int = MAX_HEAD_ENTRIES,
) -> DataFrame:
    """Train on all rows except those where ``held_out`` is true, then score the full text of every row.

    Both models read a text as its words, with A to Z lower-cased, followed by an end-of-text marker.
    The result has ``doc_id``, ``held_out`` and:

    - ``score``: the log10 probability under a context tree of ``depth`` bytes, with ``n_bytes`` (the end
      marker counts as one) and ``bits_per_byte``, which is low for fluent text and high for noise.
    - ``base_score``: the log10 probability under a unigram model with additive ``smoothing``, with
      ``n_tokens`` (including the end marker), ``n_known`` (those seen in training) and ``train_tokens``
      (the total training token count). Words are identified by a 64-bit hash.

    A null or blank text consists of only the end marker. Duplicate rows are counted and returned separately.
    With no training data, each byte costs 8 bits. Other columns are ignored, and empty input gives an empty result.
    """
    docs = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    is_train = ~col("held_out")
    word_counts = materialize(count_keys(docs.filter(is_train), word_hashes, is_train))
    n_train_docs = docs.filter(is_train).count()
    distinct_words, total_words = word_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    train_tokens = total_words + n_train_docs
    vocab_size = distinct_words + min(n_train_docs, 1)

    # A token's log probability is that of an out-of-vocabulary (OOV) token plus a term based on its count.
    oov_log_prob = math.log10(smoothing / (train_tokens + smoothing * (vocab_size + 1)))
    unigrams = KeyedModel(
        word_counts.withColumn("value", log10(col("count") / smoothing + 1)),
        word_hashes,
    )
    sums = sum_over_keys(
        docs,
        max_head_entries,
        words=unigrams,
        bytes=fit_context_tree(docs, is_train, depth),
    )
    n_tokens = col("words.keys") + 1
    return sums.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("words.found") + min(n_train_docs, 1)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            n_tokens * oov_log_prob
            + col("words.total")
            + math.log10(n_train_docs / smoothing + 1)
        ).alias("base_score"),
        (col("bytes.total") * -math.log10(2)).alias("score"),
        col("bytes.keys").alias("n_bytes"),
        (col("bytes.total") / col("bytes.keys")).alias("bits_per_byte"),
    )
