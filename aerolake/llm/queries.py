"""Predefined queries that run the operators on a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from aerolake.llm.chat import rotate_perspectives
from aerolake.llm.exact_dedup import find_exact_duplicates
from aerolake.llm.jaccard_join import jaccard_components
from aerolake.llm.line_dedup import dedup_lines
from aerolake.llm.lm_scoring import score_documents
from aerolake.llm.mixing import assign_cyclic_weights, mix_sources
from aerolake.llm.neighbours import find_nearest_neighbours
from aerolake.llm.packing import chunk_documents, pack_pieces
from aerolake.llm.text import in_fold, prose_weight, word_count
from aerolake.llm.toxicity import learn_lexicon, score_toxicity
from aerolake.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from aerolake.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    metrics = word_count("text").alias("words"), prose_weight("text").alias("quality")
    docs = materialize(docs.select("doc_id", "source", *metrics))
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), col("words"), col("quality")
    )
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "quality",
        "copies",
    )


SOURCE_TARGETS_SQL = r"""
    WITH RECURSIVE sized AS (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
    ), sources AS (
        SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source
    ), sharing(pass, level) AS (
        SELECT 0, CAST(0 AS DOUBLE)
        UNION ALL
        SELECT pass + 1, (
            SELECT sum(source_size - IF(weight * level > 3 * source_size, 3 * source_size, 0))
                   / sum(IF(weight * level > 3 * source_size, 0, weight))
            FROM sources
        ) FROM sharing WHERE pass < (SELECT count(*) FROM sources)
    )
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM sharing)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the labels of the ``held_out`` fold (1/3)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 1, 3)
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "terms"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = r"""
    SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
           row_number() OVER best = 1 AS kept, text_sha256
    FROM (
        SELECT *, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents
    )
    WINDOW best AS (PARTITION BY text_sha256 ORDER BY length(coalesce(text, '')) DESC, doc_id NULLS LAST)
"""


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on all but the ``held_out`` fold (1/10)."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold("doc_id", 0, 10)
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML from each participant's perspective, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


# Only valid for conversations short enough to fit in a single part.
CHAT_PERSPECTIVES_SQL = """
    SELECT conv_id, speaker,
           string_agg('<|im_start|>' || head || chr(10) || body || chr(10), '' ORDER BY turn, role, body) AS text,
           CAST(sum(IF(role = speaker, length(body), 0)) AS BIGINT) AS n_loss_chars
    FROM (
        SELECT *, text || '<|im_end|>' AS body,
               CASE role WHEN speaker THEN 'assistant' WHEN 'system' THEN role ELSE 'user name=' || role END AS head
        FROM conversations
        JOIN (SELECT DISTINCT conv_id, role AS speaker FROM conversations WHERE role != 'system') USING (conv_id)
    ) GROUP BY conv_id, speaker
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose four-word shingles reach a Jaccard similarity of 0.85."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = chunk_documents(
        docs, default_tokenizer(), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums, SEQUENCE_LENGTH)


def url_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to boosted trees trained on the rule-matched pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


# The verdict is null for URLs that match no rule and would fall back to the model.
URL_RULE_MATCHES_SQL = f"""
    SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
           arg_max(ruling, length(site || prefix)) AS verdict
    FROM (
        SELECT page_id, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
               regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    LEFT JOIN (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}) AS rules(ruling, site, prefix)
        ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY page_id, host, path
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 100 == 0, k=10
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
