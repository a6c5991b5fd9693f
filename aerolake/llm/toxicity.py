"""Score toxicity with a weighted lexicon, matched with Aho-Corasick after normalizing homoglyphs and digits.

A text's evidence is the total weight of its matches outside exception phrases, divided by a length
factor, and its score is 1 - exp(-evidence). Terms and weights can be learned from labelled documents.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, expr, xxhash64

from aerolake.llm.arrays import chunk_slices
from aerolake.llm.folding import fold, build_folding_table
from aerolake.llm.frames import Workspace, broadcast_if_small, unwrap_rows, wrap_rows

# English seed lexicon. One insult is enough to flag a short text, while harsh words need additional matches.
INSULTS = (
    *(
        "asshole*",
        "bastard*",
        "bitch*",
        "cretin*",
        "dumbass*",
        "fuck*",
        "go to hell",
        "idiot*",
        "imbecile*",
    ),
    *("kill yourself", "moron*", "piece of shit", "scum", "scumbag*"),
)
HARSH_WORDS = (
    *(
        "clown",
        "disgusting",
        "dumb",
        "hate you",
        "jerk",
        "loser*",
        "pathetic",
        "shut up",
        "stupid",
        "trash",
    ),
    *("ugly", "worthless"),
)
# Allowlist of benign phrases that contain a seed term.
EXCEPTIONS = (
    *(
        "bastard file",
        "bastard sword",
        "circus clown",
        "clown fish",
        "dumb luck",
        "dumb waiter",
        "idiot proof",
    ),
    *(
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash bin*",
    ),
    *("trash can", "trash cans", "trash collect*", "ugly duckling"),
)

_STEM_LENGTHS = (5, 7)
_TOXIC_SHARE = 0.9
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
_EM_STEPS = 200
_PRIOR_EXPOSURE = 0.05
_MIN_WEIGHT = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with their ``weights``. A trailing ``*`` matches any suffix.

    Matches inside one of the ``exceptions`` are ignored. The length factor is 1 up to ``short_text`` words, then
    grows with the square root of the word count, so a long text needs more matches but a lower match density.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 2.0)
        | dict.fromkeys(HARSH_WORDS, 0.8)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    short_text: int = 100


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``predicted`` (1 if ``score >= threshold``) and the matched ``terms`` to each row.

    Uses only the ``text`` column, without truncation, and requires no shuffle. Null and empty texts score 0.
    Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    folding_table_bc = docs.sparkSession.sparkContext.broadcast(build_folding_table())

    @arrow_udf("score double, terms array<string>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(lexicon, folding_table_bc.value)
        for texts in batches:
            matches = [matcher.exposures(text.as_py()) for text in texts]
            evidence = [
                sum(
                    lexicon.weights[term] * exposure for term, exposure in terms.items()
                )
                for terms in matches
            ]
            scores = 1 - np.exp(-np.maximum(evidence, 0.0))
            terms = pa.array(map(sorted, matches), pa.list_(pa.string()))
            yield pa.StructArray.from_arrays([scores, terms], ["score", "terms"])

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a downstream filter and evaluate it twice.
    scored = wrap_rows(docs, verdict=score_texts.asNondeterministic()("text")).select(
        "row", "verdict.*"
    )
    scored = scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
    return unwrap_rows(scored, "score", "predicted", "terms")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_examples: int = 50_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend and reweight the ``seed`` lexicon using ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Trains on the full texts of at most ``max_examples`` labelled ids, sampled by hash. The ``max_terms`` words
    and stems most associated with toxic examples become candidates. All weights are then fitted jointly, so a
    benign word that merely co-occurs with toxic terms receives no weight.

    Null ids and labels are ignored. Examples are deduplicated by id, keeping the lexicographically greatest text,
    and are toxic if any of their labels is. Returns ``seed`` unless there are both toxic and clean examples.
    """
    by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    sample = (
        by_doc.agg(expr("max(int(toxic)) > 0 AS toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    with Workspace(docs.sparkSession) as workspace:
        labelled = docs.select("doc_id", "text").join(
            broadcast_if_small(sample, max_examples), "doc_id"
        )
        examples = workspace.store(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        n_toxic, n_clean = examples.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        if not n_toxic or not n_clean:
            return seed
        table = build_folding_table()
        seed_patterns = {_phrase_to_pattern(term, table) for term in seed.weights}
        toxic_terms = _select_toxic_terms(
            examples, n_toxic / (n_toxic + n_clean), table, max_terms
        )
        new_terms = [
            term
            for term in toxic_terms
            if _phrase_to_pattern(term, table) not in seed_patterns
        ]
        candidates = replace(
            seed, weights=dict.fromkeys(new_terms, 0.0) | dict(seed.weights)
        )
        matches = workspace.store(_match_terms(examples, candidates, table))
        return replace(seed, weights=_fit_weights(matches, candidates.weights))


class _LexiconMatcher:
    """Matches a lexicon's normalized terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon, table: np.ndarray):
        self._table = table
        self._short_text = lexicon.short_text
        self._automaton = ahocorasick.Automaton()
        for phrase in (*lexicon.weights, *lexicon.exceptions):
            pattern = _phrase_to_pattern(phrase, table)
            if pattern.strip():
                self._automaton.add_word(
                    pattern, (phrase, len(pattern), phrase in lexicon.exceptions)
                )
        self._automaton.make_automaton()

    def exposures(self, text: str | None) -> dict[str, float]:
        """Return each matched term's exposure: its match count divided by the text's length factor."""
        normalized = fold(text or "", self._table)
        matches = list(self._automaton.iter(normalized)) if len(self._automaton) else []
        exception_mask = bytearray(len(normalized))
        for end, (_, length, is_exception) in matches:
            if is_exception:
                exception_mask[end + 1 - length : end + 1] = b"\1" * length
        counts = Counter(
            term
            for end, (term, length, _) in matches
            if 0 in exception_mask[end + 1 - length : end + 1]
        )
        length_factor = math.sqrt(
            max(1, (normalized.count(" ") - 1) / self._short_text)
        )
        return {term: count / length_factor for term, count in counts.items()}


def _phrase_to_pattern(phrase: str, table: np.ndarray) -> str:
    return fold(phrase, table).rstrip() if phrase.endswith("*") else fold(phrase, table)


def _select_toxic_terms(
    examples: DataFrame, base_rate: float, table: np.ndarray, max_terms: int
) -> list[str]:
    """Return the top words and stems by the log-likelihood ratio of a high toxicity rate versus ``base_rate``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["text"], 8 << 20):
                doc_freq, toxic_doc_freq = Counter(), Counter()
                for example in batch[rows].to_pylist():
                    words = set(fold(example["text"] or "", table).split())
                    terms = words | {
                        f"{word[:n]}*"
                        for n in _STEM_LENGTHS
                        for word in words
                        if len(word) >= n
                    }
                    doc_freq.update(terms)
                    toxic_doc_freq.update(terms if example["toxic"] else ())
                if doc_freq:
                    toxic_counts = [toxic_doc_freq.get(term, 0) for term in doc_freq]
                    yield pa.record_batch(
                        {
                            "term": [*doc_freq],
                            "texts": [*doc_freq.values()],
                            "toxic": toxic_counts,
                        }
                    )

    toxic_rate = base_rate + (1 - base_rate) * _TOXIC_SHARE
    n_toxic = F.sum("toxic")
    n_clean = F.sum("texts") - F.sum("toxic")
    top_terms = (
        examples.mapInArrow(count_terms, "term string, texts long, toxic long")
        .groupBy("term")
        .agg(
            (
                n_toxic * math.log(toxic_rate / base_rate)
                + n_clean * math.log(1 - _TOXIC_SHARE)
            ).alias("ratio")
        )
        .filter(col("ratio") > _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(desc("ratio"), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _match_terms(examples: DataFrame, lexicon: Lexicon, table: np.ndarray) -> DataFrame:
    """Return one row per example and matched term, with the term's ``exposure``."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _LexiconMatcher(lexicon, table)
        for batch in batches:
            matches = [matcher.exposures(text.as_py()) for text in batch["text"]]
            yield batch.drop_columns("text").append_column(
                "found", pa.array(matches, pa.map_(pa.string(), pa.float64()))
            )

    schema = "doc_id long, toxic boolean, found map<string, double>"
    matched = examples.selectExpr(
        "bigint(doc_id) AS doc_id", "toxic", "text"
    ).mapInArrow(match_batches, schema)
    return matched.select("doc_id", "toxic", explode("found").alias("term", "exposure"))


def _fit_weights(matches: DataFrame, priors: Mapping[str, float]) -> dict[str, float]:
    """Fit term weights by expectation-maximization, maximizing the label likelihood under the scoring model.

    The E-step distributes responsibility for each toxic example across its terms, and the M-step sets each
    weight to the term's responsibility per unit of exposure. Seed terms with no matches keep their prior weight.
    """
    terms = pa.array(sorted(priors), pa.string())
    prior_weights = np.array([priors[term] for term in terms.to_pylist()])
    exposure_by_term = dict(
        matches.groupBy("term").agg(F.round(F.sum("exposure"), 6)).collect()
    )
    total_exposure = np.array(
        [exposure_by_term.get(term, 0.0) for term in terms.to_pylist()]
    )
    toxic_matches = (
        matches.filter("toxic")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("term", "ascending")])
    )
    doc_idx = np.unique(toxic_matches["doc_id"].to_numpy(), return_inverse=True)[1]
    term_idx = pc.index_in(toxic_matches["term"], terms).to_numpy()
    exposure = toxic_matches["exposure"].to_numpy()

    weights = np.maximum(prior_weights, 0.1)
    for _ in range(_EM_STEPS):
        evidence = np.bincount(doc_idx, weights[term_idx] * exposure) + 1e-3
        responsibility = weights * np.bincount(
            term_idx, exposure / -np.expm1(-evidence)[doc_idx], len(weights)
        )
        weights = (responsibility + prior_weights * _PRIOR_EXPOSURE) / (
            total_exposure + _PRIOR_EXPOSURE
        )
    return {
        term: weight
        for term, weight in zip(terms.to_pylist(), weights.round(4).tolist())
        if weight >= _MIN_WEIGHT
    }
