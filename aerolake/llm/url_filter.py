"""Filter URLs with rules and gradient-boosted trees on lexical features, using only the DataFrame API."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
    xxhash64,
)

from aerolake.llm.boosting import BoostingParams, fit_boosted_trees
from aerolake.llm.frames import Workspace, broadcast_if_small, unwrap_rows, wrap_rows
from aerolake.llm.text import ascii_lower, null_to_empty
from aerolake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SHARE_BINS = 32
_SMOOTHING = 20
_FOLDS = 4

# Maps each suffix kind to its URL component and the regex that extracts it.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:\A|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:\A|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocked: Column | None = None,
    threshold: float = 0.5,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Classify each ``url``. Returns every row with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule sets the verdict, with block rules taking precedence on ties. If no rule matches,
    a URL is blocked when its ``block_score`` exceeds ``threshold``. The score comes from boosted trees trained
    on all labelled URLs: those where the boolean ``blocked`` is not null, and those that match a rule.

    The host follows the first ``://`` and is ASCII-lowercased. A null URL, or one without ``://``, has an
    empty host and path and falls back to the model. With no labels, every URL scores 0.5. Duplicate rows are
    counted and returned separately, URLs are never truncated, and empty input returns an empty DataFrame.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    url = null_to_empty("url")
    df = wrap_rows(
        pages,
        url=url,
        host=ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
        path=regexp_extract(url, _HOST_AND_PATH, 2),
        given=lit(None).cast("boolean") if blocked is None else blocked,
    ).withColumn("ruling", _match_longest_rule(rules))
    label = coalesce("given", col("ruling.verdict") == BLOCK).cast("int")
    suffixes = {
        kind: regexp_extract(part, pattern, 1)
        for kind, (part, pattern) in _SUFFIX_PATTERNS.items()
    }
    lexical = lexical_features()
    df = _with_suffix_statistics(
        df.withColumns({"label": label, **suffixes, **lexical})
    )

    features = [
        *lexical,
        *(
            f"{kind}_{metric}"
            for kind in _SUFFIX_PATTERNS
            for metric in ("rarity", "blocked")
        ),
    ]
    counts = F.count("*").alias("examples"), F.sum("label").alias("positives")
    with Workspace(pages.sparkSession) as workspace:
        training_counts = workspace.store(
            df.filter("label IS NOT NULL").groupBy(*features).agg(*counts)
        )
        model = fit_boosted_trees(training_counts, features, boosting)

    prediction = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored = df.withColumn("block_score", model.probability()).withColumns(
        {"rule": col("ruling.rule"), "verdict": coalesce("ruling.verdict", prediction)}
    )
    return unwrap_rows(scored, "host", "path", "rule", "verdict", "block_score")


def lexical_features() -> dict[str, Column]:
    """Build features from the ``url``, ``host`` and ``path`` columns, binned to keep cardinality low."""

    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def digit_ratio(column: str) -> Column:
        return _share_bin(
            count_matches(column, "[0-9]") / greatest(F.length(column), lit(1))
        )

    query = regexp_extract("url", r"\A[^?#]*+\?([^#]*)", 1)
    return {
        "url_length": _count_bin(F.length("url")),
        "host_length": _count_bin(F.length("host")),
        "path_length": _count_bin(F.length("path")),
        "host_depth": _count_bin(count_matches("host", r"\.")),
        "path_depth": _count_bin(count_matches("path", "/[^/]")),
        "host_hyphens": _count_bin(count_matches("host", "-")),
        "parameters": _count_bin(regexp_count(query, lit("[^&]+"))),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": floor(character_entropy("url") * 16).cast("int"),
        "path_entropy": floor(character_entropy("path") * 16).cast("int"),
    }


def character_entropy(column: str) -> Column:
    """Compute the character-level Shannon entropy of a string column, in bits. Returns 0 for an empty string."""
    length = F.length(column)
    distinct_chars = array_distinct(regexp_extract_all(column, lit("(?s)."), 0))
    probabilities = transform(
        distinct_chars, lambda char: 1 - F.length(replace(column, char)) / length
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _count_bin(count: Column) -> Column:
    return floor(log2(count + 1) * 8).cast("int")


def _share_bin(ratio: Column) -> Column:
    return floor(ratio * _SHARE_BINS).cast("int")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_suffix_statistics(df: DataFrame) -> DataFrame:
    """Add each suffix's rarity across all URLs and its block rate, smoothed towards the global mean.

    Block rates use out-of-fold target encoding. Otherwise a rare suffix would leak the URL's own label, and
    the model would overfit to that feature.
    """
    map_args = ", ".join(f"'{kind}', xxhash64({kind})" for kind in _SUFFIX_PATTERNS)
    df = df.withColumn("fold", pmod(F.hash("url"), lit(_FOLDS)))
    oof_labels = [when(col("fold") != fold, col("label")) for fold in range(_FOLDS)]
    oof_counts = [
        struct(F.count(label).alias("labelled"), count_if(label == 1).alias("blocked"))
        for label in oof_labels
    ]
    counts = materialize(
        df.selectExpr("fold", "label", f"explode(map({map_args})) AS (kind, suffix)")
        .groupBy("kind", "suffix")
        .agg(
            F.count("*").alias("urls"),
            F.count("label").alias("labelled"),
            F.sum("label").alias("blocked"),
            array(*oof_counts).alias("by_fold"),
        )
    )
    n_suffixes, total, mean = counts.selectExpr(
        "count(*)", "sum(urls)", "try_divide(sum(blocked), sum(labelled))"
    ).first()

    def encode_block_rate(fold_counts: Column) -> Column:
        return _share_bin(
            (fold_counts.blocked + _SMOOTHING * (mean or 0.0))
            / (fold_counts.labelled + _SMOOTHING)
        )

    rarity = floor(log2((total or 0) / len(_SUFFIX_PATTERNS) / col("urls"))).cast("int")
    block_rates = transform("by_fold", encode_block_rate).alias("shares")
    for kind in _SUFFIX_PATTERNS:
        suffix_stats = counts.filter(col("kind") == kind).select(
            "suffix", rarity.alias(f"{kind}_rarity"), block_rates
        )
        df = df.withColumn("suffix", xxhash64(kind)).join(
            broadcast_if_small(suffix_stats, n_suffixes), "suffix"
        )
        df = df.withColumn(f"{kind}_blocked", expr("shares[fold]")).drop("shares")
    return df
