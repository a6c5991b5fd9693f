"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import itertools
import random

import pyarrow as pa
from pyspark.sql.functions import arrays_overlap, col, collect_list, count_if, expr

from aerolake.llm import line_dedup
from aerolake.llm.frames import Workspace
from aerolake.llm.line_dedup import dedup_lines
from aerolake.llm.linking import SetTable, to_fraction
from aerolake.llm.minhash import Banding, compute_signatures
from aerolake.session import default_settings
from tests.compare import assert_same_rows, to_records
from tests.llm.builders import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    apply_random_edits,
    make_random_text,
    reference_connected_components,
    table,
    with_conflicting_columns,
)


def shingles(line: str) -> set[str]:
    return {line[i : i + 7] for i in range(max(len(line) - 6, 1))}


def test_keeps_one_line_per_connected_component(spark):
    rng = random.Random(7)
    base_lines = [
        make_random_text(rng, rng.choice((4, 12, 40, 150))) for _ in range(25)
    ]
    lines = [
        apply_random_edits(rng, base, rng.choice((0, 1, 1, 3)))
        for base in base_lines
        for _ in range(8)
    ]
    rng.shuffle(lines)
    shingle_sets = list(map(shingles, lines))
    pairs = itertools.combinations(range(len(lines)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(range(len(lines)), edges)
    assert sum(lines[node] != lines[root] for node, root in roots.items()) > 50

    docs = [
        (doc_id, range(5 * doc_id, 5 * doc_id + 5)) for doc_id in range(len(lines) // 5)
    ]
    deduped_df = dedup_lines(
        make_documents_df(
            spark,
            [
                (doc_id, "\n".join(lines[i] for i in line_ids))
                for doc_id, line_ids in docs
            ],
        )
    )
    expected = [
        (doc_id, "\n".join(lines[i] for i in line_ids if roots[i] == i))
        for doc_id, line_ids in docs
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_lsh_recall_at_threshold_is_high_for_all_line_lengths(spark):
    rng = random.Random(8)
    banding = Banding()
    texts = []
    for length in (16, 56, 306, 3_006):
        for _ in range(250):
            line = make_random_text(rng, length)[:length]
            texts += [line, line[: (length - 6) * 4 // 5 + 6]]
    with Workspace(spark) as workspace:
        signatures_df = compute_signatures(
            table(spark, enumerate(texts), node=pa.int64(), text=pa.string()),
            banding,
            workspace,
        )
        pairs_df = signatures_df.groupBy(expr("node DIV 2 AS pair")).agg(
            collect_list("signature").alias("both")
        )
        left, right = col("both")[0], col("both")[1]
        is_candidate = arrays_overlap(left, right).eqNullSafe(True) & banding.may_reach(
            left, right, 0.8
        )
        recalls = (
            pairs_df.groupBy(expr("pair DIV 250"))
            .agg(count_if(is_candidate) / 250)
            .collect()
        )
    assert len(recalls) == 4 and all(recall > 0.95 for _, recall in recalls)


def test_integer_shingles_preserve_jaccard_similarity(spark):
    rng = random.Random(10)
    base = make_random_text(rng, 60) + "\U0001f600\u4e00\r\0 end"
    # Synthetic edge cases: short and repetitive lines, multi-byte characters, and a pair exactly at the threshold.
    lines = [
        "ab",
        "ab\0",
        "abcdefg",
        "abcdefghij",
        "abcdefghijk",
        "ha " * 9,
        "ha " * 90,
        "\ufeff" + base,
    ]
    lines += [apply_random_edits(rng, base, num_edits) for num_edits in range(8)]
    pairs = list(itertools.product(range(len(lines)), repeat=2))
    texts_df = table(spark, enumerate(lines), node=pa.int64(), content=pa.string())
    assert (
        texts_df.select(Banding().shingles(col("content"))).dtypes[0][1]
        == "array<bigint>"
    )

    set_table = SetTable(texts_df, to_fraction(0.8), Banding().shingles, separator=0)
    shingle_sets = list(map(shingles, lines))
    scored_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    verified_df = set_table.verify(table(spark, pairs, a=pa.int64(), b=pa.int64()))
    assert_same_rows(verified_df, [pair for pair in scored_pairs if pair[2] >= 0.8])


def test_ranks_only_duplicate_and_near_duplicate_lines(spark, monkeypatch):
    rng = random.Random(11)
    original_removals = line_dedup._removals
    ranked_counts = []
    unique_lines = [make_random_text(rng, 30) for _ in range(100)]
    footer = make_random_text(rng, 10)
    notice = make_random_text(rng, 60)

    def removals_spy(occurrences, *args):
        ranked_counts.append(occurrences.count())
        return original_removals(occurrences, *args)

    monkeypatch.setattr(line_dedup, "_removals", removals_spy)
    texts = [
        "\n".join([*unique_lines[:50], footer, notice]),
        "\n".join([footer, *unique_lines[50:], notice + "!"]),
    ]
    deduped_rows = to_records(dedup_lines(make_documents_df(spark, enumerate(texts))))
    assert {row["doc_id"]: row["removed_lines"] for row in deduped_rows} == {
        0: [],
        1: [0, 51],
    }
    assert ranked_counts == [4]


def test_uses_anchors_only_for_blocks_larger_than_two_lines(spark, monkeypatch):
    rng = random.Random(13)
    original_block_components = line_dedup.block_components
    block_sizes = set()
    pair_text = make_random_text(rng, 80)
    triple_text = make_random_text(rng, 80)

    def block_components_spy(members, *args):
        block_sizes.update(row["block_size"] for row in to_records(members))
        return original_block_components(members, *args)

    monkeypatch.setattr(line_dedup, "block_components", block_components_spy)
    texts = [
        pair_text,
        pair_text + "!",
        triple_text,
        triple_text + "!",
        triple_text + "?",
    ]
    conf_before = spark.conf.getAll
    deduped_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        list(enumerate([pair_text, "", triple_text, "", ""])),
    )
    assert block_sizes == {3}
    assert spark.conf.getAll == conf_before


def test_compute_signatures_preserves_session_config(spark):
    texts_df = table(spark, [(1, "one line")], node=pa.int64(), text=pa.string())
    conf_key = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
    with default_settings(spark, {conf_key: "17"}), Workspace(spark) as workspace:
        conf_before = spark.conf.getAll
        assert compute_signatures(texts_df, Banding(), workspace).count() == 1
        assert spark.conf.getAll == conf_before and conf_before[conf_key] == "17"


def test_edge_case_rows(spark):
    long_line = make_random_text(random.Random(9), 30_000)
    cjk_line = "".join(map(chr, range(0x4E00, 0x4E50)))
    cases = {
        (1, None): None,
        (2, ""): "",
        (3, "ok\n\n \nok\nOK\n"): "ok\n\n \nOK\n",
        (None, "ok\nunnamed"): "unnamed",
        (4, "ok"): "",
        (5, f"{long_line}\n{cjk_line}"): f"{long_line}\n{cjk_line}",
        (6, f"{cjk_line}!\n\n{long_line} more\nend"): "\nend",
        (7, "-" * 900 + "\n" + "ha " * 500): "-" * 900 + "\n" + "ha " * 500,
        (8, "-" * 20 + "\n" + "ha " * 70 + "\nmine"): "mine",
    }
    docs = make_documents_df(spark, [*cases, (9, "twin\ntwin"), (9, "twin\ntwin")])
    deduped_rows = to_records(dedup_lines(with_conflicting_columns(docs)))
    expected = [(doc_id, text) for (doc_id, _), text in cases.items()] + [
        (9, "twin")
    ] * 2
    assert_same_rows([(row["doc_id"], row["text"]) for row in deduped_rows], expected)
    assert [
        (row["n_removed"], row["removed_lines"])
        for row in deduped_rows
        if row["doc_id"] == 6
    ] == [(2, [0, 2])]
    assert_preserves_conflicting_columns(deduped_rows)


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
