"""Tests for chat perspective rotation. All chat turns are synthetic."""

import pyarrow as pa

from aerolake.llm import queries
from aerolake.llm.chat import ChatTemplate, rotate_perspectives
from tests.compare import assert_same_table
from tests.llm.builders import table, with_conflicting_columns

PLAIN_TEMPLATE = ChatTemplate(
    system="S:", assistant="A:", user="U({name}):", end="$", separator="|"
)


def collect_speaker_views(spark, rows, **options) -> dict:
    """Map each (conv_id, speaker) to its full text, loss span texts and turn count per part."""
    turns_df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    views = {}
    for row in (
        rotate_perspectives(
            with_conflicting_columns(turns_df), PLAIN_TEMPLATE, **options
        )
        .orderBy("part")
        .collect()
    ):
        text, loss_texts, turn_counts = views.get(
            (row.conv_id, row.speaker), ("", [], [])
        )
        span_texts = [row.text[span.start : span.end] for span in row.loss_spans]
        assert row.part == len(turn_counts) and row.n_loss_chars == sum(
            map(len, span_texts)
        )
        views[row.conv_id, row.speaker] = (
            text + row.text,
            loss_texts + span_texts,
            [*turn_counts, row.n_turns],
        )
    return views


def test_query_matches_reference_sql(spark, data_dir, run_sql):
    expected = run_sql(queries.CHAT_PERSPECTIVES_SQL, data_dir)
    assert_same_table(
        queries.chat_perspectives(spark, data_dir).select(*expected.column_names),
        expected,
    )


def test_renders_each_participant_as_assistant_once(spark):
    rows = [
        (1, 3, "cy", "né\U0001f600"),
        (1, 0, "system", "be kind"),
        (1, 1, "al", "hi"),
        (1, 2, "bo b", "A:$"),
    ]
    assert collect_speaker_views(spark, [*rows, (1, 4, "al", "bye")]) == {
        (1, "al"): (
            "S:be kind$|A:hi$|U(bo_b):A:$$|U(cy):né\U0001f600$|A:bye$|",
            ["hi$", "bye$"],
            [5],
        ),
        (1, "bo b"): (
            "S:be kind$|U(al):hi$|A:A:$$|U(cy):né\U0001f600$|U(al):bye$|",
            ["A:$$"],
            [5],
        ),
        (1, "cy"): (
            "S:be kind$|U(al):hi$|U(bo_b):A:$$|A:né\U0001f600$|U(al):bye$|",
            ["né\U0001f600$"],
            [5],
        ),
    }


def test_edge_case_rows(spark):
    long_text = "x" * 5_000_000
    rows = [
        (1, 0, "b", "tie"),
        (1, 0, "a", "tie"),
        (1, 0, "a", "tie"),
        (1, None, None, None),
        (2, 0, "system", "only"),
    ]
    views = collect_speaker_views(
        spark, [*rows, (None, 0, "a", ""), (3, 0, "a", long_text)]
    )
    assert views.keys() == {(1, "a"), (1, "b"), (1, "unknown"), (None, "a"), (3, "a")}
    assert views[1, "a"] == ("U(unknown):$|A:tie$|U(b):tie$|", ["tie$"], [3])
    assert views[None, "a"] == ("A:$|", ["$"], [1])
    assert views[3, "a"][1] == [long_text + "$"]


def test_splits_long_conversation_without_data_loss(spark):
    rows = [(1, turn, "ab"[turn % 2], f"t{turn}") for turn in range(100)] + [
        (1, 100, "late", "here")
    ]
    unsplit_views = collect_speaker_views(spark, rows)
    for options in ({"turns_per_part": 16}, {"bytes_per_part": 50}):
        split_views = collect_speaker_views(spark, rows, **options)
        assert {key: view[:2] for key, view in split_views.items()} == {
            key: view[:2] for key, view in unsplit_views.items()
        }
        assert max(split_views[1, "late"][2]) <= 16


def test_splits_conversation_with_skewed_turn_number(spark):
    _, loss_texts, turn_counts = collect_speaker_views(
        spark, [(1, 0, "a", f"t{i}") for i in range(400)], turns_per_part=10
    )[1, "a"]
    assert len(set(loss_texts)) == 400 and max(turn_counts) < 50


def test_empty_input(spark):
    assert collect_speaker_views(spark, []) == {}
