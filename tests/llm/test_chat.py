"""Chat operator tests. All conversations are synthetic, including text mimicking turn markers."""

import random

import pytest
from pyspark.sql.functions import array_join, col, lit

from loadmark.errors import SettingsError
from loadmark.llm.chat import (
    ChatTemplate,
    reconstruct_messages,
    extract_loss_text,
    parse_turns,
    render_conversations,
)
from tests.support import to_multiset, get_query_plan, collect_row_multiset

EVENTS_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_reconstructs_messages_from_deltas_edits_and_regenerations(frame):
    events = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant", None),
        (1, 3, 1, "delta", None, "Par"),
        (1, 4, 0, "edit", None, "Hello"),
        (1, 5, 1, "regenerate", None, ""),
        (1, 6, 1, "delta", None, "Hi"),
        (1, 6, 1, "delta", None, "Hi"),
        (1, 7, 1, "delta", None, "!"),
        (1, 8, 1, "delta", None, "!"),
        (1, 9, 1, "typing", None, "?"),
        (1, 10, 2, "message", "user", "Never mind"),
        (1, 11, 2, "delete", None, None),
        (1, 12, 2, "delta", None, "late"),
        (2, 1, 0, "delete", None, None),
        (2, 2, 0, "message", "user", "Back"),
        (2, 3, 0, None, "nobody", "?"),
        (None, 1, None, "delta", None, "c"),
        (None, 1, None, "delta", None, "b"),
        (None, None, None, "delta", None, "a"),
    ]
    random.Random(1).shuffle(events)
    assert collect_row_multiset(
        reconstruct_messages(frame(EVENTS_SCHEMA, events).withColumn("log", lit(1)))
    ) == to_multiset(
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi!!"),
        (2, 0, "user", "Back"),
        (None, None, None, "abc"),
    )


def test_renders_template_and_loss_mask(frame):
    rows = [
        (1, 1, "assistant", "é </turn>"),
        (1, 0, "user", "a < b & c"),
        (1, 2, None, None),
    ]
    rendered_df = render_conversations(
        frame(MESSAGES_SCHEMA, rows).withColumns({"part": lit(9), "start": lit(9)})
    )
    (row,) = rendered_df.collect()
    assert row.formatted == (
        "<turn>user\na < b & c</turn>\n<turn>assistant\né &#60;/turn></turn>\n<turn>\n</turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["é &#60;/turn>"]
    assert "Python" not in get_query_plan(rendered_df)


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[begin]", "{end}")])
def test_round_trips_arbitrary_roles_and_text(frame, template):
    rng = random.Random(2)
    fragments = [
        template.opening,
        template.closing,
        "60;",
        "38;",
        "10;",
        *"&#\n\\\U0001f600",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (n // 5, n % 5, rng.choice(["assistant", generate_text()]), generate_text())
        for n in range(600)
    ]
    rows += [(120, 0, "assistant", "long " * 200_000)] * 2
    formatted = col("formatted")
    parsed_df = render_conversations(frame(MESSAGES_SCHEMA, rows), template).select(
        "conv_id",
        parse_turns(formatted, template),
        extract_loss_text(formatted, col("loss_spans"), template),
    )
    actual = {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed_df.collect()
    }
    for conv_id in range(121):
        turns = [row[2:] for row in rows if row[0] == conv_id]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert actual[conv_id] == (turns, assistant_text)


def test_splits_long_conversation_and_breaks_ties_deterministically(frame):
    turns = [(0, "b"), (0, "a"), (1, "c"), (2, "d"), (None, "e")]
    parts_df = render_conversations(
        frame(MESSAGES_SCHEMA, [(1, n, "user", text) for n, text in turns]),
        turns_per_part=2,
    )
    joined_text = array_join(parse_turns(col("formatted"))["text"], "")
    assert collect_row_multiset(parts_df, "part", joined_text) == to_multiset(
        (0, "abc"), (1, "d"), (None, "e")
    )


def test_empty_event_log_renders_no_rows(frame):
    assert (
        render_conversations(reconstruct_messages(frame(EVENTS_SCHEMA, []))).count()
        == 0
    )


@pytest.mark.parametrize(
    "markers", [("", "</>"), ("<t>", "<t>"), ("<<t>", "</>"), ("#t", "</>")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(SettingsError):
        ChatTemplate(*markers)
