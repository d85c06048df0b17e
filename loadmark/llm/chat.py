"""Convert a chat service's event log into training text with a loss mask.

``reconstruct_messages`` replays each message's events, and ``render_conversations`` applies a chat
template to the result. ``parse_turns`` and ``extract_loss_text`` reverse the rendering. All steps
use DataFrame expressions. No aggregation collects more than one message's events or one part's
turns, so conversations can be arbitrarily long.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from loadmark.errors import SettingsError

# Reset events replace a message's text, deltas append to it, and deletes remove the message.
RESET_EVENT_TYPES = ("message", "edit", "regenerate")
DELTA = "delta"
DELETE = "delete"
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``opening``, the role, a newline, the text, ``closing`` and a newline.

    Markers inside a role or text are escaped by replacing their first character with its numeric
    character reference, e.g. ``&#60;`` for ``<``. Newlines in roles and ampersands that could start
    a reference are escaped the same way. This prevents turn injection and leaves all other text
    unchanged.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        first_chars = {self.opening[:1], self.closing[:1]}
        rest = self.opening[1:] + self.closing[1:]
        reserved_match = re.search(r"[&#;\d\n]", self.opening + self.closing)
        is_prefix = self.opening.startswith(self.closing) or self.closing.startswith(
            self.opening
        )
        if reserved_match or is_prefix or any(char in rest for char in first_chars):
            raise SettingsError(
                "markers must differ, not overlap, and not look like references"
            )

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        for token in ("&#", self.opening, self.closing, *extra_tokens):
            text = replace(
                text, lit(token), lit(_escape_character(token[0]) + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        for char in dict.fromkeys(["\n", self.opening[0], self.closing[0], "&"]):
            text = replace(text, lit(_escape_character(char)), lit(char))
        return text


def _escape_character(char: str) -> str:
    return f"&#{ord(char)};"


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Return the final state of each message: ``conv_id``, ``turn``, ``role`` and ``text``.

    Each event has a ``conv_id``, a sequence number ``seq`` within the conversation, the ``turn`` of
    its message, a ``kind``, and a nullable ``role`` and ``text``. A message's text is that of its
    latest reset event followed by all later deltas, and its role is the latest non-null role.
    Deleted messages are dropped unless a later reset event restores them.

    Events may arrive out of order, and duplicates are removed. A null ``seq`` sorts first, and ties
    are broken by kind, role and text. A null ``conv_id`` or ``turn`` is a valid grouping key.
    Events with a null or unknown kind are skipped, and other columns are ignored.
    """
    valid_events = events.filter(col("kind").isin(*RESET_EVENT_TYPES, DELTA, DELETE))
    sorted_events = sort_array(collect_set(struct("seq", "kind", "role", "text")))
    logs = valid_events.groupBy("conv_id", "turn").agg(sorted_events.alias("log"))

    # No accumulator is needed: the latest reset or delete supersedes all earlier text.
    indices = transform(
        "log", lambda event, i: when(event["kind"] != DELTA, i).otherwise(0)
    )
    active_events = F.slice("log", array_max(indices) + 1, size("log"))
    role = try_element_at(array_compact("log.role"), lit(-1))
    return (
        logs.select("conv_id", "turn", role.alias("role"), active_events.alias("live"))
        .filter(col("live")[0]["kind"] != DELETE)
        .select("conv_id", "turn", "role", array_join("live.text", "").alias("text"))
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render one row per conversation part: ``conv_id``, ``part``, ``formatted``, ``loss_spans``.

    A part covers ``turns_per_part`` consecutive turn numbers, so most conversations fit in one row.
    Each span has a zero-based ``start`` and a ``length``, in code points of ``formatted``, and
    marks the escaped text of a message from one of the ``loss_roles``.

    Null roles and texts are treated as empty strings. Every input row is rendered as a turn: ties
    on turn number are broken by role and text, and null turn numbers go into a null part. Other
    columns are ignored, and empty input produces no rows.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turns = messages.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        concat(lit(template.opening), template.escape(role, "\n"), lit("\n")).alias(
            "head"
        ),
        template.escape(text).alias("body"),
        role.isin(*loss_roles).alias("in_loss"),
    )
    suffix = f"{template.closing}\n"
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "head", "body")
    turn_length = length("head") + length("body") + len(suffix)
    end_offset = F.sum(turn_length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = turns.withColumn(
        "start", end_offset - len(suffix) - length("body")
    )

    turn = struct("start", concat("head", "body", lit(suffix)).alias("text"))
    span = when(col("in_loss"), struct("start", length("body").alias("length")))
    return turns_with_offsets.groupBy("conv_id", "part").agg(
        array_join(sort_array(collect_list(turn))["text"], "").alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse rendered text into each turn's ``role`` and ``text``, using only the markers."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        return struct(
            template.unescape(substr(header, lit(len(template.opening) + 1))).alias(
                "role"
            ),
            template.unescape(substr(turn, length(header) + 2)).alias("text"),
        )

    turns = split(formatted, re.escape(template.closing) + r"\n")
    return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape and concatenate the text covered by the loss spans."""

    def extract_span(span: Column) -> Column:
        return template.unescape(substr(formatted, span["start"] + 1, span["length"]))

    return array_join(transform(spans, extract_span), "")
