"""Format conversations for training and parse them back, using only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    lag,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from meterhouse.llm.frames import byte_slice, let


@dataclass(frozen=True)
class ChatTemplate:
    r"""The markers and escaping rules used to render chat messages.

    A message consists of ``start``, the role, ``role_end``, its turns separated by ``turn_break``, and ``end``.

    These markers and the ``reserved`` ones are control strings. Within a role or text, they are escaped by inserting
    a backslash after the opening bracket, even if they already look escaped: ``</s>`` becomes ``<\/s>``, which in turn
    becomes ``<\\/s>``. Nothing else changes, so removing one backslash restores the original text.
    """

    start: str = "<s>"
    role_end: str = "<|text|>"
    turn_break: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        # Markers in this format cannot overlap, so concatenating text with the template cannot accidentally form one.
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", marker)
            for marker in self.control_strings
        ):
            raise ValueError(
                "a control string must stand in one pair of <> or [] and have no backslash"
            )
        if len({self.start, self.role_end, self.turn_break, self.end}) < 4:
            raise ValueError("the four markers must differ")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.start, self.role_end, self.turn_break, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opening_bracket(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._opening_bracket() + r"\\", "$1")

    def _opening_bracket(self) -> str:
        suffixes = (
            rf"(?<={re.escape(marker[0])})\\*{re.escape(marker[1:])}"
            for marker in self.control_strings
        )
        return rf"([<\[])(?={'|'.join(suffixes)})"


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template, returning ``n_messages``, ``formatted`` and ``loss_spans`` for each ``conv_id``.

    Consecutive turns with the same role are merged into one message. ``loss_spans`` is the loss mask: the ``start``
    and ``end`` UTF-8 byte offsets in ``formatted`` of each text from the trained role.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is treated as
    empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input gives empty output. Requires a single shuffle, and the cost per conversation
    is bounded by that of sorting it.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    spans_df = _with_turn_spans(
        turns_df.select("conv_id", "turn", role.alias("role"), text.alias("text")),
        template,
    )

    messages_df = spans_df.groupBy("conv_id", "message", "role").agg(
        sort_array(array_agg(struct("span", "escaped"))).alias("turns")
    )
    body = array_join(col("turns.escaped"), template.turn_break)
    message = struct(
        "message",
        concat(_header(template), body, lit(template.end)).alias("rendered"),
        when(col("role") == template.trained_role, col("turns.span"))
        .otherwise(array())
        .alias("spans"),
    )
    conversations_df = messages_df.groupBy("conv_id").agg(
        sort_array(array_agg(message)).alias("messages")
    )
    return conversations_df.select(
        "conv_id",
        size("messages").cast("long").alias("n_messages"),
        array_join(col("messages.rendered"), "").alias("formatted"),
        flatten(col("messages.spans")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into an array with the ``role`` and ``text`` of each original turn."""

    def parse_message(parts: Column) -> Column:
        role = template.unescape(substr(parts[0], lit(len(template.start) + 1)))
        texts = split(parts[1], re.escape(template.turn_break))
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = array_remove(split(formatted, re.escape(template.end)), "")
    message_parts = transform(
        messages, lambda message: split(message, re.escape(template.role_end))
    )
    return flatten(transform(message_parts, parse_message))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text in ``loss_spans``, and concatenate it in order with no separator."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: template.unescape(
                byte_slice(data, span["start"], span["end"])
            ),
        )

    return array_join(let(formatted.cast("binary"), extract_spans), "")


def audit_formatted(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_conversations` into counts and checksums to reconcile against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the text selected by the loss mask.
    """
    parsed_df = conversations_df.withColumns(
        {
            "turns": parse_turns(col("formatted"), template),
            "loss_text": extract_loss_text(
                col("formatted"), col("loss_spans"), template
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_messages",
    )


def _header(template: ChatTemplate) -> Column:
    return concat(
        lit(template.start), template.escape(col("role")), lit(template.role_end)
    )


def _with_turn_spans(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each turn's ``escaped`` text, ``message`` number, and byte ``span`` in the formatted conversation."""
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_role = col("previous")
    n_bytes = octet_length("escaped")
    is_same_role = col("role").eqNullSafe(previous_role)
    end_marker = when(previous_role.isNull(), "").otherwise(template.end)
    prefix = when(is_same_role, template.turn_break).otherwise(
        concat(end_marker, _header(template))
    )
    end_offset = F.sum(octet_length(prefix) + n_bytes).over(running_window)
    escaped_df = df.withColumns(
        {"escaped": template.escape(col("text")), "previous": lag("role").over(window)}
    )
    offsets_df = escaped_df.withColumns(
        {"message": count_if(~is_same_role).over(running_window), "end": end_offset}
    )
    return offsets_df.withColumn(
        "span", struct((col("end") - n_bytes).alias("start"), "end")
    )
