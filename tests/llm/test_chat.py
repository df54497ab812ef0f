"""Tests for conversation formatting and parsing, using synthetic turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from meterhouse.llm.chat import (
    ChatTemplate,
    audit_formatted,
    format_conversations,
    parse_turns,
)
from meterhouse.llm.queries import SCHEMAS, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    with_conflicting_columns,
)

TURNS_SCHEMA = SCHEMAS["conversations"]
FRAGMENTS = [
    *ChatTemplate().control_strings,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "é🙂",
    "\n",
    "$1",
]


def expected_audit(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audit = {}
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        audit[conv_id] = (conv_id, len(turns), digests[0], len(loss_text), digests[1])
    return audit


def run_audit(turns_df):
    return {
        conv_id: tuple(row)[:5]
        for conv_id, row in collect_by_id(
            audit_formatted(format_conversations(turns_df)), "conv_id"
        ).items()
    }


def test_sample_round_trips_with_one_shuffle_and_no_python_udfs(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    assert run_audit(turns_df) == expected_audit(turns_df.collect())
    plan = (
        audit_formatted(format_conversations(turns_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "ça"),
        (1, 0, "user", "a"),
        (1, 2, "assistant", "</s>"),
        (1, 1, "user", "x[0] < y"),
    ]
    (row,) = format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        row.formatted
        == r"<s>user<|text|>a<|more|>x[0] < y</s><s>assistant<|text|><\/s><|more|>ça</s>"
    )
    assert [
        row.formatted.encode()[start:end].decode() for start, end in row.loss_spans
    ] == [r"<\/s>", "ça"]
    assert row.n_messages == 2


def test_escapes_control_strings_in_text_and_role(spark):
    rng = random.Random(1)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            *divmod(i, 4),
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(1200)
    ]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    assert run_audit(turns_df) == expected_audit(rows)
    for row in format_conversations(turns_df).collect():
        assert (
            row.formatted.count("</s>") == row.formatted.count("<s>") == row.n_messages
        )
        assert "[INST]" not in row.formatted and "[/INST]" not in row.formatted


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, None, None),
        *((2, 1, "user", text) for text in "baa"),
    ]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "none")]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], f"é {turn}")
        for turn in range(30_000)
    ]
    assert run_audit(
        with_conflicting_columns(
            table(spark, rows, TURNS_SCHEMA), "message", "span", "formatted"
        )
    ) == expected_audit(rows)
    assert run_audit(table(spark, [], TURNS_SCHEMA)) == {}


def test_custom_template_round_trips_and_ambiguous_template_raises(spark):
    template = ChatTemplate("<|im_start|>", "[:]", "[+]", "<|im_end|>")
    formatted_df = format_conversations(
        table(spark, [(1, 0, "user", "[+]<|im_end|>")], TURNS_SCHEMA), template
    )
    assert formatted_df.select(parse_turns(col("formatted"), template)).first()[0] == [
        ("user", "[+]<|im_end|>")
    ]
    with pytest.raises(ValueError):
        ChatTemplate(end="\n")
