"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from dataclasses import astuple
from random import Random

import pytest
from pyspark.sql.functions import col

from clerkwork.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import assert_no_python_udfs, create_df, with_clashing_columns
from tests.support.compare import assert_rows

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "b"),
        (1, 1, "user", "1 < 2 </turn>"),
        (1, 2, "assistant", "😀"),
        (1, 4, "user", None),
    ]
    text = "<turn>user<text>1 < 2 <\\/turn></turn>\n<turn>assistant<text>😀<more>b</turn>\n<turn>user<text></turn>\n"
    formatted = format_conversations(create_df(spark, SCHEMA, rows))
    assert_no_python_udfs(formatted)
    assert formatted.collect() == [(1, 0, 1, text, [(59, 60), (66, 67)])]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|sep.|>", "<|&|>", "<|end|>")],
)
def test_turns_round_trip_and_loss_mask_covers_assistant_text(spark, template):
    rng = Random(14)
    delimiters = astuple(template)
    parts = [
        *delimiters,
        *(delimiter[1:] for delimiter in delimiters),
        delimiters[3] + "\n",
        *"<<\\\\\n a😀",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, 8)))

    conv_ids = [None] * 5 + [0] * 700 + [rng.randint(1, 60) for _ in range(400)]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(20)]),
            rng.choice(["user", "assistant", None, make_random_text()]),
            make_random_text(),
        )
        for conv_id in conv_ids
    ]
    rows += [
        *rows[-50:],
        (61, 0, "assistant", None),
        (62, 0, "assistant", "long <" * 200_000),
    ]
    turns = with_clashing_columns(
        create_df(spark, SCHEMA, rows), "segment", "turns", "number"
    )
    parsed_columns = {
        "turns": template.parse(col("text")),
        "masked": template.masked_texts(col("text"), col("loss_spans")),
    }
    segments = (
        format_conversations(turns, template)
        .withColumns(parsed_columns)
        .orderBy("segment")
        .collect()
    )

    assert [
        (len(row.turns), row.n_segments) for row in segments if row.conv_id == 0
    ] == [(256, 3), (256, 3), (188, 3)]
    for conv_id in {row[0] for row in rows}:
        actual = [row for row in segments if row.conv_id == conv_id]
        expected = sorted(
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        assert [turn for row in actual for turn in row.turns] == [
            turn[2:] for turn in expected
        ]
        assert [text for row in actual for text in row.masked] == [
            turn[3] for turn in expected if turn[2] == "assistant"
        ]


def test_handles_empty_input_and_rejects_unsafe_template(spark):
    assert_rows(format_conversations(create_df(spark, SCHEMA, [])), [])
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(opening="### ")
