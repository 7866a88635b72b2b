"""Tests for chat formatting: role order validation, loss masking and round trips. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cohortmill.llm.chat import (
    INSTRUCT,
    assemble_conversations,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from cohortmill.llm.corpus import SCHEMAS
from cohortmill.sources.storage import create_small_df

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}


def formatted(spark, rows, template=INSTRUCT):
    conflicting_cols = {
        name: F.lit(name) for name in ("state", "segments", "turn_no", "allowed")
    }
    turns = create_small_df(
        spark, random.Random(0).sample(rows, len(rows)), SCHEMAS["conversations"]
    ).withColumns(conflicting_cols)
    parsed_cols = {
        "turns": parse_turns("formatted", template),
        "trained_on": extract_loss_text("segments", template),
    }
    return {
        row.conv_id: row
        for row in assemble_conversations(format_turns(turns, template))
        .withColumns(parsed_cols)
        .collect()
    }


def test_markers_and_loss_mask_follow_template(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi </s>"),
        (1, 2, "assistant", "Hello & welcome"),
    ]
    result = formatted(spark, rows)[1]
    assert (
        result.formatted
        == "<s>[SYS]Be brief.[/SYS][INST]Hi &#1;[/INST][REPLY]Hello &#; welcome</s>"
    )
    assert [segment.text for segment in result.segments if segment.loss] == [
        "Hello &#; welcome"
    ]
    assert (
        formatted(spark, rows, replace(INSTRUCT, loss_on_closing=True))[1].trained_on
        == "Hello & welcome</s>"
    )


def test_role_validation_reports_first_invalid_turn(spark):
    first_errors = {
        "sua": None,
        "uau": None,
        "a": 1,
        "uu": 2,
        "uas": 3,
        "s": 1,
        "uta": 2,
        "-u": 1,
    }
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, roles in enumerate(first_errors)
        for turn, role in enumerate(roles)
    ]
    results = formatted(spark, rows)
    assert {
        roles: results[conv_id].first_error
        for conv_id, roles in enumerate(first_errors)
    } == first_errors
    assert [conv_id for conv_id in sorted(results) if results[conv_id].valid] == [0, 1]


def test_large_conversation_round_trips_adversarial_text_and_roles(
    spark, nothing_is_small
):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT.controls,
        "&",
        "#",
        ";",
        "1",
        "&#;",
        "[",
        "INST]",
        "\n",
        "😀",
        "\\",
        "$1",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(600)
    ]
    turns.append(("assistant", "long " * 100_000))
    result = formatted(spark, [(1, i, *turn) for i, turn in enumerate(turns)])[1]
    assert [tuple(turn) for turn in result.turns] == turns
    assert result.trained_on == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "b"),
        (None, None, "user", None),
        (2, 0, None, "x"),
    ]
    results = formatted(spark, rows)
    assert [tuple(turn) for turn in results[None].turns] == [
        ("user", ""),
        ("assistant", "b"),
        ("assistant", "b"),
    ]
    assert (results[None].first_error, [tuple(turn) for turn in results[2].turns]) == (
        3,
        [("", "x")],
    )


@pytest.mark.parametrize("control", ["s>x", "[SYS", "<1>", ""])
def test_rejects_templates_with_ambiguous_control_strings(control):
    with pytest.raises(ValueError, match="control strings"):
        replace(INSTRUCT, controls=(*INSTRUCT.controls, control))


def test_empty_input(spark):
    assert formatted(spark, []) == {}
