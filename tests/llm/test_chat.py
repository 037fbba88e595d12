"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm import chat
from ledgerloom.session import create_local_dataframe
from tests.llm.corpus import get_executed_plan, add_conflicting_columns

TEMPLATE = chat.INSTRUCT


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, schema)
    ).repartition(3)


def make_adversarial_rows():
    rng = random.Random(0)
    fragments = [*TEMPLATE.controls, *"<>[]/;1s\n🙂", f"{chat.ESCAPE}1;", "[/IN", "ST]"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def random_role(turn):
        edge_case_roles = ["system", "tool", "user", None, "<s>[TEXT]"]
        return (
            ("user", "assistant")[turn % 2]
            if rng.random() < 0.9
            else rng.choice(edge_case_roles)
        )

    return [
        *(
            (conv_id, 3 * n - 4, random_role(n), random_text())
            for conv_id in range(60)
            for n in range(1 + conv_id % 9)
        ),
        *((100, n, ("user", "assistant")[n % 2], random_text()) for n in range(700)),
        *[(101, 0, "user", "twice")] * 2,
        *((102, 5, role, None) for role in ("user", "system")),
        (None, None, "user", "x" * 10**6),
        (None, 0, "assistant", ""),
    ]


@pytest.mark.parametrize("block_turns", [chat.BLOCK_TURNS, 4])
def test_conversations_are_validated_and_round_trip(spark, block_turns):
    rows = make_adversarial_rows()
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-99 if turn is None else turn, role or "", text or "")
        )
    result_df = chat.format_conversations(
        make_turns_df(spark, rows), block_turns=block_turns
    )
    result_df = result_df.withColumn("turns", chat.parse_turns(col("formatted")))
    result_df = result_df.withColumn("loss", chat.trained_text(col("segments")))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
    for row in result_df.collect():
        numbered_turns = sorted(conversations.pop(row.conv_id))
        turns = [turn[1:] for turn in numbered_turns]
        state = (
            "start" if len({turn[0] for turn in numbered_turns}) == len(turns) else None
        )
        for role, _ in turns:
            state = TEMPLATE.transitions.get(state, {}).get(role)
        assert row.turns == turns
        assert [s.kind for s in row.segments] == [
            "opening",
            "content",
            "closing",
        ] * len(turns)
        assert row.loss == "".join(text for role, text in turns if role == "assistant")
        assert (row.in_order, row.complete) == (state is not None, state == "answered")
    assert not conversations


def test_template_controls_delimiters_turn_order_and_loss_mask(spark):
    template = chat.ChatTemplate(
        roles={
            "q": chat.RoleFormat("{q}", "{end}"),
            "a": chat.RoleFormat("{a}", "{end}", train=True, train_closing=True),
        },
        transitions={"idle": {"q": "busy"}, "busy": {"a": "idle"}},
        final_states=("idle",),
    )
    rows = [(1, 0, "q", "why{end}"), (1, 1, "a", "so"), (1, 2, "a", "and")]
    (example,) = chat.format_conversations(
        make_turns_df(spark, rows), template
    ).collect()
    assert example.first_bad_turn == 2
    assert example.formatted == "{q}why␛2;{end}{a}so{end}{a}and{end}"
    assert "".join(s.text for s in example.segments if s.loss) == "so{end}and{end}"
    states = (
        chat.turn_states(make_turns_df(spark, rows), template).orderBy("turn").collect()
    )
    assert [row.state for row in states] == ["busy", "idle", None]


@pytest.mark.parametrize(
    "change",
    [
        {"name_end": "INST"},
        {"name_end": "]x"},
        {"name_end": ""},
        {"final_states": ("x",)},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(TEMPLATE, **change)


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(make_turns_df(spark, [])).count() == 0
