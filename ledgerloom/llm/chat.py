"""Format conversations for fine-tuning using only built-in column expressions.

A template defines each role's delimiters and loss mask, plus a state machine that validates turn
order. The state machine runs as a prefix scan: each turn is a state transition map, and the maps
are composed block by block, so no task needs a whole conversation.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    max_by,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from ledgerloom.llm.columns import or_empty
from ledgerloom.storage.scratch import materialize

BLOCK_TURNS = 64

# Block nesting depth. This leaves one summary row per 262,144 turns of a conversation.
_BLOCK_LEVELS = 3

# Control string n is escaped in text as this character, followed by n and a semicolon.
ESCAPE = "␛"

# States are numbered from 1. State 0 is the absorbing error state for an invalid turn order.
_START_STATE = 1


@dataclass(frozen=True)
class RoleFormat:
    """A turn's delimiters, and whether its text and closing delimiter count towards the loss."""

    opening: str
    closing: str
    train: bool = False
    train_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role formats and a state machine; ``transitions`` maps state and role to the next state.

    The first state listed is the initial state. A role without a format falls back to ``other``,
    with the role name and ``name_end`` after the opening delimiter.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    other: RoleFormat = RoleFormat("[ROLE]", "[/ROLE]")
    name_end: str = "[TEXT]"

    def __post_init__(self):
        delimiters = self.controls[1:]
        if not all(delimiters) or any(
            re.search(rf"{ESCAPE}|;|\A\d", delim) for delim in delimiters
        ):
            raise ValueError(
                f"no mark may be empty, hold {ESCAPE} or ';', or start with a digit"
            )
        if any(_overlap(a, b) for a in delimiters for b in delimiters):
            raise ValueError("marks may not contain or overlap each other")
        if len({fmt.opening for fmt in (*self.roles.values(), self.other)}) <= len(
            self.roles
        ):
            raise ValueError("each role needs an opening mark of its own")
        targets = {
            state for by_role in self.transitions.values() for state in by_role.values()
        }
        if undeclared := (targets | set(self.final_states)) - self.transitions.keys():
            raise ValueError(f"undeclared states: {', '.join(sorted(undeclared))}")

    @property
    def controls(self) -> list[str]:
        """The escape character followed by all distinct delimiters."""
        formats = (*self.roles.values(), self.other)
        delimiters = [delim for fmt in formats for delim in (fmt.opening, fmt.closing)]
        return [ESCAPE, *dict.fromkeys([*delimiters, self.name_end])]

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text. ``unescape`` is the inverse."""
        for index, control in enumerate(self.controls):
            text = replace(text, lit(control), lit(f"{ESCAPE}{index};"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the control strings replaced by ``escape``."""
        for index, control in reversed(list(enumerate(self.controls))):
            text = replace(text, lit(f"{ESCAPE}{index};"), lit(control))
        return text


def _overlap(a: str, b: str) -> bool:
    return (
        a != b and a in b or any(b.startswith(a[start:]) for start in range(1, len(a)))
    )


INSTRUCT = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("<s>", "</s>", train=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=("answered",),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Build one training example per ``conv_id`` from rows with ``turn``, ``role`` and ``text``.

    Each example has its ``formatted`` text and the ``segments`` that make it up. ``in_order`` is
    true if the state machine accepted every turn, ``first_bad_turn`` is the first rejected turn,
    and ``complete`` is true if it ended in a final state. Out-of-order conversations are still
    formatted so the caller can decide what to drop. Texts are shuffled once. For conversations too
    long for one row, use ``format_turns`` and ``turn_states``, which never collect a whole one.

    A null text or role is treated as empty, and texts are never truncated. Rows with a null
    ``conv_id`` form one conversation. Null turn numbers sort first. Rows that share a turn number,
    including exact duplicates, count as out of order and are sorted by role and escaped text. Other
    columns are ignored, and empty input produces empty output.
    """
    conversation_key = struct("conv_id").alias("conversation")
    last_state = max_by("state", struct("turn"))
    validation_results = (
        turn_states(turns, template, block_turns)
        .groupBy(conversation_key)
        .agg(
            last_state.isNotNull().alias("in_order"),
            F.min(when(col("state").isNull(), col("turn"))).alias("first_bad_turn"),
            last_state.isin(*template.final_states).eqNullSafe(True).alias("complete"),
        )
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "segments")))
    return (
        format_turns(turns, template)
        .groupBy(conversation_key)
        .agg(flatten(sorted_turns["segments"]).alias("segments"))
        .join(validation_results.hint("shuffle_hash"), "conversation")
        .select(
            "conversation.conv_id",
            array_join("segments.text", "").alias("formatted"),
            "*",
        )
        .drop("conversation")
    )


def format_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Build each turn's opening, content and closing ``segments`` (``kind``, ``text``, ``loss``)."""
    role, text = (or_empty(name).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", "turn", role, text)
    return turns.withColumn("segments", _segments(template)).drop("text")


def turn_states(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Compute the state machine's ``state`` after each ``turn`` of each ``conv_id``.

    The state is null from the first invalid turn onwards.
    """
    states = [None, *template.transitions]

    def build_transition(role: str | None) -> Column:
        return lit(
            [states.index(template.transitions.get(s, {}).get(role)) for s in states]
        )

    turn_role = when(count("*") == 1, F.min(or_empty("role")))
    transition = build_transition(None)
    for role in sorted(set().union(*template.transitions.values())):
        transition = when(turn_role == role, build_transition(role)).otherwise(
            transition
        )
    turn_key = struct("conv_id", col("turn").cast("long").alias("number")).alias(
        "place"
    )
    steps = (
        turns.select(turn_key, "role").groupBy("place").agg(transition.alias("moves"))
    )
    state = lit(states)[col("moves")[col("before")[_START_STATE]]]
    return _scan(
        steps, lit(list(range(len(states)))), block_turns, _BLOCK_LEVELS
    ).select("place.conv_id", col("place.number").alias("turn"), state.alias("state"))


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
    formats = (*template.roles.values(), template.other)
    pattern = "|".join(
        f"{re.escape(fmt.opening)}.*?{re.escape(fmt.closing)}" for fmt in formats
    )

    def strip_delimiters(turn: Column, fmt: RoleFormat) -> Column:
        length = F.length(turn) - len(fmt.opening) - len(fmt.closing)
        return substr(turn, lit(len(fmt.opening) + 1), length)

    def parse_turn(turn: Column) -> Column:
        pair = split(
            strip_delimiters(turn, template.other), re.escape(template.name_end)
        )
        for role, fmt in template.roles.items():
            role_pair = array(lit(role), strip_delimiters(turn, fmt))
            pair = when(turn.startswith(fmt.opening), role_pair).otherwise(pair)
        return transform(pair, lambda part: template.unescape(part))

    pairs = transform(
        regexp_extract_all(formatted, lit(f"(?s){pattern}"), 0), parse_turn
    )
    return transform(
        pairs, lambda pair: struct(pair[0].alias("role"), pair[1].alias("text"))
    )


def trained_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Concatenate and unescape the segments that count towards the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescape(array_join(loss_segments["text"], ""))


def _compose(first: Column, second: Column) -> Column:
    return transform(first, lambda state: second[state])


def _scan(
    steps: DataFrame, identity: Column, block_size: int, levels: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix composition of ``moves`` in ``place`` order."""
    block_index = expr(f"place.number div {block_size}") if levels else lit(0)
    block_key = struct("place.conv_id", block_index.alias("number"))
    preceding = Window.partitionBy("block").orderBy("place.number")
    preceding = collect_list("moves").over(
        preceding.rowsBetween(Window.unboundedPreceding, -1)
    )
    local_scan = steps.withColumn("block", block_key).withColumn("before", preceding)
    local_scan = local_scan.withColumn(
        "before", aggregate("before", identity, _compose)
    )
    if not levels:
        return local_scan.drop("block")
    local_scan = materialize(local_scan)
    inclusive_prefix = _compose(col("before"), col("moves"))
    blocks = (
        local_scan.groupBy("block")
        .agg(max_by(inclusive_prefix, "place"))
        .toDF("place", "moves")
    )
    block_prefixes = _scan(blocks, identity, block_size, levels - 1).select(
        "place", "before"
    )
    return local_scan.join(block_prefixes.toDF("block", "entry"), "block").select(
        "place", "moves", _compose(col("entry"), col("before")).alias("before")
    )


def _segments(template: ChatTemplate) -> Column:
    role = col("role")

    def get_role_field(field: str, default: Column | None = None) -> Column:
        return reduce(
            lambda acc, item: when(role == item[0], getattr(item[1], field)).otherwise(
                acc
            ),
            template.roles.items(),
            lit(getattr(template.other, field)) if default is None else default,
        )

    def build_segment(kind: str, text: Column, loss: Column) -> Column:
        return struct(lit(kind).alias("kind"), text.alias("text"), loss.alias("loss"))

    fallback = concat(
        lit(template.other.opening), template.escape(role), lit(template.name_end)
    )
    return array(
        build_segment("opening", get_role_field("opening", fallback), lit(False)),
        build_segment("content", template.escape(col("text")), get_role_field("train")),
        build_segment(
            "closing", get_role_field("closing"), get_role_field("train_closing")
        ),
    )
