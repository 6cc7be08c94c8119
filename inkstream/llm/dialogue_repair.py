"""Repairs conversations so that turns alternate as a chat model expects them, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns can be kept, given another role or deleted,
and empty turns can be inserted. Costs to the end are worked out backwards for
the four states that a conversation can be in (begun, after system, after user,
after assistant). Only every sqrt(n)-th set of costs is stored. Walking forward
then works out one block at a time again and takes, among the edits that keep to
the least cost, the one whose letter comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT, RELABEL, DELETE, TRUNCATED = 2, 2, 3, 1
NEVER = 1 << 60
SPACES = " \t\n\x0b\f\r"

BEGUN, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next user or assistant turn.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: Which turns a state lets in as they are, and the state after them.
FITTING = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs when turns may also be inserted first: never more than two in a row, as a whole pair can be left out."""
    once = [costs[FOLLOWING[state]] + INSERT for state in range(4)]
    twice = [once[FOLLOWING[state]] + INSERT for state in range(4)]
    return [min(options) for options in zip(costs, once, twice)]


END = _with_inserts([0, NEVER, NEVER, 0])


def _options(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of each edit of a turn, by letter."""
    yield "D", DELETE, state
    if turn != "-":
        extra = TRUNCATED if turn.isupper() else 0
        if turn.lower() in FITTING[state]:
            yield "K", extra, FITTING[state][turn.lower()]
        yield "R", extra + RELABEL, FOLLOWING[state]


def _before(turn: str, after: list[int]) -> list[int]:
    """Costs to the end before a turn, from those after it."""
    return _with_inserts([min(cost + after[then] for _, cost, then in _options(turn, state)) for state in range(4)])


def cheapest_edits(turns: str) -> tuple[str, int]:
    """The letters of the cheapest edits, first in ASCII order among equals, and their cost.

    ``turns`` has one character per turn: ``s``, ``u`` or ``a`` by its role,
    ``o`` for any other role, upper case if its text is cut off, and ``-`` if it
    must go. Edits are Delete, Insert, Keep and Relabel.
    """
    size = isqrt(len(turns)) + 1
    ends = range(len(turns), 0, -size)
    costs, stored = END, []
    for end in ends:
        stored.append(costs)
        for i in range(end - 1, max(end - size, 0) - 1, -1):
            costs = _before(turns[i], costs)
    total, state, letters = costs[BEGUN], BEGUN, []
    for end, costs in zip(reversed(ends), reversed(stored)):
        start = max(end - size, 0)
        block = [costs]
        for i in range(end - 1, start - 1, -1):
            block.append(_before(turns[i], block[-1]))
        for i in range(start, end):
            after, now = block[end - i - 1], block[end - i]
            while True:
                tight = {letter: then for letter, cost, then in _options(turns[i], state) if cost + after[then] == now[state]}
                if now[FOLLOWING[state]] + INSERT == now[state] and "D" not in tight:
                    letters.append("I")
                    state = FOLLOWING[state]
                    continue
                letter = min(tight)
                letters.append(letter)
                state = tight[letter]
                break
    while END[state]:
        letters.append("I")
        state = FOLLOWING[state]
    return "".join(letters), total


def find_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its place in the conversation, counted from 1, and its fault.

    ``turns`` has conv_id, turn, role and text. They are ordered by turn, nulls
    first, then by role and text. Null roles and texts count as empty, bytes that
    are no valid UTF-8 as replacement characters. ``fault`` is ``blank`` for a
    text of white space, ``duplicate`` if role and text came before,
    ``truncated`` if the text does not end in a full stop, exclamation or
    question mark, else null. ``new_number`` marks the first turn of each number
    and ``misplaced`` a turn whose role cannot follow the one before it.
    """
    said = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"), said.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    placed = rows.select("*", F.row_number().over(order).alias("place"),
                         (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_number"),
                         (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("misplaced"))
    said_before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = F.when(last == "", "blank").when(said_before, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return placed.withColumn("fault", fault)


def plan_repairs(faults: DataFrame) -> DataFrame:
    """(conv_id, turns, edits, cost) of each conversation, as ``cheapest_edits`` reads and returns them.

    Takes eight bytes a turn in one task, besides the two strings.
    """
    initial = F.substring("role", 1, 1)
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), 0).when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
            + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    listed = F.sort_array(F.collect_list(F.col("place").cast("long") * 16 + kind))
    turns = F.array_join(F.transform(listed, lambda x: F.substring(F.lit("-suaoSUAO"), (x % 16).cast("int") + 1, F.lit(1))), "")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest_edits(some) for some in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([edits for edits, _ in found], pa.string()), pa.array([cost for _, cost in found], pa.int64())],
                                             ["conv_id", "turns", "edits", "cost"])

    grouped = faults.groupBy("conv_id").agg(turns.alias("turns"))
    return grouped.mapInArrow(each, f"conv_id {faults.schema['conv_id'].dataType.simpleString()}, turns string, edits string, cost long")


def steps(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """(place of the turn or null for a new one, new role or null) for each edit."""
    place, due, other = 0, "user", "assistant"
    for letter in edits:
        if letter != "I":
            place += 1
        if letter == "D" or letter == "K" and turns[place - 1] in "sS":
            yield place, None
            continue
        yield (None if letter == "I" else place), (None if letter == "K" else due)
        due, other = other, due


def apply_repairs(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, step, edit, turn, role, text) for each edit of each conversation, deleted turns included.

    The turns that are not deleted, by step, are the repaired conversation.
    Turns are joined by their place, so a long conversation is spread over tasks.
    """
    kind = faults.schema["conv_id"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, turns, edits in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turns", "edits"))):
                found = list(steps(turns, edits))
                columns = [pa.array([name] * len(found), batch.schema.field("conv_id").type), pa.array(range(len(found)), pa.int64()), pa.array(list(edits), pa.string()),
                           pa.array([place for place, _ in found], pa.int32()), pa.array([role for _, role in found], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "step", "edit", "place", "new_role"])

    edited = repairs.mapInArrow(each, f"conv_id {kind}, step long, edit string, place int, new_role string")
    kept = edited.where("edit != 'I'").join(faults.select("conv_id", "place", "turn", "role", "text"), ["conv_id", "place"])
    new = edited.where("edit = 'I'").select("conv_id", "step", "edit", F.lit(None).cast(faults.schema["turn"].dataType).alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.select("conv_id", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), "text").union(new)
