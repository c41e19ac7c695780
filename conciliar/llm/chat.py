"""Chats rendered for training, after the cheapest repair of their turn order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import global_position
from .common import sorted_groups, stored

ROLES = ("system", "user", "assistant")
SEGMENT_ROWS = 1024
UNNAMED = -(1 << 63)  # stands for a null conv_id while chats are sorted
MERGE, INSERT, NEVER = 1.0, 1.5, 1e12
# What it costs to give a message another role: rows are its own role, the last one for none or an unknown one.
RELABEL = np.array([
    # system, user, assistant
    [0.0, 4.0, 4.0],
    [4.0, 0.0, 2.0],
    [4.0, 2.0, 0.0],
    [4.0, 2.0, 2.0],
])

# States of the legal-turn automaton: before the first turn, then the role of the last turn.
START = 0
# What it costs to go from one state to the next role: a chat opens with an
# optional system turn, then user and assistant take turns. A repeated role
# merges with the turn before it; a missing one is inserted empty.
STEP = np.array([
    # system, user, assistant
    [0.0, 0.0, INSERT],  # start
    [MERGE, 0.0, INSERT],  # system
    [NEVER, MERGE, 0.0],  # user
    [NEVER, 0.0, MERGE],  # assistant
])
# The role that is inserted empty between two states.
INSERTED = {(0, 3): 2, (1, 3): 2}
# A chat may end after a user or an assistant; one of system turns alone gets an empty user turn.
ENDING = np.array([0.0, INSERT, 0.0, 0.0])


def _emissions(roles: list[str | None]) -> np.ndarray:
    """Per message, the cost of each role."""
    return RELABEL[[ROLES.index(r) if r in ROLES else -1 for r in roles]]


def segment_costs(roles: list[str | None]) -> np.ndarray:
    """The cheapest way through the messages from every state (row) to every state (column)."""
    total = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
    for cost in _emissions(roles):
        total = np.column_stack((np.full(4, NEVER), (total[:, :, None] + STEP[None]).min(axis=1) + cost))
    return total


def repair(roles: list[str | None], entry: int = START, leave: int | None = None) -> list[int]:
    """The cheapest legal states (1 to 3) of the messages, from state ``entry`` to state ``leave``, or to the cheapest ending."""
    costs = np.full(4, NEVER)
    costs[entry] = 0.0
    back = []
    for cost in _emissions(roles):
        ways = costs[:, None] + STEP
        back.append(ways.argmin(axis=0))
        costs = np.concatenate(([NEVER], ways.min(axis=0) + cost))
    state = int((costs + ENDING).argmin()) if leave is None else leave
    out = []
    for before in reversed(back):
        out.append(state)
        state = int(before[state - 1])
    return out[::-1]


def _run_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chat and segment, its place and the costs between all states."""
    for table, starts in sorted_groups(batches, ["segment", "conv_id"]):
        first = starts[:-1]
        roles = table.column("role").to_pylist()
        costs = [segment_costs(roles[a:b]).ravel() for a, b in zip(first, starts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([table.column(c).combine_chunks().take(pa.array(first)) for c in ("segment", "conv_id")] + [pa.array(costs, pa.list_(pa.float64()))], names=["segment", "conv_id", "costs"])


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fix the states between a chat's segments by the cheapest way through all of them."""
    for table, starts in sorted_groups(batches, ["conv_id"]):
        costs = table.column("costs").to_pylist()
        entries, leaves = [], []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            total, back = np.where(np.arange(4) == START, 0.0, NEVER), []
            for c in costs[a:b]:
                ways = total[:, None] + np.reshape(c, (4, 4))
                back.append(ways.argmin(axis=0))
                total = ways.min(axis=0)
            state = int((total + ENDING).argmin())
            own = [state]
            for before in reversed(back):
                own.append(int(before[own[-1]]))
            own.reverse()
            entries += own[:-1]
            leaves += own[1:]
        last = np.zeros(table.num_rows, bool)
        last[starts[1:] - 1] = True
        yield pa.RecordBatch.from_arrays([*(table.column(c).combine_chunks() for c in ("segment", "conv_id")), pa.array(entries, pa.int32()), pa.array(leaves, pa.int32()), pa.array(last)], names=["segment", "conv_id", "entry", "leave", "last"])


def _opening(state: int) -> str:
    return f"<|im_start|>{ROLES[state - 1]}\n"


CLOSING = "<|im_end|>\n"


def render(before: int, state: int, ends: bool) -> tuple[str, str, str]:
    """What happened to a message, and what goes before and after its text; the pieces of a chat in order are the whole."""
    merged = before == state
    inserted = INSERTED.get((before, state))
    opening = "\n" if merged else (CLOSING if before else "") + (_opening(inserted) + CLOSING if inserted else "") + _opening(state)
    closing = CLOSING + (_opening(2) + CLOSING if state == 1 else "") if ends else ""
    return "merge" if merged else "insert" if inserted or (ends and state == 1) else "keep", opening, closing


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in sorted_groups(batches, ["segment", "conv_id"]):
        roles, entry, leave, last = (table.column(c).to_pylist() for c in ("role", "entry", "leave", "last"))
        rows = []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            before = entry[a]
            for i, state in enumerate(repair(roles[a:b], before, leave[a]), a):
                what, opening, closing = render(before, state, last[a] and i == b - 1)
                new = ROLES[state - 1]
                rows.append((new, what if roles[i] == new else "relabel" if what == "keep" else f"relabel, {what}", opening, closing))
                before = state
        kept = [table.column(c).combine_chunks() for c in ("conv_id", "position", "turn", "role", "mark")]
        found = [pa.array(c, pa.string()) for c in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays([*kept, *found], names=["conv_id", "position", "turn", "role", "mark", "new_role", "repair", "opening", "closing"])


def format_chats(messages: DataFrame) -> DataFrame:
    """Repair the turn order of every chat at the least cost, and render it.

    Takes conv_id, turn, role and text; returns one row per message with
    ``new_role``, ``repair`` (keep, merge, insert or relabel) and
    ``rendered``; the pieces of a chat by ``position`` make up its text. Any
    chat becomes: an optional system turn, then user and assistant in
    turns. Merging with the turn before costs 1, an empty turn 1.5, and another
    role 2, or 4 to or from system; a missing or unknown role becomes user
    or assistant at 2.

    Messages are ordered by turn, then role and text; null turns come
    first, repeated rows stay, null texts are empty, and messages without a
    conv_id are one chat. An empty table gives an empty result. A chat of
    any length is cut into segments of at most ``SEGMENT_ROWS`` messages;
    the states between them follow from each segment's costs alone, so no
    task holds a whole long chat. All this works on ids and roles; the texts
    are shuffled once, to join their messages at the end.
    """
    job = "chat"
    rows = messages.select(F.coalesce("conv_id", F.lit(UNNAMED)).alias("conv_id"), F.col("turn").cast("long"), "role", "text")
    # equal messages of a chat share a mark, and any of their texts will do
    rows = rows.withColumn("mark", F.xxhash64(F.isnull("turn"), F.isnull("role"), "turn", "role", "text"))
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("mark")]
    placed = global_position(rows.drop("text"), order, "position").withColumn("segment", F.expr(f"position div {SEGMENT_ROWS}"))
    placed = stored(placed, job)
    within = ["segment", "conv_id"]
    sorted_ = lambda df, keys: df.repartition(keys[0]).sortWithinPartitions(*keys)
    costs = sorted_(placed.select(*within, "position", "role"), [*within, "position"]).mapInArrow(_run_costs, "segment long, conv_id long, costs array<double>")
    between = sorted_(costs, ["conv_id", "segment"]).mapInArrow(_join_segments, "segment long, conv_id long, entry int, leave int, last boolean")
    every = placed.join(stored(between, job), within)
    columns = "conv_id long, position long, turn long, role string, mark long, new_role string, repair string, opening string, closing string"
    repaired = sorted_(every, [*within, "position"]).mapInArrow(_render, columns)
    texts = rows.select("conv_id", "mark", "text").dropDuplicates(["conv_id", "mark"])
    rendered = F.concat("opening", F.coalesce("text", F.lit("")), "closing").alias("rendered")
    return repaired.join(texts, ["conv_id", "mark"]).select(F.nullif("conv_id", F.lit(UNNAMED)).alias("conv_id"), "position", "turn", "role", "new_role", "repair", rendered)
