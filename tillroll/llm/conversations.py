"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn. Turns are kept, given the role of user or assistant, or
deleted, and empty turns are inserted, so that the whole costs least; of equally
cheap ways the one whose edit letters come first in ASCII order is taken.

The costs of what is left to do from a turn on depend only on the role before
it, so they are four numbers. They are worked out from the last turn to the
first, but kept only at every sqrt(n)-th turn; walking forward, one stretch at a
time is worked out again. Choosing the edits needs one letter per turn, so the
texts of a conversation are never held together: they stream past in order.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What an edit costs; a truncated turn that stays costs TRUNCATED more.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3
NEVER = 1 << 60
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated", "-": None}
_TEXTS = ["was", "fault", "edit", "role", "text"]
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Characters that count as white space, and those that end a text.
SPACE, ENDS = " \t\n\x0b\f\r", [".", "!", "?"]

# States: nothing yet, after the system turn, after a user turn, after an
# assistant turn. A system turn can only come first; a user turn can follow
# anything but a user turn, an assistant turn only a user turn.
_AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "o": (None,) * 4}
#: The role that a new or changed turn gets in each state, and the state after it.
_ROLES = ("user", "user", "assistant", "user")
_NEXT = (2, 2, 3, 2)
#: Inserts that are still needed at the end of a conversation.
_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


def _choices(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn with their costs and the state after them, by letter."""
    yield DELETE, COSTS[DELETE], state
    if code != "x":
        more = TRUNCATED if code.isupper() else 0
        kept = _AFTER[code.lower()][state]
        if kept is not None:
            yield KEEP, COSTS[KEEP] + more, kept
        yield REROLE, COSTS[REROLE] + more, _NEXT[state]


@lru_cache(maxsize=1 << 16)
def _before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from a turn on, by state, given those from the next turn on."""
    costs = [min(cost + after[then] for _, cost, then in _choices(code, state)) for state in range(4)]
    # An assistant turn can be inserted after a user turn, and a user turn
    # elsewhere. Inserting both leads back to the same state, so it never helps.
    inserted = [COSTS[INSERT] + costs[then] for then in _NEXT]
    costs[2:] = map(min, costs[2:], inserted[2:])
    costs[:2] = [min(cost, COSTS[INSERT] + costs[2]) for cost in costs[:2]]
    return tuple(costs)


@lru_cache(maxsize=1 << 16)
def _step(code: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The edits up to this turn and its own, and the state after them."""
    costs, letters = _before(code, after), ""
    while True:
        options = {letter: then for letter, cost, then in _choices(code, state)
                   if cost + after[then] == costs[state]}
        if COSTS[INSERT] + costs[_NEXT[state]] == costs[state]:
            options[INSERT] = _NEXT[state]
        letter = min(options)
        letters, state = letters + letter, options[letter]
        if letter != INSERT:
            return letters, state


def _costs_after(codes: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs after each turn, from the last to the first, then before them all.
    The least is taken off, so that the same few vectors come up again."""
    found = [end]
    for code in reversed(codes):
        costs = _before(code, found[-1])
        found.append(tuple(cost - min(costs) for cost in costs))
    return found


def cheapest_edits(codes: str) -> str:
    """The edit letters for a conversation given as one letter per turn: the
    role's initial (``o`` for other roles), in upper case if the turn is
    truncated, or ``x`` if it has to go."""
    size = isqrt(len(codes)) + 1
    blocks = [slice(start, start + size) for start in range(0, len(codes), size)]
    checkpoints = [_END]
    for block in reversed(blocks[1:]):
        checkpoints.append(_costs_after(codes[block], checkpoints[-1])[-1])
    edits, state = [], 0
    for block in blocks:
        after = _costs_after(codes[block], checkpoints.pop())
        for code, costs in zip(codes[block], after[-2::-1]):
            letters, state = _step(code, state, costs)
            edits.append(letters)
    return "".join(edits) + INSERT * (_END[state] // COSTS[INSERT])


def _by_conversation(work: Callable, columns: list[tuple[str, pa.DataType]]) -> Callable:
    """A function for mapInArrow over rows sorted by conversation (the first
    column). ``work`` gets the id and an iterator of the rows of a conversation,
    and yields rows; only one batch of rows is held at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield from zip(*[column.to_pylist() for column in batch.columns])

        def batch(found: list[tuple]) -> pa.RecordBatch:
            types = [kind, *[each for _, each in columns]]
            return pa.RecordBatch.from_arrays([pa.array(values, each) for values, each in zip(zip(*found), types)],
                                              ["id", *[name for name, _ in columns]])

        found = []
        for name, turns in groupby(rows(), itemgetter(0)):
            for row in work(turns):
                found.append((name, *row))
                if len(found) == 1000:
                    yield batch(found)
                    found = []
        if found:
            yield batch(found)
    return run


def _plan(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of a conversation and the fault of each turn, as letters."""
    codes, faults = [], []
    for _, initial, fault in turns:
        codes.append("x" if fault in "bd" else initial.upper() if fault == "t" else initial)
        faults.append(fault)
    yield cheapest_edits("".join(codes)), "".join(faults)


def _apply(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of a conversation with their edits, new turns included. The
    first row holds the edits and the faults."""
    edits, faults = next(turns)[2:4]
    faults, edits, state = iter(faults), iter(edits), 0
    for edit in edits:
        if edit == INSERT:
            yield None, None, None, edit, _ROLES[state], ""
            state = _NEXT[state]
            continue
        _, turn, was, text = next(turns)
        role = {KEEP: was, REROLE: _ROLES[state], DELETE: None}[edit]
        yield turn, was, FAULTS[next(faults)], edit, role, None if edit == DELETE else text
        if edit != DELETE:
            state = _AFTER[role[0]][state]


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit, a conversation's rows in order and in one partition:
    ``id``, ``turn`` and ``was`` (the turn's number and role; null if it is
    new), ``fault`` (the first of blank, duplicate and truncated that holds, or
    null), ``edit`` (K keep, R change the role, D delete, I insert), and the
    repaired ``role`` and ``text`` (null if deleted).

    Turns are taken by number, null first; equal numbers by role, then by a hash
    of the text. A null role or text counts as one space, so such a text is
    blank and such a role can't stay. Turns without a conversation id form one
    conversation. An empty table gives no rows. Other columns are not read.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), space).alias("was"),
                        F.coalesce(F.col(text_col), space).alias("text")).withColumn("digest", F.md5("text"))
    end = F.rtrim("text", F.lit(SPACE))
    initial = F.left("was", F.lit(1))
    # The texts stay where they are; a few dozen bytes a turn are shuffled.
    marks = (rows.select("id", "turn", "was", "digest",
                         F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
                         F.when(end == "", "b").when(~F.right(end, F.lit(1)).isin(ENDS), "t")
                         .otherwise("-").alias("fault"))
             .repartition("id"))
    seen = F.row_number().over(Window.partitionBy("id", "was", "digest").orderBy("turn")) > 1
    marks = marks.withColumn("fault", F.when(seen & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    kind = turns.schema[id_col].dataType.simpleString()
    plans = (marks.sortWithinPartitions("id", "turn", "was", "digest").select("id", "initial", "fault")
             .mapInArrow(_by_conversation(_plan, [("edits", pa.string()), ("faults", pa.string())]),
                         f"id {kind}, edits string, faults string"))
    first = plans.select("id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                         F.col("edits").alias("was"), F.col("faults").alias("text"), F.lit("").alias("digest"))
    return (first.unionByName(rows.withColumn("part", F.lit(1))).repartition("id")
            .sortWithinPartitions("id", "part", "turn", "was", "digest").select("id", "turn", "was", "text")
            .mapInArrow(_by_conversation(_apply, [("turn", pa.int64()), *[(name, pa.string()) for name in _TEXTS]]),
                        f"id {kind}, turn long, " + ", ".join(f"{name} string" for name in _TEXTS)))


def _summary(edits: Iterator[tuple]) -> Iterator[tuple]:
    counts, letters, digest = Counter(), [], hashlib.sha256()
    first = last = before = None
    for _, turn, was, fault, edit, role, text in edits:
        letters.append(edit)
        counts["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            counts[fault] += 1
            counts["illegal"] += before is not None and before + was[:1] not in ("su", "ua", "au")
            before = was[:1]
            if turn is not None and turn != last:
                counts["turns"] += 1
                first, last = turn if first is None else first, turn
        if edit != DELETE:
            digest.update(f"{chr(10) if counts['kept'] else ''}{role}:{text}".encode())
            counts["kept"] += 1
    gaps = 0 if first is None else last - first + 1 - counts["turns"]
    yield gaps, *[counts[name] for name in _COUNTS[1:]], "".join(letters), digest.hexdigest()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: ``gaps`` (turn
    numbers missing between the first and the last), how many turns were
    ``blank``, ``duplicate`` and ``truncated``, how many neighbours had
    ``illegal`` roles, the ``cost`` of the repair, its edit letters (``audit``)
    and the SHA-256 of the repaired ``role:text`` lines."""
    kind = edits.schema["id"].dataType.simpleString()
    names = [*[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())]
    return edits.mapInArrow(_by_conversation(_summary, names), f"id {kind}, " + ", ".join(
        f"{name} {'long' if each == pa.int64() else 'string'}" for name, each in names))
