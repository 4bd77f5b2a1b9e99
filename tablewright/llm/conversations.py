"""Repair damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant turns by turns, ending with the assistant. Turns are kept, given the
role that fits, deleted, or inserted empty; ``COST`` has the prices. Blank and
repeated turns must go, and a truncated turn that stays costs extra.

Four-Russians block tables: what the rest of a conversation costs from each
state of that pattern is a vector. Less its minimum, it takes few values, so
the step over every block of ``BLOCK`` turns is worked out once for each of
them. A conversation is swept from its end by one lookup a block. Its blocks
are then expanded in the opposite direction, from the first turn, and of
equally cheap edits the one with the least initial is taken.

Each conversation passes through one task in order, since its turns depend on
each other. The Python worker first gets every turn without its text, then
the texts, so it keeps one byte per turn, however long the conversation is.

Odd input: NULL roles and texts count as one blank, NULL turn numbers come
first and a NULL conversation id is a conversation of its own. Turns of equal
number are ordered by role and text. Other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.llm.words import SPACES

COST = {"delete": 2, "insert": 5, "keep": 0, "rerole": 1}  # in the order in which ties are broken
TRUNCATED_COST = 5
BLOCK = 4

FAULTS = ("blank", "duplicate", "truncated")
#: Turns as numbers: one to delete, a whole one by the initial of its role, a truncated one likewise, none.
INITIALS = "sua"
DELETED, WHOLE, TRUNCATED, NONE = 0, 1, 5, 9
#: States by what was kept so far: nothing, the system turn only, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
TURN = (USER, USER, ASSISTANT, USER)  # the state after the user or assistant turn that fits
ENDS = (START, ASSISTANT)
ROLE = {USER: "user", ASSISTANT: "assistant"}

EDIT_NAMES = {name[0].upper(): name for name in COST}

Costs = tuple[int, ...]


def _kept(state: int, turn: int) -> int | None:
    """The state after keeping a turn as it is, if it fits."""
    place = (turn - WHOLE) % 4
    return FOLLOWS[state].get(INITIALS[place]) if place < len(INITIALS) else None


def _with_inserts(costs: list[int]) -> Costs:
    for _ in costs:
        costs = [min(c, COST["insert"] + costs[TURN[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


LAST = _with_inserts([0 if q in ENDS else 99 for q in range(4)])


def _options(rest: Costs, state: int, turn: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn: name, cost with all that follows, next state."""
    yield "delete", COST["delete"] + rest[state], state
    if turn != DELETED:
        extra = TRUNCATED_COST if turn >= TRUNCATED else 0
        if (after := _kept(state, turn)) is not None:
            yield "keep", COST["keep"] + extra + rest[after], after
        yield "rerole", COST["rerole"] + extra + rest[TURN[state]], TURN[state]


def _before(rest: Costs, turn: int) -> Costs:
    """Costs from each state before a turn, given those after it."""
    if turn == NONE:
        return rest
    return _with_inserts([min(cost for _, cost, _ in _options(rest, q, turn)) for q in range(4)])


def _reduced(costs: Costs) -> tuple[Costs, int]:
    return tuple(c - min(costs) for c in costs), min(costs)


@functools.cache
def block_tables() -> tuple[list[Costs], np.ndarray, np.ndarray]:
    """All reduced cost vectors, and for each (vector, block of turns) the vector before the block and the cost taken off.

    A block's number has its turns as decimal digits, the first turn first.
    """
    vectors, step, taken = [_reduced(LAST)[0]], [], []
    for vector in vectors:  # grows until no step leads to a new vector
        found = [_reduced(_before(vector, turn)) for turn in range(10)]
        vectors += dict.fromkeys(v for v, _ in found if v not in vectors)
        step.append([vectors.index(v) for v, _ in found])
        taken.append([cost for _, cost in found])
    one, cost = np.array(step), np.array(taken)
    to, total = one, cost
    for _ in range(BLOCK - 1):  # one more turn before the block: a new leading digit
        total = (total[:, None, :] + cost[to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        to = one[to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, to, total


@functools.lru_cache(1 << 16)
def _expanded(after: int, block: int, state: int) -> tuple[str, int]:
    """Initials of the least cheapest edits of a block that starts in ``state``, and the state after it."""
    turns = [block // 10**k % 10 for k in reversed(range(BLOCK))]
    rest = [block_tables()[0][after]]
    for turn in reversed(turns):
        rest.append(_before(rest[-1], turn))
    edits = ""
    for turn in turns:
        best = rest.pop()
        while turn != NONE:
            name, _, to = next((x for x in _options(rest[-1], state, turn) if x[1] == best[state]), ("insert", 0, 0))
            if name != "delete" and best[state] == COST["insert"] + best[TURN[state]]:
                name, to = "insert", TURN[state]
            edits, state = edits + name[0].upper(), to
            if name != "insert":
                break
    return edits, state


def cheapest_edits(turns: bytes) -> tuple[str, int]:
    """Initials of the cheapest edits (the least in ASCII order among equals), and their cost."""
    _, to, taken = block_tables()
    filled = np.frombuffer(bytes([NONE]) * (-len(turns) % BLOCK) + turns, dtype=np.uint8).reshape(-1, BLOCK)
    blocks = (filled @ (10 ** np.arange(BLOCK)[::-1])).tolist()
    after, cost, vector = [], min(LAST), 0
    for block in reversed(blocks):
        after.append(vector)
        cost += int(taken[vector, block])
        vector = int(to[vector, block])
    edits, state = [], START
    for block in blocks:
        part, state = _expanded(after.pop(), block, state)
        edits.append(part)
    while state not in ENDS:
        edits.append("I")
        state = TURN[state]
    return "".join(edits), cost + block_tables()[0][vector][START]


def classified_turns(conversations: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Turns of whole conversations in one partition each, with their ``fault`` and ``kind``."""
    rows = conversations.select(
        F.col(id_column).alias("conversation"),
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(role_column, F.lit(" ")).alias("role"),
        F.coalesce(text_column, F.lit(" ")).alias("text"),
    ).repartition("conversation")
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn")))
    bare = F.rtrim(F.translate("text", SPACES.decode(), " " * len(SPACES)))
    fault = F.when(bare == "", "blank").when(seen > 1, "duplicate").when(~F.substring(bare, -1, 1).isin(*".!?"), "truncated")
    place = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    place = F.when((F.col("role") == "") | (place == 0), len(INITIALS)).otherwise(place - 1)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), DELETED).otherwise(place + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(WHOLE))
    return rows.withColumn("fault", fault).withColumn("kind", kind.cast("int"))


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, once without and then once with their texts."""
    order = [F.asc_nulls_first("turn"), "role", "text_order", F.col("fault").eqNullSafe("duplicate")]
    return (
        turns.withColumnRenamed("text", "text_order")
        .withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True))))
        .sortWithinPartitions("conversation", "whole", *order)
        .select("conversation", "whole", "turn", "role", "fault", "kind", F.when(F.col("whole"), F.col("text_order")).alias("text"))
    )


EDITS = "conversation {id}, edit string, turn long, old_role string, fault string, role string, text string"


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Edits of whole conversations, a batch of rows of ``EDITS`` at a time."""
    turns, edits, at, state, last = bytearray(), None, 0, START, None
    done: list[tuple] = []

    def insert_until(stop: bool) -> None:
        nonlocal at, state
        while at < len(edits) and (edits[at] == "I" or stop):
            state = TURN[state]
            done.append((last, "I", None, None, None, ROLE[state], ""))
            at += 1

    for batch in batches:
        for conversation, whole, turn, role, fault, kind, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not whole:
                if edits is not None:
                    insert_until(stop=True)
                    turns, edits = bytearray(), None
                turns.append(kind)
                continue
            if edits is None:
                edits, at, state, last = cheapest_edits(bytes(turns))[0], 0, START, conversation
            insert_until(stop=False)
            edit, new = edits[at], role
            at += 1
            if edit == "K":
                state = _kept(state, kind)
            elif edit == "R":
                state = TURN[state]
                new = ROLE[state]
            done.append((conversation, edit, turn, role, fault, None if edit == "D" else new, None if edit == "D" else text))
        yield done
        done = []
    if edits is not None:
        insert_until(stop=True)
        yield done


def _as_batches(rows: Iterable[list[tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in rows:
        if part:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repair(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per edit, in order of ``step`` within each conversation.

    ``edit`` is K (keep), R (rerole), D (delete) or I (insert). ``role`` and ``text`` are those of the
    repaired turn, NULL if it was deleted; ``turn``, ``old_role`` and ``fault`` those of the turn before.
    """
    turns = classified_turns(conversations, id_column, turn_column, role_column, text_column)
    key = turns.schema["conversation"].dataType.simpleString()
    schema = _arrow(f"{EDITS.format(id=key)}, step long")

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbered() -> Iterator[list[tuple]]:
            step, last = 0, object()
            for rows in _edited(batches):
                part = []
                for row in rows:
                    step = step + 1 if row[0] == last else 0
                    last = row[0]
                    part.append((*row, step))
                yield part

        return _as_batches(numbered(), schema)

    return _in_order(turns).mapInArrow(edited, f"{EDITS.format(id=key)}, step long").withColumnRenamed("conversation", id_column)


def _arrow(columns: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(columns))


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """One row per conversation: its id, then ``REPORT``."""
    now, started = None, False

    def report() -> tuple:
        gaps = 0 if first is None else last_turn - first + 1 - distinct
        return (now, gaps, *counts.values(), "".join(audit), digest.hexdigest())

    for rows in _edited(batches):
        done = []
        for conversation, edit, turn, old, fault, role, text in rows:
            if not started or conversation != now:
                if started:
                    done.append(report())
                now, started = conversation, True
                counts, audit = dict.fromkeys((*FAULTS, "illegal", "cost"), 0), []
                first, last_turn, distinct, before = None, None, 0, None
                digest, texts = hashlib.sha256(), 0
            audit.append(edit)
            counts["cost"] += COST[EDIT_NAMES[edit]] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                if fault:
                    counts[fault] += 1
                if before is not None and before[:1] + old[:1] not in ("su", "ua", "au"):
                    counts["illegal"] += 1
                before = old
                if turn is not None and turn != last_turn:
                    first, last_turn, distinct = turn if first is None else first, turn, distinct + 1
            if edit != "D":
                digest.update(("\n" * (texts > 0) + f"{role}:{text}").encode())
                texts += 1
        if done:
            yield done
    if started:
        yield [report()]


def repair_reports(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: missing turn numbers, faults, illegal neighbours, and the edits of ``repair``
    as their initials (``audit``), their cost, and the SHA-256 of the repaired ``role:text`` lines."""
    turns = classified_turns(conversations, id_column, turn_column, role_column, text_column)
    columns = f"conversation {turns.schema['conversation'].dataType.simpleString()}, {REPORT}"
    schema = _arrow(columns)
    return _in_order(turns).mapInArrow(lambda b: _as_batches(_reports(b), schema), columns).withColumnRenamed("conversation", id_column)
