"""Repair the structure of conversations with the fewest and mildest edits.

A sound conversation alternates between user and assistant, starts with the
user, ends with the assistant and may open with one system turn.  Conversations
lose, repeat and mislabel turns; this module finds the cheapest edits that make
them sound again:

* ``K`` keep a turn, for nothing;
* ``R`` give a turn the role that is due, for 1;
* ``D`` delete a turn, for 2; blank and duplicate turns must go;
* ``I`` insert an empty turn of the role that is due, for 5.

A truncated turn that stays costs 5 more.  Of equally cheap repairs, the one
whose edits come first in ASCII order is taken.

The cost of a stretch of turns depends only on what was said before it: nothing,
a system turn, a user turn or an assistant turn.  One turn is thus a 4 x 4
min-plus matrix, and a run of equal turns a power of it, built from powers of
two that are kept.  Going back over the runs gives the cost still ahead at each
of them; going forward again unrolls the edits, halving the runs.

Turns of a conversation are taken by ``turn``, nulls first.  Different rows with
the same ``turn`` follow each other in a fixed order.  A null role or text is
empty, and rows without ``conv_id`` are one conversation.  Extra columns are
ignored, and a table without rows gives one without rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.batches import record_batch, text_slices

SPACES = " \t\n\v\f\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# What a conversation may have come to: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# Rows sent on at a time.
ROWS_PER_BATCH = 4096


def due(state: int) -> str:
    """The role that user and assistant turns must have next."""
    return "assistant" if state == USER else "user"


def after_due(state: int) -> int:
    return FOLLOWS[due(state)[0]][state]


@lru_cache
def options(symbol: str, state: int) -> list[tuple[int, str, int]]:
    """Ways to treat one turn: cost, edits and the state after it.

    A symbol is the initial of the turn's role and that of its fault: blank,
    duplicate, truncated, or ``-`` for none.
    """
    initial, fault = symbol[:-1], symbol[-1]
    found = []
    for inserted in range(3):
        spent, edits = INSERT * inserted, "I" * inserted
        found.append((spent + DELETE, edits + "D", state))
        if fault in "-t":
            kept = spent + TRUNCATED * (fault == "t")
            found.append((kept + RELABEL, edits + "R", after_due(state)))
            if state in FOLLOWS.get(initial, {}):
                found.append((kept, edits + "K", FOLLOWS[initial][state]))
        state = after_due(state)
    return found


@lru_cache
def power(symbol: str, doublings: int) -> tuple[tuple[float, ...], ...]:
    """Cheapest costs from state to state over ``2 ** doublings`` equal turns."""
    if not doublings:
        return tuple(tuple(min((cost for cost, _, end in options(symbol, start) if end == to), default=float("inf")) for to in STATES) for start in STATES)
    half = power(symbol, doublings - 1)
    return tuple(tuple(min(half[start][by] + half[by][to] for by in STATES) for to in STATES) for start in STATES)


def ahead(symbol: str, doublings: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """The cost still ahead before a block of equal turns, from that after it."""
    return tuple(min(cost + rest for cost, rest in zip(row, after)) for row in power(symbol, doublings))


@lru_cache(1 << 14)
def unrolled(symbol: str, doublings: int, state: int, after: tuple[float, ...]) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of a block of equal turns, and the state after it."""
    if not doublings:
        cheapest = min(cost + after[end] for cost, _, end in options(symbol, state))
        return min((edits, end) for cost, edits, end in options(symbol, state) if cost + after[end] == cheapest)
    first, state = unrolled(symbol, doublings - 1, state, relative(ahead(symbol, doublings - 1, after)))
    second, state = unrolled(symbol, doublings - 1, state, after)
    return first + second, state


def relative(costs: tuple[float, ...]) -> tuple[float, ...]:
    least = min(costs)
    return tuple(cost - least for cost in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> str:
    """The edits that repair a conversation, given as runs of equal symbols."""
    after = tuple(float(INSERT * len(ENDINGS[state])) for state in STATES)
    blocks = []
    for symbol, length in reversed(runs):
        for doublings in range(length.bit_length()):
            if length >> doublings & 1:
                blocks.append((symbol, doublings, after))
                after = relative(ahead(symbol, doublings, after))
    state, found = START, []
    for symbol, doublings, after in reversed(blocks):
        edits, state = unrolled(symbol, doublings, state, after)
        found.append(edits)
    return "".join(found) + ENDINGS[state]


FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated", "-": None}


def with_marks(turns: DataFrame) -> DataFrame:
    """A row for each turn and, sorted before them, one with its symbol but no text.

    A task thus knows all symbols of a conversation before its texts pass by.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.rtrim(text, F.lit(SPACES))
    fault = F.when(said == "", "b").when(F.right(said, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    # Two turns say the same when both digests agree.
    same = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), same.alias("same"), role.alias("role"), text.alias("text"), F.concat(F.left(role, F.lit(1)), fault).alias("mark"))
    first = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy(F.asc_nulls_first("turn"))) == 1
    repeated = ~first & ~F.endswith("mark", F.lit("b"))
    marks = rows.select("conv_id", "turn", "same", "mark").withColumn("repeated", repeated)
    marks = marks.withColumn("mark", F.when(F.col("repeated"), F.regexp_replace("mark", "[-t]$", "d")).otherwise(F.col("mark")))
    nothing = F.lit(None).cast("string")
    texts = rows.select("conv_id", "turn", "same", nothing.alias("mark"), F.lit(False).alias("repeated"), "role", "text")
    both = marks.select("*", nothing.alias("role"), nothing.alias("text")).union(texts)
    order = ["conv_id", F.col("mark").isNull(), F.asc_nulls_first("turn"), "same", "repeated"]
    return both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "mark", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """What becomes of every turn, conversation by conversation and in order.

    Columns: ``conv_id``, ``turn``, ``edit`` (K, R, D or I), ``fault`` (blank,
    duplicate, truncated or null), ``role_before``, ``role`` and ``text``.  The
    repaired conversation is made of the rows whose ``edit`` is not D.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in text_slices([batch]) for row in zip(*(c.to_pylist() for c in part.columns)))
        out = []
        for conv_id, turns_of in groupby(rows, lambda row: row[0]):
            texts = None
            runs: list[tuple[str, int]] = []
            for is_text, some in groupby(turns_of, lambda row: row[2] is None):
                if is_text:
                    texts = some
                    break
                runs = [(mark, sum(1 for _ in same)) for mark, same in groupby(some, lambda row: row[2])]
            marks = (mark for mark, length in runs for _ in range(length))
            state = START
            for edit in cheapest_edits(runs):
                if edit == "I":
                    out.append((conv_id, None, edit, None, None, due(state), ""))
                else:
                    _, turn, _, role, text = next(texts)
                    out.append((conv_id, turn, edit, FAULTS[next(marks)[-1]], role, due(state) if edit == "R" else role, text))
                if edit != "D":
                    state = FOLLOWS[out[-1][5][0]][state]
                if len(out) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["conv_id", "turn", "edit", "fault", "role_before", "role", "text"]
    numbers = dict(turns.dtypes)["conv_id"] != "string"
    types = [pa.int64() if numbers else pa.string(), pa.int64(), *[pa.string()] * 5]
    id_type = "long" if numbers else "string"
    marked = with_marks(turns.withColumn("conv_id", F.col("conv_id").cast(id_type)))
    return marked.mapInArrow(repair, f"conv_id {id_type}, turn long, edit string, fault string, role_before string, role string, text string")


LEGAL = {"su", "ua", "au"}


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and edits of its repair, and a digest of the result.

    ``gaps`` counts the missing numbers between the smallest and the largest
    ``turn``, ``illegal`` the neighbours whose roles may not follow each other,
    and ``repaired_sha256`` covers the repaired ``role:text`` lines.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, edits_of in groupby(rows, lambda row: row[0]):
            digest, audit, faults = hashlib.sha256(), [], dict.fromkeys(FAULTS.values(), 0)
            first = last = before = None
            distinct = illegal = cost = lines = 0
            for _, turn, edit, fault, role_before, role, text in edits_of:
                audit.append(edit)
                cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
                if edit == "I":
                    continue
                faults[fault] += 1
                illegal += before is not None and before + role_before[:1] not in LEGAL
                before = role_before[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            gaps = last - first + 1 - distinct if distinct else 0
            numbers = (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost)
            yield record_batch(names, pa.array([conv_id], batch_type), *[pa.array([n], pa.int64()) for n in numbers], [("".join(audit))], [digest.hexdigest()])

    names = "conv_id gaps blank duplicate truncated illegal cost audit repaired_sha256"
    log = repaired_turns(turns)
    id_type = dict(log.dtypes)["conv_id"]
    batch_type = pa.string() if id_type == "string" else pa.int64()
    return log.mapInArrow(report, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
