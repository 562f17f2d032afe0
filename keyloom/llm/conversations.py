"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns are kept, given another role, deleted or
inserted.  Every way to do so is a path through a small graph, whose edges
weigh one integer each: the cost in the high digits, and below it the letters
of the edits, each in its own place, with zeros behind the last one.  The
smallest integer is the cheapest repair and, among equals, the one whose
letters come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACES = " \t\n\x0b\f\r"
DELETE, INSERT, RELABEL, UNFINISHED = 4, 3, 3, 3
#: Digits of the edits: delete, insert, keep, and give another role.  Zero stands for no edit.
LETTERS = " DIKR"
ROLES = {"u": "user", "a": "assistant"}
#: Which role may follow which; the first turn follows "".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Faults of a turn; the first that holds counts.
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: The letters of so many turns are weighed in one integer.
TURNS_AT_ONCE = 64
_BITS = 3
_LETTER_BITS = 2 * TURNS_AT_ONCE * _BITS
_ALL_BITS = _LETTER_BITS + 2  # two bits rank what came before these turns


def _edges(initial: str, fault: int) -> list[tuple[str, str, int, int, int]]:
    """``(from, to, cost, letters, number of letters)`` of all edits of one turn, perhaps behind an inserted one.

    Two turns inserted side by side could both be left out, and one inserted
    before a deleted turn comes later in the order than one behind it.
    """
    found = []
    for last in FOLLOWS:
        found.append((last, last, DELETE, "D"))
        if fault in (BLANK, DUPLICATE):
            continue
        extra = UNFINISHED if fault == TRUNCATED else 0
        for before, letters, cost in [(last, "", extra), *((r, "I", extra + INSERT) for r in FOLLOWS[last] if r in ROLES)]:
            if initial and initial in FOLLOWS[before]:
                found.append((last, initial, cost, letters + "K"))
            found += [(last, r, cost + RELABEL, letters + "R") for r in FOLLOWS[before] if r in ROLES]
    return [(last, to, cost << _ALL_BITS, sum(LETTERS.index(x) << _BITS * i for i, x in enumerate(reversed(letters))), len(letters)) for last, to, cost, letters in found]


#: Edges by ``4 * role + fault``, where roles are system, user, assistant and any other.
EDGES = [_edges(initial, fault) for initial in ("s", "u", "a", "") for fault in range(4)]


def cheapest_edits(codes: Iterable[int]) -> tuple[int, str]:
    """The least cost of repairing turns, given as indexes of :data:`EDGES`, and the letters of the edits.

    After every :data:`TURNS_AT_ONCE` turns the letters so far are set aside,
    and their rank among the open paths takes their place in the integer.
    Paths that took the same turns never have letters of which one begins the
    other, so the rank decides as the letters would.
    """
    open_paths = {"": (0, 0, None)}
    for n, code in enumerate(codes):
        if n and n % TURNS_AT_ONCE == 0:
            open_paths = _set_aside(open_paths)
        longer = {}
        for last, to, cost, letters, count in EDGES[code]:
            if last in open_paths:
                weight, used, past = open_paths[last]
                used += count
                weight += cost + (letters << _LETTER_BITS - _BITS * used)
                if to not in longer or weight < longer[to][0]:
                    longer[to] = weight, used, past
        open_paths = longer
    # A user turn at the end still needs an answer, for which there is always room behind letters set aside.
    ends = {}
    for last, (weight, used, past) in _set_aside(open_paths).items():
        if last != "s":
            missing = int(last == "u")
            ends[last] = weight + missing * ((INSERT << _ALL_BITS) + (LETTERS.index("I") << _LETTER_BITS - _BITS)), missing, past
    weight, missing, past = min(ends.values(), key=lambda path: path[0])
    parts = ["I" * missing]
    while past:
        past, letters = past
        parts.append(letters)
    return weight >> _ALL_BITS, "".join(reversed(parts))


def _set_aside(paths: dict) -> dict:
    ranked = sorted(paths.items(), key=lambda path: path[1][0] & (1 << _ALL_BITS) - 1)
    found = {}
    for rank, (last, (weight, used, past)) in enumerate(ranked):
        letters = "".join(LETTERS[weight >> _LETTER_BITS - _BITS * i & 7] for i in range(1, used + 1))
        found[last] = (weight >> _ALL_BITS << _ALL_BITS) + (rank << _LETTER_BITS), 0, (past, letters)
    return found


class Findings(NamedTuple):
    """What is wrong with a conversation, and the edits that mend it."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def examine(turns: Iterable[tuple[int | None, int]]) -> Findings:
    """Findings from the number and the code of every turn, in order."""
    codes, numbers, least, last = bytearray(), 0, None, None
    for number, code in turns:
        codes.append(code)
        if number is not None and number != last:
            numbers, last = numbers + 1, number
            least = number if least is None else least
    faults = [sum(codes.count(4 * role + fault) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = bytes(codes).translate(bytes("sua-"[min(c >> 2, 3)].encode()[0] for c in range(256)))
    # No two of these pairs of roles are equal letters, so counting without overlaps finds all.
    legal = sum(map(roles.count, (b"su", b"ua", b"au")))
    gaps = last - least + 1 - numbers if numbers else 0
    return Findings(gaps, *faults, max(len(roles) - 1, 0) - legal, *cheapest_edits(codes))


def repaired_turns(audit: str, turns: Iterable[tuple]) -> Iterator[tuple]:
    """``(turn, role, text, edit)`` of what is left of ``turns (turn, role, text)`` and what was inserted."""
    turns, before = iter(turns), ""
    for edit in audit:
        number, role, text = (None, None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[FOLLOWS[before][-1]]
        before = role[0]
        yield number, role, text, edit


def _in_order(turns: DataFrame) -> DataFrame:
    """Every turn twice, by conversation: first the codes of all its turns, then their texts.

    So the edits are known before the first text is read, and a worker holds
    one byte for each turn of a conversation, however long its texts are.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(last == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0)
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12)
    rows = rows.withColumn("code", kind + fault).withColumn("tie", F.xxhash64("text"))
    rows = rows.withColumn("second", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = rows.withColumn("text", F.when(F.col("second"), F.col("text")))
    # The first of equal turns goes before its copies.
    return rows.sortWithinPartitions("conv_id", "second", "turn", "role", "tie", F.col("code") % 4 == DUPLICATE).select("conv_id", "second", "turn", "code", "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, findings, repaired turns)``; the turns must be read before the next conversation."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found = None
    for (conv_id, second), turns in groupby(rows, lambda row: row[:2]):
        if second:
            yield conv_id, found, repaired_turns(found.audit, ((t[2], t[4], t[5]) for t in turns))
        else:
            found = examine((t[2], t[3]) for t in turns)


def _streamed(turns: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str, most: int = 1 << 12, most_text: int = 1 << 24) -> DataFrame:
    """Apply ``rows`` to the conversations of each task; ``columns`` follow ``conv_id``."""
    ordered = _in_order(turns)
    types = {f.name: f.dataType.simpleString() for f in ordered.schema}
    schema = StructType.fromDDL(f"conv_id {types['conv_id']}, {columns.format(**types)}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), arrow)], schema=arrow)

        waiting, size = [], 0
        for row in rows(_conversations(batches)):
            waiting.append(row)
            size += sum(len(x) for x in row if isinstance(x, str))
            if len(waiting) >= most or size >= most_text:
                yield batch()
                waiting, size = [], 0
        if waiting:
            yield batch()

    return ordered.mapInArrow(run, schema)


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns of all conversations in ``turns (conv_id, turn, role, text, ...)``.

    Returns ``(conv_id, position, turn, role, text, edit)``.  ``position``
    counts from 0; ``edit`` is ``K`` for a kept turn, ``R`` for one with a new
    role and ``I`` for an inserted one, which has an empty text and no ``turn``.
    Turns come in the order of ``turn``, nulls first; equal ones by role and a
    hash of the text.  A role counts by its first letter.  A null role or text
    is one space, so a null text is blank.  Turns that are blank or repeat an
    earlier role and text are deleted.
    """

    def rows(conversations: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, _, left in conversations:
            for position, turn in enumerate(left):
                yield conv_id, position, *turn

    return _streamed(turns, rows, "position long, turn {turn}, role string, text string, edit string")


def audit(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Findings and edits of every conversation in ``turns``, and a digest of its repaired turns.

    ``gaps`` are missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault, the first that holds, and
    ``illegal`` the neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` are the cost and the letters of the edits, with ``D``
    for a deleted turn.  ``repaired_sha256`` is over the lines ``role:text``.  See
    :func:`repair` for the rules.  A digest reads its conversation in order,
    so each conversation passes through one task, as a stream.

    ``conversations (conv_id, ...)`` names conversations that may have lost all
    their turns; these have no findings, no edits and an empty repair.
    """
    counts = Findings._fields[:-1]

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, findings, left in found:
            digest = hashlib.sha256()
            for n, (_, role, text, _) in enumerate(left):
                digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            yield conv_id, *findings, digest.hexdigest()

    found = _streamed(turns, rows, ", ".join(f"{name} long" for name in counts) + ", audit string, repaired_sha256 string")
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    filled = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *filled, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")
    )
