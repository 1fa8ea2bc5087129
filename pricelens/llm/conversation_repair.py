"""Conversations brought into the order of a system prompt and then user and assistant in turn.

Blank turns, repeated ones and those that break off are faults.  The cheapest
edits that leave a well-formed conversation are found by iterative deepening A*:
a depth-first search tries the edits in the order of their letters under a cost
bound that rises until a path is accepted.  A table of failed states keeps it
from searching any of them twice under one bound.

A conversation is searched in spans of ``SPAN`` turns, once for each role that a
span may begin after and end with, and the cheapest way through the spans is
kept for each.  Turns on which all these ways agree are written at once, so a very long
conversation streams through its task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 16
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: White space between words.
BLANKS = " \t\n\x0b\x0c\r"
#: The roles that may follow the start, a system prompt, a user and an assistant, by their initials.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_COMPLETE = ("", "a")
_TURN = ("conv_id", "turn", "role", "text", "fault")
_NUMBERS = ("conv_id", "turn", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _least(turn: str) -> int:
    """What a turn costs at least.  It is written as its role's initial and fault: x to delete, t truncated, - none."""
    return DELETE_COST if turn[1] == "x" else min(DELETE_COST, TRUNCATED_COST * (turn[1] == "t") + REROLE_COST * (turn[0] not in "sua"))


def _edits(turn: str | None, after: str) -> Iterator[tuple[str, int, str]]:
    """(edit, cost, role that the conversation then ends with) in the order of the letters."""
    follow = _FOLLOWS[after][-1]
    if turn:
        yield DELETE, DELETE_COST, after
    yield INSERT, INSERT_COST, follow
    if turn and turn[1] != "x":
        broken = TRUNCATED_COST * (turn[1] == "t")
        if turn[0] in _FOLLOWS[after]:
            yield KEEP, broken, turn[0]
        yield REROLE, broken + REROLE_COST, follow


def cheapest_edits(turns: tuple[str, ...], after: str, until: str | None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns`` behind a turn of role ``after``, the first in ASCII order.

    They end with the turn ``until``, or with None in a complete conversation.
    """
    usable = [t for t in turns if t[1] != "x"]
    if until is not None and until != after and not (usable if until in ("u", "a") else until == "s" and after == "" and any(t[0] == "s" for t in usable)):
        return None
    ahead = [0]
    for turn in reversed(turns):
        ahead.insert(0, ahead[0] + _least(turn))
    bound = ahead[0]
    while True:
        failed: dict[tuple[int, str], int] = {}
        beyond = 1 << 30
        # one entry for each edit on the path: place, role before, cost so far, edits still to try
        path, letters = [(0, after, 0, None)], []
        while path:
            at, role, cost, rest = path.pop()
            if rest is None:
                if at == len(turns) and (role in _COMPLETE if until is None else role == until):
                    return cost, "".join(letters)
                if failed.get((at, role), -1) >= bound - cost or at == len(turns) and until is not None:
                    letters and letters.pop()
                    continue
                rest = _edits(turns[at] if at < len(turns) else None, role)
            for letter, price, then in rest:
                place = at + (letter != INSERT)
                if cost + price + ahead[place] <= bound:
                    path += [(at, role, cost, rest), (place, then, cost + price, None)]
                    letters.append(letter)
                    break
                beyond = min(beyond, cost + price + ahead[place])
            else:
                failed[at, role] = bound - cost
                letters and letters.pop()
        bound = beyond


def _repaired(conv_id: int | None, rows: Iterator[tuple], search: Callable[..., tuple[int, str] | None]) -> Iterator[tuple]:
    """The turns of one conversation, in order, with edits and new roles; inserted turns have no turn number.

    ``search`` is ``cheapest_edits``, or remembers what that found.
    """
    ways, role, held = {"": (0, "")}, "", []

    def written(letters: str) -> Iterator[tuple]:
        nonlocal role
        at = 0
        for letter in letters:
            new = None
            if letter != DELETE:
                role = held[at][2][:1] if letter == KEEP else _FOLLOWS[role][-1]
                new = held[at][2] if letter == KEEP else _ROLES[role]
            yield (*((conv_id, None, None, "", None) if letter == INSERT else held[at]), letter, new)
            at += letter != INSERT
        del held[:at]

    def onwards(turns: tuple[str, ...], until: str | None) -> tuple[int, str] | None:
        found = ((way, search(turns, after, until)) for after, way in ways.items())
        return min(((way[0] + more[0], way[1] + more[1]) for way, more in found if more), default=None)

    span: list[str] = []
    for row in rows:
        if len(span) == SPAN:
            ways = {until: way for until in _FOLLOWS if (way := onwards(tuple(span), until))}
            agreed = os.path.commonprefix([letters for _, letters in ways.values()])
            yield from written(agreed)
            ways, span = {until: (cost, letters[len(agreed):]) for until, (cost, letters) in ways.items()}, []
        held.append(row)
        span.append((row[2][:1] if row[2][:1] in ("s", "u", "a") else "?") + {"blank": "x", "duplicate": "x", "truncated": "t"}.get(row[4], "-"))
    yield from written(onwards(tuple(span), None)[1])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64() if name in _NUMBERS else pa.string() for name in names]
    while held := list(islice(rows, 5000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), kinds)], names)


def _schema(names: list[str]) -> str:
    return ", ".join(f"{name} {'long' if name in _NUMBERS else 'string'}" for name in names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` (conv_id, turn, role, text) with fault, edit and new_role, and inserted rows.

    A row's ``fault`` is blank, duplicate (role and text stood earlier in the
    conversation), truncated (no . ! or ? at the end) or null.  ``edit`` is K for
    rows that stay, R for those that get the role ``new_role``, D for deleted
    ones (no new_role) and I for inserted ones (empty text, no turn).  What isn't
    deleted is empty, or user and assistant in turn, possibly after a system
    prompt.  Null roles and texts read as one space; rows follow each other by
    turn, nulls first, and then by role and text.  The result has each
    conversation's rows together and in order.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    # One shuffle serves both orders: whole conversations lie in one task, and equal turns of a conversation as well.
    rows = rows.repartition("conv_id").withColumn("hash", F.xxhash64("role", "text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "hash", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    end = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(end == "", "blank").when(earlier, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    rows = (rows.withColumn("fault", fault).select(*_TURN)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault") == "duplicate"))

    names = [*_TURN, "edit", "new_role"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = lru_cache(1 << 16)(cheapest_edits)  # most spans look like others
        return _batches((row for group in groupby(_rows(batches), key=lambda r: r[0]) for row in _repaired(*group, search)), names)

    return rows.mapInArrow(repair, _schema(names))


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, whose result it takes as it comes.

    gaps counts missing turn numbers; blank, duplicate and truncated the faults;
    illegal the neighbours whose roles may not follow each other; ``audit`` has
    the edits' letters, and ``repaired_sha256`` is over the lines ``role:text``.
    """
    def summarise(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        illegal = cost = distinct = 0
        first = last = before = None
        letters, digest, line = [], hashlib.sha256(), ""
        for _, turn, role, text, fault, edit, new_role in rows:
            if edit != INSERT:
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
            if new_role is not None:
                cost += TRUNCATED_COST * (fault == "truncated")
                digest.update(f"{line}{new_role}:{text}".encode())
                line = "\n"
            letters.append(edit)
        gaps = last - first + 1 - distinct if distinct else 0
        return (conv_id, gaps, *counts.values(), illegal, cost, "".join(letters), digest.hexdigest())

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((summarise(*group) for group in groupby(_rows(batches), key=lambda r: r[0])), names)

    return repaired.mapInArrow(summaries, _schema(names))
