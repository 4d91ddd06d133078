"""Repair conversations to an optional system turn and pairs of a user and an assistant turn.

Every turn is kept, given the other role or deleted, and missing turns are put
in, at the lowest total cost.  Only four states matter on the way (nothing yet,
or the role said last), so the costs of a stretch of turns are four numbers.
The cheapest way through a conversation is found by divide and conquer: costs
from its start and costs to its end meet in the middle, the state in which they
meet best is fixed there, and both halves are solved by themselves.  This takes
memory in proportion to the turns, one byte for each, and never holds a table of
turns by states.

Of all cheapest ways, the one whose edits come first as a string is taken.  Up
to the edit of a given turn, no such string is the beginning of another, so ways
up to there are compared by their rank among the four.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import stored, whole_groups

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANK = " \t\n\x0b\x0c\r"

# States: the initial of the last role, or "" before the first turn.
_STATES = ("", "s", "u", "a")
_NEXT = {"s": {"": "s"}, "u": {"": "u", "s": "u", "a": "u"}, "a": {"u": "a"}}
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}

_Way = tuple[int, str]


def _due(state: str) -> str:
    """The role, user or assistant, that may come next."""
    return "a" if state == "u" else "u"


def _ways(initial: str, must_go: bool, truncated: bool) -> dict[tuple[str, str], _Way]:
    """Cost and edits of the best way over one turn from state to state, with up to two turns put in before it."""
    found: dict[tuple[str, str], _Way] = {}
    for start in _STATES:
        state = start
        for inserted in range(3):
            cost, edits = INSERT * inserted, "I" * inserted
            ends = [(state, DELETE, "D")]
            if not must_go:
                extra = TRUNCATED * truncated
                ends.append((_due(state), REROLE + extra, "R"))
                if state in _NEXT.get(initial, {}):
                    ends.append((initial, extra, "K"))
            for end, more, edit in ends:
                way = (cost + more, edits + edit)
                found[start, end] = min(found.get((start, end), way), way)
            state = _due(state)
    return found


# Turns by kind: a byte for the initial (other roles last) and the two faults that matter.
_KINDS = [_ways(initial, must_go, cut) for initial in "sua?" for must_go in (False, True) for cut in (False, True)]
# What it takes to end a conversation in each state.
_TAIL = {"": (0, ""), "a": (0, ""), "u": (INSERT, "I"), "s": (2 * INSERT, "II")}


def _from_start(kinds: bytes, start: str) -> dict[str, tuple[int, int]]:
    """Per state after these turns, the lowest cost and the rank of the first of its cheapest ways."""
    costs = {start: (0, 0)}
    for kind in kinds:
        best: dict[str, tuple[int, int, str]] = {}
        for (state, end), (cost, edits) in _KINDS[kind].items():
            if state in costs:
                before, rank = costs[state]
                way = (before + cost, rank, edits)
                best[end] = min(best.get(end, way), way)
        order = sorted(best, key=lambda end: best[end][1:])
        costs = {end: (best[end][0], order.index(end)) for end in best}
    return costs


def _to_end(kinds: bytes, end: str) -> dict[str, int]:
    """Per state before these turns, the lowest cost of ending in ``end``."""
    costs = {end: 0}
    for kind in reversed(kinds):
        best: dict[str, int] = {}
        for (state, after), (cost, _) in _KINDS[kind].items():
            if after in costs:
                best[state] = min(best.get(state, cost + costs[after]), cost + costs[after])
        costs = best
    return costs


def _edits(kinds: bytes, start: str, end: str) -> str:
    if not kinds:
        return ""
    if len(kinds) == 1:
        return _KINDS[kinds[0]][start, end][1]
    middle = len(kinds) // 2
    left, right = _from_start(kinds[:middle], start), _to_end(kinds[middle:], end)
    meet = min((left[s][0] + right[s], left[s][1], s) for s in left if s in right)[2]
    return _edits(kinds[:middle], start, meet) + _edits(kinds[middle:], meet, end)


@lru_cache(maxsize=4096)
def cheapest_edits(kinds: bytes) -> _Way:
    """Cost and edits (K keep, R other role, D delete, I put in) that repair a conversation."""
    ends = _from_start(kinds, "")
    cost, _, end = min((ends[s][0] + _TAIL[s][0], ends[s][1], s) for s in ends)
    return cost, _edits(kinds, "", end) + _TAIL[end][1]


# Tables of turns ------------------------------------------------------------------


_ORDER = ["conv_id", "numbered", "turn", "role", "same"]


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with nulls replaced and the columns that put them in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(
        "conv_id",
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        role.alias("role"),
        F.xxhash64(role, text).alias("same"),
        text.alias("text"),
    )


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation, one row each.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns come in the order of ``turn``, nulls first; null roles
    and texts are empty, and rows without ``conv_id`` are left out.  The result
    has ``gaps`` (turn numbers missing between the first and the last), the
    turns that are ``blank``, else a ``duplicate`` of an earlier one, else
    ``truncated`` (no full stop, exclamation or question mark at the end), the
    ``illegal`` pairs of neighbouring roles, and ``cost`` and ``audit`` (one
    letter for each edit, see ``cheapest_edits``) of the repair.

    A task holds some 60 bytes for each turn of one conversation, never its texts.
    """
    end = F.rtrim("text", F.lit(BLANK))
    blank, cut = end == "", ~F.substring(end, -1, 1).isin(".", "!", "?")
    rows = _in_order(turns).select(*_ORDER, blank.alias("blank"), cut.alias("cut"))
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def repair(conv_id: int, rows: pd.DataFrame) -> tuple:
        numbers = np.unique(rows["turn"].to_numpy()[rows["numbered"].to_numpy()])
        blank, repeated = rows["blank"].to_numpy(), np.ones(len(rows), bool)
        repeated[np.unique(rows["same"].to_numpy(), return_index=True)[1]] = False
        repeated &= ~blank
        cut = rows["cut"].to_numpy() & ~blank & ~repeated
        initials = [role[:1] for role in rows["role"]]
        kinds = np.array([4 * "sua".find(i) if i and i in "sua" else 12 for i in initials]) + 2 * (blank | repeated) + cut
        cost, audit = cheapest_edits(kinds.astype(np.uint8).tobytes())
        illegal = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:], strict=False))
        gaps = int(numbers[-1] - numbers[0]) + 1 - len(numbers) if len(numbers) else 0
        return conv_id, gaps, blank.sum(), repeated.sum(), cut.sum(), illegal, cost, audit

    def repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, ["conv_id"]):
            yield pd.DataFrame([repair(c, rows) for c, rows in batch.groupby("conv_id", sort=False)], columns=columns)

    types = ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in columns)
    return rows.repartition("conv_id").sortWithinPartitions(*_ORDER).mapInPandas(repairs, types)


def _carried_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply edits to turns: each conversation's row with ``audit`` comes first, then its turns in order."""
    conv_id, place, state, edits, at = None, 0, "", "", 0
    out: list[tuple] = []

    def put_in() -> None:
        nonlocal place, state, at
        while edits[at : at + 1] == "I":
            state = _due(state)
            out.append((conv_id, place, _ROLES[state], ""))
            place, at = place + 1, at + 1

    for batch in batches:
        for row_id, audit, role, text in batch[["conv_id", "audit", "role", "text"]].itertuples(index=False, name=None):
            if isinstance(audit, str):
                put_in()
                conv_id, place, state, edits, at = row_id, 0, "", audit, 0
                continue
            put_in()
            edit, at = edits[at], at + 1
            if edit != "D":
                state = role[:1] if edit == "K" else _due(state)
                out.append((conv_id, place, role if edit == "K" else _ROLES[state], text))
                place += 1
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])
        out.clear()
    put_in()
    yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv_id, digest, done = None, None, []
    for batch in _carried_out(batches):
        for row_id, place, role, text in batch.itertuples(index=False, name=None):
            if place == 0:
                if digest:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = row_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        done.clear()
    if digest:
        yield pd.DataFrame([(conv_id, digest.hexdigest())], columns=["conv_id", "sha256"])


def _edits_and_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    rows = _in_order(turns).withColumn("audit", F.lit(None).cast("string"))
    both = repairs.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER[1:])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after repair: (conv_id, place, role, text), places from 0.

    ``repairs`` is what ``find_repairs`` returned for the same turns.
    """
    return _edits_and_turns(turns, repairs).mapInPandas(_carried_out, "conv_id long, place long, role string, text string")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The faults, repair and SHA-256 of the repaired text of every conversation in ``conv_ids``.

    A turn is written as ``role:text``, and turns are joined by newlines.  A
    conversation without turns has zeros, no edits and the hash of an empty text.
    """
    repairs = stored(find_repairs(turns), "repairs")
    hashes = _edits_and_turns(turns, repairs).mapInPandas(_hashed, "conv_id long, sha256 string")
    report = conv_ids.distinct().join(repairs, "conv_id", "left").join(hashes, "conv_id", "left")
    counts = [c for c in repairs.columns if c not in ("conv_id", "audit")]
    return report.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
