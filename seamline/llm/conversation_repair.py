"""Cheapest repair of conversations by iterative-deepening A*.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. The
edits, in the order in which they are tried, are Delete, Insert, Keep and Rerole. What each faulty turn costs at the least
is known beforehand; a search may spend a certain amount on top, from nothing upwards, and walks the edits depth
first. A table remembers with how much left a place in the conversation has failed. The first path that reaches the
end is the cheapest and, of equals, the first in the order of its edits' initials.

Turns arrive sorted and are read as a stream. A long conversation is searched in blocks of turns: each block from every
role that the one before may end with to every role that it may end with itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK = 64
ROLES = {"u": "user", "a": "assistant"}
#: The role initials that may follow what has been written; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = frozenset(("", "a"))
DELETE, REROLE, INSERT, LEFT_TRUNCATED = 3, 2, 2, 1
#: From any role, continuing can't cost more than this beyond continuing from another role: an insertion of a pair and a
#: deletion or so.
WORTH_KEEPING = 5
LEGAL_PAIRS = frozenset(("su", "ua", "au"))
FAULTS = ("blank", "duplicate", "truncated")
ROWS_AT_ONCE = 1000


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    fault: str | None
    misplaced: bool

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def least(self) -> int:
        return DELETE if self.must_go else LEFT_TRUNCATED if self.fault else 0


@dataclass(frozen=True)
class Path:
    """The best edits up to a block's end. ``written`` holds the blocks' edits that other paths may not share."""
    cost: int = 0
    edits: str = ""
    written: tuple = ()


def search(turns: list[Turn], start: str, ends: frozenset[str], last: bool, limit: float = float("inf")) -> tuple[int, str, str] | None:
    """The cost above the turns' least, the edits and the role at the end; None if that costs over ``limit``."""
    failed: dict[tuple[int, str], int] = {}

    def walk(at: int, state: str, left: int) -> tuple[str, str] | None:
        if at == len(turns) and state in ends:
            return "", state
        if failed.get((at, state), -1) >= left:
            return None
        written = FOLLOWS[state][-1]  # what an inserted or renamed turn becomes
        moves = []
        if at < len(turns):
            turn = turns[at]
            moves.append(("D", DELETE - turn.least, at + 1, state))
        if at < len(turns) or last:
            moves.append(("I", INSERT, at, written))
        if at < len(turns) and not turn.must_go:
            if turn.role[:1] and turn.role[:1] in FOLLOWS[state]:
                moves.append(("K", 0, at + 1, turn.role[:1]))
            moves.append(("R", REROLE, at + 1, written))
        for edit, extra, then, role in moves:
            if extra <= left and (rest := walk(then, role, left - extra)):
                return edit + rest[0], rest[1]
        failed[at, state] = left
        return None

    for extra in count():
        if extra > limit:
            return None
        if found := walk(0, start, extra):
            return extra, *found


def rewritten(turns: list[Turn], state: str, edits: str) -> list[tuple]:
    """One row per edit: edit, cost, fault, misplaced, role, text. A deleted turn keeps its role and text."""
    out, rest = [], iter(turns)
    for edit in edits:
        turn = None if edit == "I" else next(rest)
        role = turn.role if edit in "DK" else ROLES[FOLLOWS[state][-1]]
        if edit != "D":
            state = role[:1]
        cost = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
        if turn is None:
            out.append((edit, cost, None, False, role, ""))
        else:
            cost += LEFT_TRUNCATED if turn.fault == "truncated" and edit != "D" else 0
            out.append((edit, cost, turn.fault, turn.misplaced, role, turn.text))
    return out


def extended(paths: dict[str, Path], turns: list[Turn], last: bool) -> dict[str, Path]:
    """The best path to each role that the conversation may have reached after ``turns``."""
    least, out = sum(t.least for t in turns), {}
    for start, path in paths.items():
        ends = COMPLETE if last else frozenset(FOLLOWS)
        cheapest = search(turns, start, ends, last)
        found = [cheapest]
        if not last:
            found += [search(turns, start, frozenset((end,)), last, cheapest[0] + WORTH_KEEPING) for end in ends - {cheapest[2]}]
        for extra, edits, end in filter(None, found):
            end = "" if last else end
            new = Path(path.cost + least + extra, path.edits + edits, (*path.written, (turns, start, edits)))
            if end not in out or (new.cost, new.edits) < (out[end].cost, out[end].edits):
                out[end] = new
    cheapest = min(p.cost for p in out.values())
    return {end: p for end, p in out.items() if p.cost <= cheapest + WORTH_KEEPING}


def settled(paths: dict[str, Path]) -> tuple[list[tuple], dict[str, Path]]:
    """The leading blocks that all paths edit alike, and the paths without them."""
    first, *others = (p.written for p in paths.values())
    same = next((i for i, block in enumerate(first) if any(len(o) <= i or o[i] is not block for o in others)), len(first))
    done = "".join(edits for _, _, edits in first[:same])
    return list(first[:same]), {end: replace(p, edits=p.edits[len(done):], written=p.written[same:]) for end, p in paths.items()}


def repaired(turns: Iterator[Turn]) -> Iterator[tuple]:
    """The edits of one conversation, in order."""
    paths, block = {"": Path()}, []
    for turn in turns:
        if len(block) == BLOCK:
            done, paths = settled(extended(paths, block, last=False))
            for part in done:
                yield from rewritten(*part)
            block = []
        block.append(turn)
    for part in extended(paths, block, last=True)[""].written:
        yield from rewritten(*part)


def faulty_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Columns id, turn, role, text, seen (an earlier turn is equal) and fault (the first that applies)."""
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    equal = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(bare == "", "blank").when(F.col("seen"), "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.withColumn("seen", F.row_number().over(equal) > 1).withColumn("fault", fault)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def turns_of(rows: Iterator[dict]) -> Iterator[Turn]:
    before = None
    for row in rows:
        misplaced = before is not None and before[:1] + row["role"][:1] not in LEGAL_PAIRS
        before = row["role"]
        yield Turn(row["role"], row["text"], row["fault"], misplaced)


def in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, ROWS_AT_ONCE):
        columns = [pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names)


def repaired_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                           text_col: str = "text") -> DataFrame:
    """The cheapest edits that give each conversation a legal order of roles, one row per edit.

    A conversation's turns are taken by turn (nulls first), then role and text. A turn is blank, a duplicate of an
    earlier one (role and text), truncated (it doesn't end in ``.``, ``!`` or ``?``), or without fault. Blank and duplicate
    turns are deleted. Null role or text counts as empty; a role is known by its first letter, and one that is neither
    system, user nor assistant can't be kept. Turns without an id form one conversation. Ids are integers. Other columns
    are not read. An empty table gives an empty result.

    Columns: id, step (from 0), edit (D, I, K or R), cost, fault, misplaced (its role can't follow that of the turn before
    it), role and text (as repaired; of a deleted turn, its own). The rows of a conversation lie together and in order.
    """
    rows = faulty_turns(turns, id_col, turn_col, role_col, text_col)
    placed = rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text", "seen")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ((key, step, *edit) for key, conversation in groupby(rows_of(batches), itemgetter("id"))
                 for step, edit in enumerate(repaired(turns_of(conversation))))
        return in_batches(edits, ["id", "step", "edit", "cost", "fault", "misplaced", "role", "text"],
                          [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string()])

    return placed.select("id", "role", "text", "fault").mapInArrow(
        repair, "id long, step long, edit string, cost long, fault string, misplaced boolean, role string, text string")


def repair_summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_conversations`, read as a stream.

    Columns: id; blank, duplicate, truncated and illegal (turns with that fault, and misplaced ones); cost; audit (the
    edits' initials); repaired_sha256 (of the repaired turns as ``role:text`` lines).
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((summary(key, steps) for key, steps in groupby(rows_of(batches), itemgetter("id"))),
                          ["id", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"], [pa.int64()] * 6 + [pa.string()] * 2)

    return edits.mapInArrow(summarise, "id long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                       "audit string, repaired_sha256 string")


def summary(key: int | None, steps: Iterator[dict]) -> tuple:
    faults, illegal, cost, audit, digest = dict.fromkeys(FAULTS, 0), 0, 0, [], hashlib.sha256()
    separator = ""
    for step in steps:
        if step["fault"]:
            faults[step["fault"]] += 1
        illegal += step["misplaced"]
        cost += step["cost"]
        audit.append(step["edit"])
        if step["edit"] != "D":
            digest.update(f"{separator}{step['role']}:{step['text']}".encode())
            separator = "\n"
    return (key, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest())


def turn_gaps(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Columns id and gaps: how many turn numbers between a conversation's first and last are missing (nulls ignored)."""
    missing = F.max(turn_col) - F.min(turn_col) + 1 - F.countDistinct(turn_col)
    return turns.groupBy(F.col(id_col).alias("id")).agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))
