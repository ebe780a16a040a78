"""Repair conversations whose turns were lost, emptied, repeated, cut off or given a wrong role.

A sound conversation is an optional system turn and then user and assistant in turn. Each
row is kept, given another role or deleted, and empty turns may be inserted; the cheapest
edits are found by dynamic programming over the four states between turns. Going backward,
the costs from each state to the end are stored only at every square root of the number of
rows; going forward, each stretch between two of these places is computed again.

Rows are range-partitioned in conversation order, so a conversation of any size spreads
over many partitions. Only what meets at partition borders, at most two stretches of rows a
partition, is matched up on the driver: how costs and states pass through such a stretch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
FINAL = (0, math.inf, math.inf, 0)
AFTER = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
TURN = ["u", "u", "a", "u"]  # the turn that may be inserted or that a row may become
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
LEGAL = {"su", "ua", "au"}

Costs = tuple[float, ...]


def _with_inserts(costs: Costs) -> Costs:
    """The costs when turns may also be inserted first."""
    for _ in range(3):
        costs = tuple(min(c, INSERT + costs[AFTER[q][TURN[q]]]) for q, c in enumerate(costs))
    return costs


def _actions(kind: str, state: int, after: Costs) -> Iterator[tuple[str, float, int, str]]:
    """What may be done with a row in a state: edit, cost to the end, next state and new role.

    A kind is the initial of the role, then `-` for a row that must go or `~` for one cut off.
    """
    yield "D", DELETE + after[state], state, ""
    if not kind.endswith("-"):
        cut_off = CUT_OFF * kind.endswith("~")
        if kind[0] in AFTER[state]:
            yield "K", KEEP + cut_off + after[AFTER[state][kind[0]]], AFTER[state][kind[0]], ""
        turn = TURN[state]
        yield "R", REROLE + cut_off + after[AFTER[state][turn]], AFTER[state][turn], turn


@lru_cache(maxsize=1 << 16)
def _before(kind: str, after: Costs) -> tuple[Costs, float]:
    """The costs from each state before a row, less their minimum, and that minimum."""
    costs = _with_inserts(tuple(min(cost for _, cost, _, _ in _actions(kind, q, after)) for q in range(4)))
    least = min(costs)
    return (tuple(c - least for c in costs), least) if least < math.inf else (costs, 0)


@lru_cache(maxsize=1 << 16)
def _edits(kind: str | None, state: int, after: Costs) -> tuple[tuple[tuple[str, str], ...], int]:
    """The ASCII-least of the cheapest edits up to and with a row, or of those at the end."""
    done: list[tuple[str, str]] = []
    while kind or after[state] > 0:
        insert = ("I", INSERT, AFTER[state][TURN[state]], TURN[state])
        if kind:
            rest, least = _before(kind, after)
            choices = [*_actions(kind, state, after), ("I", INSERT + least + rest[insert[2]], *insert[2:])]
            best = min(cost for _, cost, _, _ in choices)
            edit, _, state, role = min(c for c in choices if c[1] == best)
        else:
            edit, _, state, role = insert
        done.append((edit, role))
        if kind and edit != "I":
            break
    return tuple(done), state


def _costs_before(kinds: list[str], after: Costs) -> tuple[Costs, float]:
    total = 0.0
    for kind in reversed(kinds):
        after, least = _before(kind, after)
        total += least
    return after, total


def walk(kinds: list[str], state: int, after: Costs) -> Iterator[tuple[tuple[tuple[str, str], ...], int]]:
    """For each row its edits and the state after it, given the costs after the last row."""
    size = math.isqrt(len(kinds)) + 1
    stored = [after]
    for start in range((len(kinds) - 1) // size * size, 0, -size):
        stored.append(_costs_before(kinds[start : start + size], stored[-1])[0])
    for start in range(0, len(kinds), size):
        part, costs = kinds[start : start + size], [stored.pop()]
        for kind in part[:0:-1]:
            costs.append(_before(kind, costs[-1])[0])
        for kind in part:
            edits, state = _edits(kind, state, costs.pop())
            yield edits, state


# What meets at partition borders --------------------------------------------------------

Stretch = tuple[int, str | None]  # a partition and a conversation that has rows in it
Batches = Iterator[pa.RecordBatch]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Stretch, list[dict]]]:
    """The rows of one partition by conversation."""
    part = TaskContext.get().partitionId()
    rows = (row for batch in batches for row in batch.to_pylist())
    for own, group in groupby(rows, key=itemgetter("conversation")):
        yield (part, own), list(group)


def _at_borders(batches: Batches) -> Iterator[tuple[Stretch, list[dict]]]:
    """The first and the last stretch of a partition; only these can go on in another."""
    last = None
    for k, stretch in enumerate(_stretches(batches)):
        if k == 0:
            yield stretch
        else:
            last = stretch
    if last:
        yield last


def _border_costs(batches: Batches) -> Batches:
    """For each state after a stretch, the costs from each state before it; and its last role."""
    for (part, own), rows in _at_borders(batches):
        kinds, passed = [r["kind"] for r in rows], []
        for q in range(4):
            end = _with_inserts(tuple(0 if p == q else math.inf for p in range(4)))
            costs, total = _costs_before(kinds, end)
            passed.append([c + total for c in costs])
        yield _batch([(part, own, passed, kinds[-1][0])], _COSTS)


_COSTS = pa.schema([
    ("part", pa.int32()), ("conversation", pa.string()), ("passed", pa.list_(pa.list_(pa.float64()))), ("last", pa.string()),
])  # fmt: off
_LEFT = pa.schema([("part", pa.int32()), ("conversation", pa.string()), ("left", pa.list_(pa.int32()))])
_EDITS = pa.schema([
    ("conversation", pa.string()), ("place", pa.int64()), ("edit", pa.string()), ("times", pa.int64()), ("cost", pa.int64()),
    ("fault", pa.string()), ("illegal", pa.int64()), ("new_role", pa.string()), ("turn", pa.int64()), ("digest", pa.binary()),
])  # fmt: off


@dataclass
class Border:
    """What a stretch that crosses a partition border takes over from the others of its conversation."""

    after: Costs  # costs to the end from each state after it
    goes_on: bool
    state: int = 0
    last_role: str = ""


def _left(borders: dict[Stretch, Border]) -> Callable[[Batches], Batches]:
    """For each state before a stretch, the state that its cheapest edits lead to."""

    def left(batches: Batches) -> Batches:
        for at, rows in _at_borders(batches):
            if at in borders:
                kinds, ends = [r["kind"] for r in rows], []
                for state in range(4):
                    for _, state in walk(kinds, state, borders[at].after):
                        pass
                    ends.append(state)
                yield _batch([(*at, ends)], _LEFT)

    return left


def _match_borders(rows: DataFrame) -> dict[Stretch, Border]:
    found = rows.mapInArrow(_border_costs, "part int, conversation string, passed array<array<double>>, last string").collect()
    chains = [list(g) for _, g in groupby(sorted(found, key=lambda r: r.part), key=lambda r: r.conversation)]
    chains = [chain for chain in chains if len(chain) > 1]
    borders: dict[Stretch, Border] = {}
    for chain in chains:
        after = _with_inserts(FINAL)
        for r in reversed(chain):
            borders[r.part, r.conversation] = Border(after, r is not chain[-1])
            costs = [min(after[q] + r.passed[q][p] for q in range(4)) for p in range(4)]
            after = tuple(c - min(costs) for c in costs)
    if borders:
        left = rows.mapInArrow(_left(borders), "part int, conversation string, left array<int>").collect()
        left = {(r.part, r.conversation): r.left for r in left}
        for chain in chains:
            for before, r in pairwise(chain):
                own, at = borders[r.part, r.conversation], (before.part, before.conversation)
                own.state, own.last_role = left[at][borders[at].state], before.last
    return borders


def _repair(borders: dict[Stretch, Border]) -> Callable[[Batches], Batches]:
    whole = Border(_with_inserts(FINAL), False)
    costs = {"D": DELETE, "K": KEEP, "R": REROLE, "I": INSERT}

    def edits_of(at: Stretch, rows: list[dict]) -> Iterator[tuple]:
        border = borders.get(at, whole)
        before, state = border.last_role, border.state
        for row, (edits, state) in zip(rows, walk([r["kind"] for r in rows], state, border.after), strict=True):
            initial, own = row["kind"][0], (row["turn"], row["digest"])
            for edit, role in edits:
                if edit == "I":
                    yield edit, 1, INSERT, None, 0, ROLES[role], None, None
            illegal = int(before != "" and before + initial not in LEGAL)
            # All copies of a row that must go are one edit; of others the first is edited and the rest go.
            gone = row["kind"].endswith("-")
            times = row["copies"] if gone else 1
            cost = costs[edit] * times + CUT_OFF * (edit != "D" and row["fault"] == "truncated")
            yield edit, times, cost, row["fault"], illegal + times - 1, ROLES.get(role), *own
            if row["copies"] > times:
                rest = row["copies"] - 1
                yield "D", rest, DELETE * rest, "duplicate", rest, None, *own
            before = initial
        if not border.goes_on:
            for edit, role in _edits(None, state, border.after)[0]:
                yield edit, 1, INSERT, None, 0, ROLES[role], None, None

    def repair(batches: Batches) -> Batches:
        place, out = TaskContext.get().partitionId() << 33, []
        for at, rows in _stretches(batches):
            for edit in edits_of(at, rows):
                out.append((at[1], place, *edit))
                place += 1
                if len(out) == 10_000:
                    yield _batch(out, _EDITS)
                    out = []
        yield _batch(out, _EDITS)

    return repair


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest edits that make every conversation an optional system turn, then user and assistant in turn.

    A row's fault is the first that applies: `blank` without a character other than white
    space, `duplicate` when its conversation held the same role and text before, or
    `truncated` when it does not end in a full stop, question or exclamation mark. Blank
    rows and duplicates are deleted. Keeping a row is free, another role or an inserted
    empty turn cost 2 each, a deletion 3, and a truncated row that stays 1. Of equally
    cheap edits the first in the order delete, insert, keep, rerole is taken at each step.

    Returns one row per edit: `id_col`, place (increases along a conversation), edit (the
    initial of keep, rerole, delete or insert), times (how many equal rows a deletion
    covers), cost, fault, illegal (places where neighbouring roles do not fit, at or within
    these rows), and the turn, role and text after the edit, or of the deleted row.

    Rows come by turn, nulls first, then by a checksum of role and text. A null text is
    empty, a null or unknown role fits nowhere, and rows with a null identifier form one
    conversation. A conversation left without turns is sound. An empty table gives no
    rows. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(
        F.col(id_col).cast("string").alias("conversation"),
        F.col(turn_col).cast("long").alias("turn"),
        F.unhex(F.md5(F.concat_ws("\n", F.col(role_col).isNull().cast("string"), F.col(role_col), text).cast("binary"))).alias("digest"),
        F.col(role_col).alias("role"),
        text.alias("text"),
    )
    words = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = F.when(words == "", "blank").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated")
    key = ["conversation", "turn", "digest"]
    slim = rows.groupBy(*key, F.coalesce(F.nullif(F.left("role", F.lit(1)), F.lit("")), F.lit("?")).alias("initial"), fault.alias("fault")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    first = slim.groupBy("conversation", "digest").agg(F.min(F.struct("turn")).alias("first"))
    first = first.select(*[F.col(c).alias(f"first_{c}") for c in ("conversation", "digest")], F.col("first.turn").alias("first_turn"))
    slim = slim.join(first, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in key], "left")
    fault = F.when(F.col("first_digest").isNull() & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    slim = slim.withColumn("fault", fault).select(
        *key, "fault", "copies",
        F.concat("initial", F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", "~").otherwise("")).alias("kind"),
    )
    ordered = slim.repartitionByRange(*key).sortWithinPartitions(*key).checkpoint()
    edits = ordered.mapInArrow(
        _repair(_match_borders(ordered)),
        "conversation string, place long, edit string, times long, cost long, fault string, illegal long, new_role string, turn long, digest binary",
    )
    texts = rows.dropDuplicates(key).select(*[F.col(c).alias(f"own_{c}") for c in key], "role", "text")
    return edits.join(texts, [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in key], "left").select(
        F.col("conversation").cast(turns.schema[id_col].dataType).alias(id_col),
        "place", "edit", "times", "cost", "fault", "illegal", "turn",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
