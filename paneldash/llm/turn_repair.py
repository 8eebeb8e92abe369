"""Repair conversations so that users and assistants take turns.

A repaired conversation is empty, or has an optional system turn and then
pairs of a user's and an assistant's turn. Each turn is kept (K), given
another role (R) or deleted (D), and empty turns are inserted (I), at the
lowest cost. Of equally cheap repairs, the one whose letters sort first wins.

The repair is a shortest path. Its nodes are the places between turns, each
with four states, which say what the repaired part so far ends with. Prices of
nodes come from an auction: a path grows along the arc that fits its price
and gives up its last step when the price has to rise. Once prices stand, the
arcs that fit them exactly are those of all cheapest repairs, and the repair
is traced along them, always by the first letter.

Prices at one place follow from those at the next one and from the turn
between. Apart from a common amount, few sets of prices exist, so an auction
is held once for each set and kind of turn. The same fact lets many tasks
share a long conversation: every part says which prices and states it turns
into which, and the parts are then put together.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Hashable, Iterator, Mapping, Sequence
from functools import cache, reduce
from itertools import groupby
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType)

from paneldash.session import ensure_checkpoint_dir

ROLES = ("system", "user", "assistant")
INITIALS = "sua"
#: What a repaired part ends with: nothing, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Kinds of turns: the role's place in INITIALS (3: another one) times three, plus one of these.
WHOLE, TRUNCATED, REMOVED = range(3)
KINDS = 12

#: Prices behind the last turn: a missing answer, or a question and its answer, is inserted.
LAST_PRICES = (0, 2 * INSERT_COST, INSERT_COST, 0)

SPACES = " \t\n\v\f\r"
BATCH_ROWS = 10_000

Arc = tuple[int, Hashable, str]


def auction(arcs: Mapping[Hashable, Sequence[Arc]], prices: dict, settled: set,
            origin: Hashable) -> None:
    """Raise ``prices`` until they show the shortest way from ``origin`` to a settled node.

    ``arcs`` maps a node to (cost, next node, letter). No price may exceed an
    arc's cost plus the next node's price, and circles must cost something. The
    path's nodes become settled: their prices are final.
    """
    path = [origin]
    while path[-1] not in settled:
        node = path[-1]
        price, following = min(((cost + prices[to], to) for cost, to, _ in arcs[node]),
                               key=lambda offer: offer[0])
        if prices[node] < price:
            prices[node] = price
            if len(path) > 1:
                path.pop()
        else:
            path.append(following)
    settled.update(path)


def _next_state(state: int) -> int:
    """State after a user's or assistant's turn, whichever has to come."""
    return ASSISTANT if state == USER else USER


def _turn_arcs(kind: int) -> dict[Hashable, list[Arc]]:
    """Arcs from the states before a turn; states behind it are nodes ``("behind", state)``."""
    role, fault = divmod(kind, 3)
    arcs = {}
    for state in range(4):
        wanted = _next_state(state)
        out = [(DELETE_COST, ("behind", state), "D"), (INSERT_COST, wanted, "I")]
        if fault != REMOVED:
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if role == wanted - 1:
                out.append((extra, ("behind", wanted), "K"))
            elif role == 0 and state == NOTHING:
                out.append((extra, ("behind", SYSTEM), "K"))
            out.append((RETYPE_COST + extra, ("behind", wanted), "R"))
        arcs[state] = out
    return arcs


class Step(NamedTuple):
    """Prices before a turn, less the lowest, and the way from each state: letters, next state."""

    prices: tuple[int, ...]
    ways: tuple[tuple[str, int], ...]


@cache
def step(kind: int, behind: tuple[int, ...]) -> Step:
    """Hold the auction for one turn, given the prices behind it."""
    arcs = _turn_arcs(kind)
    least = min(behind) + min(cost for out in arcs.values() for cost, to, _ in out if to not in arcs)
    prices = {("behind", state): price for state, price in enumerate(behind)}
    settled = set(prices)
    prices |= dict.fromkeys(range(4), least)
    for state in range(4):
        auction(arcs, prices, settled, state)
    ways = []
    for state in range(4):
        letters, node = "", state
        while node in arcs:
            letter, node = min((letter, to) for cost, to, letter in arcs[node]
                               if cost + prices[to] == prices[node])
            letters += letter
        ways.append((letters, node[1]))
    lowest = min(prices[state] for state in range(4))
    return Step(tuple(prices[state] - lowest for state in range(4)), tuple(ways))


@cache
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All sets of prices, and for each kind of turn and set: the set before it, the states behind it."""
    known = [LAST_PRICES]
    for prices in known:  # grows while it is read
        known += {step(kind, prices).prices for kind in range(KINDS)} - set(known)
    before = [[known.index(step(kind, prices).prices) for prices in known] for kind in range(KINDS)]
    states = [[[state for _, state in step(kind, prices).ways] for prices in known]
              for kind in range(KINDS)]
    return known, np.array(before), np.array(states)


def _part_tables(kinds: Sequence[int]) -> tuple[list[int], list[list[int]]]:
    """What a part of a conversation does, by the set of prices behind it.

    Gives the set before it, and the state behind it for each state before it.
    """
    known, before, states = _tables()
    prices = np.arange(len(known))
    out = np.tile(np.arange(4), (len(known), 1))
    for kind in reversed(kinds):
        out = np.take_along_axis(out, states[kind][prices], axis=1)
        prices = before[kind][prices]
    return prices.tolist(), out.tolist()


def trace(kinds: Sequence[int], behind: int = 0, state: int = NOTHING) -> Iterator[str]:
    """Letters for each turn: those inserted before it, then its own.

    ``behind`` is the number of the set of prices behind the last turn.
    """
    known, before, _ = _tables()
    sets = [behind]
    for kind in reversed(kinds):
        sets.append(before[kind][sets[-1]])
    sets.pop()
    for kind in kinds:
        letters, state = step(kind, known[sets.pop()]).ways[state]
        yield letters


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of one conversation after the other; its id comes first in a row."""
    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if rows and rows[0][0] != row[0]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _edge_parts(turns: DataFrame) -> list:
    """What the first and the last conversation of each task do, as other tasks may share them."""
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows = -1, []
        for number, rows in enumerate(_runs(batches)):
            if number == 0:
                yield part(number, rows)
        if number > 0:
            yield part(number, rows)

    def part(number: int, rows: list[tuple]) -> pa.RecordBatch:
        prices, states = _part_tables([kind for _, _, kind in rows])
        values = (rows[0][0], rows[0][1], number, prices, states)
        return pa.record_batch([pa.array([value], field.type)
                                for value, field in zip(values, layout, strict=True)], schema=layout)

    schema = StructType([turns.schema["conv_id"], StructField("task", IntegerType()),
                         StructField("number", LongType()), StructField("prices", ArrayType(IntegerType())),
                         StructField("states", ArrayType(ArrayType(IntegerType())))])
    layout = to_arrow_schema(schema)
    parts = turns.select("conv_id", "task", "kind").mapInArrow(sum_up, schema)
    return sorted(parts.collect(), key=lambda p: (p["task"], p["number"]))


def _fitted(parts: list) -> dict[tuple[int, int], tuple[int, int, bool]]:
    """How the parts of each conversation fit together.

    By task and number: the set of prices behind the part, the state before it,
    and whether it is the conversation's last part.
    """
    fitted = {}
    for _, group in groupby(parts, key=lambda p: p["conv_id"]):
        shares, behind = list(group), [0]
        for part in reversed(shares):
            behind.append(part["prices"][behind[-1]])
        behind.pop()
        state = NOTHING
        for part in shares:
            prices = behind.pop()
            fitted[part["task"], part["number"]] = prices, state, part is shares[-1]
            state = part["states"][prices][state]
    return fitted


def _same(left: Sequence[str], right: Sequence[str]) -> Column:
    return reduce(and_, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right, strict=True)])


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns without their texts, in order, with their faults; equal turns are one row."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    ending = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    fault = F.when(ending == "", "blank").when(~ending.isin(*".!?"), "truncated")
    rows = (turns.select("conv_id", "turn", role.alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"),
                         fault.alias("fault"))
            .groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count(F.lit(1)).alias("copies")))
    first = rows.groupBy(F.col("conv_id").alias("_conv_id"), F.col("role").alias("_role"),
                         F.col("digest").alias("_digest")).agg(F.min(F.struct("turn")).alias("_first"))
    fault = (F.when(F.col("fault") == "blank", "blank")
             .when(F.struct("turn") > F.col("_first"), "duplicate").otherwise(F.col("fault")))
    known = F.instr(F.lit(INITIALS), F.left("role", F.lit(1)))
    role_kind = F.when((F.col("role") == "") | (known == 0), len(INITIALS)).otherwise(known - 1)
    fault_kind = (F.when(F.col("fault").isNull(), WHOLE).when(F.col("fault") == "truncated", TRUNCATED)
                  .otherwise(REMOVED))
    order = ["conv_id", "turn", "role", "digest"]
    ensure_checkpoint_dir(turns.sparkSession)
    return (rows.join(first, _same(["conv_id", "role", "digest"], ["_conv_id", "_role", "_digest"]))
            .withColumn("fault", fault)
            .select(*order, "fault", "copies", (role_kind * 3 + fault_kind).cast("int").alias("kind"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("task", F.spark_partition_id()).checkpoint())


def _edits(rows: list[tuple], fit: tuple[int, int, bool]) -> Iterator[tuple]:
    """Edits of one conversation or a part of it: letter, times, turn, roles, fault and digest."""
    prices, state, ends = fit
    for row, letters in zip(rows, trace([row[2] for row in rows], prices, state), strict=True):
        _, _, _, turn, role, digest, fault, copies = row
        for letter in letters:
            new_role = role if letter == "K" else None if letter == "D" else ROLES[_next_state(state) - 1]
            if letter == "I":
                yield "I", 1, None, None, new_role, None, None
            else:
                yield letter, 1, turn, role, new_role, fault, digest
            if letter != "D":
                state = SYSTEM if new_role[0] == "s" else _next_state(state)
        if copies > 1:
            yield "D", copies - 1, turn, role, None, "blank" if fault == "blank" else "duplicate", digest
    while ends and state in (SYSTEM, USER):
        yield "I", 1, None, None, ROLES[_next_state(state) - 1], None, None
        state = _next_state(state)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make users and assistants of each conversation take turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, nulls first; equal numbers by role,
    then by a hash of the text. A null text is empty, a null role is unknown.

    The first fault of a turn counts: ``blank`` (white space only), ``duplicate``
    (role and text seen earlier in the conversation) or ``truncated`` (ends
    without ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted;
    a truncated turn that stays adds to the cost.

    Returns one row per edit: ``conv_id``, ``place`` (grows along the
    conversation, with gaps), ``edit`` (a letter), ``times`` (over 1 for
    repeated deletions), ``turn``, ``role`` and ``fault`` of the turn, and
    ``new_role`` and ``text`` of what stays. Repeated rows are duplicates; an
    empty table gives no rows.
    """
    ordered = _ordered_turns(turns)
    fitted = _fitted(_edge_parts(ordered))
    columns = ["conv_id", "task", "kind", "turn", "role", "digest", "fault", "copies"]
    kept = ordered.schema
    schema = StructType([kept["conv_id"], StructField("place", LongType()), StructField("edit", StringType()),
                         StructField("times", LongType()), kept["turn"], StructField("role", StringType()),
                         StructField("new_role", StringType()), StructField("fault", StringType()),
                         StructField("digest", BinaryType())])
    layout = to_arrow_schema(schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, place = [], 0
        for number, rows in enumerate(_runs(batches)):
            conv_id, task = rows[0][:2]
            for row in _edits(rows, fitted.get((task, number), (0, NOTHING, True))):
                out.append((conv_id, (task << 40) + place, *row))
                place += 1
                if len(out) == BATCH_ROWS:
                    yield as_batch(out)
                    out = []
        if out:
            yield as_batch(out)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(values, field.type) for values, field in
                                zip(zip(*rows, strict=True), layout, strict=True)], schema=layout)

    edits = ordered.select(*columns).mapInArrow(edit, schema)
    text = F.coalesce("text", F.lit(""))
    texts = (turns.select(F.col("conv_id").alias("_conv_id"), F.coalesce("role", F.lit("")).alias("_role"),
                          F.unhex(F.sha2(text, 256)).alias("_digest"), text.alias("_text"))
             .dropDuplicates(["_conv_id", "_role", "_digest"]))
    stays = F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("_text"))
    return (edits.join(texts, _same(["conv_id", "role", "digest"], ["_conv_id", "_role", "_digest"]), "left")
            .select("conv_id", "place", "edit", "times", "turn", "role", "fault", "new_role",
                    stays.alias("text")))


class _Report:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self, conv_id: object):
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, Counter(), 0, 0
        self.audit, self.repaired, self.started = [], hashlib.sha256(), False
        self.first_turn = self.last_turn = self.last_role = None
        self.turns = 0

    def add(self, edit: str, times: int, turn: int | None, role: str | None, fault: str | None,
            new_role: str | None, text: str | None) -> None:
        self.audit.append(edit * times)
        self.cost += times * {"K": 0, "R": RETYPE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
        if edit != "D":
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.repaired.update(f"{chr(10) * self.started}{new_role}:{text}".encode())
            self.started = True
        if edit == "I":
            return
        self.faults[fault] += times
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.last_role is not None:
            self.illegal += self.last_role[:1] + role[:1] not in ("su", "ua", "au")
        self.illegal += times - 1  # a role never follows itself
        self.last_role = role

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"],
                self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    ``gaps`` counts turn numbers that are missing between the first and the last
    one, ``illegal`` neighbours whose roles may not follow each other. ``blank``,
    ``duplicate`` and ``truncated`` count faults, ``cost`` sums the edits, ``audit``
    has their letters, and ``repaired_sha256`` is the hash of the repaired turns
    as lines of ``role:text``. A conversation is read in order by one task, which
    keeps no more of it than its letters.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType([edits.schema["conv_id"], *[StructField(name, LongType()) for name in counts],
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    layout = to_arrow_schema(schema)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if report is None or report.conv_id != conv_id:
                    done += [report.row()] if report else []
                    report = _Report(conv_id)
                report.add(*edit)
            yield pa.record_batch([pa.array([row[k] for row in done], field.type)
                                   for k, field in enumerate(layout)], schema=layout)
        if report:
            yield pa.record_batch([pa.array([value], field.type)
                                   for value, field in zip(report.row(), layout, strict=True)], schema=layout)

    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "edit", "times", "turn", "role", "fault", "new_role", "text")
            .mapInArrow(sum_up, schema))
