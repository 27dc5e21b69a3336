"""Repairing the turn structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then pairs of user and assistant turns.
Damaged ones are repaired by the cheapest row of edits, each written as one letter of the audit:

    K  keep the turn                                        0
    R  give it the role user or assistant                   2
    I  insert an empty user or assistant turn               2
    D  delete it (blank and repeated turns must go)         3
    a turn kept or rerolled although its text breaks off    1 more

The edits form a lattice of (turns read, place in the pattern).  :func:`cheapest_edits` searches it
with Dijkstra's algorithm from both ends: two heaps grow until their least costs add up to more
than the best path seen, so that every crossing of equal cost is known, and the one with the
alphabetically least audit wins.

Conversations can be of any length.  Turns are numbered in spans of 256 turn numbers, and the lattice is
searched in pieces of at most 512 turns, each from every place in the pattern to every other;
the pieces' results are then joined pair by pair.  Short conversations are one piece.

Defined results: a NULL ``role`` or ``text`` is one space.  Turns are read in order of ``turn``, NULL
first, then of role and text.  Of repeated turns (same role and text) the first counts as
the original.  A NULL ``conv_id`` is a conversation too.
"""

from __future__ import annotations

import heapq
import math
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

SPAN_TURNS, PIECE_TURNS = 256, 512

#: The places in the pattern and what leads from one to the next: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_SOUND = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
_INSERTS = [(q, to, 2, "I") for q, nexts in enumerate(_NEXT) for initial, to in nexts.items() if initial in _ROLES]
_WAY = StructType().add("cost", LongType()).add("audit", StringType())
_WAYS = ArrayType(StructType([StructField("entry", IntegerType()), StructField("exit", IntegerType()), *_WAY]))
_TURNS_LEFT = ArrayType(StructType().add("span", LongType()).add("number", IntegerType()).add("new_role", StringType()))
_SPACES = " \t\n\x0b\x0c\r"


def _reads(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """The edits that use up a turn: place before, place after, cost and letter."""
    edits = [(q, q, 3, "D") for q in range(len(_NEXT))]
    if fault in "bd":
        return edits
    more = int(fault == "t")
    for q, nexts in enumerate(_NEXT):
        for wanted, to in nexts.items():
            if wanted == initial:
                edits.append((q, to, more, "K"))
            elif wanted in _ROLES:
                edits.append((q, to, 2 + more, "R"))
    return edits


_READS = {(initial, fault): _reads(initial, fault) for initial in "suao" for fault in "bdt-"}


class _Side:
    """One direction of the search: costs and audits from its end of the lattice."""

    def __init__(self, nodes: list[tuple[int, int]], ahead: bool):
        self.ahead = ahead
        self.found = {node: (0, "") for node in nodes}
        self.done: dict[tuple[int, int], tuple[int, str]] = {}
        # Free edits always read a turn, so of nodes with equal cost those nearer to this end come first.
        self.heap = [(0, i if ahead else -i, q) for i, q in nodes]
        heapq.heapify(self.heap)

    def least(self) -> float:
        while self.heap and (abs(self.heap[0][1]), self.heap[0][2]) in self.done:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else math.inf

    def settle(self, initials: str, faults: str, other: _Side, best: tuple[float, str]) -> tuple[float, str]:
        """Settle the nearest node; returns the best whole path, now with those through its edges."""
        _, i, q = heapq.heappop(self.heap)
        node = abs(i), q
        cost, audit = self.done[node] = self.found[node]
        at = node[0] if self.ahead else node[0] - 1
        reads = _READS[initials[at], faults[at]] if 0 <= at < len(initials) else []
        for step, edits in ((0, _INSERTS), (1 if self.ahead else -1, reads)):
            for before, after, price, letter in edits:
                here, to = (before, after) if self.ahead else (after, before)
                if here != q:
                    continue
                there = node[0] + step, to
                label = cost + price, audit + letter if self.ahead else letter + audit
                if there in other.done:
                    rest, rest_audit = other.done[there]
                    if label[0] + rest <= best[0]:
                        best = min(best, (label[0] + rest, label[1] + rest_audit if self.ahead else rest_audit + label[1]))
                if there not in self.done and label < self.found.get(there, (math.inf, "")):
                    self.found[there] = label
                    heapq.heappush(self.heap, (label[0], there[0] if self.ahead else -there[0], to))
        return best


@lru_cache(maxsize=200_000)
def cheapest_edits(initials: str, faults: str, entry: int = 0, exits: tuple[int, ...] = _SOUND) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits from one place in the pattern to one of ``exits``; None if no edits lead there.

    Each turn has the initial of its role (``o`` for others) and its fault: ``b`` blank, ``d`` repeated,
    ``t`` broken off or ``-``.
    """
    if not initials:
        return (0, "") if entry in exits else None
    ahead, back = _Side([(0, entry)], True), _Side([(len(initials), q) for q in exits], False)
    best = (math.inf, "")
    while (costs := (ahead.least(), back.least())) and sum(costs) <= best[0] and sum(costs) < math.inf:
        one, other = (ahead, back) if (costs[0], len(ahead.done)) <= (costs[1], len(back.done)) else (back, ahead)
        best = one.settle(initials, faults, other, best)
    return None if best[0] == math.inf else best


def _joined(first: dict, second: dict) -> dict:
    """The cheapest ways through two neighbouring pieces, by place before and after."""
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    for (q, middle), (cost, audit) in first.items():
        for (start, to), (rest, rest_audit) in second.items():
            if start == middle:
                way = cost + rest, audit + rest_audit
                ways[q, to] = min(ways.get((q, to), way), way)
    return ways


@F.udf(_WAYS, useArrow=True)
def _ways(initials, faults, number, n_pieces):
    """The cheapest edits of one piece from every place in the pattern that can come before it to every one after."""
    entries = (0,) if number == 0 else range(len(_NEXT))
    exits = [_SOUND] if number == n_pieces - 1 else [(q,) for q in range(len(_NEXT))]
    found = [(q, to, cheapest_edits(initials, faults, q, to)) for q in entries for to in exits]
    return [(q, to[0], *way) for q, to, way in found if way]


@F.udf(_WAY, useArrow=True)
def _whole_way(pieces):
    """Join the pieces' ways pair by pair until one is left."""
    ways = [{(w["entry"], w["exit"]): (w["cost"], w["audit"]) for w in piece["ways"]} for piece in pieces]
    while len(ways) > 1:
        ways = [_joined(*ways[i : i + 2]) if i + 1 < len(ways) else ways[i] for i in range(0, len(ways), 2)]
    return min(ways[0].values())


@F.udf(_TURNS_LEFT, useArrow=True)
def _outcome(pieces, audit):
    """The turns that the edits leave: where each was read, NULL for an inserted one, and its role if that is new."""
    turns = ((p["span"], p["piece"] * PIECE_TURNS + k, initial) for p in pieces for k, initial in enumerate(p["initials"]))
    place, out = 0, []
    for letter in audit:
        span, number, initial = (None, None, None) if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            initial = next(i for i in _NEXT[place] if i in _ROLES)
        place = _NEXT[place][initial]
        out.append((span, number, None if letter == "K" else _ROLES[initial]))
    return out


def _number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with each turn's number in its span, its role's initial and what its text shows."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    span = Window.partitionBy("conv_id", "span").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial, trimmed = F.left("role", F.lit(1)), F.rtrim("text", F.lit(_SPACES))
    return (
        rows.withColumn("span", F.floor(F.col("turn") / SPAN_TURNS))
        .withColumn("number", F.row_number().over(span) - 1)
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(span)))
        .withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("o"))
        .withColumn("said", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
        .withColumn("ends", F.when(trimmed == "", "b").when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t"))
    )


def repair_conversations(turns: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Find every conversation's faults and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are left out.  Returns two tables:
    per conversation ``conv_id``, ``gaps`` (missing turn numbers), the turns that are ``blank``, ``duplicate`` or
    ``truncated`` (the first that holds), ``illegal`` (neighbours out of order), ``cost`` and ``audit``; and the
    repaired turns as ``conv_id``, ``place`` from 0, ``role`` and ``text``.  Intermediate tables are stored under
    ``root``, a new folder on shared storage.
    """
    spark = turns.sparkSession
    _number_turns(turns).write.parquet(f"{root}/turns")
    numbered = spark.read.parquet(f"{root}/turns")

    at = ["conv_id", "span", "number"]
    said = numbered.groupBy("conv_id", "said").agg(F.min(F.struct("span", "number")).alias("first"), F.count("*").alias("times"))
    originals = said.where("times > 1").select(F.col("conv_id").alias("_conv"), F.col("said").alias("_said"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said"))
    repeated = F.col("first").isNotNull() & (F.struct("span", "number") != F.col("first"))
    fault = F.when(F.col("ends") == "b", "b").when(repeated, "d").otherwise(F.col("ends"))
    faults = numbered.join(originals, same, "left").select(*at, "turn", "new_turn", "initial", fault.alias("fault"))

    in_order = F.sort_array(F.collect_list(F.struct("number", "initial", "fault")))
    pieces = (
        faults.withColumn("piece", F.floor(F.col("number") / PIECE_TURNS).cast("int"))
        .groupBy("conv_id", "span", "piece")
        .agg(in_order.alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.sum(F.col("new_turn").cast("long")).alias("distinct"))
        .select("*", F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults"))
    )
    all_faults = F.array_join("pieces.faults", "")
    initials = F.array_join("pieces.initials", "")
    report = pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("distinct"), F.lit(0)).alias("gaps"),
        F.sort_array(F.collect_list(F.struct("span", "piece", "initials", "faults"))).alias("pieces"),
    ).select(
        "*",
        *(F.regexp_count(all_faults, F.lit(sign)).cast("long").alias(name) for name, sign in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))),
        (F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
    )
    report.write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")

    searched = (
        report.select("conv_id", F.size("pieces").alias("n_pieces"), F.posexplode("pieces").alias("number", "piece"))
        .repartition("conv_id", "number")
        .select("conv_id", "number", _ways("piece.initials", "piece.faults", "number", "n_pieces").alias("ways"))
        .groupBy("conv_id")
        .agg(_whole_way(F.sort_array(F.collect_list(F.struct("number", "ways")))).alias("way"))
        .select(F.col("conv_id").alias("_conv"), "way.*")
    )
    report.join(searched, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv").write.parquet(f"{root}/repairs")
    repairs = spark.read.parquet(f"{root}/repairs")

    left = repairs.select(F.col("conv_id").alias("_conv"), F.posexplode(_outcome("pieces", "audit")).alias("place", "turn")).select(
        "_conv", "place", F.col("turn.span").alias("_span"), F.col("turn.number").alias("_number"), "turn.new_role"
    )
    source = F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("span").eqNullSafe(F.col("_span")) & (F.col("number") == F.col("_number"))
    repaired = left.join(numbered.select(*at, "role", "text"), source, "left").select(
        F.col("_conv").alias("conv_id"), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return repairs.drop("pieces"), repaired
