"""Packing documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces, which need no packing, and one
shorter rest.  Only the number of pieces of each length matters for the packing, and there are
at most as many lengths as tokens in a sequence: this histogram is counted with Spark, solved
at once, and the solution handed back to the pieces by their rank among those of equal length.

The solution is found by bin completion.  A best-fit packing is the first to beat.  The search
takes the largest length left, goes through the fillings of the room beside it that no other
filling dominates, the fullest first, and gives up a branch when its waste rules out a better
packing.  Where a branch ends, best fit completes it, and the best packing so far is kept.

Defined results: a NULL text is an empty one and has the end token alone; rows that share a
``doc_id`` are packed as documents of their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType
from pyspark.sql.window import Window

from feedlake.llm.subword import encoder
from feedlake.workspace import new_run_dir

#: A filling: how often each length stands in a sequence.
Filling = tuple[tuple[int, int], ...]
#: A packing: fillings and how many sequences have each.
Packing = list[tuple[Filling, int]]


def least_sequences(counts: dict[int, int], size: int) -> int:
    """A number of sequences that no packing can go below.

    Lengths above ``size - t`` share with none of at least ``t``; those above half a sequence need one each,
    and what the middle ones leave free can take the smaller ones from ``t`` on.
    """
    lengths = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        lengths[length] = n
    total = lengths * np.arange(size + 1)
    best = -(-int(total.sum()) // size)
    for t in range(1, size // 2 + 1):
        alone = int(lengths[size - t + 1 :].sum())
        large = slice(size // 2 + 1, size - t + 1)
        n_large = int(lengths[large].sum())
        free = n_large * size - int(total[large].sum())
        small = int(total[t : size // 2 + 1].sum())
        best = max(best, alone + n_large + max(0, -(-(small - free) // size)))
    return best


def best_fit(counts: dict[int, int], size: int) -> Packing:
    """Longest first, every piece into the fullest sequence that still has room; equal sequences are filled together."""
    open_: dict[int, list[tuple[Filling, int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length), default=size)
            filling, n = open_[room].pop() if room in open_ else ((), left)
            each = room // length
            filled, taken = (min(n, left // each), each) if left >= each else (1, left)
            if room in open_:
                if n > filled:
                    open_[room].append((filling, n - filled))
                if not open_[room]:
                    del open_[room]
            left -= filled * taken
            open_.setdefault(room - taken * length, []).append((((*filling, (length, taken))), filled))
    return [same for group in open_.values() for same in group]


def _spread(bits: int, by: int) -> int:
    """All numbers from a set bit to ``by`` above it."""
    done = 0
    while done < by:
        step = min(by - done, done + 1)
        bits |= bits << step
        done += step
    return bits


def _dominated(filling: list[int], waste: int, spare: int) -> bool:
    """Whether a spare length could take the place of some pieces of the filling, at least as large as they are together."""
    single = several = 0
    for length in filling:
        several |= (single | several) << length
        single |= 1 << length
    larger = _spread(single << 1, waste - 1) if waste else 0
    return bool(spare & (_spread(1, waste) & ~1 | larger | _spread(several, waste)))


def fillings(counts: dict[int, int], room: int, most_waste: int, steps: list[int]) -> Iterator[tuple[list[int], int]]:
    """Undominated fillings of ``room`` with at most ``most_waste`` left over, fuller ones first; ends early when ``steps`` runs out."""
    lengths = sorted((length for length in counts if length <= room), reverse=True)
    at_most = np.cumsum([length * counts[length] for length in reversed(lengths)])[::-1].tolist() if lengths else []

    def extend(chosen: list[int], first: int, room: int, least: int, most: int) -> Iterator[tuple[list[int], int]]:
        steps[0] -= 1
        if least <= room <= most:
            spare = sum(1 << length for length in lengths if counts[length] > chosen.count(length))
            if not _dominated(chosen, room, spare):
                yield chosen, room
        for k in range(first, len(lengths)):
            if steps[0] < 0 or room - at_most[k] > most or room < least:
                return
            length = lengths[k]
            if length <= room and chosen.count(length) < counts[length]:
                yield from extend([*chosen, length], k, room - length, least, most)

    least, most = 0, 0
    while least <= most_waste and steps[0] > 0:
        yield from extend([], 0, room, least, min(most, most_waste))
        least, most = most + 1, 2 * most + 1


def pack_lengths(counts: dict[int, int], size: int, steps: int = 300_000) -> Packing:
    """Pack ``counts`` pieces of each length into as few sequences of ``size`` as the search finds.

    ``steps`` bounds the search, not the packing: when they run out, the best packing so far stands.
    """
    counts = {length: n for length, n in counts.items() if n}
    total, bound = sum(length * n for length, n in counts.items()), least_sequences(counts, size)
    best = best_fit(counts, size)
    n_best = sum(n for _, n in best)
    budget = [steps]

    def branches(left: dict[int, int], waste: int) -> Iterator[tuple[dict[int, int], int, Filling, int]]:
        """For each filling around the largest length: what it leaves, the waste in all, and how often it is made."""
        largest = max(left)
        others = {length: n - (length == largest) for length, n in left.items() if n > (length == largest)}
        spare = (n_best - 1) * size - total - waste
        for chosen, unused in fillings(others, size - largest, spare, budget):
            lengths, times = np.unique([largest, *chosen], return_counts=True)
            filling = tuple(zip(lengths.tolist(), times.tolist()))
            often = min(left[length] // n for length, n in filling)
            if unused:
                often = min(often, spare // unused)
            rest = {**left, **{length: left[length] - n * often for length, n in filling}}
            yield {length: n for length, n in rest.items() if n}, waste + unused * often, filling, often

    path: Packing = []
    stack = [(counts, branches(counts, 0))] if counts and n_best > bound else []
    descending = True
    while stack and n_best > bound:
        step = next(stack[-1][1], None) if budget[0] > 0 else None
        if step is not None and step[1] <= (n_best - 1) * size - total:
            rest, waste, *sequences = step
            path.append(tuple(sequences))
            stack.append((rest, branches(rest, waste) if rest else iter(())))
            descending = True
            continue
        if descending:  # the end of a branch: what it leaves is filled by best fit
            completed = [*path, *best_fit(stack[-1][0], size)]
            budget[0] -= 1000
            if (n := sum(n for _, n in completed)) < n_best:
                best, n_best = completed, n
            descending = False
        if budget[0] <= 0:
            break
        if step is None:
            stack.pop()
            path = path[:-1]
    return best


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode every ``text``, end it with ``end_id`` and cut it into pieces of ``size`` ids; the first piece takes the rest.

    Returns ``doc_id``, ``piece`` from 0, ``start`` (the document's ids before it), ``length`` and ``ids``, little-endian
    unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            rows: list[tuple] = []
            held = 0
            for row, ids in encode.encode_column(batch.column("text")):
                data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                n = len(data) // 4
                ends = list(range(n % size or size, n + 1, size))
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    rows.append((doc_ids[row], piece, start, end - start, data[4 * start : 4 * end]))
                held += n
                if held > 1 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


_PLACE = StructType().add("sequence_id", LongType()).add("offset", LongType())


def _places(packing: Packing, size: int):
    """A column function: the sequence and offset of the piece with a given length and rank among equals."""
    taken: dict[int, int] = {}
    runs, sequence = [], 0
    for filling, often in packing:
        offset = 0
        for length, times in filling:
            rank = taken.get(length, 0)
            runs.append((length, rank, times, sequence, offset))
            taken[length] = rank + times * often
            offset += length * times
        sequence += often
    runs.sort()
    lengths, ranks, times, sequences, offsets = (np.array(c, dtype=np.int64) for c in zip(*runs))
    keys = (lengths << 42) + ranks

    @F.arrow_udf(_PLACE)
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = np.searchsorted(keys, (length << 42) + rank, side="right") - 1
        beyond = rank - ranks[run]
        return pa.StructArray.from_arrays(
            [pa.array(sequences[run] + beyond // times[run]), pa.array(offsets[run] + beyond % times[run] * length)], names=_PLACE.names
        )

    return place


def pack_pieces(pieces: DataFrame, size: int, root: str) -> DataFrame:
    """Give every row of ``pieces`` a place in a sequence of ``size`` tokens.

    ``length`` is a piece's number of tokens, from 1 to ``size``.  Adds the column ``place``, a struct of ``sequence_id`` and
    ``offset`` (a column of that name is replaced).  The pieces are stored under ``root``, a new
    folder on shared storage, so that their ranks stay the same when a task runs again.
    """
    spark, own = pieces.sparkSession, [c for c in pieces.columns if c != "place"]
    schema = StructType([*pieces.select(*own).schema.fields]).add("_nth", LongType())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the pieces of each length within the task."""
        seen = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(length), dtype=np.int64)
            nth[order] = seen[ordered] + np.arange(len(length)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth)], names=[*batch.schema.names, "_nth"])

    pieces.select(*own).mapInArrow(number, schema).withColumn("_task", F.spark_partition_id()).write.parquet(f"{root}/pieces")
    stored = spark.read.parquet(f"{root}/pieces")
    tasks = stored.groupBy(F.col("length").alias("_length"), F.col("_task").alias("_of")).agg(F.count("*").alias("_n"))
    tasks.write.parquet(f"{root}/lengths")
    tasks = spark.read.parquet(f"{root}/lengths")
    counts = {r[0]: r[1] for r in tasks.groupBy("_length").agg(F.sum("_n")).collect()}  # at most one row a length
    if not counts:
        return stored.select(*own, F.lit(None).cast(_PLACE).alias("place"))
    before = F.sum("_n").over(Window.partitionBy("_length").orderBy("_of")) - F.col("_n")
    ranked = stored.join(
        tasks.withColumn("_before", before), (F.col("length") == F.col("_length")) & (F.col("_task") == F.col("_of"))
    )
    place = _places(pack_lengths(counts, size), size)
    return ranked.select(*own, place(F.col("length").cast("long"), F.col("_before") + F.col("_nth")).alias("place"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, each ended by id 2, into sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2, size=1024)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests, 1024, new_run_dir(spark, "sequence_packing")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.*"
    )
