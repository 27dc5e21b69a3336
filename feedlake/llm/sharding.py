"""Sorting documents into shards of equal bytes with a histogram sort.

Every document has a 64-bit sort key: a hash of its text (upper 40 bits) followed by a
hash of its ``doc_id`` (lower 24 bits).  The order is thus a reproducible shuffle in which
equal texts stand together, and even one text with a third of all rows can be cut.

:func:`find_splitters` looks for the keys at which the shards begin.  Each round sends
candidate boundaries to all partitions, which return only the exact bytes and rows
between them; a boundary is kept once the bytes below it are within the tolerance of
their target, and its interval is probed more finely otherwise.  Boundaries are tried
between texts before any group of equal texts is cut.  Rows move once, at the end.

Defined results: a NULL text has no bytes; a row's size is its UTF-8 bytes plus one; an
empty table has no shards; rows alike in ``doc_id`` and text share a key and a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from feedlake.workspace import new_run_dir

#: Rows that one task sorts; a shard with more is sorted in several pieces.
ROWS_PER_PIECE = 1_000_000
#: Cells that an interval is cut into in each round: eight rounds reach single keys.
PROBES = 256
LOWEST, WIDTH = -(1 << 63), 1 << 64


@dataclass
class Splitters:
    """Where pieces begin: first key, shard, and rows of the same shard before each piece."""

    keys: np.ndarray
    shards: np.ndarray
    first_slots: np.ndarray


def sort_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Text hash, then document hash, in one signed 64-bit number."""
    low = (1 << 24) - 1
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(~low)).bitwiseOR(
        F.xxhash64(doc_id).bitwiseAND(F.lit(low))
    )


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes plus one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _histogram(keyed: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(probes) + 1), dtype=np.int64)
        for batch in batches:
            cells = np.searchsorted(probes, batch.column("key").to_numpy(), side="right")
            np.add.at(sums[0], cells, batch.column("size").to_numpy())
            sums[1] += np.bincount(cells, minlength=len(probes) + 1)
        some = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, sums[0][some], sums[1][some])], names=["cell", "bytes", "rows"])

    cells = keyed.mapInArrow(count, "cell long, bytes long, rows long").groupBy("cell").agg(F.sum("bytes"), F.sum("rows"))
    sums = np.zeros((2, len(probes) + 1), dtype=np.int64)
    for cell, size, rows in cells.collect():  # at most one row per probe
        sums[:, cell] = size, rows
    below = np.cumsum(sums, axis=1)
    return below[0][:-1], below[1][:-1]


def find_splitters(keyed: DataFrame, n_shards: int, tolerance: float = 0.001) -> Splitters:
    """Boundaries of ``n_shards`` shards of (``key``, ``size``) rows.

    Each boundary lies within ``tolerance`` times a shard's bytes of its target, or as
    near as the row that crosses the target allows.
    """
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    pieces = max(1, -(-rows // (n_shards * ROWS_PER_PIECE)))
    wanted = [total * i // (n_shards * pieces) for i in range(1, n_shards * pieces)]
    # per boundary: interval start and width, bytes and rows below its start, rows within
    state = [(LOWEST, WIDTH, 0, 0, rows)] * len(wanted)
    found: dict[int, tuple[int, int]] = {}
    slack = {i: total / n_shards * (tolerance if (i + 1) % pieces == 0 else 0.1) for i in range(len(wanted))}
    while len(found) < len(wanted):
        open_ = [i for i in range(len(wanted)) if i not in found]
        probes = sorted({state[i][0] + state[i][1] // PROBES * k for i in open_ for k in range(1, PROBES)})
        below = dict(zip(probes, zip(*(x.tolist() for x in _histogram(keyed, np.array(probes, dtype=np.int64))))))
        for i in open_:
            start, width, bytes_below, rows_below, inside = state[i]
            step = width // PROBES
            cells = [(start, bytes_below, rows_below)]
            cells += [(start + step * k, *below[start + step * k]) for k in range(1, PROBES)]
            last = max(k for k, cell in enumerate(cells) if cell[1] <= wanted[i])
            left = cells[last]
            right = cells[last + 1] if last + 1 < len(cells) else None
            key, got, n = min([left, right or left], key=lambda cell: abs(cell[1] - wanted[i]))
            within = (right[2] if right else rows_below + inside) - left[2]
            if abs(got - wanted[i]) <= slack[i] or step == 1 or (within <= 1 and right):
                found[i] = (key, n)
            else:
                state[i] = (left[0], step, left[1], left[2], within)
    cuts = [(LOWEST, 0), *(found[i] for i in range(len(wanted)))]
    cuts = [max(cuts[: i + 1]) for i in range(len(cuts))]
    shards = np.arange(len(cuts)) // pieces
    first = np.array([n for _, n in cuts])
    return Splitters(np.array([key for key, _ in cuts], dtype=np.int64), shards, first - first[shards * pieces])


def histogram_sort(spark: SparkSession, docs: DataFrame, n_shards: int, tolerance: float = 0.001) -> DataFrame:
    """``docs`` with a struct ``placement`` (``size``, ``shard``, ``slot``); slots count from 0 in each shard.

    An own column named ``placement`` is replaced; all others keep their values.
    Columns that the caller does not select are not shuffled.
    """
    sizes = new_run_dir(spark, "shard_sizes")
    docs.select(sort_key().alias("key"), text_size().alias("size")).write.parquet(sizes)
    cuts = find_splitters(spark.read.parquet(sizes), n_shards, tolerance)

    piece_type = StructType([StructField("piece", IntegerType()), StructField("shard", IntegerType()), StructField("first_slot", LongType())])

    @F.arrow_udf(piece_type)
    def piece_of(keys: pa.Array) -> pa.Array:
        piece = np.searchsorted(cuts.keys, keys.to_numpy(), side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(piece.astype(np.int32)), pa.array(cuts.shards[piece].astype(np.int32)), pa.array(cuts.first_slots[piece])],
            fields=[pa.field("piece", pa.int32()), pa.field("shard", pa.int32()), pa.field("first_slot", pa.int64())],
        )

    own = [F.col(f"`{c}`") for c in docs.columns if c != "placement"]
    placed = docs.select(*own, F.struct(sort_key().alias("key"), text_size().alias("size")).alias("placement"))
    placed = placed.withColumn("placement", F.struct("placement.key", "placement.size", piece_of("placement.key").alias("at")))
    order = Window.partitionBy("placement.at.piece").orderBy("placement.key", "doc_id")
    slot = F.col("placement.at.first_slot") + F.row_number().over(order) - 1
    return placed.select(
        *own,
        F.struct(F.col("placement.size").alias("size"), F.col("placement.at.shard").alias("shard"), slot.alias("slot")).alias("placement"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return histogram_sort(spark, docs, n_shards=8).select(
        "doc_id",
        "placement.size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "placement.shard",
        "placement.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
