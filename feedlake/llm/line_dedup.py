"""Dropping lines that many documents repeat, with an index that documents can leave again.

:class:`LineIndex` keeps, for all documents inserted so far,

* ``references``: an append-only table of (line key, document, +1 or -1).  The exact
  reference count of a key is the number of documents whose changes sum above zero,
  so deleting a document is one more append and fully reversible;
* ``filters``: cuckoo filters, sharded by key, of the keys that enough documents hold.
  Cleaning looks a document's distinct lines up there first; only the hits (repeated
  lines and rare false ones) meet the exact counts.

A line's key is the line without ``[\\x20\\x09-\\x0D]`` at both ends, with A-Z in lower
case.  Keys of fewer than ``min_chars`` code points never count as repeated.  Only
128-bit hashes of the keys are stored and shuffled.

Defined results: a NULL text counts as one empty line and stays NULL; a NULL
``doc_id`` is one document that sorts below all others; rows with the same ``doc_id`` are one
document when references are counted, and each of them is cleaned by its own lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedlake.llm.cuckoo import CuckooFilter
from feedlake.llm.textblocks import LEADING, SPACE, SpanHasher, text_blocks
from feedlake.workspace import new_run_dir

#: Repeated keys to a filter shard, about: 0.5 to 1 MB a filter.
KEYS_PER_SHARD = 250_000
#: Distinct lines that are looked up in a copy of a shard's filters at a time, about.
KEYS_PER_LOOKUP = 50_000

_LINES_SCHEMA = "doc_id long, text_key long, line int, key_hi long, key_lo long"


def _keyed_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    high, low = SpanHasher(1, fold_case=True), SpanHasher(2, fold_case=True)
    for batch in batches:
        for row, block in text_blocks(batch.column("text")):
            starts, ends, texts = block.lines()
            numbers = np.arange(len(starts)) - np.searchsorted(texts, texts)
            solid = np.flatnonzero(~SPACE[block.data])
            first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
            some = np.flatnonzero(last > first)
            starts, ends = solid[first[some]], solid[last[some] - 1] + 1
            long = block.count(LEADING[block.data], starts, ends) >= min_chars
            some, starts, ends = some[long], starts[long], ends[long]
            rows = pa.array(texts[some] + row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    batch.column("text_key").take(rows),
                    pa.array(numbers[some].astype(np.int32)),
                    pa.array(high(block.data, starts, ends).view(np.int64)),
                    pa.array(low(block.data, starts, ends).view(np.int64)),
                ],
                names=["doc_id", "text_key", "line", "key_hi", "key_lo"],
            )


def keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Key hashes of every line whose key has ``min_chars`` code points or more."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key")
    )
    return rows.mapInArrow(lambda batches: _keyed_lines(batches, min_chars), _LINES_SCHEMA)


class LineIndex:
    """Reference counts of lines over a changing set of documents, stored under ``root``.

    One writer at a time.  Every change writes a new folder of filters and appends to
    the references, so a failed run leaves the previous state readable.
    """

    def __init__(self, spark: SparkSession, root: str, min_docs: int = 3, min_chars: int = 20):
        self.spark, self.root, self.min_docs, self.min_chars = spark, root, min_docs, min_chars
        self._references: list[str] = []
        self._filters: str | None = None
        self._shards = 1

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of ``docs``; documents already inserted must not be inserted again."""
        lines = keyed_lines(docs, self.min_chars)
        self._append(lines.select("key_hi", "key_lo", "doc_id").distinct().withColumn("change", F.lit(1)))

    def delete(self, ids: DataFrame) -> None:
        """Take the documents in the column ``doc_id`` of ``ids`` out of all counts.

        Which of several filters holds a key can't be told for sure, so once a shard has more than one, all
        filters are built anew from the exact counts.
        """
        gone = ids.select(F.col("doc_id").cast("long").alias("_gone")).distinct()
        held = self._held(self._all_references())
        self._append(
            held.join(gone, held["doc_id"].eqNullSafe(gone["_gone"]), "left_semi").withColumn("change", F.lit(-1)),
            rebuild=not self.filters().where(F.size("filter") > 1).isEmpty(),
        )

    def _all_references(self) -> DataFrame:
        return self.spark.read.schema("key_hi long, key_lo long, doc_id long, change int").parquet(*self._references)

    @staticmethod
    def _held(references: DataFrame) -> DataFrame:
        """(key, document) pairs whose changes sum above zero."""
        return (
            references.groupBy("key_hi", "key_lo", "doc_id").agg(F.sum("change").alias("_held"))
            .where("_held > 0").drop("_held")
        )

    def repeated(self, references: DataFrame | None = None) -> DataFrame:
        """Exact count and largest ``doc_id`` of every key that at least ``min_docs`` documents hold."""
        references = self._all_references() if references is None else references
        return (
            self._held(references).groupBy("key_hi", "key_lo")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("n_docs") >= self.min_docs)
        )

    def _append(self, changes: DataFrame, rebuild: bool = False) -> None:
        path = f"{self.root}/references/{len(self._references):06d}"
        changes.write.parquet(path)
        before, self._references = self._references, [*self._references, path]
        if before and not rebuild:
            self._update_filters(path, before)
        else:
            self._build_filters()

    def _build_filters(self) -> None:
        counts = f"{self.root}/counts/{len(self._references):06d}"
        self.repeated().write.parquet(counts)
        keys = self.spark.read.parquet(counts)
        self._shards = max(1, -(-keys.count() // KEYS_PER_SHARD))

        def build(group: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"shard": group["shard"].iloc[:1], "filter": [_stacked([], group["key_hi"].to_numpy())]})

        self._write_filters(self._sharded(keys).groupBy("shard").applyInPandas(build, "shard int, filter array<binary>"))

    def _update_filters(self, changed: str, before: list[str]) -> None:
        """Insert keys that have become repeated into their shard's filter and delete those that no longer are."""
        schema = "key_hi long, key_lo long, doc_id long, change int"
        touched = self.spark.read.schema(schema).parquet(changed).select("key_hi", "key_lo").distinct()
        was, now = (
            self.repeated(self.spark.read.schema(schema).parquet(*paths).join(touched, ["key_hi", "key_lo"], "left_semi"))
            .select("key_hi", "key_lo", F.lit(sign).alias("sign"))
            for paths, sign in ((before, -1), (self._references, 1))
        )
        moves = was.unionByName(now).groupBy("key_hi", "key_lo").agg(F.sum("sign").alias("sign")).where("sign <> 0")

        def update(moved: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            stack = list(filters["filter"].iloc[0]) if len(filters) else []
            shard = (filters if len(filters) else moved)["shard"].iloc[:1].reset_index(drop=True)
            if len(moved):
                keys, sign = moved["key_hi"].to_numpy(), moved["sign"].to_numpy()
                stack = _stacked(_without(stack, keys[sign < 0]), keys[sign > 0])
            return pd.DataFrame({"shard": shard, "filter": [stack]})

        self._write_filters(
            self._sharded(moves).groupBy("shard")
            .cogroup(self.filters().groupBy("shard"))
            .applyInPandas(update, "shard int, filter array<binary>")
        )

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", F.pmod(F.xxhash64("key_hi"), F.lit(self._shards)).cast("int"))

    def _write_filters(self, filters: DataFrame) -> None:
        path = f"{self.root}/filters/{len(self._references):06d}"
        filters.write.parquet(path)
        self._filters = path

    def filters(self) -> DataFrame:
        """One row per shard: its cuckoo filters (more than one once the first is full)."""
        return self.spark.read.schema("shard int, filter array<binary>").parquet(self._filters)

    def _lookups(self, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stored distinct keys in pieces of a shard, and a copy of the shard's filters for each piece.

        A piece stays the same size however many lines are asked for.
        """
        pieces = max(1, -(-keys.count() // (KEYS_PER_LOOKUP * self._shards)))
        return (
            self._sharded(keys).withColumn("piece", F.pmod(F.xxhash64("key_lo"), F.lit(pieces))),
            self.filters().withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1).cast("long")))),
        )

    def drops(self, docs: DataFrame) -> DataFrame:
        """The line numbers that each of ``docs`` loses: repeated keys outside their largest document."""
        lines = keyed_lines(docs, self.min_chars)
        path = f"{self.root}/asked/{uuid.uuid4().hex}"
        lines.select("key_hi", "key_lo").distinct().write.parquet(path)
        keys, filters = self._lookups(self.spark.read.schema("key_hi long, key_lo long").parquet(path))

        def probe(asked: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            hit = np.zeros(len(asked), dtype=bool)
            for data in filters["filter"].iloc[0] if len(filters) else ():
                hit |= CuckooFilter.from_bytes(data).contains(asked["key_hi"].to_numpy())
            return asked.loc[hit, ["key_hi", "key_lo"]]

        hits = (
            keys.groupBy("shard", "piece").cogroup(filters.groupBy("shard", "piece"))
            .applyInPandas(probe, "key_hi long, key_lo long")
        )
        counts = self.repeated(self._all_references().join(hits, ["key_hi", "key_lo"], "left_semi"))
        return (
            lines.join(counts.select("key_hi", "key_lo", "keeper"), ["key_hi", "key_lo"])
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with shorter texts, plus a struct ``line_dedup`` (``n_lines``, ``n_dropped``).

        ``n_lines`` counts the lines before dropping.  An own column named
        ``line_dedup`` is replaced; all others keep their values.
        """
        drops = self.drops(docs).select(
            F.col("doc_id").alias("_drop_id"), F.col("text_key").alias("_drop_text"), F.col("lines").alias("_drop_lines")
        )
        text = F.coalesce("text", F.lit(""))
        n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
        joined = docs.drop("line_dedup").join(
            drops,
            F.col("doc_id").cast("long").eqNullSafe(F.col("_drop_id")) & (F.xxhash64("text") == F.col("_drop_text")),
            "left",
        )
        shorter = F.when(F.col("_drop_lines").isNull(), F.col("text")).otherwise(_without_lines("text", "_drop_lines"))
        return joined.select(
            *[shorter.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "line_dedup"],
            F.struct(
                n_lines.cast("long").alias("n_lines"),
                F.coalesce(F.size("_drop_lines"), F.lit(0)).cast("long").alias("n_dropped"),
            ).alias("line_dedup"),
        )


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    def shorten(text: str | None, lines: list[int] | None) -> str | None:
        if text is None or not lines:
            return text
        gone = set(lines)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pa.array((shorten(t.as_py(), d.as_py()) for t, d in zip(texts, dropped)), pa.string())


def _stacked(stack: list[bytes], keys: np.ndarray) -> list[bytes]:
    """Insert keys into the last filter of a stack, and what it can't take into further ones."""
    left, out = np.unique(keys), list(stack)
    if out:
        last = CuckooFilter.from_bytes(out[-1])
        left = last.insert(left)
        out[-1] = last.to_bytes()
    while len(left):
        added = CuckooFilter.for_keys(len(left))
        left = added.insert(left)
        out.append(added.to_bytes())
    return out


def _without(stack: list[bytes], keys: np.ndarray) -> list[bytes]:
    """Delete keys from the only filter of a stack; without keys, a stack of any size stays as it is."""
    if not len(keys):
        return stack
    (data,) = stack
    one = CuckooFilter.from_bytes(data)
    one.delete(keys)
    return [one.to_bytes()]


def dedup_lines(spark: SparkSession, docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Index all of ``docs`` and clean them: see :meth:`LineIndex.clean`."""
    index = LineIndex(spark, new_run_dir(spark, "line_index"), min_docs, min_chars)
    index.insert(docs)
    return index.clean(docs)


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the digest of what is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(spark, docs).select(
        "doc_id",
        "line_dedup.n_lines",
        "line_dedup.n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
