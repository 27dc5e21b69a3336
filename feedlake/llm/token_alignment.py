"""Which tokens of two tokenizers stand for the same stretch of text.

A byte-level BPE (A) and a SentencePiece BPE (B) cut the same bytes in different places.  Both
cut ``space + text``.  For every batch, ``pandas.merge_asof`` finds the token of the other side that
covers each token's start, keyed by document; both directions together give all overlaps.
Where two overlapping tokens end at the same byte, a group ends.  All A and B tokens of a group
are linked: they spell the same bytes.

How many documents link a pair of ids tells a chance overlap from a translation between the
vocabularies.  Each block of documents therefore stores its distinct pairs once; their counts
are summed over the corpus, joined back once a block, and added up per document.

Defined results: a text that is NULL, empty, or that either tokenizer doesn't give back byte for
byte has no tokens, no groups and an empty ``groups``.  Rows that share a ``doc_id`` count and
come back as documents of their own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.llm.merge_dropout import _gather
from feedlake.llm.subword import CachedEncoder, encoder
from feedlake.llm.textblocks import TextBlock, text_blocks
from feedlake.workspace import new_run_dir

#: Room for the ids of B in a pair's key, and for a pair beside a document's number.
_B_IDS, _PAIRS = 1 << 18, 1 << 36
#: Stored blocks that a reader unpacks at once; each takes a few MB, and by itself Parquet would pass on hundreds.
_AT_ONCE = 16


class PieceEncoder(CachedEncoder):
    """A SentencePiece BPE model whose pieces never cross from one word into the next."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.whole = None
        self._start_cache(self.model.get_piece_size())

    @staticmethod
    def part_starts(block: TextBlock) -> np.ndarray:
        """The first of the spaces before each word."""
        start = block.data == 32
        start[1:] &= block.data[:-1] != 32
        start = np.append(start, False)
        start[block.offsets] = True
        return np.flatnonzero(start[:-1])

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        # the model adds a space itself, but not to an empty text
        lone = [self.model.piece_to_id("▁")]
        return [ids or lone for ids in self.model.encode([part[1:] for part in parts], num_threads=1)]


class TokenBytes:
    """The bytes and the decimal text of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_gather(self.starts[ids], self.sizes[ids])]


def _byte_level_tokens(tokenizer) -> list[bytes]:
    """Undo the byte-level alphabet: printable Latin-1 stands for itself, other bytes for U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of.get(c, 0) for c in name) for name in names]


def _piece_tokens(model) -> list[bytes]:
    names = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]


class Aligner:
    """Aligns the tokens of two tokenizer files, a block of texts at a time."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.a, self.b = encoder(byte_level_path, plain_specials=True), PieceEncoder(piece_path)
        self.a_bytes = TokenBytes(_byte_level_tokens(self.a.tokenizer))
        self.b_bytes = TokenBytes(_piece_tokens(self.b.model))
        decimals = [str(i).encode() for i in range(max(self.a.vocab_size, self.b.vocab_size))]
        self.decimals = [TokenBytes([d + mark for d in decimals]) for mark in (b",", b"|", b";")]

    @staticmethod
    def _tokens(ids: list[np.ndarray], table: TokenBytes) -> pd.DataFrame:
        """One row a token: its text, its bytes ``[start, end)`` in the block and its id."""
        flat = np.concatenate(ids).astype(np.int64)
        end = np.cumsum(table.sizes[flat])
        return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(i) for i in ids]), "start": end - table.sizes[flat], "end": end, "id": flat})

    def _encode(self, block: TextBlock) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of space and text; none for a text that either side doesn't give back exactly."""
        filled = np.flatnonzero(np.diff(block.offsets))
        data = np.insert(block.data, block.offsets[filled], 32)
        offsets = block.offsets + np.concatenate([[0], np.cumsum(np.diff(block.offsets) > 0)])
        spaced = TextBlock(data, offsets)
        a, b = self.a.encode(spaced), self.b.encode(spaced)
        if all(np.array_equal(table(np.concatenate(side)), data) for table, side in ((self.a_bytes, a), (self.b_bytes, b))):
            return a, b
        raw, nothing = data.tobytes(), np.zeros(0, dtype="<u4")
        for i, (s, e) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if not self.a_bytes(a[i]).tobytes() == raw[s:e] == self.b_bytes(b[i]).tobytes():
                a[i] = b[i] = nothing
        return a, b

    @staticmethod
    def _groups(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
        """The bytes at which a token of both sides ends, in order."""
        ahead = pd.merge_asof(a[["doc", "start", "end"]], b[["doc", "start", "end"]], on="start", by="doc", suffixes=("_a", "_b"))
        back = pd.merge_asof(b[["doc", "start", "end"]], a[["doc", "start", "end"]], on="start", by="doc", suffixes=("_b", "_a"))
        overlaps = pd.concat([ahead, back])
        ends = np.sort(overlaps.end_a.to_numpy()[overlaps.end_a.to_numpy() == overlaps.end_b.to_numpy()])
        return ends[np.diff(ends, prepend=-1) > 0]

    @staticmethod
    def _merged(tokens: pd.DataFrame, within: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and number of each group's distinct ids, for the groups marked in ``within``."""
        chosen = within[tokens.group.to_numpy()]
        key, times = np.unique(tokens.group.to_numpy()[chosen] * _B_IDS + tokens.id.to_numpy()[chosen], return_counts=True)
        return key // _B_IDS, key % _B_IDS, times

    def _links(self, a: pd.DataFrame, b: pd.DataFrame, n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair key and number of links, summed per document and pair."""
        n_a, n_b = np.bincount(a.group, minlength=n_groups), np.bincount(b.group, minlength=n_groups)
        doc_of = np.zeros(n_groups, dtype=np.int64)
        doc_of[a.group] = a.doc
        parts = []
        several = (n_a > 1) & (n_b > 1)  # repeated ids are merged first, so that a long group stays small
        for left, right in (
            ((a.group.to_numpy()[~several[a.group]], a.id.to_numpy()[~several[a.group]], None), (b.group.to_numpy()[~several[b.group]], b.id.to_numpy()[~several[b.group]], None)),
            (self._merged(a, several), self._merged(b, several)),
        ):
            size = np.bincount(right[0], minlength=n_groups)
            first = np.cumsum(size) - size
            repeats = size[left[0]]
            to = _gather(first[left[0]], repeats)
            times = np.ones(len(to), dtype=np.int64) if left[2] is None else np.repeat(left[2], repeats) * right[2][to]
            parts.append((np.repeat(doc_of[left[0]], repeats), np.repeat(left[1], repeats) * _B_IDS + right[1][to], times))
        doc, pair, times = (np.concatenate(x) for x in zip(*parts))
        key = doc * _PAIRS + pair
        order = np.argsort(key)
        key = key[order]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        return key[new] // _PAIRS, key[new] % _PAIRS, np.add.reduceat(times[order], new) if len(new) else times

    def _written(self, a: pd.DataFrame, b: pd.DataFrame, n_groups: int, n_docs: int) -> list[bytes]:
        """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        n_a, n_b = np.bincount(a.group, minlength=n_groups), np.bincount(b.group, minlength=n_groups)
        ids = np.zeros(len(a) + len(b), dtype=np.int64)
        mark = np.zeros(len(ids), dtype=np.int64)
        ids[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[a.group]] = a.id
        ids[np.arange(len(b)) + np.cumsum(n_a)[b.group]] = b.id
        ends = np.cumsum(n_a + n_b)
        mark[ends - 1] = 2
        mark[ends - n_b - 1] = 1
        sizes = self.decimals[0].sizes[ids]
        starts = np.stack([d.starts for d in self.decimals])[mark, ids]
        data = np.concatenate([d.data for d in self.decimals])
        base = np.cumsum([0, *(len(d.data) for d in self.decimals[:-1])])
        text = data[_gather(starts + base[mark], sizes)].tobytes()
        tokens = np.bincount(a.doc, minlength=n_docs) + np.bincount(b.doc, minlength=n_docs)
        cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(tokens)])].tolist()
        return [text[s : max(s, e - 1)] for s, e in zip(cuts[:-1], cuts[1:])]

    def align(self, block: TextBlock) -> dict[str, object]:
        """Per text ``n_a``, ``n_b``, ``n_groups`` and ``groups``; and the links as text, pair and number."""
        n = block.n_texts
        a_ids, b_ids = self._encode(block)
        a, b = self._tokens(a_ids, self.a_bytes), self._tokens(b_ids, self.b_bytes)
        ends = self._groups(a, b)
        for side in (a, b):
            side["group"] = np.searchsorted(ends, side.end)
        closing = a.doc.to_numpy()[np.searchsorted(a.end, ends)]
        return {
            "n_a": np.bincount(a.doc, minlength=n),
            "n_b": np.bincount(b.doc, minlength=n),
            "n_groups": np.bincount(closing, minlength=n),
            "groups": self._written(a, b, len(ends), n) if len(ends) else [b""] * n,
            "links": self._links(a, b, len(ends)),
        }


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(*paths: str) -> Aligner:
    """This process's aligner; its caches last from task to task."""
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


#: A block of documents: their figures, its distinct pairs with the documents that link them, and every document's links.
_BLOCK = """
    docs array<struct<doc_id long, n_a long, n_b long, n_groups long, groups string, n_pairs int>>,
    pairs array<struct<pair long, held long>>, link_pair array<int>, link_times array<int>
"""
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, root: str, digest: bool = False) -> DataFrame:
    """Align both tokenizers' ids of every ``text`` and weigh the links by the whole corpus.

    Returns a row per row of ``docs``: ``doc_id``; the tokens of both sides ``n_a`` and ``n_b``; ``n_groups`` and
    ``n_links``; ``n_best``, the links whose pair is the commonest of its A id in the corpus; ``count_sum``, for all
    links the number of documents that hold their pair; and ``groups`` (``a1,a2|b1;a3|b2,b3``), or with
    ``digest`` its SHA-256, which takes much less room.  Blocks are stored under ``root``, a
    new folder that every executor reaches.
    """
    spark = docs.sparkSession

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_path, piece_path)
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                found = aligner.align(block)
                text, pair, times = found["links"]
                pairs, at, held = np.unique(pair, return_inverse=True, return_counts=True)
                groups = [(hashlib.sha256(g).hexdigest() if g else "") if digest else g.decode() for g in found["groups"]]
                of_docs = {
                    "doc_id": batch.column("doc_id").slice(first, block.n_texts),
                    **{name: pa.array(found[name], pa.int64()) for name in ("n_a", "n_b", "n_groups")},
                    "groups": pa.array(groups, pa.string()),
                    "n_pairs": pa.array(np.bincount(text, minlength=block.n_texts), pa.int32()),
                }
                columns = [
                    pa.StructArray.from_arrays(list(of_docs.values()), names=list(of_docs)),
                    pa.StructArray.from_arrays([pa.array(pairs), pa.array(held)], names=["pair", "held"]),
                    pa.array(at, pa.int32()),
                    pa.array(times, pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays([_one_list(c) for c in columns], names=["docs", "pairs", "link_pair", "link_times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    aligned = rows.mapInArrow(align, _BLOCK).withColumn("block", F.monotonically_increasing_id())
    aligned.write.option("parquet.block.row.count.limit", _AT_ONCE).parquet(f"{root}/blocks")
    blocks = spark.read.parquet(f"{root}/blocks")

    asked = blocks.select("block", F.inline("pairs"))
    counts = asked.groupBy("pair").agg(F.sum("held").alias("held"))
    of_one_id = Window.partitionBy(F.col("pair").bitwiseAND(~(_B_IDS - 1)))  # at most B's vocabulary
    counts = counts.withColumn("best", F.col("held") == F.max("held").over(of_one_id))
    answers = asked.select("block", "pair").join(counts, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "held", "best"))).alias("counts")
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of_docs, links, times, counts = (batch.column(c)[row].values for c in ("docs", "link_pair", "link_times", "counts"))
                bounds = np.concatenate([[0], np.cumsum(of_docs.field("n_pairs"))])
                times = times.to_numpy().astype(np.int64)
                per_link = {"n_links": times, "n_best": 0 * times, "count_sum": 0 * times}
                if len(times):
                    links = links.to_numpy()
                    per_link["n_best"] = times * counts.field("best").to_numpy(zero_copy_only=False)[links]
                    per_link["count_sum"] = times * counts.field("held").to_numpy()[links]
                sums = {name: np.diff(np.concatenate([[0], np.cumsum(v)])[bounds]) for name, v in per_link.items()}
                names = [field.split()[0] for field in _ALIGNED.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sums[name]) if name in sums else of_docs.field(name) for name in names], names=names
                )

    return blocks.select("block", "docs", "link_pair", "link_times").join(answers, "block", "left").select(
        "docs", "link_pair", "link_times", F.coalesce("counts", F.array()).alias("counts")
    ).mapInArrow(add_up, _ALIGNED)


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every document's byte-level tokens with its SentencePiece tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = new_run_dir(spark, "token_alignment")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", root, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
