"""Varied but reproducible segmentation with a BPE SentencePiece model, decoded without loss.

BPE builds a word's pieces by merging neighbours, best-scored merge first.  Here every word
has an agenda of possible merges, and a keyed hash of (seed, text, the word's number in it, word, place,
merged piece) strikes out a share ``dropout`` of them for good.  So every occurrence of a word draws
its own merges, while the same seed gives the same text the same pieces on every run and
cluster.  With ``dropout`` 0 the pieces are the model's own, and equal words are worked on once.

All words of a block are worked on at once with numpy: each turn takes the best remaining
merge of every word.

Characters that the model lacks become byte pieces, and so does a literal ``▁`` (the model's
sign for a space), so :meth:`PieceModel.decode` restores every text exactly.  Defined results: a
NULL text has NULL pieces; an empty one has none.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from feedlake.llm.textblocks import LEADING, SpanHasher, TextBlock, mix, text_blocks

_SPACE_SIGN = 0x2581
_NEVER = np.iinfo(np.int64).max
#: Bytes of text worked on at once, about; the arrays for merges take over a hundred times as much.
_BLOCK_BYTES = 1 << 18

_RESULT = StructType([StructField("pieces", ArrayType(IntegerType())), StructField("lossless", BooleanType())])


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of spans ``[start, start + size)``, one span after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class PieceModel:
    """The pieces of a BPE SentencePiece model, and the merges between them."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        plain = {name: i for i, name in enumerate(names) if not special[i] and not model.is_byte(i)}
        self.char_ids = np.full(0x110000, -1, dtype=np.int32)
        for name, i in plain.items():
            if len(name) == 1 and ord(name) != _SPACE_SIGN:
                self.char_ids[ord(name)] = i
        self.char_ids[32] = plain["▁"]
        pairs = {}
        by_score = sorted(plain, key=lambda name: (-model.get_score(plain[name]), plain[name]))
        for rank, name in enumerate(by_score):
            for cut in range(1, len(name)):
                left, right = plain.get(name[:cut]), plain.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left * n + right] = (plain[name], rank)
        self.n = n
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged, self.rank = (np.array([pairs[k][i] for k in self.pairs.tolist()], dtype=np.int64) for i in (0, 1))
        text = [b""] * n
        for name, i in plain.items():
            text[i] = name.replace("▁", " ").encode()
        for value, i in enumerate(self.byte_ids.tolist()):
            text[i] = bytes([value])
        self.piece_sizes = np.array([len(t) for t in text])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(text), dtype=np.uint8)
        self.hash = SpanHasher(11)

    def _candidates(self, ids: np.ndarray, word: np.ndarray, place: np.ndarray, keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Rank and product of the merge of each piece with the next; struck-out ones never come up."""
        rank = np.full(len(ids), _NEVER)
        merged = np.zeros(len(ids), dtype=np.int64)
        here = np.flatnonzero(word[:-1] == word[1:])
        pair = ids[here] * self.n + ids[here + 1]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        good = self.pairs[at] == pair
        here, at = here[good], at[good]
        if limit:
            lot = mix(keys[word[here]] + mix((place[here] * self.n + self.merged[at]).astype(np.uint64)))
            good = (lot >> np.uint64(32)) >= np.uint64(limit)
            here, at = here[good], at[good]
        rank[here], merged[here] = self.rank[at], self.merged[at]
        return rank, merged

    def segment(self, ids: np.ndarray, word: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Merge the single-character pieces of words 0, 1, 2 ...; returns the pieces and their words."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        place = np.arange(len(ids)) - np.searchsorted(word, word)
        limit = int(dropout * (1 << 32))
        while len(ids):
            rank, merged = self._candidates(ids, word, place, keys, limit)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            going = np.repeat(best != _NEVER, sizes)
            done.append((ids[~going], word[~going]))
            chosen = going & (rank == np.repeat(best, sizes))
            # of equal merges that overlap (as in "aaa"), take every other one from the left
            picks = np.flatnonzero(chosen)
            run = np.flatnonzero(np.diff(picks, prepend=-2) != 1)
            turn = np.arange(len(picks)) - np.repeat(run, np.diff(np.append(run, len(picks))))
            picks = picks[turn % 2 == 0]
            ids[picks] = merged[picks]
            going[picks + 1] = False
            ids, word, place = ids[going], word[going], place[going]
        if not done:
            return ids, word
        ids, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def encode(self, block: TextBlock, seed: int, dropout: float) -> list[np.ndarray]:
        """The piece ids of each text."""
        filled = np.flatnonzero(np.diff(block.offsets))
        if not len(filled):
            return [np.zeros(0, dtype=np.int32)] * block.n_texts
        data = np.insert(block.data, block.offsets[filled], 32)  # the model puts a space before each text
        added = np.concatenate([[0], np.cumsum(np.diff(block.offsets) > 0)])
        offsets = block.offsets + added
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[offsets[filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        words = self.hash(data, starts, ends)
        keys = words
        if dropout:
            text = np.searchsorted(offsets, starts, side="right") - 1
            within = np.arange(len(starts)) - np.searchsorted(text, text)
            texts = self.hash(data, offsets[:-1], offsets[1:])
            keys = mix(words + mix(texts[text] + within.astype(np.uint64)))
        keys = mix(keys + np.uint64(seed))
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        letters = data[_gather(starts[first], sizes)]
        codes = np.frombuffer(letters.tobytes().decode().encode("utf-32-le"), dtype="<u4")
        word = np.repeat(np.arange(len(first)), sizes)
        lead = np.flatnonzero(LEADING[letters])
        lengths = np.diff(np.append(lead, len(letters)))
        ids = self.char_ids[codes].astype(np.int64)
        foreign = ids < 0
        if foreign.any():
            spread = np.where(foreign, lengths, 1)
            raw = np.repeat(foreign, spread)
            at = _gather(lead, spread)
            ids = np.where(raw, self.byte_ids[letters[at]], np.repeat(ids, spread))
            word = word[at]
        else:
            word = word[lead]
        ids, word = self.segment(ids, word, keys, dropout)
        counts = np.bincount(word, minlength=len(first))
        at = np.cumsum(counts) - counts
        out = ids[_gather(at[which], counts[which])].astype(np.int32)
        bounds = np.concatenate([[0], np.cumsum(counts[which])])
        cuts = bounds[np.searchsorted(starts, offsets)]
        return [out[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of one text's pieces."""
        return self.piece_bytes[_gather(self.piece_starts[ids], self.piece_sizes[ids])][1:].tobytes()


def encode_texts(model: PieceModel, texts: pa.Array, seed: int, dropout: float) -> tuple[list[np.ndarray], list[bool]]:
    """The piece ids of each text, and whether they decode to the very same text."""
    pieces: list[np.ndarray] = []
    same: list[bool] = []
    for _, block in text_blocks(texts, _BLOCK_BYTES):
        got = model.encode(block, seed, dropout)
        raw = block.data.tobytes()
        same += [
            model.decode(ids) == raw[a:b]
            for ids, a, b in zip(got, block.offsets[:-1].tolist(), block.offsets[1:].tolist())
        ]
        pieces += got
    return pieces, same


_models: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """This process's copy of a model file."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(model_path: str, seed: int = 0, dropout: float = 0.1, text: str = "text") -> Column:
    """A struct of a text's ``pieces`` and whether they decode to the very same text (``lossless``).

    ``model_path`` must be readable on every executor.
    """

    @F.arrow_udf(_RESULT)
    def encode(texts: pa.Array) -> pa.Array:
        pieces, same = encode_texts(piece_model(model_path), texts, seed, dropout)
        offsets = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
        missing = texts.is_null()
        lists = pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(np.concatenate(pieces) if pieces else np.zeros(0, np.int32)), mask=missing
        )
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], names=_RESULT.names)

    return encode(text)


def encode_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with a tenth of the merges struck out."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", encode_pieces(model).alias("encoded")).select(
        "doc_id", F.size("encoded.pieces").alias("n_pieces"), "encoded.pieces", "encoded.lossless"
    )
