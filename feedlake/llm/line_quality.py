"""Keeping documents by the share of their lines that read as content.

A conditional random field labels each line of a document content or boilerplate, from how
the line is written (signs, case, repeats, length) and from its neighbours' labels.  A
document is kept if at least half of its words stand in content lines and it passes
two base rules: 50 words or more, and at most half of its words in repeated three-word
runs.

The field is trained on a bounded sample of documents with a ``quality`` label.  Lines carry no labels
of their own, so the lines of a document take its label, and runs of lines from documents of one
label are spliced into documents of the other: from these the field learns what a single line
says and how often labels change.  Rows whose ``crc32(doc_id) mod 5`` is 0 are never used, so they can serve
as a test.  Words are runs of ``[^\\x20\\x09-\\x0D]``.

Defined results: a NULL or empty text has no words and fails; without labels of both kinds
every line is content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from feedlake.llm.crf import ChainModel, fit_chain
from feedlake.llm.textblocks import LEADING, SPACE, SpanHasher, TextBlock, mix, text_blocks, word_windows

#: Labelled documents to train on, at most, and their longest text in characters.
SAMPLE_DOCS = 3_000
SAMPLE_CHARS = 20_000
_CHUNK_LINES = 40
#: The longest run of lines put into a document of the other label for training.
_SPLICED_LINES = 8

MIN_WORDS = 50
MIN_CONTENT_SHARE = 0.5


def _flags(signs: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(signs)] = True
    return table


SYMBOLS = _flags(b"#*$%&|<>")
_UPPER, _DIGIT = _flags(bytes(range(65, 91))), _flags(bytes(range(48, 58)))
_SHOUT, _STOP = _flags(b"!?"), _flags(b".!?:;\"'")
N_FEATURES = 11

_RESULT = StructType(
    [StructField(name, LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("content_share", DoubleType())]
)


class LineMeasures:
    """Measures of every line of a block."""

    def __init__(self, block: TextBlock, hasher: SpanHasher):
        data = block.data
        self.starts, self.ends, self.text = block.lines()
        self.word_starts, self.word_ends, self.word_text = block.words()
        self.words = np.searchsorted(self.word_starts, self.ends) - np.searchsorted(self.word_starts, self.starts)
        self.repeats = np.zeros(len(self.starts), dtype=bool)
        filled = np.flatnonzero(self.words)
        keys = mix(hasher(data, self.starts[filled], self.ends[filled]) + self.text[filled].astype(np.uint64))
        _, first = np.unique(keys, return_index=True)
        self.repeats[filled] = True
        self.repeats[filled[first]] = False
        share = lambda table: block.count(table[data], self.starts, self.ends) / per_word
        per_word = np.maximum(self.words, 1)
        chars = share(LEADING & ~SPACE)
        last = self.ends - 1
        stopped = np.zeros(len(last), dtype=bool)
        some = last >= self.starts
        stopped[some] = _STOP[data[last[some]]]
        self.features = np.stack(
            [
                np.ones(len(last)),
                np.minimum(share(SYMBOLS), 2),
                np.minimum(share(_SHOUT), 2),
                np.minimum(share(_UPPER) / np.maximum(chars, 1), 1),
                np.minimum(share(_DIGIT) / np.maximum(chars, 1), 1),
                np.minimum(chars / 10, 3),
                np.log1p(self.words) / 5,
                self.words == 0,
                (self.words > 0) & (self.words < 4),
                stopped,
                self.repeats,
            ],
            axis=1,
        ).astype(np.float64)


def _judge(block: TextBlock, hasher: SpanHasher, model: ChainModel) -> dict[str, np.ndarray]:
    lines = LineMeasures(block, hasher)
    n = block.n_texts
    per_text = lambda index, weight=None: np.bincount(index, weights=weight, minlength=n).astype(np.int64)
    n_words = per_text(lines.word_text)
    hashes = hasher(block.data, lines.word_starts, lines.word_ends)
    windows, text, first = word_windows(hashes, lines.word_text, 3)
    _, which, counts = np.unique(mix(windows + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = first[counts[which] > 1]
    repeated = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        repeated[again + k] = True
    n_repeat = per_text(lines.word_text, repeated)
    content = per_text(lines.text, lines.words * model.viterbi(lines.features, lines.text))
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    share = content / np.maximum(n_words, 1)
    bounds = block.offsets[:-1], block.offsets[1:]
    return {
        "n_words": n_words,
        "word_chars": block.count((LEADING & ~SPACE)[block.data], *bounds),
        "n_symbols": block.count(SYMBOLS[block.data], *bounds),
        "n_dup_lines": per_text(lines.text, lines.repeats),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & (share >= MIN_CONTENT_SHARE),
        "content_share": share,
    }


def line_quality(model: ChainModel, text: str = "text") -> Column:
    """A struct of the base counts, ``base_failed``, ``kept`` and ``content_share`` for a text column."""

    @F.arrow_udf(_RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        hasher = SpanHasher(7)
        parts = [_judge(block, hasher, model) for _, block in text_blocks(texts)]
        fields = [pa.array(np.concatenate([p[f.name] for p in parts]) if parts else [], _arrow_type(f)) for f in _RESULT]
        return pa.StructArray.from_arrays(fields, names=_RESULT.names)

    return judge(text)


def _arrow_type(field: StructField) -> pa.DataType:
    return {LongType(): pa.int64(), BooleanType(): pa.bool_(), DoubleType(): pa.float64()}[field.dataType]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, the same ones every time.

    Rows whose ``crc32(doc_id) mod 5`` is 0 are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0))
        .select(F.col("doc_id").alias("_labelled"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled", "label")
        .limit(rows)
    )
    return (
        docs.select("doc_id", "text").where(F.length("text") <= max_chars)
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))  # at most ``rows`` rows
        .select("text", "label")
    )


def splice_runs(sequences: list[tuple[np.ndarray, np.ndarray]], longest: int = _SPLICED_LINES) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each sequence of lines with a run from one of the other label put in at some place; the same on every call."""
    rng = np.random.default_rng(0)
    of_label = [[lines for lines, labels in sequences if labels[0] == label] for label in (0, 1)]
    spliced = []
    for lines, labels in sequences:
        others = of_label[1 - labels[0]]
        if others:
            guest = others[rng.integers(len(others))]
            start, n, at = rng.integers(len(guest)), rng.integers(1, longest + 1), rng.integers(len(lines) + 1)
            run = guest[start : start + n]
            spliced.append((np.insert(lines, at, run, axis=0), np.insert(labels, at, np.full(len(run), 1 - labels[0]))))
    return spliced


def train_line_model(docs: DataFrame, labels: DataFrame) -> ChainModel:
    """Fit the random field to documents with a ``quality`` label (1: content)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(7)
        for batch in batches:
            label = batch.column("label").to_pylist()
            for row, block in text_blocks(batch.column("text")):
                lines = LineMeasures(block, hasher)
                cuts = np.searchsorted(lines.text, np.arange(block.n_texts + 1))
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array(label[row : row + block.n_texts], pa.int32()),
                    "features": [lines.features[a:b].astype("<f4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
                })

    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCS, SAMPLE_CHARS).withColumn("label", F.col("label").cast("int"))
    sequences = []
    rows = sample.mapInArrow(measure, "label int, features binary").collect()  # at most SAMPLE_DOCS rows
    for label, data in sorted((row.label, bytes(row.features)) for row in rows):
        features = np.frombuffer(data, dtype="<f4").reshape(-1, N_FEATURES)
        for at in range(0, len(features), _CHUNK_LINES):
            part = features[at : at + _CHUNK_LINES]
            sequences.append((part, np.full(len(part), label)))
    return fit_chain(sequences + splice_runs(sequences), N_FEATURES)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and the verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_line_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", line_quality(model).alias("line_quality")).select("doc_id", "line_quality.*")
