"""Telling toxic from ordinary texts by how well each kind's dictionary compresses them.

Two zstandard dictionaries are trained on labelled texts.  Both hold the commonest ordinary
words; the toxic one also holds the word beginnings that are typical of toxic texts.  A
text is cut into windows of a few words, and each is compressed with both.  Windows that
the toxic dictionary shortens by some bytes more than the ordinary one are counted by how
much they gain, and a logistic curve, calibrated on the same labelled rows, turns the
counts into a score between 0 and 1.

Training reads a bounded sample of labelled rows (``SAMPLE_PER_LABEL``) and never those whose
``crc32(doc_id) mod 5`` is 0, so they can serve as a test.

Defined results: NULL and empty texts have no windows and get the score of a text without
any gain; without labelled texts of both kinds every score is 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Labelled texts of each kind to train on, at most, and their longest in characters.
SAMPLE_PER_LABEL = 2_000
SAMPLE_CHARS = 6_000

WINDOW_BYTES = 16
COMMON_WORDS = 600
#: Gains of this many bytes and more are counted together.
LARGEST_GAIN = 8


@dataclass
class CompressionModel:
    """The raw content of both dictionaries and the logistic weights (empty: no model)."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def scorer(self) -> Callable[[str], float]:
        if not len(self.weights):
            return lambda text: 0.0
        measure = _gain_counter(self.ordinary, self.toxic)
        return lambda text: float(1 / (1 + np.exp(-(measure(text) @ self.weights))))


def _compressor(content: bytes):
    import zstandard

    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3,
        min_match=4,
        strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False,
        write_dict_id=False,
        write_checksum=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress


def _windows(text: str, tail: bytes) -> Iterable[bytes]:
    """Runs of whole words of at least ``WINDOW_BYTES``, each with a common tail so that none is too short to compress."""
    held, size = [b""], 0
    for word in text.encode().split():
        held.append(word)
        size += len(word) + 1
        if size >= WINDOW_BYTES:
            held.append(tail)
            yield b" ".join(held)
            held, size = [b""], 0
    if size:
        held.append(tail)
        yield b" ".join(held)


def _gain_counter(ordinary: bytes, toxic: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its features: how many windows gain 2, 3 ... bytes, and the text's length."""
    by_ordinary, by_toxic, tail = _compressor(ordinary), _compressor(toxic), ordinary[-40:]

    def measure(text: str) -> np.ndarray:
        gains = [len(by_ordinary(w)) - len(by_toxic(w)) for w in _windows(text, tail)]
        counts = np.bincount(np.clip(gains, 0, LARGEST_GAIN), minlength=LARGEST_GAIN + 1) if gains else np.zeros(LARGEST_GAIN + 1)
        return np.concatenate([[1.0, np.log1p(len(gains)) / 5], np.log1p(counts[2:])])

    return measure


def _beginnings(texts: list[str]) -> Counter:
    """In how many distinct pairs of neighbouring words the second begins with each run of 3 to 14 bytes.

    Counting pairs keeps copies of one text from making its words look typical.
    """
    pairs = {pair for text in texts for words in [text.encode().split()] for pair in zip([b"", *words], words)}
    counts: Counter = Counter()
    for (_, word) in pairs:
        counts.update(word[:n] for n in range(3, min(len(word), 14) + 1))
    return counts


def typical_beginnings(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Word beginnings that toxic texts use often and ten times as much as ordinary ones, rarest first."""
    ours, theirs = _beginnings(toxic), _beginnings(ordinary)
    rate, often = len(toxic) / len(ordinary), max(5, len(toxic) / 50)
    typical = {b for b, n in ours.items() if n >= often and n > 10 * rate * (theirs[b] + 0.5)}
    longer = defaultdict(list)
    for b in ours:
        longer[b[:-1]].append(b)
    found = set()
    for b in typical:
        if b[:-1] in typical:
            continue
        while more := [x for x in longer[b] if ours[x] >= 0.8 * ours[b]]:
            b = more[0]
        found.add((ours[b], b))
    return [b for _, b in sorted(found)]


def fit_model(toxic: list[str], ordinary: list[str], toxic_share: float) -> CompressionModel:
    """Train both dictionaries and calibrate the score for a corpus with ``toxic_share`` toxic texts."""
    if not toxic or not ordinary:
        return CompressionModel(b"", b"", np.zeros(0))
    words = Counter(word for text in ordinary for word in text.encode().split())
    common = b" ".join(w for w, _ in sorted(words.items(), key=lambda x: (-x[1], x[0]))[:COMMON_WORDS][::-1]).rjust(64)
    special = b"".join(b" " + b for b in typical_beginnings(toxic, ordinary))
    measure = _gain_counter(common, special + b" " + common)
    x = np.array([measure(text) for text in toxic + ordinary])
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    weight = np.where(y == 1, toxic_share / len(toxic), (1 - toxic_share) / len(ordinary))
    weights = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (weight * (y - p)) - 1e-4 * weights
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return CompressionModel(common, special + b" " + common, weights)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit the model to documents with a ``toxic`` label (0 or 1)."""
    known = labels.where("toxic in (0, 1)").where(~held_out()).select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("_labelled"), "_labelled").limit(SAMPLE_PER_LABEL) for kind in (0, 1)
    ]
    sample = (
        docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS))
        .join(F.broadcast(chosen[0].unionAll(chosen[1])), F.col("doc_id") == F.col("_labelled"))  # 2 * SAMPLE_PER_LABEL rows at most
        .select("toxic", "text").collect()
    )
    toxic, ordinary = (sorted(row.text for row in sample if row.toxic == kind) for kind in (1, 0))
    return fit_model(toxic, ordinary, share)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_score(model: CompressionModel, text: str = "text") -> Column:
    """The score of a text column, from 0 (ordinary) to 1 (toxic)."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        of = model.scorer()
        return pa.array([of(t.as_py() or "") for t in texts], pa.float64())

    return score(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
