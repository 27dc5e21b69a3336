"""Scoring texts with a trigram model kept as an Elias-Fano trie.

Tokens are words (``[^\\x20\\x09-\\x0D]+``, A-Z in lower case) and one end sign per text.  Counts come from all training
documents, and every n-gram of two and three tokens that occurs in them is kept.

The trie has a level per n-gram length, each in memory-mapped files (:mod:`feedlake.llm.elias_fano`):

* words, sorted by hash, with their exact counts;
* pairs, as (context, word), with the share of the context's count that absolute discounting leaves them;
* triples, as (pair that is the context, place of the last word among the successors of the word before it),
  which keeps the keys small.

Beside the pairs and triples lie, per context, a monotone pointer to its first successor and
the share left for the next shorter context.  In a training text something follows every word, if only the end sign, so
these are found by the rank of the word or pair and need no search of their own.  Shares are kept in one byte on a logarithmic scale,
rounded down.  A token's probability is its share plus the left-over times its probability in the
shorter context, down to single words, so the kept and left-over shares of a context sum to one at most.

Defined results: a NULL or empty text is one end sign; without training texts every probability is that of an
unseen word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from feedlake.llm.elias_fano import Level, encode_keys, filesystem, write_arrays
from feedlake.llm.textblocks import SpanHasher, TextBlock, text_blocks
from feedlake.workspace import new_run_dir

DISCOUNT = 0.75
_END = np.uint64(1)
#: N-grams that a task gathers before it passes on their counts.
_HELD = 4_000_000
#: Tokens to a file of pairs or triples, about.
PER_FILE = 3_000_000

_FILES = "level string, first long, n long, path string, context array<long>, kept array<double>"

_RESULT = StructType([
    StructField("n_tokens", LongType()), StructField("n_known", LongType()),
    StructField("base_score", DoubleType()), StructField("score", DoubleType()),
])


def _sequence(block: TextBlock, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Each text's word hashes between two end signs, and the text index of every token."""
    starts, ends, text = block.words()
    words = (hasher(block.data, starts, ends) >> np.uint64(1)) | np.uint64(2)
    cuts = np.searchsorted(text, np.arange(block.n_texts + 1))
    places = np.concatenate([cuts[:-1], cuts[1:]])
    marks = np.concatenate([np.arange(block.n_texts)] * 2)
    order = np.argsort(marks, kind="stable")
    return np.insert(words, places[order], _END), np.insert(text, places[order], marks[order])


def to_byte(share: np.ndarray) -> np.ndarray:
    """Shares between 0 and 1 in eighths of a power of two, rounded down; 255 stands for none."""
    with np.errstate(divide="ignore"):
        return np.clip(np.ceil(-8 * np.log2(share) - 1e-9), 0, 255).astype(np.uint8)


_SHARES = np.append(2.0 ** (-np.arange(255) / 8), 0.0)


@dataclass
class TrieModel:
    """Where the levels lie, and the totals."""

    levels: dict[str, list[tuple[int, int, str]]] = field(default_factory=dict)
    n_tokens: int = 0
    n_words: int = 0

    def level(self, name: str) -> Level:
        """A level, mapped once per process."""
        parts = self.levels.get(name, [])
        key = tuple(parts)
        if _open.get(name, (None,))[0] != key:
            _open[name] = (key, Level(parts))
        return _open[name][1]

    def words(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (-1: unknown) and count of each word."""
        level = self.level("words")
        rank, known = level.find(tokens)
        count = np.zeros(len(tokens), dtype=np.int64)
        count[known] = level.value("n", rank[known])
        return np.where(known, rank, -1), count

    def pairs(self, word: np.ndarray, same: np.ndarray) -> np.ndarray:
        """Rank of the pair that ends at each token, -1 if it never occurred; ``same``: token and its forerunner share a text."""
        rank = np.full(len(word), -1, dtype=np.int64)
        at = np.flatnonzero(same & (word[1:] >= 0) & (word[:-1] >= 0)) + 1
        got, known = self.level("pairs").find(word[at - 1] * self.n_words + word[at])
        rank[at[known]] = got[known]
        return rank

    def triple_keys(self, word: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens that end two known pairs in a row, and their triples' keys."""
        at = np.flatnonzero((pair[1:] >= 0) & (pair[:-1] >= 0)) + 1
        place = pair[at] - self.level("contexts").value("begin", word[at - 1])
        return at, pair[at - 1] * self.n_words + place

    def score(self, tokens: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, log10 of the single-word and of the trigram probability of each token."""
        word, count = self.words(tokens)
        single = (count + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
        pair = self.pairs(word, text[1:] == text[:-1])
        chance = single.copy()
        before = np.flatnonzero((text[1:] == text[:-1]) & (word[:-1] >= 0)) + 1
        chance[before] *= _SHARES[self.level("contexts").value("left", word[before - 1])]
        kept = np.flatnonzero(pair >= 0)
        chance[kept] += _SHARES[self.level("pairs").value("share", pair[kept])]
        after = np.flatnonzero((pair[:-1] >= 0) & (text[1:] == text[:-1])) + 1
        chance[after] *= _SHARES[self.level("pair_contexts").value_of("left", pair[after - 1])]
        at, keys = self.triple_keys(word, pair)
        triple, known = self.level("triples").find(keys)
        chance[at[known]] += _SHARES[self.level("triples").value("share", triple[known])]
        return count, np.log10(single), np.log10(chance)


_open: dict[str, tuple] = {}


def _gathered(docs: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray], passed_on: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """What ``passed_on`` makes of ascending keys and their counts; ``keys`` are made of each block's tokens and text indexes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = SpanHasher(9, fold_case=True), []
        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                held.append(keys(*_sequence(block, hasher)))
                if sum(map(len, held)) > _HELD:
                    yield passed_on(*np.unique(np.concatenate(held), return_counts=True))
                    held = []
        if held:
            yield passed_on(*np.unique(np.concatenate(held), return_counts=True))

    return docs.select("text").mapInArrow(run, schema)


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers in as many bytes each as the largest needs; all lowest bytes come first, which compresses well."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` integers of :func:`pack`."""
    out = np.zeros((n, 8), dtype=np.uint8)
    out[:, : len(packed) // n] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, n).T
    return out.reshape(-1).view("<i8")


_RUN = "part int, size int, first long, steps binary, counts binary"


def runs(key: np.ndarray, n: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Ascending keys and their counts, packed by part; part ``i`` begins with the key ``bounds[i]``."""
    cuts = np.append(np.searchsorted(key, bounds), len(key))
    parts = np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[i], cuts[i + 1]) for i in parts]
    return pa.RecordBatch.from_arrays([
        pa.array(parts, pa.int32()),
        pa.array(np.diff(cuts)[parts], pa.int32()),
        pa.array(key[cuts[parts]], pa.int64()),
        pa.array([pack(np.diff(key[s], prepend=key[s.start])) for s in spans], pa.binary()),
        pa.array([pack(n[s]) for s in spans], pa.binary()),
    ], names=["part", "size", "first", "steps", "counts"])


def merge_runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all runs in ascending order, and the sum of each one's counts."""

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        key, n = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(key, kind="stable")
        key, n = key[order], n[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        return key[starts], np.add.reduceat(n, starts)

    held, size, limit = [], 0, _HELD
    for n, first, steps, counts in zip(*(table.column(c) for c in ("size", "first", "steps", "counts"))):
        n = n.as_py()
        held.append((first.as_py() + np.cumsum(unpack(steps.as_py(), n)), unpack(counts.as_py(), n)))
        size += n
        if size > limit:  # frequent n-grams stand in very many runs
            held = [merged(held)]
            size = len(held[0][0])
            limit = max(_HELD, 2 * size)
    return merged(held)


class TrieBuilder:
    """Builds the levels one after the other; all files lie under ``root`` on shared storage."""

    def __init__(self, docs: DataFrame, root: str):
        self.docs, self.root, self.spark, self.model = docs, root, docs.sparkSession, TrieModel()

    def _table(self, table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{self.root}/{name}_counts")
        return self.spark.read.schema(table.schema).parquet(f"{self.root}/{name}_counts")

    def _level(self, table: DataFrame, name: str, values: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]]) -> None:
        """Write a table in ranges of ``key`` as files of the level ``name``."""
        folder = f"{self.root}/{name}"
        columns = table.columns

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [batch for batch in batches if batch.num_rows]
            if held:
                rows = pa.Table.from_batches(held)
                arrays = {c: rows.column(c).to_numpy() for c in columns}
                path = f"{folder}/{uuid.uuid4().hex}"
                write_arrays(path, {**encode_keys(arrays["key"]), **values(arrays)})
                yield pa.RecordBatch.from_pydict({"first": [int(arrays["key"][0])], "n": [len(rows)], "path": [path]})

        fs, at = filesystem(folder)
        fs.create_dir(at, recursive=True)
        ordered = table.repartitionByRange("key").sortWithinPartitions("key")
        ordered.mapInArrow(write, "first long, n long, path string").write.parquet(f"{self.root}/{name}_files")
        files = self.spark.read.parquet(f"{self.root}/{name}_files").collect()  # one row a file
        self.model.levels = {**self.model.levels, name: sorted((f["first"], f["n"], f["path"]) for f in files)}

    def _grams(self, keys: Callable[[np.ndarray, np.ndarray], np.ndarray], bounds: np.ndarray, names: list[str], arrays: Callable[..., list]) -> DataFrame:
        """Count n-grams and write them as files of the levels ``names``, one file each for every part of ``bounds``.

        ``arrays`` makes each level's keys and the arrays of its file from a part's keys and counts.  The counts reach the
        task that writes them as packed runs and are kept nowhere else.  Returns the files; those of a single level come with
        what is kept of the counts in each context, as a context may go on in the next file.
        """
        folders = [f"{self.root}/{name}" for name in names]
        n_words = self.model.n_words
        for folder in folders:
            fs, at = filesystem(folder)
            fs.create_dir(at, recursive=True)

        def write(table: pa.Table) -> pa.Table:
            key, n = merge_runs(table)
            starts = np.flatnonzero(np.diff(key // n_words, prepend=-1))
            context, kept = key[starts] // n_words, np.add.reduceat(n - DISCOUNT, starts)
            levels = arrays(key, n, context, kept)
            paths = [f"{folder}/{uuid.uuid4().hex}" for folder in folders]
            for path, (rows, values) in zip(paths, levels):
                write_arrays(path, values)
            passed_on = len(context) if len(names) == 1 else 0
            return pa.Table.from_pydict({
                "level": names, "first": [int(rows[0]) for rows, _ in levels], "n": [len(rows) for rows, _ in levels], "path": paths,
                "context": [context[:passed_on]] * len(names), "kept": [kept[:passed_on]] * len(names),
            })

        counted = _gathered(self.docs, keys, lambda key, n: runs(key, n, bounds), _RUN)
        written = counted.groupBy("part").applyInArrow(write, _FILES)
        written.write.parquet(f"{self.root}/{names[0]}_files")
        written = self.spark.read.schema(written.schema).parquet(f"{self.root}/{names[0]}_files")
        files = written.select("level", "first", "n", "path").collect()  # one row a file
        self.model.levels = self.model.levels | {
            name: sorted((f["first"], f["n"], f["path"]) for f in files if f["level"] == name) for name in names
        }
        return written

    def _pair_bounds(self, words: DataFrame) -> np.ndarray:
        """The pair keys with which files begin, so that each stands for about ``PER_FILE`` tokens.

        Words are ranked by hash, so equal ranges of them hold about equally many tokens.  The successors of a word that is
        more frequent than that are split up.
        """
        model = self.model
        n_files = -(-model.n_tokens // PER_FILE)

        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"word": model.words(batch.column("key").to_numpy())[0], "n": batch.column("n")})

        frequent = words.where(F.col("n") > PER_FILE).mapInArrow(rank, "word long, n long").collect()  # fewer rows than files
        begins = [i * model.n_words // n_files * model.n_words for i in range(n_files)]
        for word, n in frequent:
            pieces = -(-n // PER_FILE)
            begins += [word * model.n_words + i * model.n_words // pieces for i in range(pieces + 1)]
        return np.unique(np.array(begins, dtype=np.int64))

    def build(self) -> TrieModel:
        counted = _gathered(
            self.docs, lambda tokens, text: tokens[1:][text[1:] == text[:-1]].astype(np.int64),
            lambda key, n: pa.RecordBatch.from_pydict({"key": key, "n": n}), "key long, n long",
        )
        words = self._table(counted.groupBy("key").agg(F.sum("n").alias("n")), "words")
        self._level(words, "words", lambda rows: {"n": rows["n"]})
        total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        model = self.model = TrieModel(self.model.levels, total, distinct)
        if not total:
            return model

        with_words = TrieModel(model.levels, total, distinct)
        context_counts = lambda word: with_words.level("words").value("n", word)

        def pair_keys(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
            word, _ = with_words.words(tokens)
            at = np.flatnonzero(text[1:] == text[:-1]) + 1
            return word[at - 1] * distinct + word[at]

        files = self._grams(pair_keys, self._pair_bounds(words), ["pairs"], lambda key, n, context, kept: [
            (key, {
                **encode_keys(key), "share": to_byte((n - DISCOUNT) / context_counts(key // distinct)),
                "n": n.astype(np.min_scalar_type(n.max())),
            }),
        ])
        with_pairs = TrieModel(model.levels, total, distinct)
        contexts = files.select(F.inline(F.arrays_zip("context", "kept"))).groupBy(F.col("context").alias("key")).agg(F.sum("kept").alias("kept"))
        self._level(contexts, "contexts", lambda rows: {
            "left": to_byte(1 - rows["kept"] / context_counts(rows["key"])),
            "begin": with_pairs.level("pairs").find(rows["key"] * distinct)[0],
        })
        with_contexts = TrieModel(model.levels, total, distinct)
        pair_counts = lambda pair: with_contexts.level("pairs").value("n", pair)

        def triple_keys(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
            word, _ = with_contexts.words(tokens)
            return with_contexts.triple_keys(word, with_contexts.pairs(word, text[1:] == text[:-1]))[1]

        def left_over(context: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
            # pairs that end a text are no contexts, but take up a byte too, so that a pair's rank gives its place
            pairs = np.arange(context[0], context[-1] + 1)
            left = np.zeros(len(pairs), dtype=np.uint8)
            left[context - context[0]] = to_byte(1 - kept / pair_counts(context))
            return pairs, {"left": left}

        # the triples that go on from one file's pairs make up a file
        pairs_before = np.cumsum([0, *(n for _, n, _ in model.levels["pairs"])])[:-1]
        self._grams(triple_keys, pairs_before * distinct, ["triples", "pair_contexts"], lambda key, n, context, kept: [
            (key, {**encode_keys(key), "share": to_byte((n - DISCOUNT) / pair_counts(key // distinct))}),
            left_over(context, kept),
        ])
        return model


def ngram_scores(model: TrieModel, text: str = "text") -> Column:
    """A struct of ``n_tokens``, ``n_known``, ``base_score`` (single words) and ``score`` (trigrams), both log10."""

    @F.arrow_udf(_RESULT)
    def run(texts: pa.Array) -> pa.Array:
        hasher, out = SpanHasher(9, fold_case=True), [[], [], [], []]
        for _, block in text_blocks(texts):
            tokens, of = _sequence(block, hasher)
            count, single, chance = model.score(tokens, of)
            scored = np.append(False, of[1:] == of[:-1])  # all but the sign in front of each text
            of = of[scored]
            for column, weight in zip(out, (None, count[scored] > 0, single[scored], chance[scored])):
                column.append(np.bincount(of, weights=weight, minlength=block.n_texts))
        kinds = pa.int64(), pa.int64(), pa.float64(), pa.float64()
        columns = [pa.array(np.concatenate(c).astype(k.to_pandas_dtype()) if c else [], k) for c, k in zip(out, kinds)]
        return pa.StructArray.from_arrays(columns, names=_RESULT.names)

    return run(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those whose ``crc32(doc_id) mod 5`` is not 1."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = TrieBuilder(docs.where(~held_out), new_run_dir(spark, "ngram_trie")).build()
    return docs.select("doc_id", held_out.alias("held_out"), ngram_scores(model).alias("ngram_scores")).select(
        "doc_id", "held_out", "ngram_scores.n_tokens", "ngram_scores.n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "ngram_scores.base_score", "ngram_scores.score",
    )
