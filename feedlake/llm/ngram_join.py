"""Joining documents whose sets of word n-grams are alike, through a token-group matrix.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at least
``similarity``.  The join finds every link that can change which documents are connected:

1. Documents with equal sets are one *class*, spoken for by its smallest ``doc_id``.
2. All shingles have one fixed order in which widespread ones come last.  If two sets are similar
   enough, the first fifth of each (and a little more) shares a known number of shingles,
   so only those are compared: a passage that many documents quote brings no pairs.  Each of these shingles
   carries its *reach*, which tells for any two set sizes whether a match on it can still lead to a link, so
   copies that strayed too far from their original don't meet each other on what they kept of it.
3. Of the classes that have a shingle in common there, the one with the fewest shingles of its own is the
   likeliest original.  Classes that share enough with it are checked exactly, and those that link
   form *groups* of similar documents.
4. The *matrix* holds each group's token union as (token, group) rows, so thousands of near copies
   are one row.  A class's overlap with another group's union bounds its overlap with every member;
   only groups that reach the bound are opened, and their members checked exactly.  A document without a group
   is its own union, whose overlap is counted already and needs no opening.

Members of one group are connected already and aren't compared with each other, so the result tells which
documents belong together, but not how many links each of them has.

Words are runs of ``[^\\x20\\x09-\\x0D]`` with A-Z in lower case.  A text with fewer than five is one
shingle.  Defined results: NULL, empty and wordless texts have no shingles and no links; rows
that share a ``doc_id`` are one document, linked with all that any of its texts links with; a NULL
``doc_id`` has no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from feedlake.llm.components import connected_components
from feedlake.llm.textblocks import SpanHasher, TextBlock, mix, text_blocks, word_windows
from feedlake.workspace import new_run_dir

SHINGLE_WORDS = 5
#: A shingle that tasks met again more often than this counts as widespread.  The value only moves work, never results.
WIDESPREAD = 8
#: Shingles that a task gathers before it counts them.
_HELD = 4_000_000
#: One in this many shingles of a set must be shared among the first ones.
_SHARED = 50
_MAX_BITS = 1 << 26


class ShingleSets:
    """The distinct shingle hashes of each text of a block, ascending."""

    def __init__(self, block: TextBlock, hasher: SpanHasher):
        starts, ends, text = block.words()
        words = hasher(block.data, starts, ends)
        counts = np.bincount(text, minlength=block.n_texts)
        found = [word_windows(words, text, SHINGLE_WORDS)[:2]]
        for size in range(1, SHINGLE_WORDS):
            few = counts[text] == size
            whole, of, _ = word_windows(words[few], text[few], size)
            found.append((mix(whole + np.uint64(size)), of))
        tokens, texts = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((tokens, texts))
        tokens, texts = tokens[order], texts[order]
        first = np.ones(len(tokens), dtype=bool)
        first[1:] = (tokens[1:] != tokens[:-1]) | (texts[1:] != texts[:-1])
        self.tokens, self.texts = tokens[first], texts[first]
        self.sizes = np.bincount(self.texts, minlength=block.n_texts)
        self.cuts = np.concatenate([[0], np.cumsum(self.sizes)])

    def leading(self, length: np.ndarray, widespread: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions and places of each text's first ``length`` tokens, widespread ones last; and how many others each text has."""
        shift = np.uint64(64 - (len(widespread) * 64).bit_length() + 1)
        cell = (mix(self.tokens) >> shift).astype(np.int64)
        late = (widespread[cell >> 6] >> (cell & 63).astype(np.uint64)) & np.uint64(1)
        place = np.empty(len(late), dtype=np.int64)
        place[np.lexsort((self.tokens, late, self.texts))] = np.arange(len(late))
        place -= self.cuts[self.texts]
        at = np.flatnonzero(place < length[self.texts])
        return at, place[at], np.bincount(self.texts[late == 0], minlength=len(self.sizes))


def _over_sets(docs: DataFrame, rows: Callable[[ShingleSets, pa.Array], dict], schema: str) -> DataFrame:
    """Apply a function of (shingle sets, their doc_ids) to all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(3, fold_case=True)
        for batch in batches:
            for row, block in text_blocks(batch.column("text")):
                yield pa.RecordBatch.from_pydict(rows(ShingleSets(block, hasher), batch.column("doc_id").slice(row, block.n_texts)))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _first_part(n: np.ndarray, percent: int) -> np.ndarray:
    """How many leading shingles of a set of ``n`` to compare: all but the smallest overlap of a link, plus as many as must be shared."""
    return n + (n * -percent // 100) + n // _SHARED + 1


def _reach(place: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """What the shingle at ``place`` of a set of ``n`` allows: a match on it counts only with sets of ``reach / percent`` shingles at most.

    Sets of ``n`` and ``m`` link if they share ``percent * (n + m) / (100 + percent)`` shingles.  A match at
    ``place`` leaves ``n - place`` of them at most, besides the few matches before it.
    """
    return (100 + percent) * (n - place + n // _SHARED) - percent * n


class NgramJoin:
    """The steps of the join; all intermediate tables lie under ``root`` on shared storage."""

    def __init__(self, docs: DataFrame, root: str, percent: int = 80):
        self.docs, self.root, self.percent, self.spark = docs, root, percent, docs.sparkSession

    def _store(self, table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.root}/{name}")

    def classes(self) -> DataFrame:
        """Per document its ``n_shingles`` and ``leader``, the smallest document with an equal set."""

        def digest(sets: ShingleSets, ids: pa.Array) -> dict:
            sums = []
            for salt in (1, 2):
                running = np.zeros(len(sets.tokens) + 1, dtype=np.uint64)
                np.cumsum(mix(sets.tokens + np.uint64(salt)), out=running[1:])
                sums.append((running[sets.cuts[1:]] - running[sets.cuts[:-1]]).view(np.int64))
            return {"doc_id": ids, "n_shingles": sets.sizes, "high": sums[0], "low": sums[1]}

        sets = self._store(_over_sets(self.docs, digest, "doc_id long, n_shingles long, high long, low long"), "sets")
        key = ["n_shingles", "high", "low"]
        leaders = sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("leader"))
        return self._store(sets.join(leaders, key, "left").select("doc_id", "n_shingles", "leader"), "classes")

    def widespread(self) -> np.ndarray:
        """A bit table of the shingles that many documents hold.

        A task counts the shingles of all its documents and passes on those it met more than once, so
        the many that stand in one document only are never shuffled.
        """

        def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
            token, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"token": token[n > 1].view(np.int64), "n": n[n > 1]})

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, held = SpanHasher(3, fold_case=True), []
            for batch in batches:
                for _, block in text_blocks(batch.column("text")):
                    held.append(ShingleSets(block, hasher).tokens)
                    if sum(map(len, held)) > _HELD:
                        yield repeated(held)
                        held = []
            if held:
                yield repeated(held)

        counts = self.docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
        many = self._store(counts.where(F.col("n") > WIDESPREAD).select("token"), "widespread")
        size = min(_MAX_BITS, max(1 << 12, 1 << (16 * many.count()).bit_length()))
        shift = 64 - size.bit_length() + 1

        def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell = mix(batch.column("token").to_numpy().view(np.uint64)) >> np.uint64(shift)
                bit = np.uint64(1) << (cell & np.uint64(63))
                yield pa.RecordBatch.from_pydict({"word": (cell >> np.uint64(6)).astype(np.int64), "bits": bit.view(np.int64)})

        table = np.zeros(size // 64, dtype=np.uint64)
        words = many.mapInArrow(cells, "word long, bits long").groupBy("word").agg(F.bit_or("bits")).collect()  # _MAX_BITS / 64 rows at most
        for word, bits in words:
            table[word] = np.int64(bits).view(np.uint64)
        return table

    def postings(self, classes: DataFrame) -> DataFrame:
        """The first tokens of each class that another class has there too.

        ``doc`` speaks for the class, ``n`` is its set size, ``reach`` bounds the sets with which a match counts,
        and ``own`` is the share of its shingles, in thousandths, that aren't widespread.
        """
        late = self.spark.sparkContext.broadcast(self.widespread())  # 8 MB at most
        percent = self.percent

        def first(sets: ShingleSets, ids: pa.Array) -> dict:
            at, place, own = sets.leading(_first_part(sets.sizes, percent), late.value)
            n = sets.sizes[sets.texts[at]]
            return {
                "token": sets.tokens[at].view(np.int64),
                "doc": ids.take(pa.array(sets.texts[at])),
                "n": n.astype(np.int32),
                "reach": _reach(place, n, percent),
                "own": (1000 * own // np.maximum(sets.sizes, 1))[sets.texts[at]].astype(np.int32),
            }

        tokens = _over_sets(self.docs, first, "token long, doc long, n int, reach long, own int")
        shared = tokens.groupBy("token").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("token")
        leaders = classes.where("leader = doc_id").select(F.col("leader").alias("doc")).distinct()
        return self._store(tokens.join(shared, "token", "left_semi").join(leaders, "doc", "left_semi").distinct(), "postings")

    def _enough(self, n: str) -> Column:
        """First tokens that a set of ``n`` shares with any set it links with, at least."""
        return F.floor(F.ceil(F.col(n) * self.percent / 100) / _SHARED) + 1

    def _alike(self, a: str, b: str) -> Column:
        """Whether two set sizes allow a link."""
        return F.least(a, b) * 100 >= F.greatest(a, b) * self.percent

    def _meet(self, n: str, reach: str, other_n: str, other_reach: str) -> Column:
        """Whether a match on a shared shingle can lead to a link, by the reach that it has in both sets."""
        return (F.col(reach) >= F.col(other_n) * self.percent) & (F.col(other_reach) >= F.col(n) * self.percent)

    def check(self, pairs: DataFrame, name: str) -> DataFrame:
        """Those of the pairs (``a``, ``b``) that link, by their whole sets."""
        pairs = self._store(pairs, f"{name}_pairs")
        wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

        def whole(sets: ShingleSets, ids: pa.Array) -> dict:
            tokens = sets.tokens.astype("<u8")
            return {"doc": ids, "tokens": [tokens[a:b].tobytes() for a, b in zip(sets.cuts[:-1], sets.cuts[1:])]}

        sets = self._store(_over_sets(self.docs.join(self._store(wanted, f"{name}_wanted"), "doc_id", "left_semi"), whole, "doc long, tokens binary"), f"{name}_sets")
        percent = self.percent

        @F.arrow_udf(BooleanType())
        def links(left: pa.Array, right: pa.Array) -> pa.Array:
            out = []
            for a, b in zip(left, right):
                a, b = np.frombuffer(a.as_py(), "<u8"), np.frombuffer(b.as_py(), "<u8")
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * both >= percent * (len(a) + len(b) - both) and both > 0)
            return pa.array(out, pa.bool_())

        joined = (
            pairs.join(sets.select(F.col("doc").alias("a"), F.col("tokens").alias("left")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("tokens").alias("right")), "b")
        )
        return self._store(joined.where(links("left", "right")).select("a", "b").distinct(), f"{name}_links")

    def components(self) -> DataFrame:
        """Per document ``n_shingles`` and ``component_id``, the smallest document reachable by links."""
        classes = self.classes()
        postings = self.postings(classes)
        lowest = postings.groupBy("token").agg(F.min(F.struct("own", "doc", "n", "reach")).alias("low"))
        near = (
            postings.join(lowest, "token").where((F.col("doc") != F.col("low.doc")) & self._alike("n", "low.n"))
            .where(self._meet("n", "reach", "low.n", "low.reach"))
            .groupBy(F.col("doc").alias("a"), F.col("low.doc").alias("b"), "n").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= self._enough("n")).select("a", "b")
        )
        links = self.check(near, "near")
        groups = connected_components(links, f"{self.root}/groups")

        grouped = self._store(
            postings.join(groups, F.col("doc") == F.col("node"), "left")
            .select("token", "doc", "n", "reach", F.coalesce("component", "doc").alias("group"), F.col("component").isNull().alias("single")),
            "grouped",
        )
        matrix = grouped.groupBy("token", "group").agg(
            F.min("n").alias("smallest"), F.max("reach").alias("widest"), F.bool_and("single").alias("single")
        )
        several = matrix.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
        matrix = self._store(matrix.join(several, "token", "left_semi"), "matrix")
        asking = grouped.select("token", "doc", "n", "reach", F.col("group").alias("own"))
        open_groups = (
            asking.join(matrix, (asking["token"] == matrix["token"]) & (F.col("own") != F.col("group")) & self._meet("n", "reach", "smallest", "widest"))
            .groupBy("doc", "n", "group").agg(F.count(F.lit(1)).alias("shared"), F.min("smallest").alias("smallest"), F.bool_and("single").alias("single"))
            .where(F.col("shared") >= self._enough("n")).select("doc", "n", "group", "smallest", "single")
        )
        open_groups = self._store(open_groups, "open_groups")
        singles = open_groups.where(F.col("single") & (F.col("doc") > F.col("group")) & self._alike("n", "smallest")).select(
            F.col("doc").alias("a"), F.col("group").alias("b")
        )
        open_groups = open_groups.where(~F.col("single")).select("doc", "group")
        members = grouped.select("token", F.col("doc").alias("member"), F.col("n").alias("member_n"), F.col("reach").alias("member_reach"), "group")
        rest = (
            asking.join(open_groups, "doc").join(members, ["token", "group"])
            .where((F.col("doc") > F.col("member")) & self._alike("n", "member_n"))
            .where(self._meet("n", "reach", "member_n", "member_reach"))
            .groupBy("doc", "n", "member").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= self._enough("n"))
            .select(F.col("doc").alias("a"), F.col("member").alias("b"))
        )
        equal = classes.where("leader < doc_id").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
        groups = connected_components(
            links.union(self.check(rest.union(singles), "rest")).union(equal), f"{self.root}/components"
        )
        return classes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
        )


def similar_documents(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``."""
    return NgramJoin(docs, new_run_dir(spark, "ngram_join"), percent).components()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
