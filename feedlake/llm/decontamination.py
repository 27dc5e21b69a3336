"""Finding benchmark passages in training documents with a positional inverted index.

The index is a table of postings: (term, document, position) for every word of the documents
that also occurs in a benchmark item.  A passage is looked up from its rarest words: each
word's list of positions is shifted by the word's place in the passage, and where the
lists of the two rarest words meet, the passage can begin.  These few places are then
compared with the document's own words.

Words are runs of ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]`` after A-Z were put in lower case.  A window
is ``size`` consecutive words of an item; an item with fewer is one window.  Everything runs as
DataFrame expressions.

Defined results: NULL, empty and wordless texts have no words, match nothing and are not
contaminated; rows alike in ``doc_id`` and text get the same result each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.workspace import new_run_dir

WINDOW = 10
#: A benchmark table of at most this many distinct rows is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def _fold(word: Column) -> Column:
    """A-Z in lower case and nothing else; the built-in lower() serves words that are all ASCII."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def _pieces(text: str) -> Column:
    """The words of a text as written; the first and last may be empty."""
    return F.split(F.coalesce(F.col(text), F.lit("")), _GAPS)


def _doc_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: ``phrase`` (hash), ``terms`` and the ``items`` that hold them."""
    words = items.select("item_id", F.filter(_pieces("text"), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    starts = words.select(
        "item_id",
        F.transform("words", _fold).alias("words"),
        F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))).alias("start"),
    )
    return (
        starts.select("item_id", F.slice("words", F.col("start"), size).alias("terms"))
        .groupBy("terms").agg(F.collect_set("item_id").alias("items"))
        .select(F.xxhash64(F.array_join("terms", " ")).alias("phrase"), "terms", "items")
    )


def build_index(docs: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Store the postings of ``terms`` (column ``term``) in ``docs`` under ``path``."""
    spread = docs.select(_doc_key().alias("doc_key"), F.posexplode(_pieces("text")).alias("position", "word"))
    postings = spread.select("doc_key", "position", _fold(F.col("word")).alias("term")).join(_small(terms), "term")
    postings.select(F.xxhash64("term").alias("term"), "doc_key", "position").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def phrase_starts(index: DataFrame, windows: DataFrame, path: str, rarest: int = 2) -> DataFrame:
    """Where in which document all of a window's ``rarest`` terms stand at their places.

    ``path`` takes the looked-up terms, the second-smallest table involved.
    """
    placed = windows.select("phrase", F.size("terms").alias("n_terms"), "items", F.posexplode("terms").alias("place", "term"))
    placed = placed.withColumn("term", F.xxhash64("term"))
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = (
        placed.join(counts, "term", "left")  # a term that no document holds is the rarest of all
        .groupBy("phrase", "n_terms", "items")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term"))), 1, rarest).alias("asked"))
        .select("phrase", "n_terms", "items", F.size("asked").alias("n_asked"), F.posexplode("asked").alias("turn", "asked"))
        .select("phrase", "n_terms", "items", F.expr("shiftleft(1, n_asked) - 1").alias("all_met"), F.expr("shiftleft(1, turn)").alias("met"), "asked.*")
    )
    ranked.write.parquet(path)
    asked = index.sparkSession.read.parquet(path)
    return (
        index.join(_small(asked), "term")
        .select("doc_key", "phrase", "n_terms", "items", "all_met", "met", (F.col("position") - F.col("place")).alias("start"))
        .where("start >= 0")
        .groupBy("doc_key", "phrase", "n_terms", "items", "all_met", "start")
        .agg(F.bit_or("met").alias("met"))
        .where("met = all_met")
        .select("doc_key", "phrase", "n_terms", "items", "start")
    )


def find_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with a struct ``contamination``: ``n_words``, ``n_hit`` (words inside a window that occurs) and ``items``.

    An own column named ``contamination`` is replaced; all others keep their values.
    """
    root = new_run_dir(spark, "positional_index")
    item_windows(items, size).write.parquet(f"{root}/windows")
    windows = spark.read.parquet(f"{root}/windows")
    windows.select(F.explode("terms").alias("term")).distinct().write.parquet(f"{root}/terms")
    index = build_index(docs, spark.read.parquet(f"{root}/terms"), f"{root}/postings")
    places = (
        phrase_starts(index, windows, f"{root}/asked")
        .groupBy(F.col("doc_key").alias("_doc_key"))
        .agg(F.collect_list(F.struct("start", "n_terms", "phrase", "items")).alias("_places"))
    )
    own = [F.col(f"`{c}`") for c in docs.columns if c != "contamination"]
    joined = docs.join(places, _doc_key() == F.col("_doc_key"), "left").select(*own, "_places", _pieces("text").alias("_words"))
    n_words = F.size("_words") - (F.element_at("_words", 1) == "").cast("int") - (
        (F.size("_words") > 1) & (F.element_at("_words", -1) == "")
    ).cast("int")
    found = F.array_sort(
        F.filter(
            F.coalesce("_places", F.array()),
            lambda p: F.xxhash64(F.array_join(F.transform(F.slice("_words", p["start"] + 1, p["n_terms"]), _fold), " ")) == p["phrase"],
        )
    )
    covered = F.aggregate(
        "_found",
        F.struct(F.lit(0).alias("stop"), F.lit(0).alias("n")),
        lambda seen, p: F.struct(
            F.greatest(seen["stop"], p["start"] + p["n_terms"]).alias("stop"),
            (seen["n"] + F.greatest(F.lit(0), p["start"] + p["n_terms"] - F.greatest(seen["stop"], p["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    return joined.select(*own, n_words.alias("_n_words"), found.alias("_found")).select(
        *own,
        F.struct(
            F.col("_n_words").cast("long").alias("n_words"),
            covered.cast("long").alias("n_hit"),
            F.array_distinct(F.flatten(F.col("_found.items"))).alias("items"),
        ).alias("contamination"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and which items those are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    names = F.array_sort(F.transform("contamination.items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )
