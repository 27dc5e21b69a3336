"""From raw documents to training pieces: the corpus operators in a row.

``run(spark, data_dir)`` takes the ``documents`` table of a data folder through every stage.  Each stage
reads what the one before it wrote, so a failure repeats one stage at most.  All but the last
return the columns of ``documents``; ``n_chars`` follows the text.

Further columns keep their values, whatever their names.  Rows that share a ``doc_id`` are one document to
the operators: they stay or go together, and of equal ones among them one row stays.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontamination import find_contamination
from feedlake.llm.line_dedup import dedup_lines
from feedlake.llm.merge_dropout import encode_pieces
from feedlake.llm.ngram_join import similar_documents
from feedlake.llm.toxicity import toxicity_score, train_toxicity
from feedlake.workspace import new_run_dir


def _make_room(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """Rename columns of ``docs`` whose ``names`` an operator needs; also returns all columns under their own names."""
    taken = {name: f"own {name}" for name in names if name in docs.columns}
    while set(taken.values()) & set(docs.columns):
        taken = {name: f"own {other}" for name, other in taken.items()}
    return docs.withColumnsRenamed(taken), [F.col(f"`{taken.get(c, c)}`").alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity_score(model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that three or more of them hold; the last one keeps them."""
    kinds = dict(docs.dtypes)
    room, columns = _make_room(docs, "line_dedup")
    out = dedup_lines(spark, room).select(*columns)
    return out.withColumn("n_chars", F.length("text").cast(kinds["n_chars"])) if "n_chars" in kinds else out


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The smallest ``doc_id`` of each group of similar documents; rows without one stay, once per text."""
    gone = similar_documents(spark, docs).where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti")
    row = F.struct(F.col("doc_id"), F.md5("text"))
    once = next(name for name in ("row", *(f"row {i}" for i in range(len(docs.columns)))) if name not in docs.columns)
    return kept.withColumn(once, row).dropDuplicates([once]).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no ten words in a row of any benchmark item."""
    room, columns = _make_room(docs, "contamination")
    found = find_contamination(spark, room, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where("contamination.n_hit = 0").select(*columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids as ``pieces``; a column of that name is kept as ``own pieces``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return _make_room(docs, "pieces")[0].withColumn("pieces", encode_pieces(model)["pieces"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    root = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
