"""Reading objects that hold one JSON array each, a large one in many tasks.

A JSON document has no line breaks to split at, but Spark's text reader takes any separator.
Split at ``{``, an array of flat objects comes apart into its records.  A ``{`` inside a string cuts
a record in two; the quotes tell: a piece with an odd number of them ends inside a string, and what
follows belongs to the same record.  The quotes of each block of a file are counted first, so
every task knows whether its block begins inside a string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.functions.json_text import STRICT, quote_numbers
from feedlake.schemas import RAW_RECORD

_OPENING = re.compile(r"\s*\[\s*(\]\s*)?")
#: What a task makes of its pieces: whole records, and the parts of records that cross from one block into another.
_WHOLE, _CONTINUED, _BEGUN = 0, 1, 2
_JOINED = pa.schema([("path", pa.string()), ("block", pa.int64()), ("part", pa.int32()), ("text", pa.string())])


def _joined_pieces(begin_inside: set[tuple[str, int]]):
    """Join the pieces of each record within a block."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, inside, earlier = None, [], False, False
        for batch in batches:
            rows: list[tuple] = []
            for path, block, odd, value in zip(*(column.to_pylist() for column in batch.columns)):
                if (path, block) != here:
                    if held:
                        rows.append((*here, _CONTINUED if earlier else _BEGUN, "{".join(held)))
                    here, held = (path, block), []
                    inside = earlier = here in begin_inside
                    if block == 0:
                        if not _OPENING.fullmatch(value):
                            raise ValueError(f"{path} does not hold a JSON array of objects")
                        continue
                held.append(value)
                inside ^= odd
                if not inside:
                    rows.append((path, block, _CONTINUED if earlier else _WHOLE, "{".join(held)))
                    held, earlier = [], False
            yield pa.RecordBatch.from_pylist([dict(zip(_JOINED.names, row)) for row in rows], _JOINED)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(_JOINED.names, (*here, _CONTINUED if earlier else _BEGUN, "{".join(held))))], _JOINED)

    return join


def _pieces(spark: SparkSession, paths: list[str]) -> DataFrame:
    odd = F.length(F.regexp_replace("value", r'\\.|[^"]', "")) % 2 == 1
    place = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")
    return spark.read.option("lineSep", "{").text(paths).select(*place, odd.alias("odd"), "value")


def blocks_inside_strings(spark: SparkSession, paths: list[str]) -> set[tuple[str, int]]:
    """The blocks of these objects (path and first byte) that begin inside a string; usually none."""
    blocks = _pieces(spark, paths).groupBy("path", "block").agg(F.sum(F.col("odd").cast("long")).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block")) - F.col("n")
    return {(b.path, b.block) for b in blocks.withColumn("before", before).where("before % 2 = 1").collect()}


def scan_json_arrays(spark: SparkSession, paths: list[str], begin_inside: set[tuple[str, int]] | None = None) -> DataFrame:
    """The records of JSON array objects: the object's ``path`` and the raw fields as text, numbers as written.

    Elements must be objects without nested ones.  Malformed text fails the job.  Whoever reads many objects one by
    one can find their :func:`blocks_inside_strings` for all at once and pass them as ``begin_inside``.
    """
    if begin_inside is None:
        begin_inside = blocks_inside_strings(spark, paths)
    joined = _pieces(spark, paths).mapInArrow(_joined_pieces(begin_inside), "path string, block long, part int, text string")
    records = joined.where(F.col("part") == _WHOLE).select("path", "text")
    if begin_inside:  # the few records that cross into these blocks
        in_file = Window.partitionBy("path").orderBy("block", "part")
        crossing = (
            joined.where(F.col("part") != _WHOLE)
            .withColumn("record", F.count(F.when(F.col("part") == _BEGUN, 1)).over(in_file))
            .groupBy("path", "record")
            .agg(F.sort_array(F.collect_list(F.struct("block", "part", "text"))).alias("parts"))
        )
        records = records.unionByName(crossing.select("path", F.array_join("parts.text", "{").alias("text")))
    text = F.concat(F.lit("{"), F.rtrim("text", F.lit(" \t\r\n,]")))
    record = F.from_json(quote_numbers(text), RAW_RECORD, {"mode": "FAILFAST", **STRICT})
    return records.select("path", record.alias("record")).select("path", "record.*")
