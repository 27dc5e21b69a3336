"""Sequence packing on small numbers and invented texts, against trying every packing and the tokenizer itself."""

import os
import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm.sequence_packing import best_fit, least_sequences, pack_lengths, pack_pieces, token_pieces
from feedlake.workspace import new_run_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=None)
def fewest(lengths, size):
    """The fewest sequences, by trying all fillings around the largest piece."""
    if not lengths:
        return 0
    first, *others = lengths
    best = len(lengths)
    for mask in range(1 << len(others)):
        chosen = [n for k, n in enumerate(others) if mask >> k & 1]
        if first + sum(chosen) <= size:
            best = min(best, 1 + fewest(tuple(n for k, n in enumerate(others) if not mask >> k & 1), size))
    return best


def number_packed(packing, counts, size):
    """The number of sequences, after checking that they hold every piece once and none too many."""
    held = {}
    for filling, often in packing:
        assert often > 0 and sum(length * n for length, n in filling) <= size
        for length, n in filling:
            held[length] = held.get(length, 0) + n * often
    assert held == counts
    return sum(often for _, often in packing)


def test_few_pieces_are_packed_as_well_as_possible():
    rng = random.Random(2)
    for _ in range(150):
        size = rng.choice([10, 24, 50])
        lengths = tuple(sorted((rng.randint(1, size) for _ in range(rng.randint(1, 9))), reverse=True))
        counts = {length: lengths.count(length) for length in lengths}
        optimum = fewest(lengths, size)
        assert least_sequences(counts, size) <= optimum
        assert number_packed(pack_lengths(counts, size), counts, size) == optimum


def test_search_beats_best_fit_and_handles_billions_of_pieces():
    counts = {7: 2, 6: 2, 5: 2, 4: 2, 3: 2, 2: 0} | {length: 3 for length in (31, 29, 23, 19, 17, 13, 11)}
    counts = {length: n for length, n in counts.items() if n}
    assert number_packed(pack_lengths(counts, 50), counts, 50) <= number_packed(best_fit(counts, 50), counts, 50)
    many = {length: 10**9 + length for length in range(1, 1025)}
    packed = number_packed(pack_lengths(many, 1024), many, 1024)
    assert packed <= 1.001 * least_sequences(many, 1024)
    assert pack_lengths({}, 1024) == []


TEXTS = [None, "", "a", "a", "word " * 3000, "<|endoftext|> quoted", "Überall 日本 text.\n" * 40, *(f"text {i} " * (i % 90) for i in range(300))]


@pytest.mark.parametrize("size", [64, 1024])
def test_every_id_has_one_place(spark, size):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, place string").repartition(5)
    pieces = token_pieces(docs, TOKENIZER, end_id=2, size=size).withColumn("place", F.lit("own"))
    rows = pack_pieces(pieces, size, new_run_dir(spark, "test_packing")).select("*", "place.*").toPandas()
    plain = Tokenizer.from_file(TOKENIZER)
    for doc_id, parts in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(parts.ids), "<u4").tolist()
        assert ids == [*plain.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 2]
        assert parts.piece.tolist() == list(range(len(parts)))
        assert parts.start.tolist() == [0, *parts.length.cumsum().tolist()[:-1]]
    assert rows.doc_id.nunique() == len(TEXTS) and (rows.length == rows.ids.str.len() // 4).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= size
    assert rows[rows.piece > 0].length.eq(size).all()


def test_repeated_rows_are_packed_each_and_an_empty_table_into_nothing(spark):
    twice = spark.createDataFrame([(1, "same"), (1, "same"), (None, "other")], "doc_id long, text string")
    packed = pack_pieces(token_pieces(twice, TOKENIZER, end_id=2, size=64), 64, new_run_dir(spark, "test_packing"))
    assert sorted(packed.select("place.*").collect()) == [(0, 0), (0, 2), (0, 4)]
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = token_pieces(docs, TOKENIZER, end_id=2, size=64)
    assert pack_pieces(pieces, 64, new_run_dir(spark, "test_packing")).count() == 0
