"""Token alignment on small invented texts, against a plain loop over both tokenizers' output."""

import collections
import glob
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedlake.llm import subword
from feedlake.llm.textblocks import text_blocks
from feedlake.llm.token_alignment import PieceEncoder, align_tokens
from feedlake.workspace import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick brown fox jumps over the lazy dog.",
    "Über  Straßen\n\n läuft\tein Fuchs ",
    "नमस्ते 😀👍🏽 한국어 정말, ﬁne　text\x00",
    "<s> <|endoftext|> <0x0A>",
    "a ▁ that the pieces lose",
    "aaaa" * 400,
    "ﷺ" * 30 + "кириллица",
    None,
    "",
    " ",
]


def with_ends(tokens):
    end, out = 0, []
    for i, data in tokens:
        end += len(data)
        out.append((i, end))
    return out


@pytest.fixture(scope="module")
def expected():
    """Groups and links of each text, from the two libraries token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    level = Tokenizer.from_file(BYTE_LEVEL)
    level.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in signs}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in signs)}
    out = []
    for text in TEXTS:
        a = [(i, bytes(byte_of[c] for c in level.id_to_token(i))) for i in level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [
            (i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
            for i in model.encode(text or "")
        ]
        whole = (" " + (text or "")).encode()
        if not text or not b"".join(d for _, d in a) == whole == b"".join(d for _, d in b):
            out.append(([], [], []))
            continue
        a, b = with_ends(a), with_ends(b)
        groups, start = [], 0
        for end in sorted({e for _, e in a} & {e for _, e in b}):
            groups.append(tuple([i for i, e in side if start < e <= end] for side in (a, b)))
            start = end
        out.append((a, b, groups))
    return out


def test_alignment_matches_a_plain_loop(spark, expected):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    got = {r.doc_id: r for r in align_tokens(docs, BYTE_LEVEL, PIECES, new_run_dir(spark, "test_alignment")).collect()}
    links = [[(x, y) for left, right in groups for x in left for y in right] for _, _, groups in expected]
    held = collections.Counter(pair for of_doc in links for pair in set(of_doc))
    best = collections.defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    assert len(got) == len(TEXTS)
    for i, (a, b, groups) in enumerate(expected):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        counts = [held[pair] for pair in links[i]]
        assert tuple(got[i]) == (
            i, len(a), len(b), len(groups), len(links[i]), sum(held[p] == best[p[0]] for p in links[i]), sum(counts), written
        )


def test_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    twice = spark.createDataFrame([(7, "same text"), (7, "same text"), (None, "same")], schema)
    got = align_tokens(twice, BYTE_LEVEL, PIECES, new_run_dir(spark, "test_alignment"), digest=True).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in got)[1:] == [(7, 5), (7, 5)]
    assert align_tokens(twice.limit(0), BYTE_LEVEL, PIECES, new_run_dir(spark, "test_alignment")).count() == 0


def test_stored_blocks_are_unpacked_a_few_at_a_time(spark):
    root = new_run_dir(spark, "test_alignment")
    docs = spark.range(40).selectExpr("id as doc_id", "concat('made-up text ', id) as text").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # a block for each text
    try:
        assert align_tokens(docs, BYTE_LEVEL, PIECES, root).count() == 40
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    (stored,) = (pq.ParquetFile(path).metadata for path in glob.glob(f"{root}/blocks/*.parquet"))
    assert stored.num_rows == 40 and max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 16


def made_up_words(first, n):
    return next(text_blocks(pa.array([" ".join(f"w{i:x}q" for i in range(first, first + n))])))[1]


@pytest.mark.parametrize("make", [lambda: subword.CachedEncoder(BYTE_LEVEL), lambda: PieceEncoder(PIECES)])
def test_the_cache_stays_small_and_changes_no_ids(make, monkeypatch):
    encoder = make()
    encoder.encode(made_up_words(0, 10))
    tracemalloc.start()
    for first in range(0, 60_000, 10_000):
        encoder.encode(made_up_words(first, 10_000))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60_000 * 80  # bytes a word
    block = made_up_words(55_000, 10_000)
    cached = encoder.encode(block)[0]
    monkeypatch.setattr(subword, "CACHE_ENTRIES", 0)
    assert np.array_equal(cached, encoder.encode(block)[0]) and np.array_equal(cached, make().encode(block)[0])
