"""All stages in a row over a small invented corpus with odd rows and clashing column names."""

import os
import random

import corpus_pipeline

LINE = "This invented notice stands at the end of many pages."
SCHEMA = "doc_id long, text string, lang string, n_chars int, line_dedup string, contamination string, pieces string, row string, text_crc int"


def made_up_texts():
    rng = random.Random(7)
    words = [a + b for a in ("ba", "ko", "mi", "tu", "lo") for b in ("la", "ren", "sto", "xa", "nu")]
    texts = {i: " ".join(rng.choices(words, k=80)) for i in range(20)}
    texts |= {i: f"{texts[i]}\n{LINE}" for i in range(4)}
    texts[20] = texts[5]  # an exact copy
    texts[21] = texts[6] + " end"  # a near copy
    texts[22] = "before " + " ".join(f"quiz{k}" for k in range(12)) + " after"  # quotes the benchmark
    return texts | {23: None, 24: ""}


def test_stages_keep_clean_rows_and_their_columns(spark, tmp_dir):
    texts = made_up_texts()
    rows = [(i, t, "en", len(t or ""), f"l{i}", f"c{i}", f"p{i}", f"r{i}", i) for i, t in texts.items()]
    rows += [rows[7], (8, "another text under the same id", "en", 30, "l8", "c8", "p8", "r8", 8), (None, "without an id", None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_dir, "labels.parquet"))
    item = [("q1", " ".join(f"quiz{k}" for k in range(12)))]
    spark.createDataFrame(item, "item_id string, text string").write.parquet(os.path.join(tmp_dir, "benchmark.parquet"))
    out = corpus_pipeline.run(spark, tmp_dir).collect()
    ids = sorted((r.doc_id is not None, r.doc_id or 0) for r in out)
    assert ids == [(False, 0), *((True, i) for i in sorted([*range(20), 8, 23, 24]))]
    for r in out:
        assert r.doc_id is None or (r.line_dedup, r.contamination, r["own pieces"], r.row, r.text_crc) == (
            f"l{r.doc_id}", f"c{r.doc_id}", f"p{r.doc_id}", f"r{r.doc_id}", r.doc_id
        )
        assert r.text is None or r.n_chars == len(r.text)
        assert (r.pieces is None) == (r.text is None)
    assert sum(LINE in (r.text or "") for r in out) == 1
