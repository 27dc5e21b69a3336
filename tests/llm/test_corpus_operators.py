"""The corpus operators on small rows made up for the tests, against plain Python versions of the same rules."""

import collections
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from feedlake.llm import decontamination, line_dedup, line_quality, merge_dropout, ngram_join, ngram_model
from feedlake.llm import sharding, site_quality, token_files, toxicity
from feedlake.llm.components import connected_components
from feedlake.llm.cuckoo import CuckooFilter
from feedlake.llm.elias_fano import Level, encode_keys, find_keys
from feedlake.llm.textblocks import text_blocks
from feedlake.workspace import new_run_dir

SCHEMA = "doc_id long, text string, placement string, contamination string, line_dedup string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))


def made_up_rows():
    """Invented texts: copies, near copies, repeated lines, odd spacing, empty and missing ones."""
    rng = random.Random(4)
    vocabulary = [a + b for a in ("ba", "ko", "Mi", "tu", "é") for b in ("la", "ren", "sto", "x.", "ñu")]
    line = "This made-up line stands in many texts."
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " more", texts[1].replace("ko", "KO"), line, f"{line}\n{texts[2]}", f"  {line.upper()}\t\nb\n{line}"]
    texts += [None, "", " \n\t", "one", "a b c d", "A b C d", "x" * 70_000, "\n\n", " ".join(["same"] * 300)]
    return [(i, text, "own", "own", "own") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def test_cuckoo_filter_keeps_inserted_and_forgets_deleted_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 30_000, dtype=np.uint64))
    one = CuckooFilter.for_keys(len(keys))
    assert not len(one.insert(keys))
    one = CuckooFilter.from_bytes(one.to_bytes())
    assert one.contains(keys).all()
    assert one.contains(keys + np.uint64(1)).mean() < 0.01
    one.delete(keys[:500])
    assert one.contains(keys[500:]).all() and one.contains(keys[:500]).mean() < 0.02


def test_line_dedup_matches_counting_lines(spark, docs, rows, empty):
    key = lambda line: line.encode().strip().lower().decode()
    held = collections.defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    got = {r.doc_id: r for r in line_dedup.dedup_lines(spark, docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        assert got[i].text == (None if text is None else "\n".join(kept))
        assert (got[i].line_dedup.n_lines, got[i].line_dedup.n_dropped) == (len(lines), len(lines) - len(kept))
        assert got[i].placement == "own"
    assert line_dedup.dedup_lines(spark, empty).count() == 0


def test_line_lookups_stay_small_however_many_lines_are_asked(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_LOOKUP", 100)
    shared = "a made-up line that all texts share"
    docs = spark.createDataFrame([(i, f"a made-up line that stands alone: {i}\n{shared}") for i in range(2000)], "doc_id long, text string")
    index = line_dedup.LineIndex(spark, new_run_dir(spark, "test_lines"))
    index.insert(docs)
    keys, filters = index._lookups(line_dedup.keyed_lines(docs, 20).select("key_hi", "key_lo").distinct())
    sizes = [r["count"] for r in keys.groupBy("shard", "piece").count().collect()]
    assert sum(sizes) == 2001 and max(sizes) < 200 and filters.count() == len(sizes)
    assert {r.doc_id: r.line_dedup.n_dropped for r in index.clean(docs).collect()} == {i: int(i < 1999) for i in range(2000)}


def test_deleting_documents_reverses_line_dedup(spark, docs):
    index = line_dedup.LineIndex(spark, new_run_dir(spark, "test_lines"))
    line = "a made-up line that returns when others leave"
    more = spark.createDataFrame([(900 + i, line) for i in range(4)], "doc_id long, text string")
    index.insert(docs)
    assert index.drops(more).count() == 0
    index.insert(more)
    assert {r.doc_id for r in index.drops(more).collect()} == {900, 901, 902}
    index.delete(more.where("doc_id >= 902").select("doc_id"))
    assert index.drops(more).count() == 0


def test_deleting_from_stacked_filters_loses_no_other_line(spark):
    numbered = lambda ids, lines: spark.createDataFrame(
        [(i, "\n".join(f"a made-up line with the number {n}" for n in lines)) for i in ids], "doc_id long, text string"
    )
    index = line_dedup.LineIndex(spark, new_run_dir(spark, "test_lines"))
    index.insert(numbered(range(3), range(100)))
    index.insert(numbered(range(10, 13), range(100, 600)))
    assert index.filters().where("size(filter) > 1").count() == 1
    index.delete(spark.range(10, 13).toDF("doc_id"))
    assert index.filters().where("size(filter) > 1").isEmpty()
    assert index.drops(numbered([1], range(600))).selectExpr("size(lines)").first()[0] == 100


def test_histogram_sort_balances_bytes_and_numbers_slots(spark, docs, rows, empty):
    hot = spark.createDataFrame([(1000 + i, "a made-up text that a third of all rows share") for i in range(3000)], "doc_id long, text string")
    varied = spark.createDataFrame([(5000 + i, f"text {i} " * (i % 7)) for i in range(6000)], "doc_id long, text string")
    placed = sharding.histogram_sort(spark, hot.union(varied), 8).select("doc_id", "placement.*").toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 9000 and len(sizes) == 8 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    odd = sharding.histogram_sort(spark, docs.union(docs), 3).select("doc_id", "placement.*").toPandas()
    assert len(odd) == 2 * len(rows) and odd.set_index("doc_id")["size"].to_dict() == {i: len((t or "").encode()) + 1 for i, t, *_ in rows}
    assert sharding.histogram_sort(spark, empty, 8).count() == 0


@pytest.mark.parametrize("width", [1, 7, 13, 16, 17, 32])
def test_ids_survive_packing(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 999, dtype=np.uint64).astype("<u4")
    data = token_files.pack_ids(ids, width)
    assert len(data) == (999 * width + 7) // 8
    assert (token_files.unpack_ids(data, 999, width) == ids).all()
    assert (token_files.unpack_ids(data, 100, width, first=33) == ids[33:133]).all()


def test_token_files_hold_the_tokenizers_ids(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    extra = spark.createDataFrame([(500, "don't  stop  now <|endoftext|> I'll\r\n 　x 12ab ×"), (None, "no id")], "doc_id long, text string")
    root = new_run_dir(spark, "test_ids")
    token_files.write_packed(docs.select("doc_id", "text").union(extra), root, path, end_id=0)
    got = sorted(token_files.read_packed(spark, root).collect(), key=lambda r: r.start)
    texts = [(None, "no id"), *((i, t) for i, t, *_ in rows), (500, extra.first().text)]
    start = 0
    for row, (doc_id, text) in zip(got, texts, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    nothing = new_run_dir(spark, "test_ids")
    token_files.write_packed(empty, nothing, path, end_id=0)
    assert token_files.read_packed(spark, nothing).count() == 0


def test_merge_dropout_is_lossless_varied_and_exact_without_dropout(spark, docs, rows, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    model = merge_dropout.piece_model(path)
    texts = [t for _, t, *_ in rows if t and len(t) < 5000] + ["aaaa  aaa", " 日本 é\x00\n😀"]
    for first, block in text_blocks(pa.array(texts)):
        for i, ids in enumerate(model.encode(block, 0, 0.0), first):
            assert ids.tolist() == plain.encode(texts[i])
    one, again, other = (
        {r.doc_id: r.e for r in docs.select("doc_id", merge_dropout.encode_pieces(path, seed, 0.2).alias("e")).collect()} for seed in (1, 1, 2)
    )
    assert one == again and one != other and all(e.lossless for e in one.values())
    assert one[[t for _, t, *_ in rows].index(None)].pieces is None
    assert empty.select(merge_dropout.encode_pieces(path)).count() == 0


def test_every_occurrence_of_a_word_draws_its_own_merges():
    model = merge_dropout.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [f"{' '.join(['international'] * 300)} {i}" for i in range(2)]
    ((_, block),) = text_blocks(pa.array(texts))
    drawn = []
    for ids in model.encode(block, 0, 0.2):
        begins = np.flatnonzero(model.piece_bytes[model.piece_starts[ids]] == 32)
        drawn.append([tuple(word.tolist()) for word in np.split(ids, begins[1:])][:300])
    assert drawn[0] != drawn[1] and all(len(set(words)) > 20 for words in drawn)


def test_contamination_matches_scanning_every_window(spark, docs, rows, empty):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    long = max((t for _, t, *_ in rows[:40]), key=len)
    items = [(1, " ".join(long.split()[5:30])), (2, "One!"), (3, None), (4, "..."), (5, rows[3][1]), (5, rows[3][1])]
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(item)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.contamination for r in decontamination.find_contamination(spark, docs, table).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for phrase, of in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    found |= of
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(w), len(hit), found)
    assert decontamination.find_contamination(spark, empty, table).count() == 0
    assert decontamination.find_contamination(spark, docs, table.limit(0)).where("contamination.n_hit > 0").count() == 0


def test_ngram_join_matches_comparing_all_pairs(spark, docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = split_words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    lowest = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along the links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
        if all(lowest[lowest[i]] == lowest[i] for i in sets):
            break
    got = ngram_join.similar_documents(spark, docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), lowest[i]) for i in sets}
    assert ngram_join.similar_documents(spark, empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, new_run_dir(spark, "test_components")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_elias_fano_finds_every_key():
    rng = np.random.default_rng(2)
    spread = [rng.integers(0, top, n, dtype=np.uint64) for top, n in ((50, 20), (10**6, 5000), (2**63, 5000), (1, 1))]
    crowded = np.concatenate([np.arange(20_000, dtype=np.uint64) + np.uint64(7 * 10**9), rng.integers(0, 10**11, 5000, dtype=np.uint64)])
    for keys in map(np.unique, [*spread, crowded]):
        asked = np.concatenate([keys, rng.integers(0, 2**63, 2000, dtype=np.uint64), keys + np.uint64(1)])
        rank, found = find_keys(encode_keys(keys), asked)
        assert (found == np.isin(asked, keys)).all() and (rank == np.searchsorted(keys, asked)).all()


def test_trigram_scores(spark, docs, rows, empty):
    model = ngram_model.TrieBuilder(docs, new_run_dir(spark, "test_trie")).build()
    got = {r.doc_id: r.s for r in docs.select("doc_id", ngram_model.ngram_scores(model).alias("s")).collect()}
    tokens = {i: split_words(t) + [None] for i, t, *_ in rows}
    counts = collections.Counter(w for ws in tokens.values() for w in ws)
    total = sum(counts.values())
    assert model.n_tokens == total and model.n_words == len(counts)
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), len(ws)) and got[i].base_score == pytest.approx(base)
    assert sum(s.score for s in got.values()) > sum(s.base_score for s in got.values())
    pairs, triples = (collections.Counter(run for ws in tokens.values() for run in zip(*([None, *ws][k:] for k in range(n)))) for n in (2, 3))
    follow = {n: collections.defaultdict(list) for n in (1, 2)}
    for n, runs in ((1, pairs), (2, triples)):
        for run, count in runs.items():
            follow[n][run[:-1]].append(count - ngram_model.DISCOUNT)
    share = lambda x: ngram_model._SHARES[ngram_model.to_byte(np.array([x]))[0]]
    for i, ws in tokens.items():
        score, ws = 0, [None, *ws]
        for k in range(1, len(ws)):
            chance = (counts[ws[k]] + 0.5) / (total + 0.5 * (len(counts) + 1))
            for n, runs, before in ((1, pairs, counts), (2, triples, pairs)):
                if k >= n:
                    context = tuple(ws[k - n : k])
                    held = before[context if n > 1 else context[0]]
                    chance = chance * share(1 - sum(follow[n][context]) / held) + share((runs[(*context, ws[k])] - ngram_model.DISCOUNT) / held)
            score += np.log10(chance)
        assert got[i].score == pytest.approx(score, rel=1e-3)
    nothing = ngram_model.TrieBuilder(empty, new_run_dir(spark, "test_trie")).build()
    assert docs.select(ngram_model.ngram_scores(nothing)["n_known"].alias("n")).agg(F.sum("n")).first()[0] == 0


def test_scoring_searches_each_ngram_length_once(spark, docs, tmp_path, monkeypatch):
    model = ngram_model.TrieBuilder(docs, str(tmp_path / "trie")).build()
    searched, find = [], Level.find
    monkeypatch.setattr(Level, "find", lambda level, keys: searched.append(len(level)) or find(level, keys))
    model.score(np.ones(4, dtype=np.uint64), np.array([0, 0, 1, 1]))  # two empty texts
    assert searched == [len(model.level(name)) for name in ("words", "pairs", "triples")]


def test_encoding_many_texts_takes_little_memory():
    rng = np.random.default_rng(6)
    letters = np.frombuffer(b"etaoinshrdlu    ", dtype=np.uint8)
    texts = pa.array([rng.choice(letters, 4000).tobytes().decode() for _ in range(250)])  # made-up words
    model = merge_dropout.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tracemalloc.start()
    _, same = merge_dropout.encode_texts(model, texts, 0, 0.1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(same) and peak < 100e6


def test_packed_runs_restore_all_counts():
    rng = np.random.default_rng(4)
    chunks = [rng.integers(0, top, 3000) for top in (40, 10**6, 2**50, 2**62)]
    bounds = np.array([0, 17, 900_000, 2**49, 2**61])
    packed = pa.Table.from_batches([ngram_model.runs(*np.unique(c, return_counts=True), bounds) for c in chunks])
    keys, counts = np.unique(np.concatenate(chunks), return_counts=True)
    for part, (low, high) in enumerate(zip(bounds, [*bounds[1:], 2**62])):
        got = ngram_model.merge_runs(packed.filter(pc.equal(packed["part"], part)))
        inside = (keys >= low) & (keys < high)
        assert (got[0] == keys[inside]).all() and (got[1] == counts[inside]).all()


def test_trigram_files_are_many_and_take_little_room(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = [(i, " ".join(f"w{k}" for k in rng.zipf(1.3, 400) % 5000)) for i in range(300)]  # made-up words
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scores = lambda model: [r.s for r in docs.orderBy("doc_id").select(ngram_model.ngram_scores(model)["score"].alias("s")).collect()]
    whole = ngram_model.TrieBuilder(docs, str(tmp_path / "whole")).build()
    size = sum(f.stat().st_size for f in (tmp_path / "whole").rglob("*") if f.is_file())
    assert size < 12 * whole.n_tokens
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_model, "PER_FILE", 5_000)  # less than the most frequent word's count
        cut = ngram_model.TrieBuilder(docs, str(tmp_path / "cut")).build()
    assert len(whole.levels["pairs"]) == 1 and len(cut.levels["pairs"]) > whole.n_tokens // 5_000
    assert scores(cut) == pytest.approx(scores(whole))


def test_line_quality_base_counts(spark, docs, rows, no_labels):
    model = line_quality.train_line_model(docs, no_labels)
    got = {r.doc_id: r.q for r in docs.select("doc_id", line_quality.line_quality(model).alias("q")).collect()}
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed
        assert tuple(got[i])[:6] == expected and got[i].kept == (not failed)


def test_trained_classifiers_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(toxicity.held_out())
    toxic = toxicity.score_documents(spark, folder).join(labels, "doc_id").toPandas()
    assert (toxic.predicted == toxic.toxic).mean() > 0.95
    for verdict in (line_quality.judge_documents(spark, folder).where("not base_failed"), site_quality.judge_documents(spark, folder)):
        judged = verdict.join(labels, "doc_id").toPandas()
        assert (judged.kept == (judged.quality == 1)).mean() > 0.95


def test_classifiers_without_labels_and_rows(spark, docs, rows, empty, no_labels):
    model = toxicity.train_toxicity(docs, no_labels)
    assert {r.s for r in docs.select(toxicity.toxicity_score(model).alias("s")).collect()} == {0.0}
    for table, n in ((docs, len(rows)), (empty, 0)):
        judged = site_quality.judge_by_site(spark, table, no_labels, F.lit(None).cast("string"), F.col("placement"))
        assert judged.count() == n and judged.where("posterior is null").count() == 0
    url = site_quality.url_levels(F.lit("https://www.Example.org:80/en/page?x=1"))
    assert tuple(spark.range(1).select(*url).first()) == ("example.org", "en")


def test_stored_digests_follow_the_operators(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    shards = sharding.shard_documents(spark, folder).collect()
    assert {r.doc_id: r.text_crc32 for r in shards} == {i: zlib.crc32(t.encode()) for i, t in texts.items()}
    kept = line_dedup.dedup_document_lines(spark, folder).where("n_dropped = 0").collect()
    assert all(r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in kept)
