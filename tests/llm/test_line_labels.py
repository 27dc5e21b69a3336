"""Line labels: the chain model against all labellings, and invented boilerplate inside invented prose."""

import itertools
import random

import numpy as np
import pyarrow as pa

from feedlake.llm.crf import ChainModel
from feedlake.llm.line_quality import LineMeasures, line_quality, train_line_model
from feedlake.llm.textblocks import SpanHasher, text_blocks

BOILERPLATE = ["Home | About | Login | Cart", "SALE!!! 50% OFF $$$ >>>", "Share | Like | Follow", "*** CLICK ### HERE ***"]


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    for _ in range(40):
        model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
        sizes = rng.integers(1, 8, size=3)
        features, sequence = rng.normal(size=(sizes.sum(), 3)), np.repeat(np.arange(3), sizes)
        score = features @ model.emission
        expected = []
        for part in np.split(score, np.cumsum(sizes)[:-1]):
            worth = lambda labels: sum(s * a for s, a in zip(part, labels)) + sum(model.transition[a, b] for a, b in zip(labels, labels[1:]))
            expected += max(itertools.product((0, 1), repeat=len(part)), key=worth)
        assert model.viterbi(features, sequence).tolist() == expected


def prose(rng, n):
    words = [a + b for a in ("ba", "ko", "mi", "tu", "lo") for b in ("la", "ren", "sto", "xa", "nu")]
    return [" ".join(rng.choices(words, k=rng.randint(6, 14))).capitalize() + "." for _ in range(n)]


def test_boilerplate_inside_a_good_text_is_marked(spark):
    rng = random.Random(9)
    texts = [(i, "\n".join(prose(rng, 12)), 1) for i in range(60)]
    texts += [(100 + i, "\n".join(rng.choices(BOILERPLATE, k=12)), 0) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = train_line_model(docs.drop("quality"), docs.drop("text"))
    lines = prose(rng, 5) + BOILERPLATE + prose(rng, 6)
    block = next(text_blocks(pa.array(["\n".join(lines)])))[1]
    measures = LineMeasures(block, SpanHasher(7))
    assert model.viterbi(measures.features, measures.text).tolist() == [1] * 5 + [0] * 4 + [1] * 6
    odd = [(0, None), (1, ""), (2, "\n".join(lines)), (3, "word. " * 60_000), (4, "\n" * 500)]
    shares = {r.doc_id: r.q for r in spark.createDataFrame(odd, "doc_id long, text string").select("doc_id", line_quality(model).alias("q")).collect()}
    assert 0.5 < shares[2].content_share < 1 and shares[2].kept
    assert [shares[i].kept for i in (0, 1, 3, 4)] == [False] * 4 and shares[3].n_words == 60_000
