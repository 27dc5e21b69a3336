"""Judging documents by their own text and by the site they come from.

A logistic classifier turns how a document is written into a chance of good quality.  Sites
get a posterior share of good documents in two levels: a site's section leans on the site, the
site on the whole corpus, each the more the fewer documents it has.  How strongly is
estimated from the data (empirical Bayes): the less sites differ from each other, the more
they are drawn to the common mean.  A document's evidence and its section's posterior (without the
document itself) combine into its own posterior; documents at one half or more are kept.

Only sums per section and site are shuffled and joined, never a site's documents.

Defined results: NULL sites and sections are sites and sections of their own; a NULL or empty text has the
evidence of a text without words; without labels of both kinds every document's evidence is one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedlake.llm.line_quality import N_FEATURES, LineMeasures, labelled_sample
from feedlake.llm.textblocks import SpanHasher, text_blocks
from feedlake.workspace import new_run_dir

#: Labelled documents to train on, at most, and their longest text in characters.
SAMPLE_DOCS = 5_000
SAMPLE_CHARS = 20_000
#: A site's own documents outweigh the level above once there are more than the strength, which stays in these bounds.
STRENGTH = (2.0, 1e6)


def _features(texts: pa.Array) -> np.ndarray:
    """Line measures of each text, averaged over its words."""
    hasher, out = SpanHasher(7), [np.zeros((0, N_FEATURES))]
    for _, block in text_blocks(texts):
        lines = LineMeasures(block, hasher)
        weight = lines.words + 1e-3
        sums = [np.bincount(lines.text, weights=weight * column, minlength=block.n_texts) for column in lines.features.T]
        out.append(np.stack(sums, axis=1) / np.bincount(lines.text, weights=weight, minlength=block.n_texts)[:, None])
    return np.concatenate(out)


def train_classifier(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Logistic weights of the ``quality`` label (1: good) on the text features."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype("<f8").tobytes() for row in _features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "features"])

    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCS, SAMPLE_CHARS).withColumn("label", F.col("label").cast("int"))
    rows = sorted((r.label, bytes(r.features)) for r in sample.mapInArrow(measure, "label int, features binary").collect())
    y = np.array([label for label, _ in rows], dtype=float)
    weights = np.zeros(N_FEATURES)
    if len(set(y)) < 2:
        return weights
    x = np.stack([np.frombuffer(data, dtype="<f8") for _, data in rows])
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (y - p) - 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(N_FEATURES)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -3, 3)
    return weights


def text_evidence(weights: np.ndarray, text: str = "text") -> Column:
    """The chance of good quality by the text alone."""

    @F.arrow_udf(DoubleType())
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-(_features(texts) @ weights))), pa.float64())

    return run(text)


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the level above counts for, by the spread of group shares around ``mean``.

    ``groups`` has ``n`` documents and the sum of chances ``good`` per group.
    """
    share = F.col("good") / F.col("n")
    noise = F.sum(mean * (1 - mean))
    spread = F.sum(F.col("n") * (share - mean) * (share - mean)) - noise
    size = F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")
    noise, spread, size, groups_ = groups.agg(noise, spread, size, F.count(F.lit(1))).first()
    if not groups_ or not size or spread <= 0:
        return STRENGTH[1]
    return float(np.clip((noise / groups_) / (spread / size) - 1, *STRENGTH))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """Per (``site``, ``section``): its sums, and the site's posterior share as ``site_share``; also the corpus ``mean``.

    ``scored`` has ``site``, ``section`` and ``evidence``.
    """
    sections = scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, good = sites.agg(F.sum("n"), F.sum("good")).first()
    mean = min(max((good or 0.0) / (n or 1), 1e-6), 1 - 1e-6)
    strength = _strength(sites, F.lit(mean))
    site_share = (F.col("good") + strength * mean) / (F.col("n") + strength)
    shares = sites.select(F.col("site").alias("_site"), site_share.alias("site_share"))
    joined = sections.join(shares, F.col("site").eqNullSafe(F.col("_site"))).drop("_site")
    return joined.withColumns({"strength": F.lit(_strength(joined, F.col("site_share"))), "mean": F.lit(mean)})


def judge_by_site(spark: SparkSession, docs: DataFrame, labels: DataFrame, site: Column, section: Column) -> DataFrame:
    """``doc_id``, ``evidence``, ``section_share``, ``posterior`` and ``kept`` for every row of ``docs``."""
    weights = train_classifier(docs, labels)
    path = new_run_dir(spark, "site_quality")
    docs.select("doc_id", site.alias("site"), section.alias("section"), text_evidence(weights).alias("evidence")).write.parquet(path)
    scored = spark.read.parquet(path)
    sections = site_posteriors(scored).withColumnsRenamed({"site": "_site", "section": "_section"})
    joined = scored.join(sections, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section")))
    others = (F.col("good") - F.col("evidence") + F.col("strength") * F.col("site_share")) / (F.col("n") - 1 + F.col("strength"))
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))
    together = odds(F.col("evidence")) + odds(F.col("section_share")) - odds(F.col("mean"))
    return (
        joined.withColumn("section_share", others)
        .withColumn("posterior", 1 / (1 + F.exp(-together)))
        .select("doc_id", "evidence", "section_share", "posterior", (F.col("posterior") >= 0.5).alias("kept"))
    )


def url_levels(url: Column) -> tuple[Column, Column]:
    """Host (without ``www.`` and port, in lower case) and first path segment of a URL, as site and section."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return host, F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*/([^/?#]+)", 1)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with its source as the site and its language edition as the section."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_by_site(spark, docs, labels, F.col("source"), F.col("lang"))
