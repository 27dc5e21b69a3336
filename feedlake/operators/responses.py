"""Fetched responses: verdicts, accepted attempts and the records they land.

A url may be fetched several times in one run month, and a later attempt may
fail after an earlier one succeeded.  Each url's accepted attempt is its latest
one whose body is a JSON array (``ok`` or ``empty``), latest by fetch time, then
attempt number, then response id.  A dataset-month lands only when every url
seen for it has an accepted attempt; otherwise none of it lands, so a snapshot
is never published with series blocks missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.json_text import (
    json_records,
    response_verdict,
    with_json_shape,
)
from feedlake.schemas import RAW_FIELDS

ACCEPTED_VERDICTS = ("ok", "empty")
VERDICTS = ("ok", "empty", "not_array", "not_json", "bad_status")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Each fetch attempt with its verdict and record count.

    Columns: response_id, run_month, dataset, attempt, status, verdict, n_records.
    """
    staged = with_json_shape(responses, "body")
    verdict, n_records = response_verdict("status", "body", "_shape")
    return staged.select(
        "response_id",
        "run_month",
        "dataset",
        "attempt",
        "status",
        verdict.alias("verdict"),
        n_records.alias("n_records"),
    )


def url_outcomes(responses: DataFrame) -> DataFrame:
    """Per (run_month, dataset, url): attempt counts by verdict, last fetch and the accepted attempt.

    Only the verdict is carried into the aggregation, never the body.
    ``accepted`` (the latest) and ``first_accepted`` are structs (fetched_at, attempt,
    response_id) or NULL.
    """
    staged = with_json_shape(responses, "body")
    verdict, _ = response_verdict("status", "body", "_shape")
    v = staged.select(
        "run_month", "dataset", "url", "attempt", "fetched_at", "response_id",
        verdict.alias("verdict"),
    )
    accepted = F.when(
        F.col("verdict").isin(*ACCEPTED_VERDICTS),
        F.struct("fetched_at", "attempt", "response_id"),
    )
    return v.groupBy("run_month", "dataset", "url").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        *[
            F.sum(F.when(F.col("verdict") == name, 1).otherwise(0)).cast("long").alias(f"n_{name}")
            for name in VERDICTS
        ],
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(accepted).alias("accepted"),
        F.min(accepted).alias("first_accepted"),
    )


def landing_status(outcomes: DataFrame) -> DataFrame:
    """Per (run_month, dataset): url and verdict counts and whether the snapshot lands."""
    return outcomes.groupBy("run_month", "dataset").agg(
        F.sum("n_attempts").cast("long").alias("n_attempts"),
        F.count(F.lit(1)).alias("n_urls"),
        *[F.sum(f"n_{name}").cast("long").alias(f"n_{name}") for name in VERDICTS],
        F.count("accepted").alias("n_accepted_urls"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    ).withColumn("landed", F.col("n_accepted_urls") == F.col("n_urls"))


def accepted_response_ids(outcomes: DataFrame, status: DataFrame) -> DataFrame:
    """The accepted response of every url of the dataset-months that land."""
    landed = status.filter("landed").select("run_month", "dataset")
    return outcomes.join(landed, ["run_month", "dataset"], "left_semi").select(
        F.col("accepted.response_id").alias("response_id")
    )


def explode_records(responses: DataFrame) -> DataFrame:
    """One row per array element of each body, with the raw fields as text.

    A string field is kept exactly, a number as it is written, and a missing key or
    JSON null gives NULL.  Other keys are dropped.
    """
    elements = responses.select(
        "run_month",
        "dataset",
        "response_id",
        F.explode(json_records("body", RAW_FIELDS)).alias("_fields"),
    )
    return elements.select(
        "run_month",
        "dataset",
        "response_id",
        *[F.col("_fields")[f].alias(f) for f in RAW_FIELDS],
    )


def landed_records(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records to land and the per dataset-month landing status.

    Returns ``(records, status)``; ``status`` has one row per dataset-month seen,
    with ``landed`` false for those that do not land.
    """
    outcomes = url_outcomes(responses)
    status = landing_status(outcomes)
    ids = accepted_response_ids(outcomes, status)
    accepted = responses.join(ids, "response_id", "left_semi")
    return explode_records(accepted), status


def redact_url(url: str = "url") -> Column:
    """The url with the value of its ``key=`` parameter (a credential) hidden."""
    return F.regexp_replace(F.col(url), r"(?i)(key=)[^&]*", "$1***")


def retry_latency(responses: DataFrame) -> DataFrame:
    """Per (run_month, dataset, url): attempts, first fetch, first accepted fetch and the wait between.

    The url is returned with its credential hidden.  ``wait_seconds`` is NULL when
    no attempt was accepted.
    """
    out = url_outcomes(responses).select(
        "run_month",
        "dataset",
        redact_url("url").alias("url"),
        "n_attempts",
        "first_fetched_at",
        F.col("first_accepted.fetched_at").alias("accepted_at"),
        F.col("first_accepted.attempt").alias("accepted_attempt"),
    )
    wait = (F.unix_micros("accepted_at") - F.unix_micros("first_fetched_at")) / 1e6
    return out.withColumn("wait_seconds", wait)


def block_outcomes(responses: DataFrame) -> DataFrame:
    """Per (run_month, dataset, block): whether it was ``served`` records, and whether it has ``stopped``.

    A response's block is the first ``block`` parameter of its url, as written; urls without one
    share the unnamed block ``''``.  A block has stopped when it only came back empty this month
    but was served in an earlier one.
    """
    verdict, _ = response_verdict("status", "body", "_shape")
    block = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^?#]*\?(?:[^#]*?&)?block=([^&#]*)", 1)
    blocks = (
        with_json_shape(responses, "body").select("run_month", "dataset", block.alias("block"), verdict.alias("verdict"))
        .groupBy("run_month", "dataset", "block")
        .agg(F.max(F.col("verdict") == "ok").alias("served"), F.max(F.col("verdict") == "empty").alias("came_empty"))
    )
    first_served = F.min(F.when(F.col("served"), F.col("run_month"))).over(Window.partitionBy("dataset", "block"))
    stopped = ~F.col("served") & F.col("came_empty") & F.coalesce(F.col("first_served") < F.col("run_month"), F.lit(False))
    return blocks.withColumn("first_served", first_served).select("run_month", "dataset", "block", "served", stopped.alias("stopped"))


def standing_tries(responses: DataFrame, max_tries: int = 4) -> DataFrame:
    """The last try of every url of every run month, when tries stop at the first success or at ``max_tries``.

    Tries follow each other by attempt, fetch time and response id.  One succeeds when it brings status 200 and a
    complete JSON value, whatever that says.  Only the verdicts are numbered; the bodies are
    fetched for the tries that stand.  Columns: response_id, run_month, dataset, tries, fetched, status, body.
    """
    request = Window.partitionBy("run_month", "dataset", "url").orderBy("attempt", "fetched_at", "response_id")
    verdict, _ = response_verdict("status", "body", "_shape")
    tries = (
        with_json_shape(responses, "body")
        .select("run_month", "dataset", "url", "attempt", "fetched_at", "response_id", (~verdict.isin("bad_status", "not_json")).alias("ok"))
        .withColumn("n", F.row_number().over(request))
        .filter(F.col("n") <= max_tries)
    )
    last = F.coalesce(F.min(F.when(F.col("ok"), F.struct("n", "response_id", "ok"))), F.max(F.struct("n", "response_id", "ok")))
    stand = tries.groupBy("run_month", "dataset", "url").agg(last.alias("last")).select(
        F.col("last.response_id").alias("response_id"), F.col("last.n").alias("tries"), F.col("last.ok").alias("fetched")
    )
    return responses.select("response_id", "run_month", "dataset", "status", "body").join(stand, "response_id").select(
        "response_id", "run_month", "dataset", "tries", "fetched", "status", F.when(F.col("fetched"), F.col("body")).alias("body")
    )
