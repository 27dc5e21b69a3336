"""Fetching responses with local file urls and an injected transport; no server is started."""

import json
import os

from feedlake.operators.responses import validate_responses
from feedlake.sources.fetch import fetch_responses, fetch_to_table, redact

# Made-up request urls; the key value stands in for a credential.
SECRET_URL = "https://stats.example.invalid/api?table=x&key=abc123&format=json"


def _flaky_transport():
    """A transport answering 503 for urls mentioning 'flaky' and an empty array otherwise."""

    def transport(url, timeout):
        if "flaky" in url:
            return 503, None, "unavailable"
        return 200, "[]", None

    return transport


def test_file_urls_are_fetched_and_validated(spark, tmp_dir):
    path = os.path.join(tmp_dir, "body.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"PRD_DE": "2024", "DT": "1"}], f)
    requests = spark.createDataFrame(
        [("2024-12", "gender_income", f"file://{path}"), ("2024-12", "population_trend", f"file://{path}.missing")],
        "run_month string, dataset string, url string",
    )
    out = fetch_to_table(spark, requests, os.path.join(tmp_dir, "responses"), max_attempts=2, pause=0.01)
    verdicts = {r["dataset"]: r["verdict"] for r in validate_responses(out).collect()}
    assert verdicts["gender_income"] == "ok"
    assert verdicts["population_trend"] == "bad_status"
    assert out.filter("dataset = 'population_trend'").count() == 2


def test_retries_stop_at_max_attempts_and_hide_keys(spark):
    requests = spark.createDataFrame(
        [("2024-12", "a", "https://flaky.example.invalid/?key=s3cret"), ("2024-12", "b", SECRET_URL)],
        "run_month string, dataset string, url string",
    )
    rows = fetch_responses(requests, transport=_flaky_transport(), max_attempts=3, pause=0.01).collect()
    by = {}
    for r in rows:
        by.setdefault(r["dataset"], []).append(r)
    assert [r["attempt"] for r in sorted(by["a"], key=lambda r: r["attempt"])] == [1, 2, 3]
    assert len(by["b"]) == 1 and by["b"][0]["status"] == 200
    assert len({r["response_id"] for r in rows}) == len(rows)
    assert redact("GET " + SECRET_URL + " failed") == (
        "GET https://stats.example.invalid/api?table=x&key=***&format=json failed"
    )


def test_pauses_double_and_follow_the_server(spark, monkeypatch):
    import pandas as pd

    from feedlake.sources import fetch

    pauses = []
    monkeypatch.setattr(fetch.time, "sleep", pauses.append)
    answers = iter([(503, None, "busy"), (200, '[{"DT"', None), (429, None, "wait", 7.0), (429, None, "wait", 1e9), (200, "[]", None)])
    batch = pd.DataFrame({"run_month": ["2024-12"], "dataset": ["d"], "url": ["u"]})
    rows = list(fetch._fetcher(lambda url, timeout: next(answers), 1.0, 9, 0.5)(iter([batch])))
    assert len(rows) == 5 and pauses == [0.5, 1.0, 7.0, fetch.LONGEST_PAUSE]
    assert fetch._retry_after("12") == 12 and fetch._retry_after("soon") is None
    assert fetch._retry_after("Wed, 21 Oct 2015 07:28:00 GMT") == 0


def test_undecodable_bytes_are_no_body(tmp_dir):
    from feedlake.sources.fetch import urllib_transport

    path = os.path.join(tmp_dir, "latin.json")
    with open(path, "wb") as f:
        f.write('["é"]'.encode("latin-1"))
    status, body, error, _ = urllib_transport(f"file://{path}", 1.0)
    assert (status, body) == (200, None) and "UTF-8" in error
