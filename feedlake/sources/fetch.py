"""Fetching feed responses on executors.

A request table (run_month, dataset, url) is spread over tasks and each task
fetches its urls, so the number of partitions caps the number of concurrent
connections to the API.  Every attempt becomes one response row.  A url is asked again until
it answers with status 200 and a complete JSON text, at most ``max_attempts`` times, with
pauses that double from try to try, or as long as the server asks for (``Retry-After``).

A fetch inside a lazy plan would run again on every action and every task
retry, so ``fetch_to_table`` writes the responses once and later stages read
the written table.  The ``key=`` value of a url is a credential and never
appears in an error message.
"""

from __future__ import annotations

import datetime as _dt
import email.utils
import hashlib
import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from feedlake.schemas import FEED_RESPONSES

# A transport takes (url, timeout seconds) and returns (status, body, error), and after these, if the
# server says so, the seconds to wait before the next request.
Transport = Callable[[str, float], tuple]

#: No pause is longer than this many seconds, whatever a server asks for.
LONGEST_PAUSE = 120.0

_SECRET = re.compile(r"(key=)[^&\s]*", re.IGNORECASE)


def redact(text: str | None) -> str | None:
    """Hide the value of any ``key=`` parameter."""
    return None if text is None else _SECRET.sub(r"\1***", text)


def _retry_after(value: str | None) -> float | None:
    """Seconds to wait from a ``Retry-After`` header, which holds seconds or a date."""
    if value is None:
        return None
    try:
        return max(0.0, float(value))
    except ValueError:
        pass
    try:
        until = email.utils.parsedate_to_datetime(value)
    except ValueError:
        return None
    return max(0.0, (until - _dt.datetime.now(_dt.timezone.utc)).total_seconds())


def urllib_transport(url: str, timeout: float) -> tuple[int | None, str | None, str | None, float | None]:
    """GET ``url`` with the standard library; ``file://`` urls read a local file as status 200.

    A body that is not UTF-8 is no body, and an error.
    """
    wait = None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            data, status, reason = resp.read(), getattr(resp, "status", None) or 200, None
    except urllib.error.HTTPError as exc:
        data, status, reason = exc.read() if exc.fp else b"", exc.code, redact(str(exc.reason))
        wait = _retry_after(exc.headers.get("Retry-After")) if exc.headers else None
    except Exception as exc:
        return None, None, redact(f"{type(exc).__name__}: {exc}"), None
    try:
        return int(status), data.decode("utf-8"), reason, wait
    except UnicodeDecodeError as exc:
        return int(status), None, f"body is not UTF-8 at byte {exc.start}", wait


def _succeeded(status: int | None, body: str | None) -> bool:
    """Whether a response is a complete JSON text with status 200."""
    if status != 200 or body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def _response_id(run_month: str, url: str, attempt: int, fetched_at: _dt.datetime) -> int:
    digest = hashlib.blake2b(
        f"{run_month}\x00{url}\x00{attempt}\x00{fetched_at.isoformat()}".encode(), digest_size=8
    ).digest()
    return int.from_bytes(digest, "big", signed=True)


def _fetcher(transport: Transport, timeout: float, max_attempts: int, pause: float):
    """Fetches a batch's urls; one row leaves at a time, so a task holds one body."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run_month, dataset, url in batch[["run_month", "dataset", "url"]].itertuples(index=False):
                for attempt in range(1, max_attempts + 1):
                    fetched_at = _dt.datetime.now(_dt.timezone.utc)
                    status, body, error, *wait = transport(url, timeout)
                    row = {
                        "response_id": _response_id(run_month, url, attempt, fetched_at),
                        "run_month": run_month,
                        "dataset": dataset,
                        "url": url,
                        "attempt": attempt,
                        "fetched_at": pd.Timestamp(fetched_at),
                        "status": status,
                        "body": body,
                        "error": redact(error),
                    }
                    frame = pd.DataFrame([row], columns=FEED_RESPONSES.names)
                    frame["status"] = frame["status"].astype("Int32")
                    frame["attempt"] = frame["attempt"].astype("int32")
                    yield frame
                    if _succeeded(status, body) or attempt == max_attempts:
                        break
                    asked = wait[0] if wait and wait[0] is not None else pause * 2 ** (attempt - 1)
                    time.sleep(min(asked, LONGEST_PAUSE))

    return fetch


def fetch_responses(
    requests: DataFrame,
    transport: Transport = urllib_transport,
    concurrency: int = 8,
    timeout: float = 10.0,
    max_attempts: int = 4,
    pause: float = 1.0,
) -> DataFrame:
    """Fetch every request on executors; one row per attempt in the responses schema.

    ``concurrency`` is the number of partitions, so at most that many requests are
    in flight at once.  ``transport`` must be importable on executors.  ``pause`` is the number of seconds before the
    first retry.
    """
    return requests.select("run_month", "dataset", "url").repartition(concurrency).mapInPandas(
        _fetcher(transport, timeout, max_attempts, pause), FEED_RESPONSES
    )


def fetch_to_table(
    spark: SparkSession,
    requests: DataFrame,
    path: str,
    transport: Transport = urllib_transport,
    concurrency: int = 8,
    timeout: float = 10.0,
    max_attempts: int = 4,
    pause: float = 1.0,
) -> DataFrame:
    """Fetch once, append the responses to the Parquet table at ``path`` and return that table."""
    fetched = fetch_responses(requests, transport, concurrency, timeout, max_attempts, pause)
    fetched.write.mode("append").partitionBy("run_month").parquet(path)
    return spark.read.schema(FEED_RESPONSES).parquet(path)


def catalog_requests(catalog: DataFrame, run_month: str) -> DataFrame:
    """The month's requests from the feed catalog: one url per dataset."""
    from pyspark.sql import functions as F

    return catalog.select(F.lit(run_month).alias("run_month"), "dataset", "url")
