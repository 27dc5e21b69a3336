"""Log files from records to the viewer and back, and what the logs tell about attempts, on hand-worked cases."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from feedlake.operators import attempts, logs
from feedlake.schemas import LOG_ENVELOPE

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 10, 30, 23, 59, 59, tzinfo=UTC)


def _record(seconds, message, level="INFO", attempt=1, dag="d"):
    return (T0 + dt.timedelta(seconds=seconds), 1, "airflow.task", "f.py", 1, level, message, dag, "t", "2024-10-30", attempt, None)


def _events(spark, rows):
    # Made-up log lines of (task, try, seconds after T0, level, message).
    text = lambda at: (T0 + dt.timedelta(seconds=at)).strftime("%Y-%m-%d %H:%M:%S,000")
    return logs.parse_envelopes(spark.createDataFrame([
        (T0, json.dumps({"dag_id": "d", "task_id": task, "execution_date": "e", "try_number": n, "asctime": text(at), "levelname": level,
                         "message": message}), {"offset": str(i), "file_path": "f"})
        for i, (task, n, at, level, message) in enumerate(rows)
    ], LOG_ENVELOPE))


def test_retry_causes_join_messages_that_differ_in_numbers(spark):
    trace = "Traceback (most recent call last):\n  File a, line 7\nValueError: row 12\n \n"
    rows = [("a", "9", 0, "ERROR", "early"), ("a", "9", 0, "ERROR", "timeout after 30 s"), ("a", "010", 0, "CRITICAL", trace), ("a", "11", 0, "INFO", "ok"),
            ("b", "1", 0, "ERROR", "timeout after 5 s"), ("c", "1", 0, "INFO", "killed"), ("c", "2", 0, "ERROR", "only once"), ("c", "x", 0, "ERROR", "odd")]
    got = {r.cause: tuple(r)[1:] for r in attempts.retry_causes(_events(spark, rows)).collect()}
    assert got == {"timeout after # s": (1, 1, 2), "ValueError: row #": (1, 1, 1), None: (1, 1, 2)}


def test_worker_load_carries_attempts_through_quiet_hours(spark):
    day = 86400
    rows = [("a", 1, 1, "INFO", "m"), ("a", 1, 1 + 400 * day, "INFO", "m"), ("b", 1, 1801, "INFO", "m"), ("b", 1, 3601, "INFO", "m"), ("c", 1, 3601, "INFO", "m")]
    hours = {r.hour_start: tuple(r)[1:] for r in attempts.worker_load(_events(spark, rows)).withColumn(
        "hour_start", F.unix_seconds("hour_start") - int(T0.timestamp()) - 1).collect()}
    assert len(hours) == 400 * 24 + 1
    assert hours[0] == (2, 2, 1.5)
    assert hours[3600] == (1, 3, 1.0)  # one ends at the instant at which another begins
    assert hours[7200] == hours[200 * day] == (0, 1, 1.0)
    assert hours[400 * day] == (0, 1, 0.0)
