"""Log parsing, indexing, routing, export and per-attempt ordering on hand-worked cases."""

import datetime as dt
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from feedlake.jobs import logs as log_jobs
from feedlake.operators import logs
from feedlake.operators.ordering import top_k_per_group
from feedlake.operators.sessions import activity_sessions
from feedlake.schemas import LOG_ENVELOPE, LOG_RECORDS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 10, 30, 12, 0, 0, tzinfo=UTC)


def _env(spark, rows):
    return spark.createDataFrame(
        [(t, m, {"offset": o, "file_path": "f"}) for t, m, o in rows], LOG_ENVELOPE
    )


def test_parse_cases(spark):
    # Made-up log lines: valid, plain text, arrays, missing fields and trailing junk.
    rows = [
        (T0, '{"dag_id":"d","task_id":"t","execution_date":"2024-10-30","try_number":1,'
             '"levelname":"INFO","message":"hello"}', "100"),
        (T0, "plain text line", "7"),
        (T0, '["a", "b"]', " 8 "),
        (T0, '{"dag_id":"d","execution_date":"x","try_number":"2","levelname":"ERROR"}', "x1"),
        (T0, '{"dag_id":"d","task_id":"t","execution_date":"e","try_number":"3","message":null}', None),
        (T0, '{"dag_id": "d"} trailing', "9"),
    ]
    got = logs.parse_envelopes(_env(spark, rows)).collect()
    first = got[0]
    assert first["log_id"] == "d-t-2024-10-30-1" and first["message"] == "hello"
    assert first["offset"] == 100 and not first["parse_failed"] and first["try_number"] == "1"
    assert got[1]["parse_failed"] and got[1]["log_id"] is None and got[1]["offset"] == 7
    assert got[1]["message"] == "plain text line"
    assert got[2]["parse_failed"] and got[2]["offset"] == 8
    assert not got[3]["parse_failed"] and got[3]["log_id"] is None and got[3]["offset"] is None
    assert got[3]["message"] == rows[3][1]
    assert got[4]["message"] is None and got[4]["log_id"] == "d-t-e-3"
    assert got[5]["parse_failed"]


def test_log_index_is_the_utc_day_in_any_session_zone(spark):
    t = dt.datetime(2025, 1, 1, 8, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=9)))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        df = logs.with_log_index(logs.parse_envelopes(_env(spark, [(t, "x", "1")])))
        assert df.first()["log_index"] == "airflow-logs-2024.12.31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _records(spark, rows):
    return spark.createDataFrame(rows, LOG_RECORDS)


def _record(name, level, dag_file=None, msg="m"):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 678901, tzinfo=UTC)
    return (ts, 42, name, "f.py", 7, level, msg, "d", "t", "2024-01-02T00:00:00+00:00", 1, dag_file)


@pytest.mark.parametrize(
    "level,task_n,proc_n",
    [("DEBUG", 1, 0), ("INFO", 2, 1), ("WARNING", 3, 2), ("ERROR", 4, 3), ("CRITICAL", 5, 3), ("info", 0, 0)],
)
def test_routing_counts(spark, level, task_n, proc_n):
    recs = _records(spark, [_record("airflow.task", level), _record("airflow.processor.x", level, "dags/a.py")])
    assert logs.route_task_records(recs).count() == task_n
    assert logs.route_processor_records(recs).count() == proc_n


def test_routing_families_and_destinations(spark):
    recs = _records(
        spark,
        [
            _record("airflow.taskinstance", "ERROR"),
            _record("Airflow.Task", "ERROR"),
            _record("airflow.task.hooks", "INFO"),
            _record("airflow.processor_manager", "ERROR", "dags/a.py"),
            _record("airflow.processor", "WARNING", None),
        ],
    )
    task = logs.route_task_records(recs).collect()
    assert {r["destination"] for r in task} == {
        "d/t/2024-01-02T00:00:00+00:00/1_debug.log",
        "d/t/2024-01-02T00:00:00+00:00/1_info.log",
    }
    proc = logs.route_processor_records(recs).collect()
    assert len(proc) == 2 and all(r["destination"] is None for r in proc)


def test_text_and_json_export(spark):
    # Made-up record with a multi-line, non-ASCII message.
    recs = _records(spark, [_record("airflow.task", "INFO", msg='line1\n"두 번째"')])
    line = recs.select(logs.render_text()).first()[0]
    assert line == '[2024-01-02 03:04:05,678] [ 42 - airflow.task] {f.py:7} INFO - line1\n"두 번째"'
    obj = json.loads(recs.select(logs.render_json()).first()[0])
    assert obj == {
        "asctime": "2024-01-02 03:04:05,678",
        "filename": "f.py",
        "lineno": 7,
        "levelname": "INFO",
        "message": 'line1\n"두 번째"',
    }


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_export_json_job_matches_records(spark, data_root, data_set):
    import duckdb

    data_dir = os.path.join(data_root, data_set)
    got = [json.loads(r["json"]) for r in log_jobs.log_export_json(spark, data_dir).collect()]
    want = duckdb.sql(
        "SELECT strftime(timezone('UTC', asctime), '%Y-%m-%d %H:%M:%S') || ',' || "
        "lpad(CAST((microsecond(asctime) % 1000000) // 1000 AS VARCHAR), 3, '0'), "
        f"filename, lineno, levelname, message FROM '{data_dir}/log_records.parquet'"
    ).fetchall()
    keys = ("asctime", "filename", "lineno", "levelname", "message")
    as_rows = sorted((tuple(o[k] for k in keys) for o in got), key=str)
    assert all(set(o) == set(keys) for o in got)
    assert as_rows == sorted(want, key=str)


def test_readback_stops_at_end_mark(spark):
    # Made-up log lines, out of order; the one after the end mark is dropped.
    msgs = [("100", "a"), ("20", "b"), ("3", "c"), ("400", "d"), ("300", "end_of_log")]
    fields = {"dag_id": "d", "task_id": "t", "execution_date": "e", "try_number": 1, "levelname": "INFO"}
    rows = [(T0, json.dumps({**fields, "message": m}), o) for o, m in msgs]
    out = logs.readback(logs.parse_envelopes(_env(spark, rows)), 64)
    assert [r["message"] for r in out.orderBy("seq").collect()] == ["c", "b", "a"]


def test_top_k_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"d{rng.randint(0, 2)}", f"msg{rng.randint(0, 300)}", rng.randint(1, 20)) for _ in range(2000)]
    rows = list({(d, m): (d, m, n) for d, m, n in rows}.values())
    df = spark.createDataFrame(rows, "d string, m string, n int")
    got = top_k_per_group(df, ["d"], [F.col("n").desc(), F.col("m").asc()], 10, spread=16).collect()
    want = {}
    for d in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == d], key=lambda r: (-r[2], r[1]))[:10]
        want[d] = [(i + 1, r[1]) for i, r in enumerate(ranked)]
    have = {}
    for r in got:
        have.setdefault(r["d"], []).append((r["rank"], r["m"]))
    assert {d: sorted(v) for d, v in have.items()} == want


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


def test_sessions_split_by_day_equal_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, 22, 0, 0, tzinfo=UTC)
    events = []
    t = base
    for _ in range(2000):
        t = t + dt.timedelta(seconds=rng.choice([30, 600, 1799, 1800, 1801, 7200]))
        events.append(("hot", t))
    events += [("cold", base + dt.timedelta(minutes=rng.randint(0, 3000))) for _ in range(200)]
    df = spark.createDataFrame(events, "log_id string, event_time timestamp")
    got = activity_sessions(df, gap_seconds=1800, slice_seconds=6 * 3600).collect()
    have = sorted(
        (r["log_id"], r["session_start"].timestamp(), r["session_end"].timestamp(), r["n_events"])
        for r in got
    )
    want = [
        (k, s.timestamp(), e.timestamp(), n) for k, s, e, n in _brute_sessions(events, 1800)
    ]
    assert have == sorted(want)


def test_approx_distinct_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["log_index"]: r for r in log_jobs.approx_distinct_attempts_daily(spark, data_dir).collect()}
    exact = (
        logs.with_log_index(log_jobs.log_parse_json(spark, data_dir))
        .groupBy("log_index")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("log_id").alias("d"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        g = got[r["log_index"]]
        assert g["n_events"] == r["n"]
        assert abs(g["approx_attempts"] - r["d"]) <= 0.05 * r["d"]


def test_task_duration_percentiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {(r["dag_id"], r["task_id"]): r for r in log_jobs.task_duration_percentiles(spark, data_dir).collect()}
    events = log_jobs.log_parse_json(spark, data_dir).filter("log_id IS NOT NULL").collect()
    spans = {}
    for e in events:
        lo, hi, d, t = spans.get(e["log_id"], (e["event_time"], e["event_time"], e["dag_id"], e["task_id"]))
        spans[e["log_id"]] = (min(lo, e["event_time"]), max(hi, e["event_time"]), d, t)
    per_task = {}
    for lo, hi, d, t in spans.values():
        per_task.setdefault((d, t), []).append((hi - lo).total_seconds())
    assert set(per_task) == set(got)
    for key, values in per_task.items():
        values.sort()
        n = len(values)
        assert got[key]["n_attempts"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_file_gaps_match_marking_every_byte(spark):
    rng = random.Random(12)
    rows = [(T0, "é" * rng.randint(0, 9) + "x", rng.choice([str(rng.randint(0, 900)), f" +{rng.randint(0, 900)} ", "-3", "n/a", None])) for _ in range(150)]
    rows += [(T0, "last", "9223372036854775806")]
    held = [(int(o), len(m.encode()) + 1) for _, m, o in rows[:-1] if o and o.strip().lstrip("+").isdigit()]
    covered = {i for o, n in held for i in range(o, o + n)}
    free = [i for i in range(max(o for o, _ in held)) if i not in covered]
    starts = [i for i in free if i - 1 not in free]
    ends = [next(j for j in range(i, 1000) if j in covered) for i in starts]
    end = max(o + n for o, n in held)
    want = [*zip(starts, ends), (end, 9223372036854775806)]
    for width in (7, 64, 1 << 20):
        got = logs.file_gaps(_env(spark, rows + rows[:20]), width).collect()
        assert sorted((r.gap_start, r.gap_end) for r in got) == want
        assert all(r.n_bytes == r.gap_end - r.gap_start for r in got)


def test_dag_runs_count_the_latest_attempt_by_number(spark):
    def line(task, number, message, minute, late=0):
        body = {"dag_id": "d", "task_id": task, "execution_date": "e", "try_number": number, "message": message,
                "asctime": f"2024-01-02 00:{minute:02d}:00,500"}
        return (T0 if not late else T0.replace(year=2025), json.dumps(body), "1")

    rows = [line("a", 2, "end_of_log", 1), line("a", 10, "x", 9), line("b", "01", "x", 3), line("b", 1, "end_of_log", 2, late=1)]
    rows += [rows[0], line("c", "1.5", "x", 0), (T0, "plain", "1")]
    run = logs.dag_runs(logs.parse_envelopes(_env(spark, rows))).first()
    assert tuple(run)[:6] == ("d", "e", 2, 3, 1, False)
    assert (run.ended_at - run.started_at).total_seconds() == 8 * 60
    more = logs.dag_runs(logs.parse_envelopes(_env(spark, [*rows, line("a", "10", "end_of_log", 9, late=1)]))).first()
    assert more.finished and more.n_attempts == 3


def test_field_numbers_keep_their_text(spark):
    line = '{"dag_id": 12.50, "task_id": "t 1.0", "execution_date": 1e3, "try_number": -0, "message": {"n": 1.50}}'
    event = logs.parse_envelopes(_env(spark, [(T0, line, "1"), (T0, "{'dag_id': 'd'}", "2")])).orderBy("offset").collect()
    assert event[0].log_id == "12.50-t 1.0-1e3--0" and event[0].message in ('{"n":1.50}', '{"n":1.5}')
    assert event[1].parse_failed


def test_readback_across_many_ranges_matches_brute_force(spark):
    rng = random.Random(21)
    rows, raw = [], []
    for attempt, mark in (("a", 1300), ("b", None), ("c", 40)):
        for _ in range(400):
            off = rng.randint(0, 2000)
            msg = rng.choice(["x", "y", "z"])
            raw.append((attempt, off, msg))
        if mark is not None:
            raw.append((attempt, mark, "end_of_log"))
            raw.append((attempt, mark + 500, "end_of_log"))
    for attempt, off, msg in raw:
        body = {"dag_id": "d", "task_id": attempt, "execution_date": "e", "try_number": 1,
                "levelname": "INFO", "message": msg}
        rows.append((T0, json.dumps(body), str(off)))
    events = logs.parse_envelopes(_env(spark, rows))
    got = logs.readback(events, bucket_width=97).collect()
    want = []
    for attempt in ("a", "b", "c"):
        lines = [(o, m) for a, o, m in raw if a == attempt]
        marks = [o for o, m in lines if m == "end_of_log"]
        end = min(marks) if marks else None
        kept = sorted((o, m) for o, m in lines if end is None or o < end)
        want += [(f"d-{attempt}-e-1", i + 1, o, m) for i, (o, m) in enumerate(kept)]
    assert sorted((r["log_id"], r["seq"], r["offset"], r["message"]) for r in got) == sorted(want)
