"""Streaming jobs equal their batch counterparts, across restarts and with late arrivals."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.operators import logs
from feedlake.operators.sessions import activity_sessions
from feedlake.sources.tables import read_table
from feedlake.streaming import log_stream
from tests.conftest import as_multiset

N_FILES = 6


@pytest.fixture(scope="module")
def envelope_files(spark, data_root, tmp_path_factory):
    """The sf0.01 envelopes split into files in arrival order, so later files carry late events."""
    env = read_table(spark, os.path.join(data_root, "sf0.01"), "log_envelopes")
    root = str(tmp_path_factory.mktemp("envelopes"))
    ranked = env.withColumn("_f", F.ntile(N_FILES).over(Window.orderBy(F.xxhash64("message", "read_at"))))
    for i in range(1, N_FILES + 1):
        ranked.filter(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{root}/staging/{i}")
    return env, root


def _feed(spark, root, upto, folder="incoming"):
    """Copy files 1..upto into a watched folder (each as one Parquet file)."""
    watched = f"{root}/{folder}"
    os.makedirs(watched, exist_ok=True)
    for i in range(1, upto + 1):
        src_dir = f"{root}/staging/{i}"
        part = [p for p in os.listdir(src_dir) if p.endswith(".parquet")][0]
        dst = f"{watched}/envelopes-{i}.parquet"
        if not os.path.exists(dst):
            with open(os.path.join(src_dir, part), "rb") as a, open(dst, "wb") as b:
                b.write(a.read())
    return watched


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_index_stream_equals_batch_across_restart(spark, envelope_files, tmp_path):
    env, root = envelope_files
    watched = _feed(spark, root, 3)
    out, ckpt = str(tmp_path / "index"), str(tmp_path / "ckpt")
    _run(log_stream.start_index(log_stream.envelope_stream(spark, watched, 1), out, ckpt))
    first = log_stream.read_index(spark, out).count()
    _feed(spark, root, N_FILES)
    _run(log_stream.start_index(log_stream.envelope_stream(spark, watched, 1), out, ckpt))
    # running again with nothing new adds nothing
    _run(log_stream.start_index(log_stream.envelope_stream(spark, watched, 1), out, ckpt))
    streamed = log_stream.read_index(spark, out)
    batch = logs.with_log_index(logs.parse_envelopes(env))
    assert 0 < first < streamed.count()
    cols = batch.columns
    assert as_multiset(streamed.select(*cols).collect()) == as_multiset(batch.collect())


def test_error_rate_stream_counts_late_events_once(spark, envelope_files, tmp_path):
    env, root = envelope_files
    watched = _feed(spark, root, 3, folder="incoming_rates")
    out, ckpt = str(tmp_path / "updates"), str(tmp_path / "ckpt")
    _run(log_stream.start_error_rate(log_stream.envelope_stream(spark, watched, 2), out, ckpt))
    _feed(spark, root, N_FILES, folder="incoming_rates")
    _run(log_stream.start_error_rate(log_stream.envelope_stream(spark, watched, 2), out, ckpt))
    _run(log_stream.start_error_rate(log_stream.envelope_stream(spark, watched, 2), out, ckpt))
    got = log_stream.read_error_rate(spark, out)
    events = logs.parse_envelopes(env)
    want = events.groupBy(F.window("event_time", "1 hour"), "dag_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(logs.is_error(), 1)).alias("n_errors")
    ).select(F.col("window.start"), F.col("window.end"), "dag_id", "n_events", "n_errors")
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_session_stream_equals_batch(spark, envelope_files, tmp_path):
    env, root = envelope_files
    watched = _feed(spark, root, 2, folder="incoming_sessions")
    out, ckpt = str(tmp_path / "sessions"), str(tmp_path / "ckpt")
    _run(log_stream.start_sessions(log_stream.envelope_stream(spark, watched, 1), out, ckpt))
    _feed(spark, root, N_FILES, folder="incoming_sessions")
    _run(log_stream.start_sessions(log_stream.envelope_stream(spark, watched, 2), out, ckpt))
    got = log_stream.read_sessions(spark, out)
    want = activity_sessions(logs.parse_envelopes(env))
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_session_update_folds_chunks_like_one_pass():
    import random

    import pandas as pd

    from feedlake.streaming.log_stream import _merge_sessions_fn

    class State:
        def __init__(self):
            self.exists, self.get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    rng = random.Random(5)
    gap = 1_800_000_000
    times = [rng.randint(0, 40 * gap) for _ in range(3000)]
    fn = _merge_sessions_fn(gap)
    state = State()
    chunks = [pd.DataFrame({"t": times[i:i + 250]}) for i in range(0, 2000, 250)]
    list(fn(("a",), iter(chunks), state))
    late = [pd.DataFrame({"t": times[2000:]})]
    out = list(fn(("a",), iter(late), state))[0]
    ordered = sorted(times)
    want, start, prev, n = [], ordered[0], ordered[0], 1
    for t in ordered[1:]:
        if t - prev > gap:
            want.append((start, prev, n))
            start, n = t, 0
        prev, n = t, n + 1
    want.append((start, prev, n))
    assert list(zip(out["start_us"], out["end_us"], out["n_events"])) == want
    assert set(out["version"]) == {2}
