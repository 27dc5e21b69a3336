"""Structured Streaming over shipped log envelopes.

* ``envelope_stream`` reads envelope files as they arrive, with the declared
  schema (no inference).
* ``start_index`` parses each event and appends it to a Parquet index
  partitioned by UTC day.  The file sink and its checkpoint give exactly-once
  output: a restart resumes after the last committed batch, so no input row is
  lost or written twice.  No watermark is set, so late events are never
  dropped; each goes to the index of its own day.
* ``start_error_rate`` keeps per-(hour, DAG) counts in the state store and
  writes only the windows a batch changed (update mode).  Each batch's updates
  go to their own folder, overwritten if the batch is replayed, and the current
  counts are the latest update of each window.  State grows with the number of
  (hour, DAG) windows, not with events.
* ``start_sessions`` keeps each task attempt's 30-minute-gap sessions in the
  state store and merges every batch's events into them, late ones included.
  Only the attempts a batch touches are written, each as its full session list
  with a new version; the current table is the latest version per attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.logs import is_error, parse_envelopes, with_log_index
from feedlake.schemas import LOG_ENVELOPE
from feedlake.workspace import is_file


def envelope_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream envelope Parquet files from a folder, or from one file given by its path.

    A single file is streamed from its folder with a file-name filter, since a
    file stream watches folders.
    """
    source, glob = path, None
    if is_file(spark, path):
        source, glob = os.path.dirname(path.rstrip("/")), os.path.basename(path.rstrip("/"))
    reader = spark.readStream.schema(LOG_ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _write_days(out_path: str):
    """Write a batch's events clustered by day; a replayed batch replaces its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.hint("rebalance", "log_index")
            .write.mode("overwrite")
            .partitionBy("log_index")
            .parquet(f"{out_path}/batch_id={batch_id}")
        )

    return write


def start_index(
    envelopes: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse and index every event under its UTC day; returns the running query.

    Each batch gathers a day's events into few files, and adaptive execution splits a very
    large day over several tasks.
    """
    indexed = with_log_index(parse_envelopes(envelopes))
    writer = indexed.writeStream.foreachBatch(_write_days(out_path)).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_index(spark: SparkSession, out_path: str) -> DataFrame:
    """All indexed events with ``log_index``; a filter on it reads only those days' folders."""
    return spark.read.parquet(out_path).drop("batch_id")


def _write_batch(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def start_error_rate(
    envelopes: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per UTC clock hour and DAG: events and errors, updated as envelopes arrive."""
    events = parse_envelopes(envelopes)
    counts = events.groupBy(F.window("event_time", "1 hour"), "dag_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(is_error(), 1)).alias("n_errors"),
    )
    rows = counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "dag_id",
        "n_events",
        "n_errors",
    )
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(_write_batch(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_error_rate(spark: SparkSession, out_path: str) -> DataFrame:
    """Current counts: the latest update of every (window, DAG)."""
    updates = spark.read.parquet(out_path)
    latest = updates.groupBy("window_start", "dag_id").agg(
        F.max(F.struct("batch_id", "window_end", "n_events", "n_errors")).alias("u")
    )
    return latest.select(
        "window_start",
        F.col("u.window_end").alias("window_end"),
        "dag_id",
        F.col("u.n_events").alias("n_events"),
        F.col("u.n_errors").alias("n_errors"),
    )


SESSION_STATE_SCHEMA = "starts array<long>, ends array<long>, counts array<long>, version long"
SESSION_OUTPUT_SCHEMA = "log_id string, start_us long, end_us long, n_events long, version long"


def _chunk_sessions(times, gap_us: int) -> tuple[list, list, list]:
    """Sessions of one chunk of event times (microseconds), in any order."""
    import numpy as np

    t = np.sort(times)
    bounds = np.split(t, np.flatnonzero(np.diff(t) > gap_us) + 1)
    return [int(b[0]) for b in bounds], [int(b[-1]) for b in bounds], [len(b) for b in bounds]


def _fold_sessions(starts: list, ends: list, counts: list, gap_us: int) -> tuple[list, list, list]:
    """Merge sessions (in any order) that lie within ``gap_us`` of each other."""
    order = sorted(range(len(starts)), key=lambda i: (starts[i], ends[i]))
    m_starts, m_ends, m_counts = [], [], []
    for i in order:
        if m_starts and starts[i] - m_ends[-1] <= gap_us:
            m_ends[-1] = max(m_ends[-1], ends[i])
            m_counts[-1] += counts[i]
        else:
            m_starts.append(starts[i])
            m_ends.append(ends[i])
            m_counts.append(counts[i])
    return m_starts, m_ends, m_counts


def _merge_sessions_fn(gap_us: int):
    """The per-attempt state update: merge a trigger's event times into the stored sessions.

    The attempt's rows arrive as a sequence of Arrow-sized chunks; each chunk is
    turned into sessions and folded into the running list at once, so memory
    holds sessions, not all of a long attempt's events.
    """
    import pandas as pd

    def update(key, batches, state):
        version = 0
        starts, ends, counts = [], [], []
        if state.exists:
            old_starts, old_ends, old_counts, version = state.get
            starts, ends, counts = list(old_starts), list(old_ends), list(old_counts)
        for batch in batches:
            if len(batch) == 0:
                continue
            s, e, c = _chunk_sessions(batch["t"].to_numpy(dtype="int64"), gap_us)
            starts, ends, counts = _fold_sessions(starts + s, ends + e, counts + c, gap_us)
        version += 1
        state.update((starts, ends, counts, version))
        yield pd.DataFrame(
            {
                "log_id": [key[0]] * len(starts),
                "start_us": starts,
                "end_us": ends,
                "n_events": counts,
                "version": [version] * len(starts),
            }
        )

    return update


def start_sessions(
    envelopes: DataFrame,
    out_path: str,
    checkpoint: str,
    gap_seconds: int = 30 * 60,
    available_now: bool = True,
) -> StreamingQuery:
    """Activity sessions per task attempt, kept current as late events arrive.

    Each attempt's sessions are held in the state store.  A batch merges its
    events into the sessions of the attempts it touches (a late event can join
    or bridge sessions) and writes only those attempts' full session lists,
    tagged with the attempt's version; the current table keeps the latest
    version of each attempt.  No watermark is set, so no event is dropped.
    """
    events = parse_envelopes(envelopes).filter(F.col("log_id").isNotNull())
    times = events.select("log_id", F.unix_micros("event_time").alias("t"))
    sessions = times.groupBy("log_id").applyInPandasWithState(
        _merge_sessions_fn(gap_seconds * 1_000_000),
        SESSION_OUTPUT_SCHEMA,
        SESSION_STATE_SCHEMA,
        "update",
        "NoTimeout",
    )
    writer = (
        sessions.writeStream.outputMode("update")
        .foreachBatch(_write_batch(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """The current session table: every attempt's sessions at its latest version."""
    written = spark.read.parquet(out_path)
    latest = written.groupBy("log_id").agg(F.max("version").alias("version"))
    return written.join(latest, ["log_id", "version"], "left_semi").select(
        "log_id",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        "n_events",
    )
