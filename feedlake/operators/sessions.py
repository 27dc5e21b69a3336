"""Activity sessions of task attempts: runs of events separated by quiet gaps.

A new session starts at an event more than ``gap`` after the previous event of
the same attempt.  The batch form splits each attempt's events into fixed time
slices first and builds partial sessions inside each slice, so a long-running
attempt with a large share of all events is spread over many tasks.  Partial
sessions are then merged per attempt: sorted by start, a partial session joins
the previous one when it starts no more than ``gap`` after the latest end so far.
The same merge turns any set of partial sessions into the sessions of their
union, which is what a later batch of late events needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_GAP_SECONDS = 30 * 60
DEFAULT_SLICE_SECONDS = 24 * 3600


def partial_sessions(
    events: DataFrame,
    key: str = "log_id",
    time_col: str = "event_time",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Sessions within each (key, time slice): key, session_start, session_end, n_events."""
    t = F.unix_micros(time_col)
    rows = events.filter(F.col(key).isNotNull()).select(
        key, F.col(time_col).alias("t"), F.floor(t / (slice_seconds * 1_000_000)).alias("_slice")
    )
    w = Window.partitionBy(key, "_slice").orderBy("t")
    gap_us = gap_seconds * 1_000_000
    starts = rows.withColumn(
        "_new",
        F.coalesce(
            (F.unix_micros("t") - F.unix_micros(F.lag("t").over(w)) > gap_us).cast("int"), F.lit(1)
        ),
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy(key, "_slice", "_sid").agg(
        F.min("t").alias("session_start"),
        F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
    ).drop("_slice", "_sid")


def merge_sessions(
    partial: DataFrame, key: str = "log_id", gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions of each key into final sessions."""
    gap_us = gap_seconds * 1_000_000
    w = Window.partitionBy(key).orderBy("session_start", "session_end")
    prior_end = F.max(F.unix_micros("session_end")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = partial.withColumn(
        "_new",
        F.coalesce((F.unix_micros("session_start") - prior_end > gap_us).cast("int"), F.lit(1)),
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return flagged.groupBy(key, "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_events").cast("long").alias("n_events"),
    ).drop("_sid")


def activity_sessions(
    events: DataFrame,
    key: str = "log_id",
    time_col: str = "event_time",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Final sessions per key: key, session_start, session_end, n_events."""
    part = partial_sessions(events, key, time_col, gap_seconds, slice_seconds)
    return merge_sessions(part, key, gap_seconds).select(
        key, "session_start", "session_end", "n_events"
    )
