"""What the shipped logs tell about task attempts: why they were repeated and how many ran at once.

Both summaries reduce each attempt to one row first, with partial aggregates before the
shuffle, so an attempt with a large share of all lines is summed on many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.functions.logtime import parse_utc_asctime
from feedlake.operators.logs import is_error

_TRACEBACK = "Traceback (most recent call last):"
_HOUR = 3_600_000  # milliseconds
#: Hours without a start or an end are listed in blocks of this size, so a long gap makes no huge array.
_BLOCK = 4096


def error_cause(message: Column) -> Column:
    """An error message without its numbers; of a stack trace only the last line with text, which names the error."""
    last = F.element_at(F.filter(F.split(message, "\n"), lambda line: line.rlike(r"\S")), -1)
    return F.regexp_replace(F.when(message.startswith(_TRACEBACK), last).otherwise(message), "[0-9]+", "#")


def retry_causes(events: DataFrame) -> DataFrame:
    """Per last error of an attempt that was tried again: such attempts, their tasks, and all attempts with that error.

    Messages that differ only in numbers count as one cause.  Only try numbers of digits count, and they
    compare as integers of any length.  An attempt without an error has the cause NULL.  Columns: cause,
    n_retried, n_tasks, n_attempts.
    """
    task, run = ["dag_id", "task_id"], ["dag_id", "task_id", "execution_date"]
    digits = F.regexp_replace("try_number", "^0+(?=.)", "")
    attempts = (
        events.filter(F.col("log_id").isNotNull() & F.col("try_number").rlike(r"\A[0-9]+\z"))
        .groupBy(*run, F.struct(F.length(digits).alias("length"), digits.alias("digits")).alias("try"))
        .agg(F.max(F.when(is_error(), F.struct("offset", "message"))).alias("error"))
        .withColumn("retried", F.col("try") < F.max("try").over(Window.partitionBy(*run)))
        .select(*task, "retried", error_cause(F.col("error.message")).alias("cause"))
    )
    return (
        attempts.groupBy("cause")
        .agg(
            F.count(F.when(F.col("retried"), 1)).alias("n_retried"),
            F.count_distinct(F.when(F.col("retried"), F.struct(*task))).alias("n_tasks"),
            F.count("*").alias("n_attempts"),
        )
        .filter("n_retried > 0")
    )


def worker_load(events: DataFrame) -> DataFrame:
    """Per UTC clock hour: attempts that began, the most that ran at one instant, and how many ran on average.

    An attempt runs from its first to its last line's own time, both included.  Starts and ends are summed per
    millisecond, so an hour holds a bounded number of them however many attempts there are; the attempts
    still running are carried from hour to hour in a table with one row per hour.  Hours in which nothing
    ran have no row.  Columns: hour_start, n_started, peak_running, mean_running.
    """
    written = F.unix_millis(parse_utc_asctime("asctime"))
    runs = events.filter(F.col("log_id").isNotNull()).groupBy("log_id").agg(F.min(written).alias("first"), F.max(written).alias("last"))
    one, none = F.lit(1), F.lit(0)
    turns = F.array(
        F.struct(F.col("first").alias("at"), one.alias("began"), none.alias("ended")),
        F.struct(F.col("last").alias("at"), none.alias("began"), one.alias("ended")),
    )
    instants = (
        runs.filter(F.col("first").isNotNull())
        .select(F.inline(turns))
        .groupBy("at").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
        .withColumn("hour", F.floor(F.col("at") / _HOUR))
    )
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    running = F.sum("began").over(so_far) - F.coalesce(F.sum("ended").over(before), none)
    rest = (F.col("hour") + 1) * _HOUR - F.col("at")
    by_hour = Window.orderBy("hour")
    hours = (
        instants.withColumn("running", running)
        .groupBy("hour")
        .agg(
            F.sum("began").alias("began"),
            F.sum("ended").alias("ended"),
            F.greatest(F.max("running"), none).alias("peak"),
            F.sum((F.col("began") - F.col("ended")) * rest).alias("millis"),
        )
        .withColumn("carried", F.coalesce(F.sum(F.col("began") - F.col("ended")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), none))
        .withColumn("next", F.lead("hour").over(by_hour))
    )
    busy = hours.select(
        "hour", F.col("began").alias("n_started"), (F.col("carried") + F.col("peak")).alias("peak_running"),
        ((F.col("carried") * _HOUR + F.col("millis")) / _HOUR).alias("mean_running"),
    )
    left = F.col("carried") + F.col("began") - F.col("ended")
    quiet = (
        hours.filter((left > 0) & (F.col("next") > F.col("hour") + 1))
        .select("next", left.alias("left"), F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1, F.lit(_BLOCK).cast("long"))).alias("block"))
        .select("left", F.explode(F.sequence("block", F.least(F.col("block") + _BLOCK - 1, F.col("next") - 1))).alias("hour"))
        .select("hour", none.cast("long").alias("n_started"), F.col("left").alias("peak_running"), F.col("left").cast("double").alias("mean_running"))
    )
    return busy.unionByName(quiet).select(F.timestamp_millis(F.col("hour") * _HOUR).alias("hour_start"), "n_started", "peak_running", "mean_running")
