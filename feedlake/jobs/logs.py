"""Jobs over shipped log envelopes and in-process log records.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Streaming jobs
run the stream over the envelope files until all available input is processed
(``availableNow``), with their checkpoint under the session's checkpoint folder,
and return the sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import logs, sessions
from feedlake.operators.ordering import top_k_per_group
from feedlake.schemas import LOG_EVENT_COLUMNS
from feedlake.sources.line_files import write_line_files
from feedlake.sources.tables import read_table, table_path
from feedlake.streaming import log_stream
from feedlake.workspace import new_run_dir


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_envelopes")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_envelopes(_envelopes(spark, data_dir))


def _indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.with_log_index(_events(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_records")


# --- parsing and indexing ---------------------------------------------------


def log_parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each envelope parsed: JSON fields merged, task-attempt log id built, offset copied."""
    return _events(spark, data_dir)


def log_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes that cannot be tied to a task attempt, written to their own table.

    They are indexed with every other event all the same.  The envelopes are
    parsed once: the daily index keeps the outer text, the offset text and the
    JSON kind on rows without a log id (NULL on all others), and the quarantine
    table is read from the written index with that filter pushed to the scan.
    """
    parsed = logs.with_log_index(logs.parse_envelopes(_envelopes(spark, data_dir), keep_source=True))
    orphan = F.col("log_id").isNull()
    kept = parsed.select(
        *[c for c in parsed.columns if c not in ("source_message", "source_offset", "json_kind")],
        *[F.when(orphan, F.col(c)).alias(c) for c in ("source_message", "source_offset", "json_kind")],
    )
    root = new_run_dir(spark, "log_parse_quarantine")
    (
        kept.hint("rebalance", "log_index")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_index")
        .parquet(f"{root}/index")
    )
    index = spark.read.parquet(f"{root}/index")
    logs.quarantined(index).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def log_stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the envelopes into daily indexes; returns every indexed event."""
    root = new_run_dir(spark, "log_stream_index")
    stream = log_stream.envelope_stream(spark, table_path(data_dir, "log_envelopes"))
    q = log_stream.start_index(stream, f"{root}/index", f"{root}/checkpoint")
    q.awaitTermination()
    return log_stream.read_index(spark, f"{root}/index").select(*LOG_EVENT_COLUMNS, "log_index")


def log_backfill_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-index the whole envelope history in batch; per-day counts of what was written.

    Only the days present in the input are overwritten.  Input files hold events
    of many days, so the rebalance hint gathers each day's events before the
    write (few files per day) and adaptive execution splits a very large day.
    """
    root = new_run_dir(spark, "log_backfill_index")
    (
        _indexed(spark, data_dir)
        .hint("rebalance", "log_index")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_index")
        .parquet(f"{root}/index")
    )
    return logs.index_summary(spark.read.parquet(f"{root}/index"))


def log_level_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per daily index, DAG and level."""
    return logs.level_counts(_indexed(spark, data_dir))


def approx_distinct_attempts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily index, the event count and an estimate of distinct task attempts."""
    return logs.distinct_attempts_daily(_indexed(spark, data_dir))


def log_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of each task log file that no shipped line accounts for."""
    return logs.file_gaps(_envelopes(spark, data_dir))


# --- attempts ---------------------------------------------------------------


def task_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task attempt: lines, errors, time range, last offset and clean end."""
    return logs.attempt_summary(_events(spark, data_dir))


def log_missing_end_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task attempts whose shipped log never reached the end-of-log mark."""
    return logs.missing_end_marks(_events(spark, data_dir))


def dag_run_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each DAG run, whether all its tasks finished, its attempts and how long it lasted."""
    return logs.dag_runs(_events(spark, data_dir))


def task_retry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tries each task instance needed."""
    return logs.retry_counts(_events(spark, data_dir))


def log_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task attempt's lines in file order up to its end-of-log mark, numbered from 1."""
    return logs.readback(_events(spark, data_dir))


def log_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each task attempt's events into sessions split by gaps over thirty minutes."""
    root = new_run_dir(spark, "log_activity_sessions")
    stream = log_stream.envelope_stream(spark, table_path(data_dir, "log_envelopes"))
    q = log_stream.start_sessions(stream, f"{root}/sessions", f"{root}/checkpoint")
    q.awaitTermination()
    return log_stream.read_sessions(spark, f"{root}/sessions")


def log_activity_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same sessions computed in batch, splitting long attempts by day first."""
    return sessions.activity_sessions(_events(spark, data_dir))


def log_error_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-DAG hourly event and error counts, late events included."""
    root = new_run_dir(spark, "log_error_rate_windows")
    stream = log_stream.envelope_stream(spark, table_path(data_dir, "log_envelopes"))
    q = log_stream.start_error_rate(stream, f"{root}/updates", f"{root}/checkpoint")
    q.awaitTermination()
    return log_stream.read_error_rate(spark, f"{root}/updates")


def log_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile shipping delay per DAG."""
    return logs.ingest_lag_quantiles(_events(spark, data_dir))


def log_top_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per DAG, the ten most frequent error messages."""
    errors = _events(spark, data_dir).filter(F.col("dag_id").isNotNull() & logs.is_error())
    counted = errors.groupBy("dag_id", "message").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(
        counted,
        ["dag_id"],
        [F.col("n").desc(), F.col("message").asc_nulls_first()],
        10,
        spread_on=["message"],
    )
    return top.select("dag_id", F.col("rank").cast("int").alias("rank"), "message", "n")


def log_dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes delivered more than once collapsed into one row each, with the copy count."""
    return logs.dedup_redeliveries(_envelopes(spark, data_dir))


# --- in-process records -------------------------------------------------------


def log_route_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each task record to every per-level task log file whose threshold it meets."""
    routed = logs.route_task_records(_records(spark, data_dir))
    write_line_files(routed.select("destination", "asctime", logs.render_text().alias("line")), new_run_dir(spark, "log_route_task"))
    return routed.drop("filename", "lineno")


def log_route_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each file-processor record to every per-level processor log file whose threshold it meets."""
    routed = logs.route_processor_records(_records(spark, data_dir))
    write_line_files(routed.select("destination", "asctime", logs.render_text().alias("line")), new_run_dir(spark, "log_route_processor"))
    return routed.drop("filename", "lineno")


def processor_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per DAG file: processor records, warnings, errors and the last failure time."""
    return logs.processor_file_health(_records(spark, data_dir))


def log_export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records rendered as text lines in the configured layout, written as text files."""
    lines = _records(spark, data_dir).select("asctime", logs.render_text().alias("line"))
    root = new_run_dir(spark, "log_export_text")
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(root)
    return lines


def log_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records rendered as one JSON object per line, written as text files."""
    lines = _records(spark, data_dir).select("asctime", logs.render_json().alias("json"))
    root = new_run_dir(spark, "log_export_json")
    lines.select(F.col("json").alias("value")).write.mode("overwrite").text(root)
    return lines


# --- reference SQL ------------------------------------------------------------

PARSED_EVENTS_CTE = r"""
src AS (
  SELECT read_at, message AS outer_msg, struct_extract(log, 'offset') AS off_text,
         struct_extract(log, 'file_path') AS file_path,
         coalesce(json_valid(message), false) AS valid,
         coalesce(CASE WHEN json_valid(message) THEN json_type(message) END = 'OBJECT', false)
           AS is_obj
  FROM log_envelopes
), parsed AS (
  SELECT read_at AS event_time, file_path,
         CASE WHEN regexp_matches(off_text, '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(trim(off_text) AS BIGINT) END AS "offset",
         NOT is_obj AS parse_failed,
         CASE WHEN is_obj AND json_exists(outer_msg, '$.message')
              THEN json_extract_string(outer_msg, '$.message') ELSE outer_msg END AS message,
         CASE WHEN is_obj THEN json_extract_string(outer_msg, '$.asctime') END AS asctime,
         CASE WHEN is_obj THEN json_extract_string(outer_msg, '$.dag_id') END AS dag_id,
         CASE WHEN is_obj THEN json_extract_string(outer_msg, '$.task_id') END AS task_id,
         CASE WHEN is_obj THEN json_extract_string(outer_msg, '$.execution_date') END
           AS execution_date,
         CASE WHEN is_obj THEN json_extract_string(outer_msg, '$.try_number') END AS try_number,
         CASE WHEN is_obj THEN json_extract_string(outer_msg, '$.levelname') END AS levelname,
         valid, is_obj, outer_msg, off_text
  FROM src
), events AS (
  SELECT *, CASE WHEN NOT parse_failed
                 THEN dag_id || '-' || task_id || '-' || execution_date || '-' || try_number END
              AS log_id,
         'airflow-logs-' || strftime(timezone('UTC', event_time), '%Y.%m.%d') AS log_index
  FROM parsed
)"""

_EVENT_COLUMNS_SQL = (
    'event_time, file_path, "offset", parse_failed, message, asctime, dag_id, task_id, '
    "execution_date, try_number, levelname, log_id"
)

LOG_FILE_GAPS_SQL = r"""
WITH lines AS (
  SELECT struct_extract(log, 'file_path') AS file_path,
         CASE WHEN regexp_matches(struct_extract(log, 'offset'), '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(trim(struct_extract(log, 'offset')) AS BIGINT) END AS gap_end,
         strlen(message) + 1 AS size
  FROM log_envelopes
), covered AS (
  SELECT file_path, gap_end, coalesce(max(gap_end + size) OVER (PARTITION BY file_path ORDER BY gap_end, size
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gap_start
  FROM lines WHERE file_path IS NOT NULL AND gap_end >= 0
)
SELECT file_path, gap_start, gap_end, gap_end - gap_start AS n_bytes FROM covered WHERE gap_end > gap_start
"""

DAG_RUN_BOARD_SQL = f"""
WITH {PARSED_EVENTS_CTE}, attempts AS (
  SELECT dag_id, execution_date, task_id, CAST(try_number AS HUGEINT) AS n_try,
         coalesce(bool_or(message = 'end_of_log'), false) AS ended,
         min(try_strptime(asctime, '%Y-%m-%d %H:%M:%S,%g')) AS first, max(try_strptime(asctime, '%Y-%m-%d %H:%M:%S,%g')) AS last
  FROM events WHERE log_id IS NOT NULL AND regexp_full_match(try_number, '[0-9]+') GROUP BY ALL
), tasks AS (
  SELECT dag_id, execution_date, task_id, count(*) AS n, arg_max(ended, n_try) AS ended, min(first) AS first, max(last) AS last
  FROM attempts GROUP BY ALL
)
SELECT dag_id, execution_date, count(*) AS n_tasks, CAST(sum(n) AS BIGINT) AS n_attempts,
       count(*) FILTER (WHERE NOT ended) AS n_unfinished, bool_and(ended) AS finished,
       min(first) AS started_at, max(last) AS ended_at
FROM tasks GROUP BY ALL
"""

LOG_PARSE_JSON_SQL = f"WITH {PARSED_EVENTS_CTE} SELECT {_EVENT_COLUMNS_SQL} FROM events"

LOG_STREAM_INDEX_SQL = f"WITH {PARSED_EVENTS_CTE} SELECT {_EVENT_COLUMNS_SQL}, log_index FROM events"

LOG_PARSE_QUARANTINE_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT event_time, file_path, off_text AS "offset", outer_msg AS message,
       CASE WHEN NOT valid THEN 'not_json' WHEN NOT is_obj THEN 'not_object'
            ELSE 'missing_field' END AS reason
FROM events WHERE log_id IS NULL
"""

LOG_BACKFILL_INDEX_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT log_index, count(*) AS n_events, count(*) FILTER (WHERE parse_failed) AS n_parse_failed,
       count(log_id) AS n_with_log_id, min(event_time) AS first_event, max(event_time) AS last_event
FROM events GROUP BY log_index
"""

LOG_LEVEL_COUNTS_DAILY_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT log_index, dag_id, levelname, count(*) AS n_events FROM events GROUP BY ALL
"""

TASK_ATTEMPT_SUMMARY_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT log_id, count(*) AS n_lines,
       count(*) FILTER (WHERE levelname IN ('ERROR', 'CRITICAL')) AS n_errors,
       min(event_time) AS first_seen, max(event_time) AS last_seen, max("offset") AS max_offset,
       coalesce(bool_or(message = 'end_of_log'), false) AS has_end_mark
FROM events WHERE log_id IS NOT NULL GROUP BY log_id
"""

LOG_MISSING_END_MARKS_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT log_id, count(*) AS n_lines, max(event_time) AS last_seen, max("offset") AS max_offset
FROM events WHERE log_id IS NOT NULL GROUP BY log_id
HAVING NOT coalesce(bool_or(message = 'end_of_log'), false)
"""

TASK_RETRY_COUNTS_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT dag_id, task_id, execution_date, count(DISTINCT try_number) AS n_tries,
       max(CASE WHEN regexp_matches(try_number, '^[0-9]+$') THEN TRY_CAST(try_number AS INTEGER) END)
         AS max_try
FROM events
WHERE dag_id IS NOT NULL AND task_id IS NOT NULL AND execution_date IS NOT NULL
  AND try_number IS NOT NULL
GROUP BY ALL
"""

LOG_READBACK_SQL = f"""
WITH {PARSED_EVENTS_CTE},
r AS (SELECT * FROM events WHERE log_id IS NOT NULL AND "offset" IS NOT NULL),
m AS (SELECT log_id, min("offset") FILTER (WHERE message = 'end_of_log') AS end_mark
      FROM r GROUP BY log_id)
SELECT log_id, CAST(row_number() OVER (PARTITION BY log_id ORDER BY "offset",
         message ASC NULLS FIRST, levelname ASC NULLS FIRST) AS INTEGER) AS seq,
       "offset", levelname, message
FROM r JOIN m USING (log_id)
WHERE end_mark IS NULL OR "offset" < end_mark
"""

LOG_TOP_ERROR_MESSAGES_SQL = f"""
WITH {PARSED_EVENTS_CTE},
c AS (SELECT dag_id, message, count(*) AS n FROM events
      WHERE dag_id IS NOT NULL AND levelname IN ('ERROR', 'CRITICAL') GROUP BY ALL),
r AS (SELECT dag_id, CAST(row_number() OVER (PARTITION BY dag_id
                      ORDER BY n DESC, message ASC NULLS FIRST) AS INTEGER) AS rank, message, n
      FROM c)
SELECT dag_id, rank, message, n FROM r WHERE rank <= 10
"""

LOG_DEDUP_REDELIVERIES_SQL = """
SELECT read_at AS event_time, struct_extract(log, 'file_path') AS file_path,
       struct_extract(log, 'offset') AS "offset", message, count(*) AS copies
FROM log_envelopes GROUP BY ALL
"""

LOG_ERROR_RATE_WINDOWS_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) + INTERVAL 1 HOUR AS window_end,
       dag_id, count(*) AS n_events,
       count(*) FILTER (WHERE levelname IN ('ERROR', 'CRITICAL')) AS n_errors
FROM events GROUP BY ALL
"""

LOG_ACTIVITY_SESSIONS_SQL = f"""
WITH {PARSED_EVENTS_CTE},
e AS (SELECT log_id, event_time FROM events WHERE log_id IS NOT NULL),
g AS (SELECT log_id, event_time,
             CASE WHEN event_time - lag(event_time) OVER (PARTITION BY log_id ORDER BY event_time)
                       <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_session
      FROM e),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY log_id ORDER BY event_time
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT log_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_events
FROM s GROUP BY log_id, sid
"""

_TASK_RECORDS_SQL = """
SELECT *, CASE levelname WHEN 'DEBUG' THEN 10 WHEN 'INFO' THEN 20 WHEN 'WARNING' THEN 30
               WHEN 'ERROR' THEN 40 WHEN 'CRITICAL' THEN 50 END AS lvl
FROM log_records"""

LOG_ROUTE_TASK_SQL = f"""
WITH r AS ({_TASK_RECORDS_SQL}),
routes AS (SELECT * FROM (VALUES ('debug', 10), ('info', 20), ('warning', 30), ('error', 40),
                                 ('critical', 50)) t(route, threshold))
SELECT asctime, process, name, levelname, message, route,
       dag_id || '/' || task_id || '/' || ts || '/' || CAST(try_number AS VARCHAR) || '_' || route
         || '.log' AS destination
FROM r JOIN routes ON routes.threshold <= r.lvl
WHERE name = 'airflow.task' OR starts_with(name, 'airflow.task.')
"""

LOG_ROUTE_PROCESSOR_SQL = f"""
WITH r AS ({_TASK_RECORDS_SQL}),
routes AS (SELECT * FROM (VALUES ('info', 20), ('warning', 30), ('error', 40)) t(route, threshold))
SELECT asctime, process, name, levelname, message, route,
       dag_file || '_' || route || '.log' AS destination
FROM r JOIN routes ON routes.threshold <= r.lvl
WHERE name = 'airflow.processor' OR starts_with(name, 'airflow.processor.')
"""

PROCESSOR_FILE_HEALTH_SQL = """
SELECT dag_file, count(*) AS n_records, count(*) FILTER (WHERE levelname = 'WARNING') AS n_warning,
       count(*) FILTER (WHERE levelname IN ('ERROR', 'CRITICAL')) AS n_error,
       max(asctime) FILTER (WHERE levelname IN ('ERROR', 'CRITICAL')) AS last_error_at
FROM log_records
WHERE (name = 'airflow.processor' OR starts_with(name, 'airflow.processor.'))
  AND dag_file IS NOT NULL
GROUP BY dag_file
"""

LOG_EXPORT_TEXT_SQL = """
SELECT asctime,
       '[' || strftime(timezone('UTC', asctime), '%Y-%m-%d %H:%M:%S') || ','
       || lpad(CAST((microsecond(asctime) % 1000000) // 1000 AS VARCHAR), 3, '0')
       || '] [ ' || CAST(process AS VARCHAR) || ' - ' || name || '] {' || filename || ':'
       || CAST(lineno AS VARCHAR) || '} ' || levelname || ' - ' || message AS line
FROM log_records
"""


def late_index_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily index, lines written on an earlier day that reached the store late."""
    return logs.late_arrivals(_indexed(spark, data_dir))


LATE_INDEX_ARRIVALS_SQL = f"""
WITH {PARSED_EVENTS_CTE},
t AS (
  SELECT log_index, event_time,
         CASE WHEN regexp_matches(asctime, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}$')
              THEN timezone('UTC', try_strptime(asctime, '%Y-%m-%d %H:%M:%S,%g')) END AS written
  FROM events
), e AS (
  SELECT *, written IS NOT NULL
            AND CAST(timezone('UTC', written) AS DATE) < CAST(timezone('UTC', event_time) AS DATE) AS earlier
  FROM t
)
SELECT log_index, count(*) AS n_events, count(*) FILTER (WHERE earlier) AS n_from_earlier_days,
       min(written) FILTER (WHERE earlier) AS oldest_line_time,
       max(epoch_us(event_time) / 1e6 - epoch_us(written) / 1e6) FILTER (WHERE earlier) AS max_lag_seconds
FROM e GROUP BY log_index
"""


def task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per DAG and task, approximate percentiles of attempt duration, to spot slow tasks."""
    return logs.attempt_durations(_events(spark, data_dir))


def log_shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of shipping, lines read and the oldest line among them, to see when the shipper falls behind."""
    return logs.shipping_backlog(_events(spark, data_dir))


LOG_SHIPPING_BACKLOG_SQL = f"""
WITH {PARSED_EVENTS_CTE},
t AS (
  SELECT event_time,
         CASE WHEN regexp_matches(asctime, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}$')
              THEN timezone('UTC', try_strptime(asctime, '%Y-%m-%d %H:%M:%S,%g')) END AS written
  FROM events
)
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) AS hour_start, count(*) AS n_lines,
       count(written) AS n_timed, min(written) AS oldest_line_time,
       max(epoch_us(event_time) / 1e6 - epoch_us(written) / 1e6) AS max_lag_seconds
FROM t GROUP BY 1
"""
