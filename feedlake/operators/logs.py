"""Task logs: parsing shipped envelopes, daily indexing, routing by level and export.

Parsing, indexing, routing and rendering are per-row projections, so they take
batch and streaming DataFrames alike; the summaries are groupings; ``readback``
orders lines within an attempt with window functions and is batch-only.

A shipped envelope carries one log line in ``message``.  When that line is one
JSON object its fields are merged into the event (an inner ``message`` replaces
the outer text) and the event gets a task-attempt ``log_id``; anything else is
kept, flagged ``parse_failed`` and still indexed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.functions.json_text import (
    STRICT,
    is_one_json_value,
    quote_numbers,
    starts_with_char,
)
from feedlake.functions.labels import composite_key
from feedlake.functions.logtime import DEFAULT_INDEX_PREFIX, log_index, utc_asctime
from feedlake.schemas import LOG_EVENT_COLUMNS

# Fields promoted from the JSON log line, as text.
EVENT_FIELDS = ("asctime", "dag_id", "task_id", "execution_date", "try_number", "levelname")

# Parts of a task attempt's log id, joined by '-'.
LOG_ID_PARTS = ("dag_id", "task_id", "execution_date", "try_number")

# Inner message that marks the end of a task attempt's log.
END_OF_LOG = "end_of_log"

# Standard logging level numbers.
LEVELS = {"DEBUG": 10, "INFO": 20, "WARNING": 30, "ERROR": 40, "CRITICAL": 50}
ERROR_LEVELS = ("ERROR", "CRITICAL")

# Logger families and their per-level files.
TASK_LOGGER = "airflow.task"
PROCESSOR_LOGGER = "airflow.processor"
TASK_ROUTES = ("debug", "info", "warning", "error", "critical")
PROCESSOR_ROUTES = ("info", "warning", "error")

# Fields of a JSON-rendered log line by default.
DEFAULT_JSON_FIELDS = ("asctime", "filename", "lineno", "levelname", "message")


def offset_long(text: Column) -> Column:
    """A shipped offset as a number: digits with an optional sign, white space around them ignored; else NULL."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("long"))


# The fields read from a JSON log line, and the strict reading of it: no single
# quotes, NaN or other extensions, and malformed text kept in ``_corrupt``.
_LINE_SCHEMA = (
    "struct<" + ",".join(f"{k}:string" for k in (*EVENT_FIELDS, "message")) + ",_corrupt:string>"
)
_STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", **STRICT}


def _field(line: Column, parsed: Column, name: str) -> Column:
    """A field as text, numbers as written; a nested value is read again, from the line as it came."""
    nested = parsed[name].startswith("{") | parsed[name].startswith("[")
    return F.when(nested, F.from_json(line, _LINE_SCHEMA, _STRICT_JSON)[name]).otherwise(parsed[name])


def parse_envelopes(envelopes: DataFrame, keep_source: bool = False) -> DataFrame:
    """Parse log envelopes (read_at, message, log.offset, log.file_path) into events.

    Columns: event_time, file_path, offset, parse_failed, message, asctime,
    dag_id, task_id, execution_date, try_number, levelname, log_id.  With
    ``keep_source`` the outer text, the offset text and the JSON kind of the
    line ('object', 'other' or 'invalid') are kept as ``source_message``,
    ``source_offset`` and ``json_kind``.

    A line is one JSON object when the strict reader accepts it as an object and
    it is one complete JSON value (so nothing follows the object).  Both readings are produced by a generator column, so
    each line is read once however many fields later expressions use.  The
    rarer questions (is an inner ``message`` present but null; is a non-object
    line valid JSON) are answered only for the lines that raise them.
    """
    outer = F.col("message")
    staged = envelopes.select(
        "read_at",
        "message",
        "log",
        F.explode(
            F.array(
                F.struct(
                    F.from_json(quote_numbers(outer), _LINE_SCHEMA, _STRICT_JSON).alias("j"),
                    F.when(starts_with_char(outer, "{"), is_one_json_value(outer)).alias("complete"),
                )
            )
        ).alias("_p"),
    )
    j = F.col("_p.j")
    obj = F.coalesce(
        j.isNotNull() & j["_corrupt"].isNull() & F.col("_p.complete"),
        F.lit(False),
    )
    flags = staged.select("*", obj.alias("_obj"))
    is_obj = F.col("_obj")
    inner = _field(outer, j, "message")
    message = (
        F.when(is_obj & inner.isNotNull(), inner)
        .when(is_obj & F.array_contains(F.json_object_keys(outer), "message"), F.lit(None).cast("string"))
        .otherwise(outer)
    )
    cols = [
        F.col("read_at").alias("event_time"),
        F.col("log.file_path").alias("file_path"),
        offset_long(F.col("log.offset")).alias("offset"),
        (~is_obj).alias("parse_failed"),
        message.alias("message"),
        *[F.when(is_obj, _field(outer, j, k)).alias(k) for k in EVENT_FIELDS],
    ]
    if keep_source:
        other = F.coalesce(is_one_json_value(outer), F.lit(False))
        cols += [
            outer.alias("source_message"),
            F.col("log.offset").alias("source_offset"),
            F.when(is_obj, F.lit("object")).when(other, F.lit("other")).otherwise(F.lit("invalid")).alias(
                "json_kind"
            ),
        ]
    parsed = flags.select(*cols)
    log_id = F.when(~F.col("parse_failed"), composite_key(*LOG_ID_PARTS, sep="-"))
    out_cols = [*LOG_EVENT_COLUMNS]
    if keep_source:
        out_cols += ["source_message", "source_offset", "json_kind"]
    return parsed.withColumn("log_id", log_id).select(*out_cols)


def with_log_index(events: DataFrame, prefix: str = DEFAULT_INDEX_PREFIX) -> DataFrame:
    """Add ``log_index``: the prefix and the UTC day of ``event_time`` as yyyy.MM.dd."""
    return events.withColumn("log_index", log_index("event_time", prefix))


def quarantine_reason() -> Column:
    """Why an event has no log id: not JSON, JSON but not an object, or a missing id field."""
    return (
        F.when(F.col("json_kind") == "invalid", F.lit("not_json"))
        .when(F.col("json_kind") == "other", F.lit("not_object"))
        .otherwise(F.lit("missing_field"))
    )


def quarantined(events_with_source: DataFrame) -> DataFrame:
    """Events that cannot be tied to a task attempt, with the reason."""
    return events_with_source.filter(F.col("log_id").isNull()).select(
        "event_time",
        "file_path",
        F.col("source_offset").alias("offset"),
        F.col("source_message").alias("message"),
        quarantine_reason().alias("reason"),
    )


def is_error() -> Column:
    """True for levelname exactly 'ERROR' or 'CRITICAL'."""
    return F.col("levelname").isin(*ERROR_LEVELS)


def attempt_summary(events: DataFrame) -> DataFrame:
    """Per task attempt: lines, errors, time range, last offset and whether the end mark arrived.

    A plain grouping: partial aggregates are combined before the shuffle, so an
    attempt with a large share of all lines is summed on many tasks first.
    """
    return (
        events.filter(F.col("log_id").isNotNull())
        .groupBy("log_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(is_error(), 1)).alias("n_errors"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max("offset").alias("max_offset"),
            F.coalesce(F.max(F.col("message") == END_OF_LOG), F.lit(False)).alias("has_end_mark"),
        )
    )


def missing_end_marks(events: DataFrame) -> DataFrame:
    """Task attempts whose log never reached the end-of-log mark."""
    return attempt_summary(events).filter(~F.col("has_end_mark")).select(
        "log_id", "n_lines", "last_seen", "max_offset"
    )


def retry_counts(events: DataFrame) -> DataFrame:
    """Per task instance: distinct try numbers seen and the largest all-digit one."""
    rows = events.filter(
        F.col("dag_id").isNotNull()
        & F.col("task_id").isNotNull()
        & F.col("execution_date").isNotNull()
        & F.col("try_number").isNotNull()
    )
    tn = F.col("try_number")
    return rows.groupBy("dag_id", "task_id", "execution_date").agg(
        F.countDistinct(tn).alias("n_tries"),
        F.max(F.when(tn.rlike("^[0-9]+$"), tn.try_cast("int"))).alias("max_try"),
    )


def level_counts(indexed: DataFrame) -> DataFrame:
    """Events per daily index, DAG and level; NULL forms its own group."""
    return indexed.groupBy("log_index", "dag_id", "levelname").agg(
        F.count(F.lit(1)).alias("n_events")
    )


def index_summary(indexed: DataFrame) -> DataFrame:
    """Per daily index: events, parse failures, events with a log id and time range."""
    return indexed.groupBy("log_index").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("parse_failed"), 1)).alias("n_parse_failed"),
        F.count("log_id").alias("n_with_log_id"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def distinct_attempts_daily(indexed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per daily index: exact event count and a HyperLogLog estimate of distinct attempts."""
    return indexed.groupBy("log_index").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("log_id", rsd).alias("approx_attempts"),
    )


def ingest_lag_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per DAG: line count and approximate median, 90th and 99th percentile shipping delay (seconds).

    The delay is the index time minus the line's own UTC time text.  Quantiles
    come from a mergeable sketch, so no group is gathered in one place; the rank
    error is at most 1/accuracy of the group size.
    """
    from feedlake.functions.logtime import parse_utc_asctime

    logged = parse_utc_asctime("asctime")
    rows = events.filter(F.col("dag_id").isNotNull()).select(
        "dag_id",
        ((F.unix_micros("event_time") - F.unix_micros(logged)) / 1e6).alias("lag"),
    ).filter(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("dag_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "dag_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def dedup_redeliveries(envelopes: DataFrame) -> DataFrame:
    """One row per distinct envelope, with how many times it was delivered."""
    return (
        envelopes.select(
            F.col("read_at").alias("event_time"),
            F.col("log.file_path").alias("file_path"),
            F.col("log.offset").alias("offset"),
            "message",
        )
        .groupBy("event_time", "file_path", "offset", "message")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


# --- in-process log records -------------------------------------------------


def logger_family(name: Column, family: str) -> Column:
    """True for the logger ``family`` itself and its children ('family.child'), case-sensitive."""
    return (name == family) | name.startswith(family + ".")


def level_rank(levelname: Column) -> Column:
    """The logging level number of a level name; NULL for any other text."""
    expr = None
    for name, rank in LEVELS.items():
        expr = F.when(levelname == name, rank) if expr is None else expr.when(levelname == name, rank)
    return expr


def _routes(records: DataFrame, routes: Sequence[str]) -> DataFrame:
    rules = F.array(
        *[F.struct(F.lit(r).alias("route"), F.lit(LEVELS[r.upper()]).alias("threshold")) for r in routes]
    )
    rank = level_rank(F.col("levelname"))
    chosen = F.filter(rules, lambda r: r["threshold"] <= rank)
    return records.withColumn("_r", F.explode(chosen)).withColumn("route", F.col("_r.route")).drop("_r")


def route_task_records(records: DataFrame, keep: Sequence[str] = ("filename", "lineno")) -> DataFrame:
    """Copy each task record to every per-level task file whose threshold it meets.

    The routing rules are a fixed literal list expanded per row, so no join runs.
    The columns ``keep`` are passed on.  Destination: '{dag_id}/{task_id}/{ts}/{try_number}_{route}.log', NULL if a part is.
    """
    task = records.filter(logger_family(F.col("name"), TASK_LOGGER))
    routed = _routes(task, TASK_ROUTES)
    dest = F.concat(
        F.col("dag_id"), F.lit("/"), F.col("task_id"), F.lit("/"), F.col("ts"), F.lit("/"),
        F.col("try_number").cast("string"), F.lit("_"), F.col("route"), F.lit(".log"),
    )
    return routed.select(
        "asctime", "process", "name", "levelname", "message", "route", dest.alias("destination"),
        *[c for c in keep if c in records.columns],
    )


def processor_records(records: DataFrame) -> DataFrame:
    """Records of the file-processor logger and its children."""
    return records.filter(logger_family(F.col("name"), PROCESSOR_LOGGER))


def route_processor_records(records: DataFrame) -> DataFrame:
    """Copy each file-processor record to every per-level processor file whose threshold it meets.

    Destination: '{dag_file}_{route}.log', NULL when dag_file is NULL.
    """
    routed = _routes(processor_records(records), PROCESSOR_ROUTES)
    dest = F.concat(F.col("dag_file"), F.lit("_"), F.col("route"), F.lit(".log"))
    return routed.select(
        "asctime", "process", "name", "levelname", "message", "route", dest.alias("destination"),
        *[c for c in ("filename", "lineno") if c in records.columns],
    )


def processor_file_health(records: DataFrame) -> DataFrame:
    """Per DAG file: processor records, warnings, errors and the time of the last error."""
    rows = processor_records(records).filter(F.col("dag_file").isNotNull())
    return rows.groupBy("dag_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("levelname") == "WARNING", 1)).alias("n_warning"),
        F.count(F.when(is_error(), 1)).alias("n_error"),
        F.max(F.when(is_error(), F.col("asctime"))).alias("last_error_at"),
    )


def render_text() -> Column:
    """A record as one text line, time in UTC:
    ``[asctime] [ process - name] {filename:lineno} levelname - message``."""
    return F.concat(
        F.lit("["), utc_asctime("asctime"), F.lit("] [ "), F.col("process").cast("string"),
        F.lit(" - "), F.col("name"), F.lit("] {"), F.col("filename"), F.lit(":"),
        F.col("lineno").cast("string"), F.lit("} "), F.col("levelname"), F.lit(" - "),
        F.col("message"),
    )


def render_json(fields: Sequence[str] = DEFAULT_JSON_FIELDS) -> Column:
    """A record as one JSON object holding exactly ``fields``; asctime as UTC text."""
    parts = []
    for f in fields:
        parts.append((utc_asctime("asctime") if f == "asctime" else F.col(f)).alias(f))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def numbered_lines(lines: DataFrame, by: str, order: Sequence[Column], mark: Column, bucket_width: int = 1 << 20) -> DataFrame:
    """The lines of each ``by`` in file order, numbered from 1 as ``seq``, up to the first offset with a ``mark``.

    Lines at or after the smallest offset whose line meets ``mark`` are dropped, or none when there is none.
    Lines are ordered by offset, then ``order``, and numbered within ranges of ``bucket_width`` offsets, so a very
    long log is numbered by many tasks.  A table with one row per (``by``, range) holds each range's count
    and mark: the lines kept form a prefix of every range in this order, so
    earlier ranges' counts give each range its first number.  One scan and one
    shuffle of the lines, reused by both branches; everything else works on the
    per-range table.
    """
    rows = lines.withColumn("_bucket", F.coalesce(F.floor(F.col("offset") / bucket_width), F.lit(0)))
    local = rows.withColumn(
        "_local", F.row_number().over(Window.partitionBy(by, "_bucket").orderBy(F.col("offset").asc(), *order))
    )
    # The range's size is its largest local number, so the counts come from the
    # numbered rows themselves and both branches share one shuffle of the lines.
    per_range = local.groupBy(by, "_bucket").agg(
        F.max("_local").alias("_n"),
        F.min(F.when(mark, F.col("offset"))).alias("_mark"),
    )
    earlier = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select(
        by,
        "_bucket",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.min("_mark").over(Window.partitionBy(by)).alias("_end"),
    )
    return (
        local.join(starts, [by, "_bucket"])
        .filter(F.col("_end").isNull() | (F.col("offset") < F.col("_end")))
        .withColumn("seq", F.col("_before") + F.col("_local"))
        .select(*lines.columns, "seq")
    )


def readback(events: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Each task attempt's lines in file order up to its end-of-log mark, numbered from 1.

    Ties at one offset are ordered by message, then level.
    """
    rows = events.filter(F.col("log_id").isNotNull() & F.col("offset").isNotNull()).select(
        "log_id", "offset", "levelname", "message"
    )
    order = [F.col("message").asc_nulls_first(), F.col("levelname").asc_nulls_first()]
    return numbered_lines(rows, "log_id", order, F.col("message") == END_OF_LOG, bucket_width).select(
        "log_id", F.col("seq").cast("int").alias("seq"), "offset", "levelname", "message"
    )


def late_arrivals(indexed: DataFrame) -> DataFrame:
    """Per daily index: lines whose own time falls on an earlier UTC day than the index.

    The index files a line under the day it was read, so these are lines that
    reached the log store a day or more after they were written.  Columns:
    log_index, n_events, n_from_earlier_days, oldest_line_time, max_lag_seconds.
    """
    from feedlake.functions.logtime import parse_utc_asctime, utc_date

    written = parse_utc_asctime("asctime")
    earlier = written.isNotNull() & (utc_date(written) < utc_date("event_time"))
    lag = (F.unix_micros("event_time") - F.unix_micros(written)) / 1e6
    return indexed.groupBy("log_index").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(earlier, 1)).alias("n_from_earlier_days"),
        F.min(F.when(earlier, written)).alias("oldest_line_time"),
        F.max(F.when(earlier, lag)).alias("max_lag_seconds"),
    )


def attempt_durations(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per DAG and task: attempts and approximate median, 90th and 99th percentile duration.

    An attempt's duration is the time from its first to its last shipped line, in
    seconds.  Attempts are summarised first (combined map-side, so a very long
    attempt is reduced on many tasks), then their durations go into a mergeable
    quantile sketch per task.
    """
    per_attempt = (
        events.filter(F.col("log_id").isNotNull())
        .groupBy("log_id")
        .agg(
            F.max("dag_id").alias("dag_id"),
            F.max("task_id").alias("task_id"),
            ((F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))) / 1e6).alias(
                "duration"
            ),
        )
    )
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return per_attempt.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("n_attempts"), q.alias("q")
    ).select(
        "dag_id",
        "task_id",
        "n_attempts",
        F.col("q")[0].alias("p50_seconds"),
        F.col("q")[1].alias("p90_seconds"),
        F.col("q")[2].alias("p99_seconds"),
    )


def shipping_backlog(events: DataFrame) -> DataFrame:
    """Per UTC hour of shipping: lines read, and the oldest line and largest delay among them.

    A line's delay is its read time minus its own UTC time text; lines whose
    time text has another form count as read but have no delay.  Columns:
    hour_start, n_lines, n_timed, oldest_line_time, max_lag_seconds.
    """
    from feedlake.functions.logtime import parse_utc_asctime

    written = parse_utc_asctime("asctime")
    lag = (F.unix_micros("event_time") - F.unix_micros(written)) / 1e6
    hour = F.window("event_time", "1 hour")["start"]
    return events.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(written).alias("n_timed"),
        F.min(written).alias("oldest_line_time"),
        F.max(lag).alias("max_lag_seconds"),
    )


def file_gaps(envelopes: DataFrame, range_width: int = 1 << 20) -> DataFrame:
    """The stretches of each log file before its last line that no shipped line covers.

    A line covers the bytes of its outer text and the line break, from its offset on.  Lines are
    merged within ranges of ``range_width`` offsets; how far the earlier ranges reach is carried into
    each range from a table with one row per file and range, so a very long file is read by many
    tasks.  Columns: file_path, gap_start, gap_end (exclusive), n_bytes.
    """
    offset, path = offset_long(F.col("log.offset")), F.col("log.file_path")
    reach = F.coalesce(F.try_add("offset", F.col("size") + 1), F.lit(2**63 - 1))
    lines = (
        envelopes.select(path.alias("file_path"), offset.alias("offset"), F.octet_length("message").cast("long").alias("size"))
        .filter(F.col("file_path").isNotNull() & (F.col("offset") >= 0))
        .groupBy("file_path", "offset").agg(F.max("size").alias("size"))  # repeated deliveries
        .select("file_path", "offset", reach.alias("end"), F.floor(F.col("offset") / range_width).alias("_range"))
    )
    before = Window.partitionBy("file_path", "_range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file_path").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = lines.groupBy("file_path", "_range").agg(F.max("end").alias("_end")).select(
        "file_path", "_range", F.max("_end").over(earlier).alias("_carried")
    )
    covered = F.coalesce(F.greatest("_carried", "_before"), F.lit(0))
    return (
        lines.withColumn("_before", F.max("end").over(before))
        .join(carried, ["file_path", "_range"])
        .select("file_path", covered.cast("long").alias("gap_start"), F.col("offset").alias("gap_end"))
        .filter("gap_end > gap_start")
        .withColumn("n_bytes", F.col("gap_end") - F.col("gap_start"))
    )


def dag_runs(events: DataFrame) -> DataFrame:
    """Per DAG run: tasks, attempts, tasks whose latest attempt has no end mark, and first and last line time.

    Attempts are summarised first, so one with a large share of all lines is reduced on many tasks.
    Only try numbers of digits count, and they compare as integers.  Columns: dag_id,
    execution_date, n_tasks, n_attempts, n_unfinished, finished, started_at, ended_at.
    """
    from feedlake.functions.logtime import parse_utc_asctime

    run = ["dag_id", "execution_date"]
    tries = F.when(F.col("try_number").rlike("^[0-9]+$"), F.lpad(F.regexp_replace("try_number", "^0+(?=.)", ""), 64, "0"))
    written = parse_utc_asctime("asctime")
    attempts = events.filter(F.col("log_id").isNotNull()).withColumn("_try", tries).filter(F.col("_try").isNotNull()).groupBy(
        *run, "task_id", "_try"
    ).agg(
        F.max(F.coalesce(F.col("message") == END_OF_LOG, F.lit(False))).alias("ended"),
        F.min(written).alias("first"),
        F.max(written).alias("last"),
    )
    tasks = attempts.groupBy(*run, "task_id").agg(
        F.count("*").alias("n"), F.max_by("ended", "_try").alias("ended"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return tasks.groupBy(*run).agg(
        F.count("*").alias("n_tasks"),
        F.sum("n").alias("n_attempts"),
        F.count(F.when(~F.col("ended"), 1)).alias("n_unfinished"),
        F.bool_and("ended").alias("finished"),
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
    )
