"""Declared schemas: every input and output shape is stated once, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a raw statistics record, in the order the API returns them.
RAW_FIELDS = [
    "PRD_DE",
    "PRD_SE",
    "C1_NM_ENG",
    "C1_NM",
    "C2_NM",
    "C2_NM_ENG",
    "ITM_NM_ENG",
    "ITM_NM",
    "UNIT_NM",
    "DT",
    "TBL_NM",
    "LST_CHN_DE",
]

RAW_RECORD = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

RAW_OBSERVATIONS = T.StructType(
    [
        T.StructField("run_month", T.StringType(), False),
        T.StructField("dataset", T.StringType(), False),
        *RAW_RECORD.fields,
    ]
)

FEED_CATALOG = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("period_kind", T.StringType(), False),
        T.StructField("added_at", T.TimestampType(), False),
    ]
)

FEED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType(), False),
        T.StructField("run_month", T.StringType(), False),
        T.StructField("dataset", T.StringType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

BUCKET_OBJECTS = T.StructType(
    [
        T.StructField("object_key", T.StringType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("last_modified", T.TimestampType(), False),
        T.StructField("etag", T.StringType(), False),
        T.StructField("storage_class", T.StringType(), False),
    ]
)

LOG_ENVELOPE = T.StructType(
    [
        T.StructField("read_at", T.TimestampType(), False),
        T.StructField("message", T.StringType(), False),
        T.StructField(
            "log",
            T.StructType(
                [
                    T.StructField("offset", T.StringType(), True),
                    T.StructField("file_path", T.StringType(), True),
                ]
            ),
            True,
        ),
    ]
)

LOG_RECORDS = T.StructType(
    [
        T.StructField("asctime", T.TimestampType(), False),
        T.StructField("process", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("filename", T.StringType(), False),
        T.StructField("lineno", T.IntegerType(), False),
        T.StructField("levelname", T.StringType(), False),
        T.StructField("message", T.StringType(), False),
        T.StructField("dag_id", T.StringType(), True),
        T.StructField("task_id", T.StringType(), True),
        T.StructField("ts", T.StringType(), True),
        T.StructField("try_number", T.IntegerType(), True),
        T.StructField("dag_file", T.StringType(), True),
    ]
)

TABLES = {
    "feed_catalog": FEED_CATALOG,
    "feed_responses": FEED_RESPONSES,
    "raw_observations": RAW_OBSERVATIONS,
    "bucket_objects": BUCKET_OBJECTS,
    "log_envelopes": LOG_ENVELOPE,
    "log_records": LOG_RECORDS,
}

# A parsed log event: the envelope with the JSON message merged in.
LOG_EVENT_COLUMNS = [
    "event_time",
    "file_path",
    "offset",
    "parse_failed",
    "message",
    "asctime",
    "dag_id",
    "task_id",
    "execution_date",
    "try_number",
    "levelname",
    "log_id",
]
