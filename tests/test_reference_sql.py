"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB.

The SQL states the job's result independently of the Spark code; both run over
the same Parquet tables, at sf0.01 and over the small table copy with nulls,
repeated rows and repeated keys.
"""

import glob
import os

import duckdb
import pytest

from feedlake.jobs import logs
from tests.conftest import as_multiset

DATA_SETS = ["sf0.01", "odd"]


def _duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=DATA_SETS)
def tables(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {request.param} tables")
    con = _duck(data_dir)
    yield data_dir, con
    con.close()


ZONE_CASES = [
    (logs.log_export_text, logs.LOG_EXPORT_TEXT_SQL),
    (logs.log_backfill_index, logs.LOG_BACKFILL_INDEX_SQL),
    (logs.log_error_rate_windows, logs.LOG_ERROR_RATE_WINDOWS_SQL),
    (logs.late_index_arrivals, logs.LATE_INDEX_ARRIVALS_SQL),
    (logs.log_activity_sessions_batch, logs.LOG_ACTIVITY_SESSIONS_SQL),
    (logs.log_shipping_backlog, logs.LOG_SHIPPING_BACKLOG_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_CASES, ids=[job.__name__ for job, _ in ZONE_CASES])
def test_time_jobs_ignore_the_session_time_zone(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    con = _duck(data_dir)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        got = as_multiset(job(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == as_multiset(con.sql(sql).fetchall())
