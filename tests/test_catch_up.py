"""Catching up after missed runs: each stage is done once, and only where it is lacking."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedlake.functions.periods import default_run_months, due_run_months
from feedlake.operators.datasets import UnknownDatasetError
from feedlake.plans.catch_up import catch_up, of_pairs
from feedlake.sources.tables import read_table


def test_due_months():
    assert due_run_months(dt.date(2022, 1, 1), dt.date(2024, 12, 31)) == default_run_months()
    assert due_run_months(dt.date(2024, 1, 31), dt.date(2024, 4, 29)) == ["2024-03"]


def test_a_second_run_finds_everything_done(spark, data_root, tmp_dir):
    tables = [read_table(spark, os.path.join(data_root, "sf0.001"), n) for n in ("bucket_objects", "raw_observations", "feed_responses")]
    tables[0] = tables[0].limit(0)  # an empty bucket: every month has to be fetched
    expected = spark.createDataFrame([(m, "gender_income") for m in ("2024-10", "2024-11", "2031-01")], "run_month string, dataset string")
    first = {r.run_month: r for r in catch_up(spark, expected, *tables, tmp_dir).collect()}
    assert {r.action for r in first.values()} == {"fetch"} and not first["2031-01"].done and first["2031-01"].rows_out is None
    again = {r.run_month: r for r in catch_up(spark, expected, *tables, tmp_dir).collect()}
    assert any(r.done for r in first.values())
    assert all(again[m].action == ("none" if r.done else "fetch") for m, r in first.items())
    with pytest.raises(UnknownDatasetError):
        catch_up(spark, expected.withColumn("dataset", F.lit("nonesuch")), *tables, tmp_dir)


def test_months_are_picked_without_gathering_their_rows(spark, data_root):
    fetched = read_table(spark, os.path.join(data_root, "sf0.001"), "feed_responses")
    pair = tuple(fetched.select("run_month", "dataset").first())
    picked = of_pairs(fetched, [pair])
    assert picked.count() == fetched.filter((F.col("run_month") == pair[0]) & (F.col("dataset") == pair[1])).count() > 0
    assert "hashpartitioning" not in picked._jdf.queryExecution().executedPlan().toString()
