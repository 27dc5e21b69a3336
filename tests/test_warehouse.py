"""Keyed tables: gates, all-or-nothing appends, rerun-safe appends, merges and CSV snapshots."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from feedlake.operators.datasets import GENDER_INCOME, POPULATION_TREND, curate
from feedlake.operators.merge import latest_by_key
from feedlake.plans.loads import replay_loads
from feedlake.schemas import RAW_FIELDS, RAW_RECORD
from feedlake.sources import csv_snapshot
from feedlake.sources.tables import read_table
from feedlake.sources.warehouse import KeyedTable, MergedTable
from tests.conftest import as_multiset


def _raw(spark, records):
    rows = [Row(**{f.name: rec.get(f.name) for f in RAW_RECORD.fields}) for rec in records]
    return spark.createDataFrame(rows, RAW_RECORD)


def _income(spark, values):
    recs = [
        {"PRD_DE": str(y), "DT": v, "ITM_NM_ENG": "Wage", "UNIT_NM": "won", "C1_NM": e, "C2_NM_ENG": "Male"}
        for y, e, v in values
    ]
    return curate(_raw(spark, recs), GENDER_INCOME)


def test_append_rejects_conflicts_and_leaves_table_unchanged(spark, tmp_dir):
    table = KeyedTable(os.path.join(tmp_dir, "income"), GENDER_INCOME)
    first = _income(spark, [(2022, "a", "1.5"), (2022, "b", "2")])
    r1 = table.append(spark, first)
    assert (r1.verdict, r1.rows, r1.appended) == ("appended", 2, 2)
    before = as_multiset(table.read(spark).collect())
    r2 = table.append(spark, first)
    assert r2.verdict == "key_conflict" and r2.appended == 0
    assert as_multiset(table.read(spark).collect()) == before
    r3 = table.append(spark, first, on_conflict="skip")
    assert (r3.verdict, r3.appended, r3.skipped) == ("appended", 0, 2)
    mixed = _income(spark, [(2022, "a", "9"), (2023, "a", "3")])
    r4 = table.append(spark, mixed, on_conflict="skip")
    assert (r4.appended, r4.skipped) == (1, 1)
    assert table.read(spark).count() == 3
    assert dict(table.read(spark).dtypes)["value"] == "double"


def test_append_gates_in_order(spark, tmp_dir):
    table = KeyedTable(os.path.join(tmp_dir, "income"), GENDER_INCOME)
    dup = _income(spark, [(2022, "a", "1"), (2022, "a", "1")])
    assert table.append(spark, dup).verdict == "duplicate_key"
    null_key = _income(spark, [(2022, None, "1"), (2022, "a", "1"), (2022, "a", "2")])
    assert table.append(spark, null_key).verdict == "null_violation"
    pop = curate(
        _raw(spark, [{"PRD_DE": "2023", "DT": "3000000000", "PRD_SE": "A", "C1_NM_ENG": "X", "C2_NM": "c"}]),
        POPULATION_TREND,
    )
    ptable = KeyedTable(os.path.join(tmp_dir, "pop"), POPULATION_TREND)
    assert ptable.append(spark, pop).verdict == "conversion_violation"
    assert ptable.read(spark).count() == 0


def _brute_force_replay(spark, data_dir, on_conflict):
    """Sequential replay in plain Python over collected curated rows."""
    from feedlake.operators.datasets import SPECS, curate_dataset
    from feedlake.operators.gates import conform

    raw = read_table(spark, data_dir, "raw_observations")
    out = []
    for spec in SPECS.values():
        rows = conform(curate_dataset(raw, spec), spec, keep=("run_month",)).collect()
        by_month = {}
        for r in rows:
            by_month.setdefault(r["run_month"], []).append(r)
        table = set()
        for month in sorted(by_month):
            batch = by_month[month]
            keys = [r[spec.key] for r in batch]
            if any(r["date"] is None or r["gender"] is None or r[spec.key] is None for r in batch):
                verdict = "null_violation"
            elif any(r["violation"] for r in batch):
                verdict = "conversion_violation"
            elif len(set(keys)) < len(keys):
                verdict = "duplicate_key"
            else:
                verdict = None
            if verdict:
                out.append((spec.name, month, len(batch), 0, 0, verdict))
                continue
            existing = [k for k in keys if k in table]
            if existing and on_conflict == "error":
                out.append((spec.name, month, len(batch), 0, 0, "key_conflict"))
                continue
            new = [k for k in keys if k not in table]
            table.update(new)
            out.append((spec.name, month, len(batch), len(new), len(existing), "appended"))
    return out


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("on_conflict", ["error", "skip"])
def test_replay_equals_sequential_replay(spark, data_root, tmp_dir, data_set, on_conflict):
    data_dir = os.path.join(data_root, data_set)
    got = replay_loads(spark, read_table(spark, data_dir, "raw_observations"), tmp_dir, on_conflict)
    want = _brute_force_replay(spark, data_dir, on_conflict)
    if on_conflict == "error":
        want = [(d, m, n, a, v) for d, m, n, a, _, v in want]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    loaded = sum(r[3] for r in want)
    on_disk = sum(KeyedTable(os.path.join(tmp_dir, d), d).read(spark).count() for d in
                  ("population_trend", "average_first_marriage_age", "gender_income"))
    assert on_disk == loaded


def test_merge_month_by_month_equals_merge_of_all(spark, data_root, tmp_dir):
    from feedlake.operators.datasets import curate_dataset

    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "raw_observations")
    curated = curate_dataset(raw, GENDER_INCOME)
    months = sorted(r[0] for r in curated.select("run_month").distinct().collect())
    table = MergedTable(os.path.join(tmp_dir, "merged"), GENDER_INCOME)
    for m in months[-6:]:
        table.merge(curated.filter(curated.run_month == m))
    table.merge(curated.filter(curated.run_month.isin(months[:-6])))
    expected = latest_by_key(curated, GENDER_INCOME)
    assert as_multiset(table.read(spark).collect()) == as_multiset(
        expected.select(*table.columns).collect()
    )
    table.merge(curated.filter(curated.run_month == months[-3]))
    assert as_multiset(table.read(spark).collect()) == as_multiset(
        expected.select(*table.columns).collect()
    )


def test_csv_snapshot_round_trip_is_lossless(spark, tmp_dir):
    # Made-up labels exercising every character class the CSV layer must carry.
    labels = ["a,b", 'say "hi"', "two\nlines", "  padded  ", "NA", "", None, "천원", "N/A", "None"]
    rows = [(f"2024-0{1 + i % 3}", i, lab, float(i) / 3) for i, lab in enumerate(labels)]
    df = spark.createDataFrame(rows, "run_month string, id int, label string, v float").repartition(3)
    root = os.path.join(tmp_dir, "snap")
    csv_snapshot.write_partitioned_snapshots(df, root, ("run_month",))
    schema = df.drop("run_month").schema
    back = csv_snapshot.read_snapshot(spark, root, schema, partition_cols=("run_month",))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_empty_snapshot_replaces_old_one(spark, tmp_dir):
    path = os.path.join(tmp_dir, "one")
    df = spark.createDataFrame([(1, "x")], "id int, label string")
    csv_snapshot.write_snapshot(df, path)
    csv_snapshot.write_snapshot(df.limit(0), path)
    assert csv_snapshot.read_snapshot(spark, path, df.schema).count() == 0


def test_raw_fields_cover_all_curated_inputs():
    used = {"PRD_DE", "DT", "PRD_SE", "C1_NM_ENG", "C1_NM", "C2_NM", "C2_NM_ENG", "ITM_NM_ENG", "UNIT_NM"}
    assert used <= set(RAW_FIELDS)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12),
            st.sampled_from(["", " ", "NA", "null", "a,b", '"q"', "x\ny", "\r\n", "천원"]),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_csv_round_trip_property(spark, texts):
    import tempfile

    rows = [(i, t) for i, t in enumerate(texts) if t != csv_snapshot.NULL_MARKER]
    df = spark.createDataFrame(rows, "id int, label string").repartition(2)
    root = tempfile.mkdtemp(prefix="csv-prop-")
    csv_snapshot.write_snapshot(df, root + "/s")
    back = csv_snapshot.read_snapshot(spark, root + "/s", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
