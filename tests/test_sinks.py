"""CSV exports round-trip exactly, keep their order, and are replaced whole on rerun."""

import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from chamberflow.operators import extract as ex
from chamberflow.plans import sessions as S
from chamberflow.session import fresh_dir, materialize
from chamberflow.sinks import csv as C
from chamberflow.sinks.tables import read_by_chamber, write_by_chamber
from tests.compare import assert_same_rows, spark_frame
from tests.fixtures import golden_rows, reading, readings_df


def test_sessions_round_trip_and_order(spark, odd):
    rows = S.session_rows_job(spark, odd)
    path = fresh_dir(spark, "t_sessions")
    C.write_sessions(rows, path)
    back = C.read_sessions(spark, path)
    assert_same_rows(spark_frame(back), spark_frame(rows.select(*back.columns)), rel=0, abs_tol=0)
    for d in glob.glob(os.path.join(path, "session_key=*"))[:50]:
        parts = [pd.read_csv(f) for f in sorted(glob.glob(os.path.join(d, "*.csv")))]
        pdf = pd.concat(parts)
        assert all(list(p.columns) == C.WRITTEN_ROW_COLUMNS for p in parts)
        assert pdf["TIMESTAMP"].is_monotonic_increasing


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _session_files(path):
    """Content of each session's files, put together in name order."""
    groups = {}
    for name in sorted(glob.glob(os.path.join(path, "session_key=*", "*.csv"))):
        with open(name, encoding="utf-8") as file:
            groups.setdefault(os.path.basename(os.path.dirname(name)), []).append(file.read())
    return groups


def test_session_groups_are_the_same_in_any_store(spark, monkeypatch):
    rows, _ = ex.extract_sessions(readings_df(spark, golden_rows()))
    # Copies of a time have no fixed order, so one row of each is compared.
    rows = materialize(rows.dropDuplicates(["session_key", "TIMESTAMP"]), "t_rows")
    mounted, other = fresh_dir(spark, "t_mounted"), fresh_dir(spark, "t_other")
    C.write_sessions(rows, mounted)
    monkeypatch.setattr(C, "mounted_folder", lambda *_: None)
    C.write_sessions(rows, other)
    assert _session_files(mounted) == _session_files(other)
    assert len(_session_files(mounted)) == rows.select("session_key").distinct().count() > 1
    assert os.path.exists(os.path.join(mounted, "_SUCCESS"))
    back = C.read_sessions(spark, mounted)
    assert_same_rows(spark_frame(back), spark_frame(rows.select(*back.columns)), rel=0, abs_tol=0)
    # Folders aren't searched for partition columns.
    assert "PartitionFilters: []" in _plan(back.where("session_key = 'x'"))


def test_session_groups_start_no_processes(spark, tmp_path):
    def started():
        with open("/proc/stat") as file:
            return next(int(line.split()[1]) for line in file if line.startswith("processes"))

    # 500 sessions made up for the test, of two readings each.
    rows, _ = ex.extract_sessions(readings_df(spark, [reading(c, s, 1.0) for c in range(500) for s in (0, 1)]))
    rows = materialize(rows, "t_rows")
    before = started()
    C.write_sessions(rows, str(tmp_path / "sessions"))
    assert started() - before < 500
    C.write_sessions(rows.where("ChamberID = 7"), str(tmp_path / "sessions"))
    assert list(_session_files(tmp_path / "sessions")) == ["session_key=Chamber_7_Session_8"]
    C.write_sessions(rows.limit(0), str(tmp_path / "sessions"))
    back = C.read_sessions(spark, str(tmp_path / "sessions"))
    assert back.count() == 0 and back.columns == [*C.WRITTEN_ROW_COLUMNS, "session_key"]


def test_summary_round_trip_in_session_order(spark, odd):
    summary = S.session_summary_job(spark, odd)
    path = fresh_dir(spark, "t_summary")
    C.write_summary(summary, path)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    pdf = pd.read_csv(files[0])
    assert pdf["session_number"].is_monotonic_increasing
    assert "2025-" in str(pdf["active_start"].iloc[0]) and "." in str(pdf["active_start"].iloc[0])
    back = C.read_summary(spark, path)
    assert_same_rows(spark_frame(back), spark_frame(summary), rel=0, abs_tol=0)


def test_chambers_round_trip_and_order(spark, odd):
    rows = S.session_rows_job(spark, odd)
    path = fresh_dir(spark, "t_chambers")
    C.write_chambers(rows, path)
    back = C.read_chambers(spark, path)
    expected = rows.select(F.col("ChamberID").alias("chamber"), *C.WRITTEN_ROW_COLUMNS)
    assert_same_rows(spark_frame(back), spark_frame(expected), rel=0, abs_tol=0)
    for d in glob.glob(os.path.join(path, "chamber=*")):
        pdf = pd.concat([pd.read_csv(f) for f in sorted(glob.glob(os.path.join(d, "*.csv")))])
        keys = list(zip(pdf["session_number"], pdf["TIMESTAMP"]))
        assert keys == sorted(keys)


def test_rerun_replaces_output(spark):
    r = readings_df(spark, golden_rows())
    rows, summary = ex.extract_sessions(r)
    path = fresh_dir(spark, "t_rerun")
    C.write_summary(summary, path)
    C.write_summary(summary.where(F.col("chamber_id") == 1), path)
    assert C.read_summary(spark, path).count() == 2


def test_publish_replaces_only_present_chambers(spark):
    r = readings_df(spark, golden_rows())
    _, summary = ex.extract_sessions(r)
    path = fresh_dir(spark, "t_publish")
    write_by_chamber(summary, path)
    write_by_chamber(summary.where(F.col("chamber_id") == 1).limit(1), path)
    back = read_by_chamber(spark, path, C.SUMMARY_SCHEMA)
    counts = {row.chamber_id: row["count"] for row in back.groupBy("chamber_id").count().collect()}
    assert counts == {1: 1, 2: 1, 3: 2, 4: 1, 6: 1}


def test_empty_outputs_have_schemas(spark):
    r = readings_df(spark, [])
    rows, summary = ex.extract_sessions(r)
    path = fresh_dir(spark, "t_empty")
    C.write_summary(summary, path)
    back = C.read_summary(spark, path)
    assert back.count() == 0 and back.columns == ex.SUMMARY_COLUMNS
