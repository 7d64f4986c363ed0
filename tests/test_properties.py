"""Properties of the jobs that have no single exact answer, checked against brute force."""

import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from chamberflow.operators import runs
from chamberflow.operators.intervals import pad_periods, range_join
from chamberflow.operators.upsert import upsert_by_arrival
from chamberflow.plans import analysis as AN
from chamberflow.plans import sessions as S
from chamberflow.session import fresh_dir
from chamberflow.sources.readings import readings_table
from tests.compare import assert_same_rows, spark_frame


def _readings_pdf(tables):
    return duckdb.sql(
        f"SELECT * FROM read_parquet('{tables}/chamber_readings.parquet') "
        "WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL"
    ).df()


def test_run_detection_independent_of_slice_width(spark, odd):
    r = S.readings(spark, odd)
    base = spark_frame(runs.active_runs(r))
    for width in (1.0, 60.0, 86400.0):
        assert_same_rows(spark_frame(runs.active_runs(r, width)), base, rel=0, abs_tol=0)
    stitched = runs.runs_of(runs.annotate_runs(r, 5.0)).drop("run_key")
    assert_same_rows(spark_frame(stitched), spark_frame(runs.detect_runs(r).drop("run_key")), rel=0, abs_tol=0)
    tr = spark_frame(runs.status_transitions(r, 7.0))
    assert_same_rows(tr, spark_frame(runs.status_transitions(r)), rel=0, abs_tol=0)


def test_range_join_independent_of_bucket_width(spark, odd):
    r = S.readings(spark, odd)
    cuts = pad_periods(S.numbered_periods(spark, odd), 30, 30)
    base = range_join(r, cuts, bucket_seconds=900).groupBy("session_number").count()
    for width in (1.0, 45.0, 86400.0):
        other = range_join(r, cuts, bucket_seconds=width).groupBy("session_number").count()
        assert_same_rows(spark_frame(other), spark_frame(base), rel=0, abs_tol=0)


def test_contiguous_periods_are_all_pairs(spark, odd):
    r = S.readings(spark, odd)
    c = runs.periods_contiguous(r)
    a = runs.periods_all_pairs(r)
    assert c.subtract(a).count() == 0


def test_summary_counts_are_consistent(spark, odd):
    s = S.session_summary_job(spark, odd)
    assert s.where(F.col("active_records") > F.col("total_records")).count() == 0
    assert s.where(F.col("min_timestamp") > F.col("max_timestamp")).count() == 0


def test_chamber_quantiles_within_rank_bound(spark, sf001):
    got = {r.ChamberID: r for r in AN.approx_ch4_quantiles_by_chamber_job(spark, sf001).collect()}
    pdf = _readings_pdf(sf001)
    pdf = pdf[pdf["CH4"].notna() & ~np.isnan(pdf["CH4"].astype(float))]
    for chamber, grp in pdf.groupby("ChamberID"):
        vals = np.sort(grp["CH4"].to_numpy())
        n = len(vals)
        row = got[chamber]
        assert row["values"] == n
        assert row.p05 <= row.p50 <= row.p95
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert lo <= hi, "quantile must be a value of the chamber"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_active_chambers_per_day_close_to_exact(spark, sf001):
    got = AN.approx_active_chambers_per_day_job(spark, sf001).toPandas()
    exact = duckdb.sql(
        f"SELECT CAST(TIMESTAMP AS DATE) AS day, count(*) AS n, count(DISTINCT ChamberID) AS c "
        f"FROM read_parquet('{sf001}/chamber_readings.parquet') "
        "WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL AND coalesce(ChamberStatus <> 0, false) "
        "GROUP BY 1"
    ).df()
    got["day"] = pd.to_datetime(got["day"])
    exact["day"] = pd.to_datetime(exact["day"])
    m = got.merge(exact, on="day")
    assert len(m) == len(exact) == len(got)
    assert (m["active_rows"] == m["n"]).all()
    assert (m["chambers"] <= m["active_rows"]).all()
    ok = (abs(m["chambers"] - m["c"]) <= np.maximum(0.05 * m["c"], 1)).mean()
    assert ok >= 0.95


def test_sample_sessions_per_chamber(spark, odd):
    summary = S.session_summary_job(spark, odd)
    sample = AN.sample_sessions_per_chamber_job(spark, odd)
    again = AN.sample_sessions_per_chamber_job(spark, odd)
    assert sorted(r.session_number for r in sample.collect()) == sorted(
        r.session_number for r in again.collect()
    )
    assert sample.subtract(summary).count() == 0
    per = {r.chamber_id: r["count"] for r in summary.groupBy("chamber_id").count().collect()}
    got = {r.chamber_id: r["count"] for r in sample.groupBy("chamber_id").count().collect()}
    assert got == {c: min(3, n) for c, n in per.items()}


def _trimmed_reference(x, y, k=3.0, max_rounds=10):
    def fit(xx, yy):
        if np.var(xx) == 0:
            return None
        b, a = np.polyfit(xx, yy, 1)
        return a, b

    rounds = 1
    f = fit(x, y)
    while f is not None and rounds < max_rounds:
        a, b = f
        res = y - (a + b * x)
        sd = res.std()
        keep = np.abs(res) <= k * sd
        if keep.all() or keep.sum() < 3:
            break
        x, y = x[keep], y[keep]
        f = fit(x, y)
        rounds += 1
    return len(x), rounds, None if f is None else f[1]


def test_upsert_independent_of_batches_and_restart(spark, odd):
    raw = readings_table(spark, odd)
    by_month = upsert_by_arrival(raw, fresh_dir(spark, "t_upsert"), "month")
    path = fresh_dir(spark, "t_upsert_restart")
    upsert_by_arrival(raw, path, "week", stop_after=3)
    resumed = upsert_by_arrival(raw, path, "week")
    keys = ["ChamberID", "TIMESTAMP"]
    a = by_month.select(*keys, "ingested_at")
    b = resumed.select(*keys, "ingested_at")
    assert_same_rows(spark_frame(a), spark_frame(b), rel=0, abs_tol=0)
    latest = raw.where(F.col("ChamberID").isNotNull() & F.col("TIMESTAMP").isNotNull()).groupBy(keys).agg(
        F.max("ingested_at").alias("ingested_at")
    )
    assert_same_rows(spark_frame(a), spark_frame(latest), rel=0, abs_tol=0)
    # Every kept row is a whole input row.
    assert resumed.subtract(raw.select(*resumed.columns)).count() == 0


def test_long_closures_from_runs(spark, odd):
    from chamberflow.functions import epoch_micros, micros_to_seconds
    from chamberflow.streaming.reference_sql import STREAM_LONG_CLOSURE_ALERTS_SQL
    from tests.compare import duckdb_frame

    found = runs.active_runs(S.readings(spark, odd))
    open_s = micros_to_seconds(epoch_micros("run_end") - epoch_micros("run_start"))
    got = found.where(open_s > 1800).select(
        "ChamberID", "run_start", "run_end", open_s.alias("open_seconds")
    )
    assert_same_rows(spark_frame(got), duckdb_frame(odd, STREAM_LONG_CLOSURE_ALERTS_SQL))
