"""Hand-derived sessions of a small table, in both pairing modes."""

import math

import pytest
from pyspark.sql import functions as F

from chamberflow.operators import extract as ex
from chamberflow.operators import runs
from chamberflow.operators.numbering import number_sessions
from tests.fixtures import EXPECTED, RECORDS, at, golden_rows, reading, readings_df


def _expected(pairing):
    out = []
    for ap, cg, chamber, s, e, dur, total, active, avg, lo, hi in EXPECTED:
        number = ap if pairing == "all_pairs" else cg
        if number is None:
            continue
        out.append((number, chamber, at(s), at(e), dur, total, active, avg, at(lo), at(hi)))
    return sorted(out)


def _check(summary, pairing):
    rows = summary.collect()
    got = sorted(
        (
            r.session_number,
            r.chamber_id,
            r.active_start,
            r.active_end,
            r.duration_seconds,
            r.total_records,
            r.active_records,
            r.avg_ch4,
            r.min_timestamp,
            r.max_timestamp,
        )
        for r in rows
    )
    exp = _expected(pairing)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g[:7] == e[:7]
        assert math.isclose(g[7], e[7], rel_tol=1e-12)
        assert g[8:] == e[8:]
    for r in rows:
        assert r.session_key == f"Chamber_{r.chamber_id}_Session_{r.session_number}"
        assert math.isclose(r.avg_co2, 400 + r.avg_ch4, rel_tol=1e-12)
        assert r.avg_temp == 25.0


@pytest.mark.parametrize("pairing", ["contiguous", "all_pairs"])
def test_golden_summary(spark, pairing):
    _, summary = ex.extract_sessions(readings_df(spark, golden_rows()), pairing=pairing)
    _check(summary, pairing)


@pytest.mark.parametrize("pairing", ["contiguous", "all_pairs"])
def test_golden_records_per_chamber(spark, pairing):
    _, summary = ex.extract_sessions(readings_df(spark, golden_rows()), pairing=pairing)
    totals = {r.chamber_id: r.records for r in ex.chamber_totals(summary).collect()}
    assert totals == RECORDS[pairing]


@pytest.mark.parametrize("slice_seconds", [0.5, 1.0, 7.0, 3600.0, 1e7])
def test_golden_independent_of_slice_width(spark, slice_seconds):
    r = readings_df(spark, golden_rows())
    periods = runs.periods_contiguous(r, slice_seconds).collect()
    base = runs.periods_contiguous(r).collect()
    assert sorted(periods) == sorted(base)


def test_nan_and_null_means(spark):
    # One run with CH4 = 1, NaN, NULL, 3: the mean skips NaN and NULL.
    rows = [
        reading(1, 0, 1.0, 1.0),
        reading(1, 1, 1.0, float("nan")),
        reading(1, 2, 1.0, None),
        reading(1, 3, 1.0, 3.0),
    ]
    _, summary = ex.extract_sessions(readings_df(spark, rows))
    (row,) = summary.collect()
    assert row.avg_ch4 == 2.0 and row.total_records == 4


def test_all_null_measure_gives_null_mean(spark):
    rows = [reading(1, 0, 1.0, None), reading(1, 1, 1.0, None)]
    _, summary = ex.extract_sessions(readings_df(spark, rows))
    (row,) = summary.collect()
    assert row.avg_ch4 is None


def test_fault_code_and_nan_status_are_active(spark):
    rows = [reading(1, 0, -1.0), reading(1, 1, float("nan")), reading(1, 2, 0.0)]
    periods = runs.periods_contiguous(readings_df(spark, rows)).collect()
    assert [(p.start_time, p.end_time) for p in periods] == [(at(0), at(1))]


def test_ties_broken_by_status(spark):
    rows = [reading(1, 1, 1.0), reading(1, 2, 1.0), reading(1, 0, 1.0), reading(1, 1, 0.0)]
    r = readings_df(spark, rows)
    contiguous = [(p.start_time, p.end_time) for p in runs.periods_contiguous(r).collect()]
    assert contiguous == [(at(1), at(2))]
    pairs = sorted((p.start_time, p.end_time) for p in runs.periods_all_pairs(r).collect())
    assert pairs == [(at(0), at(2)), (at(1), at(2))]


def test_null_chamber_or_time_rows_are_dropped(spark):
    from chamberflow.sources.readings import normalize_readings

    extra = [
        (None, 1, 1.0, 25.0, 1.0, 401.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (at(10.5), None, 1.0, 25.0, 1.0, 401.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    r = normalize_readings(readings_df(spark, golden_rows() + extra))
    _, summary = ex.extract_sessions(r)
    _check(summary, "contiguous")


def test_empty_input_keeps_schemas(spark):
    r = readings_df(spark, [])
    rows, summary = ex.extract_sessions(r)
    assert rows.count() == 0 and summary.count() == 0
    assert summary.columns == ex.SUMMARY_COLUMNS
    assert rows.columns == ex.SESSION_ROW_COLUMNS


def test_never_active_chamber_has_no_sessions(spark):
    rows = [reading(5, 0, 0.0), reading(5, 1, 0.0)]
    _, summary = ex.extract_sessions(readings_df(spark, rows))
    assert summary.count() == 0


def test_session_numbers_are_consecutive(spark, odd):
    from chamberflow.plans import sessions as S

    numbers = sorted(r.session_number for r in S.session_numbers_job(spark, odd).collect())
    assert numbers == list(range(1, len(numbers) + 1))


def test_padding_is_inclusive(spark):
    rows = [reading(1, 0, 0.0), reading(1, 5, 1.0), reading(1, 6, 1.0), reading(1, 11, 0.0), reading(1, 11.000001, 0.0)]
    r = readings_df(spark, rows)
    srows = ex.session_rows(r, number_sessions(runs.periods_contiguous(r)))
    times = sorted(x.TIMESTAMP for x in srows.collect())
    assert times == [at(0), at(5), at(6), at(11)]
    assert srows.where(~F.col("is_active")).count() == 2


def test_many_copies_of_one_reading(spark):
    # A re-uploaded reading: 200 identical copies inside chamber 1's first run.
    rows = golden_rows() + [reading(1, 11, 1.0)] * 200
    r = readings_df(spark, rows)
    tr = runs.status_transitions(r)
    assert tr.count() == len(rows)
    at11 = tr.where((F.col("TIMESTAMP") == at(11)) & (F.col("ChamberID") == 1)).collect()
    assert len(at11) == 201
    assert sorted((x.prev_status, x.next_status) for x in at11)[0] == (1.0, 1.0)
    found = {(x.run_start, x.run_end): x.run_rows for x in runs.active_runs(r).collect()}
    assert found[(at(10), at(12))] == 3 + 200
    _, summary = ex.extract_sessions(r)
    first = [x for x in summary.collect() if x.session_number == 1][0]
    assert first.total_records == 5 + 200 and first.active_records == 3 + 200
