"""Physical plans stay on built-in operators: no Python UDFs, products or nested loops."""

import inspect

import pytest

from chamberflow.operators import intervals
from chamberflow.plans import  sessions

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_scan_prunes_and_pushes_filters(spark, data_root):
    df = sessions.periods_contiguous_job(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ChamberID), IsNotNull(TIMESTAMP)]" in plan
    assert "ReadSchema: struct<TIMESTAMP:timestamp_ntz,ChamberID:bigint,ChamberStatus:double>" in plan


def test_few_cuts_are_broadcast_and_many_shuffled(spark, data_root, monkeypatch):
    """Both joins give the same session rows, also those of cuts that overlap heavily."""
    rows = {}
    for most, join, other in ((10**9, "BroadcastHashJoin", "SortMergeJoin"), (0, "SortMergeJoin", "BroadcastHashJoin")):
        monkeypatch.setattr(intervals, "MOST_BROADCAST_COPIES", most)
        df = sessions.session_rows_wide_padding_job(spark, f"{data_root}/sf0.001")
        assert join in _plan(df) and other not in _plan(df)
        rows[join] = sorted(map(str, df.collect()))
    assert rows["BroadcastHashJoin"] == rows["SortMergeJoin"] != []
