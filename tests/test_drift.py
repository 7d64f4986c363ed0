"""Exact medians and weekly baselines on readings made up for the tests."""

import datetime
import math
import statistics

import numpy as np
import pytest

from chamberflow.operators.drift import baseline_changes, weekly_baselines
from chamberflow.operators.medians import exact_medians
from tests.fixtures import reading, readings_df

WEEK = 7 * 86_400


@pytest.mark.parametrize("around", [(0.49, 0.51), (0.9, 0.95), (0.05, 0.1), (0.5, 0.5)])
def test_medians_are_exact(spark, around):
    """Also where the sketch's values don't enclose the middle, and one group holds most rows."""
    rng = np.random.default_rng(3)
    groups = {
        "most": rng.normal(size=20_001) * np.where(rng.random(20_001) < 0.01, 200, 1),
        "ties": rng.integers(0, 3, 1000) * 1.5,
        "halves": np.repeat([1.0, 2.0], 50),
        "two": np.array([3.0, 8.0]),
        "one": np.array([-4.5]),
    }
    rows = [(k, float(v)) for k, own in groups.items() for v in own]
    rows += [("none", None), ("none", math.nan), ("two", None), ("two", math.nan)]
    found = exact_medians(spark.createDataFrame(rows, "k string, value double").repartition(7), ["k"], around=around)
    assert {r.k: r.median for r in found.collect()} == {k: statistics.median(v.tolist()) for k, v in groups.items()}


def test_changes_add_up_over_gaps(spark):
    # 2025-01-01 is a Wednesday; the second week has no usable CH4, the third no readings.
    levels = {0: [2.0, 2.2, 90.0], 1: [None, math.nan], 3: [2.5], 4: [2.4, 2.6]}
    rows = [reading(1, week * WEEK + i, 0.0, v) for week, own in levels.items() for i, v in enumerate(own)]
    rows += [reading(1, 5, 1.0, 50.0), reading(1, 6, None, 50.0), reading(1, 7, math.nan, 50.0), reading(2, 0, 0.0, 1.0)]
    found = baseline_changes(weekly_baselines(readings_df(spark, rows))).where("chamber_id = 1").orderBy("week").collect()
    assert [r.week for r in found] == [datetime.date(2024, 12, 30) + datetime.timedelta(7 * w) for w in levels]
    assert [r.idle_readings for r in found] == [3, 2, 1, 2]
    assert [r.ch4_baseline for r in found] == [2.2, None, 2.5, 2.5]
    assert [r.ch4_change and round(r.ch4_change, 9) for r in found] == [None, None, 0.3, 0.0]
    assert sum(r.co2_change or 0 for r in found) == found[-1].co2_baseline - found[0].co2_baseline
