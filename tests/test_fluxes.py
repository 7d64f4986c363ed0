"""Curved, partitioned, compared and released fluxes against plain calculations on readings made up for the tests."""

import math

import numpy as np
import pandas as pd
import pytest
from chamberflow.operators.revisions import known_in_time, session_revisions
from chamberflow.operators.extract import extract_sessions
from chamberflow.operators.saturation import MOST_CURVATURE, saturating_fits
from chamberflow.sources.readings import RAW_READINGS_SCHEMA, normalize_readings
from tests.fixtures import at, reading


def _residual(x, y, k):
    """Least mean squared residual of a curve with this k."""
    u = x if k == 0 else -np.expm1(-k * x) / k
    u, y = u - u.mean(), y - y.mean()
    if not u @ u:
        return float("inf")
    return float(np.mean((y - (u @ y) / (u @ u) * u) ** 2))


def _least_residual(x, y):
    """The least over all k, from a dense series of values and then ever closer ones."""
    tried = np.concatenate([[0], np.geomspace(1e-3 / x.max(), MOST_CURVATURE, 400)])
    for _ in range(8):
        found = [_residual(x, y, k) for k in tried]
        i = int(np.argmin(found))
        tried = np.linspace(tried[max(i - 1, 0)], tried[min(i + 1, len(tried) - 1)], 21)
    return min(found)


def test_curves_fit_as_well_as_a_direct_search(spark):
    rng, closures = np.random.default_rng(8), {}
    for number in range(60):
        times = [60, 300, 3000, 40_000][number % 4]
        x = np.sort(rng.uniform(0, times, rng.integers(4, 300))).round(6)
        k = [0, 0.2 / times, 3 / times, 0.05, 0.5][number % 5]
        rise = x if k == 0 else -np.expm1(-k * x) / k
        closures[number] = x, 2 + rng.uniform(-0.5, 2) * rise + rng.normal(size=len(x)) * [0, 0.01, 3][number % 3]
    closures[60] = np.arange(50.0), np.full(50, 2.0)
    closures[61] = np.arange(50.0), np.where(np.arange(50) < 20, 2.0, 90.0)  # one large bubble
    rows = [(n, float(a), float(b)) for n, (x, y) in closures.items() for a, b in zip(x, y)]
    rows += [(3, 1.0, None), (3, 2.0, math.nan), (70, 1.0, 1.0), (70, 1.0, 2.0), (70, 2.0, 1.0), (70, 3.0, 1.0), (71, 1.0, None)]
    table = spark.createDataFrame(rows, "session_number long, x double, CH4 double")
    fits = {r.session_number: r for r in saturating_fits(table).collect()}
    assert set(fits) == set(closures)
    for number, (x, y) in closures.items():
        fit, least = fits[number], _least_residual(x, y)
        rise = x if fit.k == 0 else -np.expm1(-fit.k * x) / fit.k
        assert 0 <= fit.k <= MOST_CURVATURE
        assert np.var(y - fit.initial_slope * rise) <= least + max(1e-3 * least, 1e-9), number
    assert saturating_fits(table.limit(0)).count() == 0


def _chamber(number, treatment="CF", area=0.1, volume=30.0, installed=at(-1e6), removed=None):
    return (number, "site", "plot", treatment, "a", area, volume, installed, removed, None)


def test_late_readings_revise_sessions(spark):
    def row(chamber, t, status, days_late=0):
        return (*reading(chamber, t, status), "file", at(t + days_late * 86_400))

    rows = [row(1, t, 1.0) for t in (0, 10)] + [row(1, 100, 0.0)]  # nothing late
    rows += [row(2, t, 1.0) for t in (0, 10)] + [row(2, 20, 1.0, 3)]  # lengthened
    rows += [row(3, 0, 0.0), row(3, 100, 1.0, 3), row(3, 110, 1.0, 3)]  # only late readings
    rows += [row(4, t, s) for t, s in ((0, 1.0), (10, 1.0), (20, 0.0), (30, 1.0), (40, 1.0))] + [row(4, 11, 0.0, 3)]
    rows += [row(5, t, 1.0) for t in (10, 20)] + [row(5, 0, 1.0, 3)]  # starts earlier: another session
    rows += [row(6, 0, 1.0), row(6, 10, 1.0, 1)]  # in time to the second
    raw = spark.createDataFrame(rows, RAW_READINGS_SCHEMA)
    old, new = (extract_sessions(normalize_readings(df))[1] for df in (known_in_time(raw), raw))
    found = {(r.chamber_id, (r.active_start - at(0)).seconds): r for r in session_revisions(old, new).collect()}
    assert {k: r.change for k, r in found.items()} == {
        (1, 0): "same",
        (2, 0): "changed",
        (3, 100): "added",
        (4, 0): "changed",
        (4, 30): "same",
        (5, 0): "added",
        (5, 10): "removed",
        (6, 0): "same",
    }
    assert (found[2, 0].old_total_records, found[2, 0].new_total_records) == (2, 3)
    assert found[5, 10].new_active_end is None and found[5, 10].old_active_end == at(20)


def _lines(file, rows):
    texts = ["header"] + [",".join([str(at(t)), str(c), str(s), "25", str(v), "400", "300", "1", "1", "1", "100"]) for c, t, s, v in rows]
    return [(file, i + 1, text) for i, text in enumerate(texts)]
