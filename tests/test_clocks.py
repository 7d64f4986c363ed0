"""Clock checks on light readings made up for the tests."""

import math

from chamberflow.operators.clocks import clock_shifts
from tests.fixtures import reading, readings_df


def _lit(chamber, hour, light):
    row = reading(chamber, hour * 3600, 0.0)
    return (*row[:-2], light, row[-1])


def _day(hour):
    return max(0.0, math.sin((hour % 24 - 6) / 12 * math.pi)) * 900 + hour % 24


def test_moved_clocks_are_found(spark):
    # The moved clocks are few, as each also blurs the light that the others are compared with.
    moved = {**dict.fromkeys(range(1, 13), 0), 13: 5, 14: -3}
    rows = [_lit(c, h + 24 + by, _day(h)) for c, by in moved.items() for h in range(72)]
    rows += [_lit(1, 30, None), _lit(1, 31, math.nan), _lit(99, 30, None)]
    found = {r.chamber_id: r for r in clock_shifts(readings_df(spark, rows)).collect()}
    assert {c: r.shift_hours for c, r in found.items()} == moved
    assert all(r.hours == 72 and r.misfit <= r.misfit_unshifted for r in found.values())


def test_a_chamber_without_others_has_no_shift(spark):
    (row,) = clock_shifts(readings_df(spark, [_lit(1, h, 5.0) for h in range(3)])).collect()
    assert tuple(row) == (1, 3, None, None, None)
    assert clock_shifts(readings_df(spark, [])).count() == 0
