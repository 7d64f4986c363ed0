"""Small hand-built readings with known sessions.

Each reading is ``t:status`` with ``t`` in seconds after 2025-01-01 00:00:00;
``CH4 = t``, ``CO2 = 400 + t``, ``ChamberTC = 25`` and the other measures 0.
"""

from __future__ import annotations

import datetime

from chamberflow.sources.readings import READINGS_SCHEMA

T0 = datetime.datetime(2025, 1, 1)

# chamber -> list of (t seconds, status)
GOLDEN = {
    1: [(0, 0.0), (5, 0.0), (10, 1.0), (11, 1.0), (12, 1.0), (17, 0.0), (18, 0.0), (30, 2.0), (31, 1.0), (36, 0.0), (40, 0.0)],
    2: [(0, 0.0), (10, 1.0), (20, 0.0), (30, 1.0), (31, 1.0), (40, 0.0)],
    3: [(0, 0.0), (10, 1.0), (11, 1.0), (12, None), (13, 1.0), (14, 1.0), (20, 0.0)],
    4: [(0, 1.0), (3600, 1.0)],
    5: [(0, 0.0), (1, 0.0)],
    6: [(0.9, 1.0), (1.1, 1.0)],
}


def at(t: float) -> datetime.datetime:
    return T0 + datetime.timedelta(microseconds=round(t * 1_000_000))


_FROM_TIME = object()


def reading(chamber, t, status, ch4=_FROM_TIME):
    ch4 = float(t) if ch4 is _FROM_TIME else ch4
    return (at(t), chamber, status, 25.0, ch4, 400.0 + t, 0.0, 0.0, 0.0, 0.0, 0.0)


def golden_rows():
    return [reading(c, t, s) for c, pts in GOLDEN.items() for t, s in pts]


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


# Expected summary with 5-second padding:
# (all_pairs number, contiguous number or None, chamber, start, end, duration,
#  total, active, avg_ch4, min t, max t)
EXPECTED = [
    (1, 1, 1, 10, 12, 2, 5, 3, 11.0, 5, 17),
    (2, None, 1, 10, 31, 21, 9, 5, 170 / 9, 5, 36),
    (3, 2, 1, 30, 31, 1, 3, 2, 97 / 3, 30, 36),
    (4, None, 2, 10, 31, 21, 4, 3, 22.75, 10, 31),
    (5, 3, 2, 30, 31, 1, 2, 2, 30.5, 30, 31),
    (6, 4, 3, 10, 11, 1, 5, 5, 12.0, 10, 14),
    (7, None, 3, 10, 14, 4, 5, 5, 12.0, 10, 14),
    (8, 5, 3, 13, 14, 1, 5, 5, 12.0, 10, 14),
    (9, 6, 4, 0, 3600, 3600, 2, 2, 1800.0, 0, 3600),
    (10, 7, 6, 0.9, 1.1, 1, 2, 2, 1.0, 0.9, 1.1),
]

# Extracted records per chamber for chambers 1, 2, 3, 4 and 6.
RECORDS = {"all_pairs": {1: 17, 2: 6, 3: 15, 4: 2, 6: 2}, "contiguous": {1: 8, 2: 2, 3: 10, 4: 2, 6: 2}}
