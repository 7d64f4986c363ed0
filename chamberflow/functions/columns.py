"""Column expressions for readings: activity, ordering, time arithmetic, keys.

All of these are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TS = "TIMESTAMP"
CHAMBER = "ChamberID"
STATUS = "ChamberStatus"

# The eleven reading columns, in the order the logger writes them.
READING_COLUMNS = [
    "TIMESTAMP",
    "ChamberID",
    "ChamberStatus",
    "ChamberTC",
    "CH4",
    "CO2",
    "N2O",
    "H2O_LI7810",
    "H2O_LI7820",
    "PPFD",
    "PS01",
]

# The nine value columns that follow the key columns.
MEASURE_COLUMNS = READING_COLUMNS[2:]

_EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(status: str | Column = STATUS) -> Column:
    """True when a status marks a closed chamber: non-NULL and not 0.

    NaN and negative fault codes count as active. NULL counts as idle, so a NULL
    status splits a run like an idle sample does.
    """
    s = _col(status)
    return F.coalesce(s != F.lit(0.0), F.lit(False))


def is_active_flag(status: str | Column = STATUS) -> Column:
    """The per-row ``is_active`` flag of session extracts: false only for status 0.

    Unlike :func:`is_active`, a NULL status gives true here, as a missing value
    in a float column is not equal to zero.
    """
    s = _col(status)
    return F.coalesce(s != F.lit(0.0), F.lit(True))


def status_order(ts: str | Column = TS, status: str | Column = STATUS) -> list[Column]:
    """Sort keys of a chamber's time line: time, then status ascending, NULL last."""
    return [_col(ts).asc(), _col(status).asc_nulls_last()]


def order_key(ts: str | Column = TS, status: str | Column = STATUS) -> Column:
    """A single orderable struct equal to :func:`status_order`, for min_by/max_by."""
    s = _col(status)
    return F.struct(_col(ts).alias("t"), s.isNull().alias("n"), s.alias("s"))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of time zone.

    A plain difference of two times: taking a time apart into date, hour, minute and second costs
    several times as much, and most jobs do this for each reading.
    """
    since = _col(ts).cast("timestamp_ntz") - F.expr(_EPOCH_SQL)
    return F.call_function("div", since, F.lit(timedelta(microseconds=1)))


def floor_div(x: Column, divisor: int) -> Column:
    """Exact floor division of a long by a positive integer (also for negatives)."""
    d = F.lit(int(divisor))
    return ((x - F.pmod(x, d)) / d).cast("long")


def micros_to_seconds(micros: Column) -> Column:
    return micros.cast("double") / F.lit(1_000_000.0)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, exact to the microsecond, as a double."""
    return micros_to_seconds(epoch_micros(end) - epoch_micros(start))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from start to end: both truncated to the second.

    00:00:00.9 to 00:00:01.1 is 1 second.
    """
    one = 1_000_000
    return floor_div(epoch_micros(end), one) - floor_div(epoch_micros(start), one)


def time_bucket(ts: str | Column, width_seconds: float) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (floor of micros/width)."""
    width = int(round(width_seconds * 1_000_000))
    if width <= 0:
        raise ValueError("bucket width must be positive")
    return floor_div(epoch_micros(ts), width)


def shift_seconds(ts: str | Column, seconds: float) -> Column:
    """``ts`` moved by a number of seconds (negative moves back), to the microsecond."""
    micros = int(round(seconds * 1_000_000))
    return F.timestamp_add("MICROSECOND", F.lit(micros), _col(ts))


def truncate_time(ts: str | Column, width_seconds: float) -> Column:
    """``ts`` rounded down to a multiple of ``width_seconds`` since 1970, as TIMESTAMP_NTZ.

    Pure arithmetic on the wall-clock value, so no session time zone is involved
    (``date_trunc`` on TIMESTAMP_NTZ goes through the session zone).
    """
    width = int(round(width_seconds * 1_000_000))
    start = floor_div(epoch_micros(ts), width) * F.lit(width)
    return F.timestamp_add("MICROSECOND", start, F.expr(_EPOCH_SQL))


def nan_to_null(c: str | Column) -> Column:
    """NaN turned into NULL, so that aggregates skip both."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def session_key(chamber: str | Column, number: str | Column) -> Column:
    """``Chamber_<id>_Session_<n>``, the chamber written as a whole number."""
    return F.format_string(
        "Chamber_%d_Session_%d", _col(chamber).cast("long"), _col(number).cast("long")
    )
