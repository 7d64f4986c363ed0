"""Padded cuts and the time-range join of readings to periods.

Spark has no range join. Joining on the chamber alone would compare each
reading with every period of its chamber. Instead every reading gets one time
bucket, every range is copied to each bucket it touches, and the join runs on
(chamber, bucket) with the exact bounds as a residual filter. A reading has one
bucket, so no pair is produced twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflow.functions import CHAMBER, TS, shift_seconds, time_bucket

DEFAULT_JOIN_BUCKET_SECONDS = 900.0
DEFAULT_PADDING_SECONDS = 5.0
# Copies of ranges that may be sent to every task, some tens of MB there.
MOST_BROADCAST_COPIES = 200_000


def pad_periods(
    numbered: DataFrame,
    before: float = DEFAULT_PADDING_SECONDS,
    after: float = DEFAULT_PADDING_SECONDS,
) -> DataFrame:
    """Add each period's closed cut ``[cut_start, cut_end]``, exact to the microsecond."""
    return numbered.withColumn("cut_start", shift_seconds("start_time", -before)).withColumn(
        "cut_end", shift_seconds("end_time", after)
    )


def _copied_to_buckets(ranges: DataFrame, lo_col: str, hi_col: str, bucket_seconds: float) -> DataFrame:
    buckets = F.sequence(time_bucket(lo_col, bucket_seconds), time_bucket(hi_col, bucket_seconds))
    return ranges.withColumn("_jb", F.explode(buckets))


def are_few_ranges(
    ranges: DataFrame,
    lo_col: str = "cut_start",
    hi_col: str = "cut_end",
    bucket_seconds: float = DEFAULT_JOIN_BUCKET_SECONDS,
    most: int | None = None,
) -> bool:
    """Whether the copies that :func:`range_join` makes of ``ranges`` may be sent to every task.

    Counted, not estimated: one aggregate over the ranges, so they should be a stored table.
    """
    copies = time_bucket(hi_col, bucket_seconds) - time_bucket(lo_col, bucket_seconds) + 1
    total = ranges.agg(F.sum(copies)).first()[0] or 0
    return total <= (MOST_BROADCAST_COPIES if most is None else most)


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    key: str = CHAMBER,
    point_col: str = TS,
    lo_col: str = "cut_start",
    hi_col: str = "cut_end",
    bucket_seconds: float = DEFAULT_JOIN_BUCKET_SECONDS,
    few_ranges: bool = False,
) -> DataFrame:
    """Pairs of a point and a range of the same key with ``lo <= point <= hi``.

    ``bucket_seconds`` trades range copies (short buckets) against comparisons
    per bucket (long buckets); near the typical range length is a good choice.
    The result does not depend on it.

    The planner sizes the ranges before they are copied, so their true size is unknown
    to it. With ``few_ranges``, which :func:`are_few_ranges` finds out, the copies are sent
    to every task and the points stay where they are. Otherwise both sides are shuffled on
    (key, bucket) and sort-merge joined, which holds at any size; AQE still splits skewed
    buckets.
    """
    pts = points.withColumn("_jb", time_bucket(point_col, bucket_seconds))
    copies = _copied_to_buckets(ranges, lo_col, hi_col, bucket_seconds)
    copies = copies.hint("broadcast" if few_ranges else "merge")
    return (
        pts.join(copies, [key, "_jb"], "inner")
        .where((F.col(point_col) >= F.col(lo_col)) & (F.col(point_col) <= F.col(hi_col)))
        .drop("_jb")
    )
