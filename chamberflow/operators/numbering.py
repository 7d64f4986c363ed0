"""Global, gap-free numbering of periods without a single-task window.

Periods are numbered 1..N over all chambers in (chamber, start, end) order. A
window without a partition would send every period to one task, so the number
is built in three levels: an offset per chamber (a running sum over one row per
chamber), an offset per (chamber, time bucket) inside the chamber, and a
row number inside each (chamber, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chamberflow.functions import CHAMBER, session_key, time_bucket

DEFAULT_NUMBER_BUCKET_SECONDS = 86400.0


def global_numbers(
    df: DataFrame,
    group_col: str,
    time_col: str,
    tie_cols: list[str],
    out_col: str,
    bucket_seconds: float = DEFAULT_NUMBER_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out_col``: 1..N over ``df`` ordered by group, time, then ``tie_cols``."""
    b = df.withColumn("_nb", time_bucket(time_col, bucket_seconds))
    counts = b.groupBy(group_col, "_nb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.unboundedPreceding
    per_group = counts.groupBy(group_col).agg(F.sum("_n").alias("_gn"))
    group_offsets = per_group.select(
        group_col,
        F.coalesce(
            F.sum("_gn").over(Window.orderBy(group_col).rowsBetween(before, -1)), F.lit(0)
        ).alias("_go"),
    )
    bucket_offsets = counts.select(
        group_col,
        "_nb",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(group_col).orderBy("_nb").rowsBetween(before, -1)),
            F.lit(0),
        ).alias("_bo"),
    )
    offsets = bucket_offsets.join(group_offsets, group_col).select(
        group_col, "_nb", (F.col("_go") + F.col("_bo")).alias("_off")
    )
    w = Window.partitionBy(group_col, "_nb").orderBy(time_col, *tie_cols)
    return (
        b.join(offsets, [group_col, "_nb"], "inner")
        .withColumn(out_col, (F.col("_off") + F.row_number().over(w)).cast("long"))
        .drop("_nb", "_off")
    )


def number_sessions(
    periods: DataFrame, bucket_seconds: float = DEFAULT_NUMBER_BUCKET_SECONDS
) -> DataFrame:
    """Global session numbers and keys for periods.

    Output: ``session_number, session_key, ChamberID, start_time, end_time,
    duration_seconds``. Identical repeated periods get consecutive numbers in
    an arbitrary order among themselves.
    """
    numbered = global_numbers(
        periods, CHAMBER, "start_time", ["end_time"], "session_number", bucket_seconds
    )
    return numbered.select(
        "session_number",
        session_key(CHAMBER, "session_number").alias("session_key"),
        CHAMBER,
        "start_time",
        "end_time",
        "duration_seconds",
    )
