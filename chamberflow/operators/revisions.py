"""What late readings changed in results that were already handed out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chamberflow.functions import TS, epoch_micros

DEFAULT_DELAY_SECONDS = 86_400.0
COMPARED = ("active_end", "total_records", "avg_ch4")


def known_in_time(raw_readings: DataFrame, delay_seconds: float = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Readings that had landed at most ``delay_seconds`` after they were taken."""
    delay = epoch_micros("ingested_at") - epoch_micros(TS)
    return raw_readings.where(delay <= round(delay_seconds * 1_000_000))


def session_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two session summaries compared, a row for each session found in either.

    Sessions are matched by chamber and start, since late readings shift the session numbers. ``change``
    is ``added``, ``removed``, ``changed`` (another end or number of records) or ``same``; a session
    that a late reading joins to the one before it is removed, and that one changed.
    """
    keys = ["chamber_id", "active_start"]

    def side(summary: DataFrame, name: str) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in COMPARED]
        return summary.select(*keys, *columns, F.lit(True).alias(f"in_{name}"))

    def differs(column: str) -> Column:
        return ~F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}"))

    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(differs("active_end") | differs("total_records"), "changed")
        .otherwise("same")
    )
    both = side(old, "old").join(side(new, "new"), keys, "full")
    values = [f"{name}_{c}" for c in COMPARED for name in ("old", "new")]
    return both.select(*keys, change.alias("change"), *values)
