"""Approximate aggregates and seeded sampling of sessions.

Approximate quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx`` and HyperLogLog++), which keep a bounded summary per
group however many values it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chamberflow.functions import CHAMBER, STATUS, TS, is_active, time_bucket

# Sketch accuracy: the rank error of percentile_approx is about 1/accuracy.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def chamber_ch4_quantiles(readings: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of CH4 per chamber."""
    q = F.percentile_approx("CH4", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    agg = (
        readings.where(_finite("CH4"))
        .groupBy(CHAMBER)
        .agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
    )
    return agg.select(
        CHAMBER,
        "values",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


def session_ch4_percentiles(rows: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of CH4 inside each session's cut."""
    q = F.percentile_approx("CH4", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = (
        rows.where(_finite("CH4"))
        .groupBy("session_number", F.col(CHAMBER).alias("chamber_id"))
        .agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
    )
    return agg.select(
        "session_number",
        "chamber_id",
        "values",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
    )


def active_chambers_per_day(readings: DataFrame) -> DataFrame:
    """Per day: active readings (exact) and distinct closed chambers (HyperLogLog)."""
    agg = (
        readings.where(is_active(STATUS))
        .groupBy(F.to_date(TS).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("active_rows"),
            F.approx_count_distinct(CHAMBER, DISTINCT_RSD).alias("_chambers"),
        )
    )
    return agg.select(
        "day", "active_rows", F.least("_chambers", "active_rows").cast("long").alias("chambers")
    )


def sample_sessions(summary: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Up to ``k`` sessions per chamber, every subset of that size equally likely.

    Each session gets a pseudo-random score from a hash of its number and the
    seed, so the choice depends on the data and seed only, never on
    partitioning. The k lowest scores of a chamber are kept: first within each
    (chamber, day) group, then among those survivors per chamber, so no task
    ranks all sessions of a chamber.
    """
    scored = summary.withColumn("_score", F.xxhash64(F.col("session_number"), F.lit(seed)))
    by_day = Window.partitionBy("chamber_id", time_bucket("active_start", 86400)).orderBy(
        "_score", "session_number"
    )
    survivors = scored.withColumn("_r", F.row_number().over(by_day)).where(F.col("_r") <= k)
    by_chamber = Window.partitionBy("chamber_id").orderBy("_score", "session_number")
    return (
        survivors.withColumn("_r", F.row_number().over(by_chamber))
        .where(F.col("_r") <= k)
        .select(*summary.columns)
    )
