"""Joins of readings and sessions to chamber metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflow.functions import CHAMBER, TS
from chamberflow.sources.chambers import normalized_treatment


def deployment_coverage(readings: DataFrame, chambers: DataFrame) -> DataFrame:
    """Per chamber: whether it is known, its readings, and readings outside deployment.

    Readings are reduced per (chamber, day) first, so the join to metadata sees
    one row per chamber-day instead of one per reading.
    """
    daily = readings.groupBy(CHAMBER, F.to_date(TS).alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(TS).alias("_first"),
        F.max(TS).alias("_last"),
    )
    meta = chambers.select(
        F.col("chamber_id").alias(CHAMBER), "installed_at", "removed_at", F.lit(True).alias("_k")
    )
    joined = daily.join(meta, CHAMBER, "left")
    fully_inside = (F.col("_first") >= F.col("installed_at")) & (
        F.col("removed_at").isNull() | (F.col("_last") <= F.col("removed_at"))
    )
    # A chamber-day lying wholly inside the deployment needs no per-reading test.
    edge_days = joined.where(F.col("_k").isNotNull() & ~fully_inside).select(
        CHAMBER, "_d", "installed_at", "removed_at"
    )
    outside_rows = (
        readings.withColumn("_d", F.to_date(TS))
        .join(edge_days, [CHAMBER, "_d"], "inner")
        .where(
            (F.col(TS) < F.col("installed_at"))
            | (F.col("removed_at").isNotNull() & (F.col(TS) > F.col("removed_at")))
        )
        .groupBy(CHAMBER)
        .agg(F.count(F.lit(1)).alias("_out"))
    )
    per_chamber = joined.groupBy(CHAMBER).agg(
        F.max(F.col("_k").isNotNull()).alias("known"),
        F.sum("_n").cast("long").alias("readings"),
    )
    return per_chamber.join(outside_rows, CHAMBER, "left").select(
        CHAMBER,
        "known",
        "readings",
        F.when(F.col("known"), F.coalesce(F.col("_out"), F.lit(0)).cast("long")).alias("outside"),
    )


def treatment_session_summary(summary: DataFrame, chambers: DataFrame) -> DataFrame:
    """Session counts and mean gas levels per site and treatment."""
    meta = chambers.select(
        "chamber_id", "site", normalized_treatment("treatment").alias("treatment")
    )
    return (
        summary.join(meta, "chamber_id", "left")
        .groupBy("site", "treatment")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("chamber_id").alias("chambers"),
            F.sum("total_records").cast("long").alias("records"),
            F.avg("avg_ch4").alias("mean_avg_ch4"),
            F.avg("avg_co2").alias("mean_avg_co2"),
        )
    )
