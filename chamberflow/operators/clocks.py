"""Logger clocks that are hours off, found by when a chamber's light rises and falls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflow.functions import CHAMBER, TS, nan_to_null
from chamberflow.session import materialize


def clock_shifts(readings: DataFrame) -> DataFrame:
    """Per chamber with light readings: the shift in hours that fits the other chambers' light best.

    Positive shifts mean a fast clock. ``misfit`` is the mean squared difference to the light that
    the others had so many hours earlier in the day, ``misfit_unshifted`` that without a shift.
    Without other chambers all three are NULL. After the first aggregate there are 24 rows a
    chamber at most, so trying all shifts costs little.
    """
    usable = readings.select(F.col(CHAMBER).alias("chamber_id"), TS, nan_to_null("PPFD").alias("light"))
    hourly = (
        usable.where("light is not null")
        .groupBy("chamber_id", F.col(TS).cast("date").alias("day"), F.hour(TS).alias("hour"))
        .agg(F.avg("light").alias("light"))
    )
    by_hour = hourly.groupBy("chamber_id", "hour").agg(
        F.count("*").alias("n"), F.avg("light").alias("mean"), F.var_pop("light").alias("variance")
    )
    by_hour = materialize(by_hour, "light_by_hour")

    light = F.sum(F.col("n") * F.col("mean"))
    every = by_hour.groupBy(F.col("hour").alias("earlier")).agg(F.sum("n").alias("all_n"), light.alias("all_light"))
    own = by_hour.select("chamber_id", F.col("hour").alias("earlier"), F.col("n").alias("own_n"), F.col("mean").alias("own_mean"))
    shifted = by_hour.select("*", F.explode(F.sequence(F.lit(-11), F.lit(12))).alias("shift"))
    shifted = shifted.withColumn("earlier", F.pmod(F.col("hour") - F.col("shift"), F.lit(24)))
    compared = shifted.join(F.broadcast(every), "earlier").join(own, ["chamber_id", "earlier"], "left")  # 24 rows at most
    own_n = F.coalesce("own_n", F.lit(0))
    others = F.col("all_n") - own_n
    expected = (F.col("all_light") - own_n * F.coalesce("own_mean", F.lit(0.0))) / others
    squares = F.col("n") * (F.col("variance") + F.pow(F.col("mean") - expected, 2))
    misfits = compared.where(others > 0).groupBy("chamber_id", "shift").agg((F.sum(squares) / F.sum("n")).alias("misfit"))
    best = misfits.groupBy("chamber_id").agg(
        F.min_by("shift", F.struct("misfit", F.abs("shift"), -F.col("shift"))).alias("shift_hours"),
        F.min("misfit").alias("misfit"),
        F.max(F.when(F.col("shift") == 0, F.col("misfit"))).alias("misfit_unshifted"),
    )
    return by_hour.groupBy("chamber_id").agg(F.sum("n").alias("hours")).join(best, "chamber_id", "left")
