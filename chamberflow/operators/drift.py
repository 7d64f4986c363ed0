"""Baselines of idle chambers over time, which show analysers that drift between calibrations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chamberflow.functions import CHAMBER, STATUS, TS
from chamberflow.operators.medians import exact_medians

GASES = {"CH4": "ch4", "CO2": "co2"}


def weekly_baselines(readings: DataFrame) -> DataFrame:
    """Per chamber and week with idle readings: their number and the exact median of each gas.

    A median isn't moved by the rare spikes that would pass for drift in a mean. Weeks start on Monday.
    """
    day = F.col(TS).cast("date")
    idle = readings.where(F.col(STATUS) == 0).select(
        F.col(CHAMBER).alias("chamber_id"), F.date_sub(day, F.weekday(day)).alias("week"), *GASES
    )
    keys = ["chamber_id", "week"]
    counts = idle.groupBy(*keys).agg(F.count("*").alias("idle_readings"))
    gases = F.inline(F.array(*[F.struct(F.lit(name).alias("gas"), F.col(c).alias("value")) for c, name in GASES.items()]))
    medians = exact_medians(idle.select(*keys, gases), [*keys, "gas"])
    by_gas = medians.groupBy(*keys).agg(
        *[F.max(F.when(F.col("gas") == name, F.col("median"))).alias(f"{name}_baseline") for name in GASES.values()]
    )
    return counts.join(by_gas, keys, "left")


def baseline_changes(baselines: DataFrame) -> DataFrame:
    """``baselines`` with each gas's change since the chamber's latest earlier baseline.

    Weeks without a baseline are stepped over, so a chamber's changes add up to its last baseline minus
    its first. There is one row for each chamber and week, so a window holds few of them.
    """
    earlier = Window.partitionBy("chamber_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)

    def with_change(df: DataFrame, name: str) -> DataFrame:
        baseline = F.col(f"{name}_baseline")
        return df.withColumn(f"{name}_change", baseline - F.last(baseline, ignorenulls=True).over(earlier))

    return reduce(with_change, GASES.values(), baselines)
