"""Exact medians of continuous values, for groups of any size.

A group's values needn't fit in memory, and no task gets a whole group. A sketch of bounded size gives two
values that the middle of the group lies between. The values below them are only counted; those
between them, a small share of the group, are counted by value and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chamberflow.session import materialize

#: The middle is looked for between these quantiles.
AROUND_MIDDLE = (0.49, 0.51)
#: Ranks in the sketch are wrong by one part in so many, at most.
SKETCH_ACCURACY = 2_000


def exact_medians(
    values: DataFrame, keys: list[str], value: str = "value", around: tuple[float, float] = AROUND_MIDDLE
) -> DataFrame:
    """``keys`` and ``median``: the middle value, or the mean of the two middle ones of an even count.

    NULL and NaN don't count; a group without other values has no row. Key columns mustn't be NULL.
    """
    rows = values.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*keys, F.col(value).alias("value"))
    sketch = F.percentile_approx("value", list(around), SKETCH_ACCURACY)
    bounds = rows.groupBy(*keys).agg(sketch.alias("bounds"), F.count("*").alias("n"))
    bounds = bounds.select(*keys, "n", F.col("bounds")[0].alias("low"), F.col("bounds")[1].alias("high"))
    bounds = materialize(bounds, "median_bounds")
    medians = materialize(_ranked_medians(rows, bounds, keys), "medians")
    # Without a sketch's promise to rely on: where the middle lies elsewhere, all values are ranked.
    missed = medians.where("median is null").select(*keys)
    if missed.isEmpty():
        return medians
    everything = bounds.join(missed, keys, "left_semi").withColumns(
        {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    )
    return medians.where("median is not null").unionByName(_ranked_medians(rows, everything, keys))


def _ranked_medians(rows: DataFrame, bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Medians of groups whose middle lies between ``low`` and ``high``, NULL for others."""
    value = F.when(F.col("value") >= F.col("low"), F.col("value"))
    inside = rows.join(bounds, keys).where(F.col("value") <= F.col("high")).select(*keys, "n", value.alias("value"))
    counts = inside.groupBy(*keys, "n", "value").agg(F.count("*").alias("times"))  # NULL: all that are below
    upto = Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first())
    last = F.sum("times").over(upto)
    ranked = counts.select(*keys, "n", "value", (last - F.col("times")).alias("before"), last.alias("last"))

    def at(rank):
        return F.max(F.when((F.col("before") < rank) & (F.col("last") >= rank), F.col("value")))

    lower, upper = at(F.floor((F.col("n") + 1) / 2)), at(F.floor(F.col("n") / 2) + 1)
    return ranked.groupBy(*keys).agg((lower / 2 + upper / 2).alias("median"))
