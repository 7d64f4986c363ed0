"""Initial CH4 rates from saturating curves, fitted for all closures at once.

Gas that gathers under a chamber slows its own release, so a straight line through a long closure
underestimates the rate at its start. The curve ``c + r * u(x)`` with ``u(x) = (1 - exp(-k x)) / k``
starts with the rate ``r`` and flattens by ``k``; ``k = 0`` is the straight line.

For a given ``k`` the best ``c`` and ``r`` follow from a few sums, which Spark's regression aggregates
combine over tasks. So only ``k`` is searched for: one pass over the points compares a series of values
for each closure, and further ones move it by Newton's method, kept between the neighbours of
the best value. A closure is done as soon as no other ``k`` near it could fit noticeably better, which
noisy closures are after one or two passes; later passes read only the points of the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chamberflow.session import materialize

MOST_CURVATURE = 0.05  # per second
LEAST_TIMES = 4
#: Values of k that are compared first: 0, and others by equal factors up to the most.
FIRST_VALUES = 32
#: A curve that bends less than this over the whole closure is as good as a line.
LEAST_BEND = 0.01
#: Mean squared residual that a better k may still take away: share of it, and ppm2.
TOLERANCE_SHARE, TOLERANCE_PPM2 = 1e-4, 1e-10
MOST_STEPS = 40


def _rise(k: Column, x: Column) -> Column:
    """u(x), the rise of a curve with the initial rate 1."""
    return F.when(k > 0, -F.expm1(-k * x) / k).otherwise(x)


def _series(t: Column, terms: list[float]) -> Column:
    return reduce(lambda total, term: total * t + F.lit(term), reversed(terms), F.lit(0.0))


def _rise_by_k(k: Column, x: Column) -> tuple[Column, Column]:
    """First and second derivative of u(x) by k; by series where the closed form cancels out."""
    t = k * x
    first = ((1 + t) * F.exp(-t) - 1) / (t * t)
    second = (-F.exp(-t) - 2 * first) / t
    small = t < 0.2
    first = F.when(small, _series(t, [-1 / 2, 1 / 3, -1 / 8, 1 / 30, -1 / 144, 1 / 840, -1 / 5760])).otherwise(first)
    second = F.when(small, _series(t, [1 / 3, -1 / 4, 1 / 10, -1 / 36, 1 / 168, -1 / 960, 1 / 6480])).otherwise(second)
    return x * x * first, x * x * x * second


def _first_series(span: Column) -> Column:
    """The values of k compared first: the longer a closure, the smaller the least one after 0."""
    least = F.least(LEAST_BEND / span, F.lit(MOST_CURVATURE / 2))
    between = F.transform(
        F.sequence(F.lit(0), F.lit(FIRST_VALUES - 3)),
        lambda i: least * F.pow(MOST_CURVATURE / least, i / (FIRST_VALUES - 2)),
    )
    return F.concat(F.array(F.lit(0.0)), between, F.array(F.lit(MOST_CURVATURE)))


def _first_curvatures(points: DataFrame) -> DataFrame:
    """Per session the best ``k`` of a series, and its neighbours ``low`` and ``high``."""
    times = points.groupBy("session_number", "x").agg(F.lit(1).alias("one")).groupBy("session_number")
    spans = times.agg(F.max("x").alias("span"), F.count("*").alias("times")).where(F.col("times") >= LEAST_TIMES)
    series = spans.select("session_number", _first_series(F.col("span")).alias("series"))
    series = materialize(series, "curve_series")
    each = points.join(series, "session_number").select("session_number", "x", "y", F.posexplode("series").alias("place", "k"))
    risen = each.select("session_number", "place", "y", _rise(F.col("k"), F.col("x")).alias("u"))
    tried = risen.groupBy("session_number", "place").agg(
        F.try_divide(F.pow(F.covar_pop("u", "y"), F.lit(2)), F.var_pop("u")).alias("explained")
    )
    best = tried.groupBy("session_number").agg(F.max_by("place", F.struct("explained", -F.col("place"))).alias("place"))

    def value(place: Column) -> Column:
        return F.element_at("series", F.least(F.greatest(place, F.lit(0)), F.lit(FIRST_VALUES - 1)) + 1)

    place = F.col("place")
    return best.join(series, "session_number").select(
        "session_number", value(place).alias("k"), value(place - 1).alias("low"), value(place + 1).alias("high")
    )


def _improved(points: DataFrame, going: DataFrame, last: bool) -> DataFrame:
    """One Newton step: ``initial_slope`` at the present ``k``, whether it is ``done``, and the ``next`` k."""
    k, x, y, u = F.col("k"), F.col("x"), F.col("y"), F.col("u")
    u1, u2 = F.col("u1"), F.col("u2")
    by_k = _rise_by_k(k, x)
    each = points.join(going, "session_number").select(
        *going.columns, "y", _rise(k, x).alias("u"), by_k[0].alias("u1"), by_k[1].alias("u2")
    )
    sums = each.groupBy(*going.columns).agg(
        F.var_pop(y).alias("yy"),
        F.var_pop(u).alias("a"),
        (2 * F.covar_pop(u, u1)).alias("a1"),
        (2 * (F.var_pop(u1) + F.covar_pop(u, u2))).alias("a2"),
        F.covar_pop(u, y).alias("b"),
        F.covar_pop(u1, y).alias("b1"),
        F.covar_pop(u2, y).alias("b2"),
    )
    a, a1, a2, b, b1, b2 = (F.col(c) for c in ("a", "a1", "a2", "b", "b1", "b2"))
    slope = F.try_divide(b, a)  # NULL if the curve is flat at all points: k is too high
    # The mean squared residual is yy - b * b / a; these are its derivatives by k.
    gradient = slope * (slope * a1 - 2 * b1)
    bend = slope * slope * a2 - 2 * slope * b2 - 2 * F.try_divide(F.pow(b1 - slope * a1, F.lit(2)), a)
    steps = sums.select(
        *going.columns,
        slope.alias("initial_slope"),
        gradient.alias("gradient"),
        F.when(bend > 0, bend).alias("bend"),
        F.greatest(TOLERANCE_SHARE * (F.col("yy") - b * slope), F.lit(TOLERANCE_PPM2)).alias("tolerance"),
        F.coalesce(gradient > 0, F.lit(True)).alias("too_high"),
    ).withColumns(
        {
            "new_low": F.when(F.col("too_high"), F.col("low")).otherwise(k),
            "new_high": F.when(F.col("too_high"), k).otherwise(F.col("high")),
        }
    )
    gradient, bend, low, high = (F.col(c) for c in ("gradient", "bend", "new_low", "new_high"))
    within = F.abs(gradient) * (high - low) <= F.col("tolerance")
    near = gradient * gradient / (2 * bend) <= F.col("tolerance")
    newton = k - gradient / bend
    return steps.select(
        "session_number",
        "k",
        "initial_slope",
        (F.coalesce(within, F.lit(False)) | F.coalesce(near, F.lit(False)) | F.lit(last)).alias("done"),
        F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("next"),
        low.alias("low"),
        high.alias("high"),
    )


def saturating_fits(points: DataFrame) -> DataFrame:
    """``k`` and ``initial_slope`` of the least-squares curve of each session with enough points.

    ``points`` has ``session_number``, ``x`` (seconds since the start) and ``CH4``; NULL and NaN don't count.
    Sessions with fewer than four different times have no row. Each pass is written to the shared folder.
    """
    usable = points.where(F.col("CH4").isNotNull() & ~F.isnan("CH4"))
    usable = materialize(usable.select("session_number", "x", F.col("CH4").alias("y")), "curve_points")
    going, fits = materialize(_first_curvatures(usable), "curve_start"), []
    for step in range(MOST_STEPS):
        tried = materialize(_improved(usable, going, step == MOST_STEPS - 1), "curve_step")
        fits.append(tried.where("done").select("session_number", "k", "initial_slope"))
        going = tried.where("not done").select("session_number", F.col("next").alias("k"), "low", "high")
        if going.isEmpty():
            break
    return reduce(DataFrame.unionByName, fits)
