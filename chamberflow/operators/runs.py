"""Detection of active runs in each chamber's time line.

A chamber's readings are ordered by time, ties by status ascending with NULL
last. A reading is active when its status is non-NULL and not 0. A *run* is a
maximal sequence of consecutive active readings; a *start* is its first reading
and an *end* its last one.

A window over a whole chamber would put each chamber's history in one task,
and one chamber may hold a large share of all readings. The time line is
therefore cut into fixed time slices: previous/next statuses and run membership
are computed inside each (chamber, slice) with a window, and the few readings
at slice edges are stitched to their neighbours through a per-slice summary
that has one row per (chamber, slice). The result does not depend on the slice
width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chamberflow.functions import (
    CHAMBER,
    STATUS,
    TS,
    is_active,
    order_key,
    status_order,
    time_bucket,
    whole_seconds_between,
)
from chamberflow.session import materialize

DEFAULT_SLICE_SECONDS = 3600.0


def _status_of(c: Column) -> Column:
    return c.getField("s")


def annotate_runs(readings: DataFrame, slice_seconds: float = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Each reading with its neighbours' statuses and its run.

    Returns ``ChamberID, TIMESTAMP, ChamberStatus, prev_status, next_status,
    is_active, is_start, is_end, run_key`` for every input reading (repeats
    kept). ``run_key`` identifies the run of an active reading (NULL for idle
    readings): the struct ``(t, s)`` of the run's first reading.
    """
    base = collapse_copies(readings).withColumn("_slice", time_bucket(TS, slice_seconds))
    w = Window.partitionBy(CHAMBER, "_slice").orderBy(*status_order())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    status_struct = F.struct(F.col(STATUS).alias("s"))

    rows = base.select(
        CHAMBER,
        TS,
        STATUS,
        "_slice",
        "_m",
        is_active().alias("_act"),
        F.lag(status_struct).over(w).alias("_p"),
        F.lead(status_struct).over(w).alias("_n"),
    )
    rows = rows.withColumn(
        "_ls", F.col("_act") & (F.col("_p").isNull() | ~is_active(_status_of(F.col("_p"))))
    ).withColumn(
        "_le", F.col("_act") & (F.col("_n").isNull() | ~is_active(_status_of(F.col("_n"))))
    )
    start_key = F.struct(F.col(TS).alias("t"), F.col(STATUS).alias("s"))
    rows = rows.withColumn("_lkey", F.max(F.when(F.col("_ls"), start_key)).over(running))

    # One row per (chamber, slice): its first and last status and its local starts.
    ok = order_key()
    slices = rows.groupBy(CHAMBER, "_slice").agg(
        F.min_by(status_struct, ok).alias("_first"),
        F.max_by(status_struct, ok).alias("_last"),
        F.count_if(F.col("_ls")).alias("_nls"),
        F.min(F.when(F.col("_ls"), F.col("_lkey"))).alias("_first_key"),
        F.max(F.when(F.col("_ls"), F.col("_lkey"))).alias("_last_key"),
    )
    ws = Window.partitionBy(CHAMBER).orderBy("_slice")
    slices = slices.select(
        CHAMBER,
        "_slice",
        "_nls",
        "_first_key",
        "_last_key",
        F.lag("_last").over(ws).alias("_prev_last"),
        F.lead("_first").over(ws).alias("_next_first"),
        is_active(_status_of(F.col("_first"))).alias("_first_active"),
    )
    continues = F.col("_first_active") & is_active(_status_of(F.col("_prev_last")))
    slices = slices.withColumn("_cont", continues).withColumn(
        "_true_last_start",
        F.when(F.col("_nls") == 0, F.lit(None))
        .when((F.col("_nls") == 1) & F.col("_cont"), F.lit(None))
        .otherwise(F.col("_last_key")),
    )
    slices = slices.withColumn(
        "_carried",
        F.last("_true_last_start", ignorenulls=True).over(
            ws.rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(
        CHAMBER,
        "_slice",
        "_cont",
        "_first_key",
        "_carried",
        _status_of(F.col("_prev_last")).alias("_prev_last_status"),
        _status_of(F.col("_next_first")).alias("_next_first_status"),
        is_active(_status_of(F.col("_next_first"))).alias("_next_first_active"),
    )

    joined = rows.join(slices, [CHAMBER, "_slice"], "inner")
    first_in_slice = F.col("_p").isNull()
    last_in_slice = F.col("_n").isNull()
    distinct_rows = joined.select(
        CHAMBER,
        TS,
        STATUS,
        "_m",
        F.when(first_in_slice, F.col("_prev_last_status"))
        .otherwise(_status_of(F.col("_p")))
        .alias("_prev"),
        F.when(last_in_slice, F.col("_next_first_status"))
        .otherwise(_status_of(F.col("_n")))
        .alias("_next"),
        F.col("_act").alias("is_active"),
        (F.col("_ls") & ~(first_in_slice & F.col("_cont"))).alias("_start"),
        (F.col("_le") & ~(last_in_slice & F.col("_next_first_active"))).alias("_end"),
        F.when(
            F.col("_act"),
            F.when(
                F.col("_cont") & (F.col("_lkey") == F.col("_first_key")), F.col("_carried")
            ).otherwise(F.col("_lkey")),
        ).alias("run_key"),
    )
    # Copies come back here: copy i of m sees its own status on the inner sides.
    copies = distinct_rows.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_m"))))
    first_copy = F.col("_i") == 1
    last_copy = F.col("_i") == F.col("_m")
    return copies.select(
        CHAMBER,
        TS,
        STATUS,
        F.when(first_copy, F.col("_prev")).otherwise(F.col(STATUS)).alias("prev_status"),
        F.when(last_copy, F.col("_next")).otherwise(F.col(STATUS)).alias("next_status"),
        "is_active",
        (F.col("_start") & first_copy).alias("is_start"),
        (F.col("_end") & last_copy).alias("is_end"),
        "run_key",
    )


def collapse_copies(readings: DataFrame) -> DataFrame:
    """Identical (chamber, time, status) readings as one row with their count ``_m``.

    Copies sit next to each other in a chamber's order and share their
    activity, so run detection needs each only once. The aggregate combines
    copies before the shuffle, so a re-uploaded file holding a large share of
    all rows never lands in one window partition; what remains per
    (chamber, slice) is bounded by the logger's sampling rate.
    """
    return readings.groupBy(CHAMBER, TS, STATUS).agg(F.count(F.lit(1)).alias("_m"))


def detect_runs(readings: DataFrame, slice_seconds: float = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One row per run: ``ChamberID, run_start, run_end, run_rows, min_status, max_status``.

    The readings pass through one sort and one window per (chamber, slice).
    Inside each slice the window output is reduced, without a new shuffle, to
    run fragments (one per local run) and one idle group per slice, with flags
    for the groups holding the slice's first and last reading. Fragments are
    stitched across slices on that small table: a fragment that begins its
    slice continues the previous run when the previous non-empty slice ended
    active.
    """
    base = collapse_copies(readings).withColumn("_slice", time_bucket(TS, slice_seconds))
    w = Window.partitionBy(CHAMBER, "_slice").orderBy(*status_order())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    act = is_active()
    prev = F.lag(F.struct(F.col(STATUS).alias("s"))).over(w)
    rows = base.select(
        CHAMBER,
        TS,
        STATUS,
        "_slice",
        "_m",
        act.alias("_act"),
        prev.alias("_p"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
    ).withColumn(
        "_ls", F.col("_act") & (F.col("_p").isNull() | ~is_active(_status_of(F.col("_p"))))
    )
    start_key = F.struct(F.col(TS).alias("t"), F.col(STATUS).alias("s"))
    rows = rows.withColumn(
        "_key",
        F.when(F.col("_act"), F.max(F.when(F.col("_ls"), start_key)).over(running)),
    )
    groups = rows.groupBy(CHAMBER, "_slice", "_key").agg(
        F.min(TS).alias("_t0"),
        F.max(TS).alias("_t1"),
        F.sum("_m").alias("_rows"),
        F.min(STATUS).alias("_smin"),
        F.max(STATUS).alias("_smax"),
        F.max(F.col("_p").isNull()).alias("_has_first"),
        F.max(F.col("_is_last")).alias("_has_last"),
    )
    by_slice = Window.partitionBy(CHAMBER).orderBy("_slice")
    earlier = by_slice.rangeBetween(Window.unboundedPreceding, -1)
    # Last reading of the nearest earlier non-empty slice: exactly one group holds it.
    prev_edge = F.max(
        F.when(F.col("_has_last"), F.struct(F.col("_slice"), F.col("_key").isNotNull().alias("a")))
    ).over(earlier)
    fragments = (
        groups.withColumn("_prev_edge", prev_edge)
        .where(F.col("_key").isNotNull())
        .withColumn(
            "_cont",
            F.col("_has_first") & F.coalesce(F.col("_prev_edge").getField("a"), F.lit(False)),
        )
    )
    in_order = Window.partitionBy(CHAMBER).orderBy("_slice", "_t0").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fragments = fragments.withColumn(
        "run_key", F.last(F.when(~F.col("_cont"), F.col("_key")), ignorenulls=True).over(in_order)
    )
    return fragments.groupBy(CHAMBER, "run_key").agg(
        F.min("_t0").alias("run_start"),
        F.max("_t1").alias("run_end"),
        F.sum("_rows").cast("long").alias("run_rows"),
        F.min("_smin").alias("min_status"),
        F.max("_smax").alias("max_status"),
    )


def status_transitions(readings: DataFrame, slice_seconds: float = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Each reading's status with the previous and next status of its chamber."""
    return annotate_runs(readings, slice_seconds).select(
        CHAMBER, TS, STATUS, "prev_status", "next_status"
    )


def period_starts(readings: DataFrame, slice_seconds: float = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """The first reading of every run, one-sample runs included (one per run)."""
    return detect_runs(readings, slice_seconds).select(CHAMBER, F.col("run_start").alias("start_time"))


def period_ends(readings: DataFrame, slice_seconds: float = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """The last reading of every run, one-sample runs included (one per run)."""
    return detect_runs(readings, slice_seconds).select(CHAMBER, F.col("run_end").alias("end_time"))


def runs_of(annotated: DataFrame) -> DataFrame:
    """Aggregate annotated readings into one row per run.

    Partial aggregation happens before the shuffle, so a long run of a hot
    chamber moves only one partial row per task.
    """
    return (
        annotated.where(F.col("is_active"))
        .groupBy(CHAMBER, "run_key")
        .agg(
            F.min(TS).alias("run_start"),
            F.max(TS).alias("run_end"),
            F.count(F.lit(1)).alias("run_rows"),
            F.min(STATUS).alias("min_status"),
            F.max(STATUS).alias("max_status"),
        )
    )


def active_runs(readings: DataFrame, slice_seconds: float = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Every run per chamber with its length and status range (NaN ranks highest)."""
    return detect_runs(readings, slice_seconds).select(
        CHAMBER,
        "run_start",
        "run_end",
        "run_rows",
        "min_status",
        "max_status",
        (F.col("run_rows") == 1).alias("single_sample"),
    )


def periods_contiguous(readings: DataFrame, slice_seconds: float = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One period per run whose last time is later than its first."""
    runs = detect_runs(readings, slice_seconds)
    return runs.where(F.col("run_end") > F.col("run_start")).select(
        CHAMBER,
        F.col("run_start").alias("start_time"),
        F.col("run_end").alias("end_time"),
        whole_seconds_between("run_start", "run_end").alias("duration_seconds"),
    )


DEFAULT_PAIR_BUCKET_SECONDS = 86400.0


def pair_starts_with_ends(
    starts: DataFrame,
    ends: DataFrame,
    bucket_seconds: float = DEFAULT_PAIR_BUCKET_SECONDS,
) -> DataFrame:
    """Every start paired with every later end of the same chamber.

    The pairing is an inequality join within a chamber. Each start is copied to
    the time buckets from its own to the chamber's last end bucket, and the join
    runs on (chamber, bucket): the work of a chamber with many runs is spread
    over its buckets instead of landing in one task. Repeated start or end rows
    give repeated pairs.
    """
    ends_b = ends.withColumn("_bk", time_bucket("end_time", bucket_seconds))
    last_end = ends_b.groupBy(CHAMBER).agg(F.max("_bk").alias("_last_bk"))
    starts_b = (
        starts.join(last_end, CHAMBER, "inner")
        .withColumn("_first_bk", time_bucket("start_time", bucket_seconds))
        .where(F.col("_last_bk") >= F.col("_first_bk"))
        .withColumn("_bk", F.explode(F.sequence(F.col("_first_bk"), F.col("_last_bk"))))
        .drop("_first_bk", "_last_bk")
        .hint("merge")
    )
    pairs = starts_b.join(ends_b, [CHAMBER, "_bk"], "inner").where(
        F.col("end_time") > F.col("start_time")
    )
    return pairs.select(
        CHAMBER,
        "start_time",
        "end_time",
        whole_seconds_between("start_time", "end_time").alias("duration_seconds"),
    )


def periods_all_pairs(
    readings: DataFrame,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
    bucket_seconds: float = DEFAULT_PAIR_BUCKET_SECONDS,
) -> DataFrame:
    """Periods pairing each run start with every later run end of the same chamber.

    Every run has exactly one start and one end reading. Both sides come from the
    same runs, which are found right away and written to the shared folder.
    """
    found = materialize(detect_runs(readings, slice_seconds).select(CHAMBER, "run_start", "run_end"), "runs")
    starts = found.select(CHAMBER, F.col("run_start").alias("start_time"))
    ends = found.select(CHAMBER, F.col("run_end").alias("end_time"))
    return pair_starts_with_ends(starts, ends, bucket_seconds)


def active_periods(
    readings: DataFrame,
    pairing: str = "contiguous",
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Periods in either pairing mode: ``contiguous`` (default) or ``all_pairs``."""
    if pairing == "contiguous":
        return periods_contiguous(readings, slice_seconds)
    if pairing == "all_pairs":
        return periods_all_pairs(readings, slice_seconds)
    raise ValueError(f"unknown pairing {pairing!r}; use 'contiguous' or 'all_pairs'")
