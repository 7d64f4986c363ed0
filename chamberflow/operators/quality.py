"""Validation and inventory reports over the raw readings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chamberflow.functions import (
    CHAMBER,
    MEASURE_COLUMNS,
    READING_COLUMNS,
    STATUS,
    TS,
    epoch_micros,
    is_active,
    micros_to_seconds,
)
from chamberflow.functions.columns import floor_div
from chamberflow.operators.ordered import previous_in_order

DAY_SECONDS = 86_400


def _values_struct() -> Column:
    return F.struct(*[F.col(c) for c in MEASURE_COLUMNS])


def status_value_counts(raw: DataFrame) -> DataFrame:
    """Rows per chamber and status value; NULL and NaN each form a group."""
    counted = (
        raw.where(F.col(CHAMBER).isNotNull())
        .groupBy(CHAMBER, F.col(STATUS).alias("status"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_chamber = Window.partitionBy(CHAMBER)
    return counted.select(
        CHAMBER,
        "status",
        F.coalesce(F.isnan("status"), F.lit(False)).alias("is_nan"),
        "rows",
        (F.col("rows") / F.sum("rows").over(per_chamber)).alias("share"),
    )


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Chamber-time keys held by two or more rows, with copies, versions and files."""
    keyed = raw.where(F.col(CHAMBER).isNotNull() & F.col(TS).isNotNull())
    return (
        keyed.groupBy(CHAMBER, TS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(_values_struct()).alias("versions"),
            F.count_distinct("source_file").alias("files"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrivals(raw: DataFrame, late_after_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per chamber and day: readings that landed more than a day after their time."""
    keyed = raw.where(F.col(CHAMBER).isNotNull() & F.col(TS).isNotNull())
    delay = epoch_micros("ingested_at") - epoch_micros(TS)
    return (
        keyed.withColumn("_delay", delay)
        .groupBy(CHAMBER, F.to_date(TS).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
            F.max("_delay").alias("_max_delay"),
        )
        .select(
            CHAMBER,
            "day",
            "rows",
            "late_rows",
            floor_div(F.col("_max_delay"), 1_000_000).alias("max_delay_seconds"),
        )
    )


def source_file_inventory(raw: DataFrame) -> DataFrame:
    """Per logger file: rows, chambers, time covered and deliveries."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(CHAMBER).alias("chambers"),
        F.min(TS).alias("first_time"),
        F.max(TS).alias("last_time"),
        F.count_distinct("ingested_at").alias("deliveries"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def readings_quality(raw: DataFrame) -> DataFrame:
    """Per chamber (NULL chamber as its own row): unusable or suspicious readings by reason."""
    status = F.col(STATUS)
    counts = raw.groupBy(CHAMBER).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(TS).isNull()).alias("null_time"),
        F.count_if(status.isNull()).alias("null_status"),
        F.count_if(F.isnan(status)).alias("nan_status"),
        F.count_if(status < 0).alias("negative_status"),
        F.count_if(F.col("CH4").isNull() | F.isnan("CH4")).alias("null_or_nan_ch4"),
    )
    all_cols = READING_COLUMNS + ["source_file", "ingested_at"]
    distinct_rows = (
        raw.groupBy(*all_cols)
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy(CHAMBER)
        .agg(F.count(F.lit(1)).alias("_distinct"))
    )
    conflicts = (
        raw.where(F.col(TS).isNotNull())
        .groupBy(CHAMBER, TS)
        .agg(F.count_distinct(_values_struct()).alias("_versions"))
        .where(F.col("_versions") >= 2)
        .groupBy(CHAMBER)
        .agg(F.count(F.lit(1)).alias("key_conflicts"))
    )

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_null_key", F.col(CHAMBER).isNull()).withColumn(
            "_key", F.coalesce(F.col(CHAMBER), F.lit(0).cast("long"))
        ).drop(CHAMBER)

    out = (
        keyed(counts)
        .join(keyed(distinct_rows), ["_key", "_null_key"], "left")
        .join(keyed(conflicts), ["_key", "_null_key"], "left")
    )
    return out.select(
        F.when(~F.col("_null_key"), F.col("_key")).alias("chamber_id"),
        "rows",
        "null_time",
        "null_status",
        "nan_status",
        "negative_status",
        "null_or_nan_ch4",
        (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
        F.coalesce(F.col("key_conflicts"), F.lit(0)).cast("long").alias("key_conflicts"),
    )


def analyzer_h2o_agreement(readings: DataFrame) -> DataFrame:
    """Per chamber and day: agreement of the two analysers' water-vapour readings."""
    a = F.col("H2O_LI7810")
    b = F.col("H2O_LI7820")
    a_num = a.isNotNull() & ~F.isnan(a)
    b_num = b.isNotNull() & ~F.isnan(b)
    both = a_num & b_num
    diff = F.when(both, b - a)
    agg = readings.groupBy(CHAMBER, F.to_date(TS).alias("day")).agg(
        F.count_if(both).alias("pairs"),
        F.avg(diff).alias("mean_diff"),
        F.max(F.abs(diff)).alias("max_abs_diff"),
        F.count_if(a_num & ~b_num).alias("missing_7820"),
    )
    return agg.where(F.col("pairs") > 0)


def chamber_daily_activity(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Per chamber and day: readings, active readings, periods started, active seconds."""
    daily = readings.groupBy(CHAMBER, F.to_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_active(STATUS)).alias("active_readings"),
    )
    started = periods.groupBy(CHAMBER, F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("_periods"),
        F.sum("duration_seconds").alias("_secs"),
    )
    return daily.join(started, [CHAMBER, "day"], "left").select(
        CHAMBER,
        "day",
        "readings",
        "active_readings",
        F.coalesce("_periods", F.lit(0)).cast("long").alias("periods"),
        F.coalesce("_secs", F.lit(0)).cast("long").alias("active_seconds"),
    )


def idle_gaps(numbered: DataFrame) -> DataFrame:
    """Time from the end of each session to the start of the next in the same chamber."""
    prev = previous_in_order(
        numbered.select("session_number", CHAMBER, "start_time", "end_time"),
        CHAMBER,
        ["start_time", "end_time"],
        ["session_number", "end_time"],
    )
    return prev.where(F.col("prev_session_number").isNotNull()).select(
        "session_number",
        F.col(CHAMBER).alias("chamber_id"),
        F.col("prev_session_number").alias("previous_session"),
        micros_to_seconds(epoch_micros("start_time") - epoch_micros("prev_end_time")).alias(
            "gap_seconds"
        ),
    )


def duration_histogram(periods: DataFrame, buckets: int = 10, width_seconds: int = 60) -> DataFrame:
    """Period durations in fixed buckets; the last bucket holds every longer period."""
    spark = periods.sparkSession
    b = F.least(F.floor(F.col("duration_seconds") / F.lit(width_seconds)), F.lit(buckets)).cast(
        "int"
    )
    counts = periods.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("_n"))
    all_buckets = spark.range(0, buckets + 1).select(F.col("id").cast("int").alias("bucket"))
    joined = all_buckets.join(counts, "bucket", "left").withColumn(
        "sessions", F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    )
    # The histogram has a fixed, small number of rows, so one window over it is cheap.
    total = F.sum("sessions").over(Window.partitionBy())
    return joined.select(
        "bucket",
        (F.col("bucket").cast("long") * F.lit(width_seconds)).alias("lower_seconds"),
        "sessions",
        F.when(total > 0, F.col("sessions") / total).alias("share"),
    )


def sampling_intervals(
    raw: DataFrame, slice_seconds: float = 3600.0, long_gap_seconds: float = 60.0
) -> DataFrame:
    """Per chamber: count, min, median, max of the gaps between distinct reading times.

    Gaps are found inside (chamber, time slice) windows plus one gap between
    consecutive non-empty slices, so no chamber lands whole in one task. The
    exact median comes from a histogram of gap values per chamber, which is
    small because loggers repeat the same few spacings.
    """
    times = (
        raw.where(F.col(CHAMBER).isNotNull() & F.col(TS).isNotNull())
        .select(CHAMBER, epoch_micros(TS).alias("_us"))
        .distinct()
        .withColumn("_slice", floor_div(F.col("_us"), int(slice_seconds * 1_000_000)))
    )
    w = Window.partitionBy(CHAMBER, "_slice").orderBy("_us")
    inner = times.select(CHAMBER, (F.col("_us") - F.lag("_us").over(w)).alias("_gap")).where(
        F.col("_gap").isNotNull()
    )
    edges = times.groupBy(CHAMBER, "_slice").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last")
    )
    ws = Window.partitionBy(CHAMBER).orderBy("_slice")
    across = edges.select(
        CHAMBER, (F.col("_first") - F.lag("_last").over(ws)).alias("_gap")
    ).where(F.col("_gap").isNotNull())
    gaps = inner.unionByName(across)
    hist = gaps.groupBy(CHAMBER, "_gap").agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy(CHAMBER).orderBy("_gap")
    cum = hist.select(
        CHAMBER,
        "_gap",
        "_n",
        F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_n").over(Window.partitionBy(CHAMBER)).alias("_total"),
    )
    # 1-based positions of the middle gap(s): (total+1)//2 and total//2 + 1.
    lo_pos = floor_div(F.col("_total") + 1, 2)
    hi_pos = floor_div(F.col("_total"), 2) + 1

    def covers(pos: Column) -> Column:
        return (F.col("_upto") - F.col("_n") < pos) & (F.col("_upto") >= pos)

    long_us = int(long_gap_seconds * 1_000_000)
    out = cum.groupBy(CHAMBER).agg(
        F.first("_total").alias("gaps"),
        F.min("_gap").alias("_min"),
        F.max("_gap").alias("_max"),
        F.max(F.when(covers(lo_pos), F.col("_gap"))).alias("_mlo"),
        F.max(F.when(covers(hi_pos), F.col("_gap"))).alias("_mhi"),
        F.sum(F.when(F.col("_gap") > F.lit(long_us), F.col("_n")).otherwise(0)).alias("long_gaps"),
    )
    return out.select(
        CHAMBER,
        F.col("gaps").cast("long").alias("gaps"),
        micros_to_seconds(F.col("_min")).alias("min_gap"),
        ((micros_to_seconds(F.col("_mlo")) + micros_to_seconds(F.col("_mhi"))) / 2.0).alias(
            "median_gap"
        ),
        micros_to_seconds(F.col("_max")).alias("max_gap"),
        F.col("long_gaps").cast("long").alias("long_gaps"),
    )


__all__ = [
    "analyzer_h2o_agreement",
    "chamber_daily_activity",
    "duplicate_readings",
    "duration_histogram",
    "idle_gaps",
    "late_arrivals",
    "readings_quality",
    "sampling_intervals",
    "source_file_inventory",
    "status_value_counts",
]
