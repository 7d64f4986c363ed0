"""Session extracts (the readings of each padded cut) and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflow.functions import (
    CHAMBER,
    READING_COLUMNS,
    STATUS,
    TS,
    is_active_flag,
    nan_to_null,
    session_key,
    time_bucket,
)
from chamberflow.operators.intervals import (
    DEFAULT_JOIN_BUCKET_SECONDS,
    DEFAULT_PADDING_SECONDS,
    are_few_ranges,
    pad_periods,
    range_join,
)
from chamberflow.operators.numbering import number_sessions
from chamberflow.operators.ordered import merge_groups
from chamberflow.operators.runs import DEFAULT_SLICE_SECONDS, active_periods
from chamberflow.session import materialize

SESSION_ROW_COLUMNS = READING_COLUMNS + [
    "session_number",
    "active_start",
    "active_end",
    "duration_seconds",
    "is_active",
    "session_key",
]

SUMMARY_COLUMNS = [
    "session_key",
    "chamber_id",
    "session_number",
    "active_start",
    "active_end",
    "duration_seconds",
    "total_records",
    "active_records",
    "avg_ch4",
    "avg_co2",
    "avg_temp",
    "min_timestamp",
    "max_timestamp",
]


def join_bucket_for(before: float, after: float) -> float:
    """A range-join bucket width suited to the padding: wide cuts, wide buckets."""
    return max(DEFAULT_JOIN_BUCKET_SECONDS, (before + after) / 4.0)


def session_rows(
    readings: DataFrame,
    numbered: DataFrame,
    before: float = DEFAULT_PADDING_SECONDS,
    after: float = DEFAULT_PADDING_SECONDS,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """The readings of every padded cut, tagged with their session.

    One row per (reading, period) of the same chamber with the reading inside
    ``[start - before, end + after]``. Overlapping cuts repeat readings and
    repeated readings stay repeated; a period matching nothing gives no row.
    ``numbered`` is read twice, so it should be a stored table: its cuts are
    counted first, and a few are joined without moving the readings.
    """
    if bucket_seconds is None:
        bucket_seconds = join_bucket_for(before, after)
    cuts = pad_periods(
        numbered.select("session_number", CHAMBER, "start_time", "end_time", "duration_seconds"),
        before,
        after,
    )
    few = are_few_ranges(cuts, bucket_seconds=bucket_seconds)
    joined = range_join(
        readings.select(*READING_COLUMNS), cuts, bucket_seconds=bucket_seconds, few_ranges=few
    )
    return joined.select(
        *READING_COLUMNS,
        "session_number",
        F.col("start_time").alias("active_start"),
        F.col("end_time").alias("active_end"),
        "duration_seconds",
        is_active_flag(STATUS).alias("is_active"),
        session_key(CHAMBER, "session_number").alias("session_key"),
    )


def session_summary(rows: DataFrame) -> DataFrame:
    """One row per non-empty session: counts, means and first/last reading times.

    Means skip NULL and NaN and are NULL when no value remains; counts include
    the padding and repeated readings.
    """
    return (
        rows.groupBy(
            "session_number",
            "session_key",
            CHAMBER,
            "active_start",
            "active_end",
            "duration_seconds",
        )
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col("is_active")).alias("active_records"),
            F.avg(nan_to_null("CH4")).alias("avg_ch4"),
            F.avg(nan_to_null("CO2")).alias("avg_co2"),
            F.avg(nan_to_null("ChamberTC")).alias("avg_temp"),
            F.min(TS).alias("min_timestamp"),
            F.max(TS).alias("max_timestamp"),
        )
        .select(
            "session_key",
            F.col(CHAMBER).alias("chamber_id"),
            "session_number",
            "active_start",
            "active_end",
            "duration_seconds",
            "total_records",
            "active_records",
            "avg_ch4",
            "avg_co2",
            "avg_temp",
            "min_timestamp",
            "max_timestamp",
        )
    )


def extract_sessions(
    readings: DataFrame,
    pairing: str = "contiguous",
    before: float = DEFAULT_PADDING_SECONDS,
    after: float = DEFAULT_PADDING_SECONDS,
    slice_seconds: float = DEFAULT_SLICE_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """The whole extraction: ``(session rows, summary)``, both computed when they are read.

    The periods are found right away and written to the shared folder, since both need them.
    """
    numbered = materialize(number_sessions(active_periods(readings, pairing, slice_seconds)), "numbered_periods")
    rows = session_rows(readings, numbered, before, after)
    return rows, session_summary(rows)


def chamber_history(rows: DataFrame, chamber: int) -> DataFrame:
    """All session rows of one chamber, in session then time order, repeats kept."""
    return rows.where(F.col(CHAMBER) == F.lit(chamber)).orderBy("session_number", TS)


def session_extract(readings: DataFrame, numbered: DataFrame, key: str) -> DataFrame:
    """One session's extract by its exact key, in time order.

    The session's chamber and cut are looked up first: as constants they reach the scan of
    the readings, which skips all others.
    """
    session = numbered.where(F.col("session_key") == F.lit(key))
    cut = pad_periods(session).first()
    inside = F.lit(False)
    if cut is not None:
        first, last = (F.lit(str(cut[c])).cast("timestamp_ntz") for c in ("cut_start", "cut_end"))
        inside = (F.col(CHAMBER) == cut[CHAMBER]) & F.col(TS).between(first, last)
    return session_rows(readings.where(inside), session).drop("session_key").orderBy(TS)


def chamber_totals(summary: DataFrame) -> DataFrame:
    """Per chamber with a session: sessions, extracted and active records, first/last session."""
    return summary.groupBy("chamber_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_records").cast("long").alias("records"),
        F.sum("active_records").cast("long").alias("active_records"),
        F.min("session_number").alias("first_session"),
        F.max("session_number").alias("last_session"),
    )


def run_totals(periods: DataFrame, summary: DataFrame, pairing: str) -> DataFrame:
    """Periods found, sessions kept, chambers with a session and rows extracted.

    Both inputs are stacked and reduced in one aggregate, so the counts come
    from a single pass with partial aggregation.
    """
    stacked = periods.select(
        F.lit(True).alias("_is_period"),
        F.lit(None).cast("long").alias("chamber_id"),
        F.lit(None).cast("long").alias("total_records"),
    ).unionByName(
        summary.select(
            F.lit(False).alias("_is_period"), "chamber_id", "total_records"
        )
    )
    return stacked.agg(
        F.count_if(F.col("_is_period")).alias("periods"),
        F.count_if(~F.col("_is_period")).alias("sessions"),
        F.count_distinct("chamber_id").alias("chambers"),
        F.coalesce(F.sum("total_records"), F.lit(0)).cast("long").alias("session_rows"),
    ).select(F.lit(pairing).alias("pairing"), "periods", "sessions", "chambers", "session_rows")


CHANNELS = ["CH4", "CO2", "N2O", "H2O_LI7810", "H2O_LI7820", "PPFD", "PS01", "ChamberTC"]


def session_summary_all_gases(rows: DataFrame) -> DataFrame:
    """Mean and population standard deviation of every channel per session."""
    aggs = []
    for c in CHANNELS:
        v = nan_to_null(c)
        aggs.append(F.avg(v).alias(f"mean_{c.lower()}"))
        aggs.append(F.stddev_pop(v).alias(f"sd_{c.lower()}"))
    return rows.groupBy("session_number", F.col(CHAMBER).alias("chamber_id")).agg(*aggs)


def merged_cut_ranges(readings: DataFrame, padded: DataFrame) -> DataFrame:
    """Disjoint ranges per chamber covering all padded cuts, with the readings inside."""
    grouped = merge_groups(padded, CHAMBER, "cut_start", "cut_end")
    merged = grouped.groupBy(CHAMBER, "_group").agg(
        F.min("cut_start").alias("range_start"),
        F.max("cut_end").alias("range_end"),
        F.count(F.lit(1)).alias("sessions"),
        F.min("session_number").alias("first_session"),
        F.max("session_number").alias("last_session"),
    )
    inside = (
        range_join(
            readings.select(CHAMBER, TS),
            merged.select(CHAMBER, "range_start", "range_end"),
            lo_col="range_start",
            hi_col="range_end",
        )
        .groupBy(CHAMBER, "range_start")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return merged.join(inside, [CHAMBER, "range_start"], "left").select(
        CHAMBER,
        "range_start",
        "range_end",
        "sessions",
        "first_session",
        "last_session",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
    )


def overlapping_cuts(
    readings: DataFrame, padded: DataFrame, bucket_seconds: float = DEFAULT_JOIN_BUCKET_SECONDS
) -> DataFrame:
    """Pairs of sessions a < b of a chamber whose cuts share readings, with the count.

    Overlapping cut pairs are found with a bucketed self-join; each pair is
    kept only in the bucket where its overlap begins, so it appears once. The
    readings shared by a pair are those inside the intersection of the cuts.
    """
    cuts = padded.select("session_number", CHAMBER, "cut_start", "cut_end")
    exploded = cuts.withColumn(
        "_b",
        F.explode(
            F.sequence(
                time_bucket("cut_start", bucket_seconds), time_bucket("cut_end", bucket_seconds)
            )
        ),
    )
    a = exploded.select(
        F.col("session_number").alias("session_a"),
        CHAMBER,
        "_b",
        F.col("cut_start").alias("_a_lo"),
        F.col("cut_end").alias("_a_hi"),
    )
    b = exploded.select(
        F.col("session_number").alias("session_b"),
        CHAMBER,
        "_b",
        F.col("cut_start").alias("_b_lo"),
        F.col("cut_end").alias("_b_hi"),
    )
    lo = F.greatest("_a_lo", "_b_lo")
    hi = F.least("_a_hi", "_b_hi")
    pairs = (
        a.join(b, [CHAMBER, "_b"], "inner")
        .where(F.col("session_a") < F.col("session_b"))
        .where(lo <= hi)
        .where(time_bucket(lo, bucket_seconds) == F.col("_b"))
        .select("session_a", "session_b", CHAMBER, lo.alias("_lo"), hi.alias("_hi"))
    )
    shared = range_join(
        readings.select(CHAMBER, TS), pairs, lo_col="_lo", hi_col="_hi", bucket_seconds=bucket_seconds
    )
    return shared.groupBy("session_a", "session_b", F.col(CHAMBER).alias("chamber_id")).agg(
        F.count(F.lit(1)).alias("shared_rows")
    )
