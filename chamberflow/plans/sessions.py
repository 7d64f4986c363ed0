"""Session jobs over a folder of Parquet tables.

Every function takes a SparkSession and the folder holding ``chamber_readings``
(and, where named, ``chambers`` and ``ebullition_labels``) and returns a lazy
DataFrame. They read the whole tables; nothing is sampled or capped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chamberflow.functions import CHAMBER
from chamberflow.operators import extract as ex
from chamberflow.operators import runs
from chamberflow.operators.intervals import pad_periods
from chamberflow.operators.numbering import number_sessions
from chamberflow.operators.prefix import pair_summaries
from chamberflow.session import fresh_dir, materialize
from chamberflow.sources.readings import dropped_row_counts, normalize_readings, readings_table

_log = logging.getLogger(__name__)

WIDE_PADDING_SECONDS = 6 * 3600.0


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings: the eleven reading columns of rows with chamber and time."""
    return normalize_readings(readings_table(spark, tables_dir))


def numbered_periods(spark: SparkSession, tables_dir: str, pairing: str = "contiguous") -> DataFrame:
    """Numbered periods, written once to the shared folder and read from there."""
    return materialize(number_sessions(runs.active_periods(readings(spark, tables_dir), pairing)))


def load_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings; the counts of dropped rows are written and logged first.

    The counts come from one aggregate over the chamber and time columns and
    are written as a one-row table ``load_readings_dropped`` in the shared
    folder, next to the other run outputs.
    """
    raw = readings_table(spark, tables_dir)
    counts = dropped_row_counts(raw)
    path = fresh_dir(spark, "load_readings_dropped")
    counts.write.parquet(path)
    row = spark.read.parquet(path).first()
    _log.info(
        "readings: %d rows, %d dropped (%d without chamber, %d without time)",
        row.rows,
        row.dropped,
        row.null_chamber,
        row.null_time,
    )
    return normalize_readings(raw)


def status_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.status_transitions(readings(spark, tables_dir))


def period_starts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.period_starts(readings(spark, tables_dir))


def period_ends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.period_ends(readings(spark, tables_dir))


def active_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.active_runs(readings(spark, tables_dir))


def periods_contiguous_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.periods_contiguous(readings(spark, tables_dir))


def periods_all_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.periods_all_pairs(readings(spark, tables_dir))


def session_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_periods(spark, tables_dir)


def padded_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pad_periods(numbered_periods(spark, tables_dir)).select(
        "session_number", CHAMBER, "start_time", "end_time", "cut_start", "cut_end"
    )


def session_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.session_rows(readings(spark, tables_dir), numbered_periods(spark, tables_dir))


def session_rows_wide_padding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    numbered = numbered_periods(spark, tables_dir)
    return ex.session_rows(
        readings(spark, tables_dir), numbered, WIDE_PADDING_SECONDS, WIDE_PADDING_SECONDS
    )


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.session_summary(session_rows_job(spark, tables_dir))


def session_summary_all_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-pairs summary from prefix sums; the quadratic set of cuts is never built."""
    r = readings(spark, tables_dir)
    return pair_summaries(r, materialize(number_sessions(runs.periods_all_pairs(r))))


DEFAULT_HISTORY_CHAMBER = 7
DEFAULT_LOOKUP_KEY = "Chamber_7_Session_1"


def chamber_history_job(
    spark: SparkSession, tables_dir: str, chamber: int = DEFAULT_HISTORY_CHAMBER
) -> DataFrame:
    return ex.chamber_history(session_rows_job(spark, tables_dir), chamber)


def session_extract_lookup_job(
    spark: SparkSession, tables_dir: str, key: str = DEFAULT_LOOKUP_KEY
) -> DataFrame:
    return ex.session_extract(readings(spark, tables_dir), numbered_periods(spark, tables_dir), key)


def chamber_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.chamber_totals(session_summary_job(spark, tables_dir))


def run_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings(spark, tables_dir)
    out = None
    for pairing in ("contiguous", "all_pairs"):
        periods = materialize(runs.active_periods(r, pairing))
        numbered = materialize(number_sessions(periods))
        if pairing == "all_pairs":
            summary = pair_summaries(r, numbered)
        else:
            summary = ex.session_summary(ex.session_rows(r, numbered))
        part = ex.run_totals(periods, summary, pairing)
        out = part if out is None else out.unionByName(part)
    return out
