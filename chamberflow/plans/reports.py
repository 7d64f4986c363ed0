"""Report jobs over a folder of tables: data quality, inventory and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chamberflow.operators import quality as Q
from chamberflow.operators import runs
from chamberflow.operators.clocks import clock_shifts
from chamberflow.operators.drift import baseline_changes, weekly_baselines
from chamberflow.operators.extract import extract_sessions
from chamberflow.operators.metadata import deployment_coverage
from chamberflow.operators.revisions import DEFAULT_DELAY_SECONDS, known_in_time, session_revisions
from chamberflow.plans.sessions import numbered_periods, readings
from chamberflow.sources.chambers import chambers_table, clean_chambers
from chamberflow.sources.readings import normalize_readings, readings_table


def status_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.status_value_counts(readings_table(spark, tables_dir))


def duplicate_readings_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_readings(readings_table(spark, tables_dir))


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_arrivals(readings_table(spark, tables_dir))


def source_file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.source_file_inventory(readings_table(spark, tables_dir))


def readings_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.readings_quality(readings_table(spark, tables_dir))


def analyzer_h2o_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.analyzer_h2o_agreement(readings(spark, tables_dir))


def chamber_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings(spark, tables_dir)
    return Q.chamber_daily_activity(r, runs.periods_contiguous(r))


def idle_gaps_between_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.idle_gaps(numbered_periods(spark, tables_dir))


def session_duration_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duration_histogram(runs.periods_contiguous(readings(spark, tables_dir)))


def sampling_interval_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.sampling_intervals(readings_table(spark, tables_dir))


def clean_chambers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_chambers(chambers_table(spark, tables_dir))


def deployment_coverage_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deployment_coverage(readings(spark, tables_dir), chambers_table(spark, tables_dir))


def chamber_drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baseline_changes(weekly_baselines(readings(spark, tables_dir)))


def chamber_clock_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clock_shifts(readings(spark, tables_dir))


def late_data_revisions_job(
    spark: SparkSession, tables_dir: str, delay_seconds: float = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Sessions found from the readings that came in time, compared with those from all readings."""
    raw = readings_table(spark, tables_dir)
    old, new = (
        extract_sessions(normalize_readings(df))[1] for df in (known_in_time(raw, delay_seconds), raw)
    )
    return session_revisions(old, new)
