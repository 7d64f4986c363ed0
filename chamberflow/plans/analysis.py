"""Analysis jobs: cut statistics, fluxes, labels and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chamberflow.operators import approx as A
from chamberflow.operators import extract as ex
from chamberflow.operators import flux as FX
from chamberflow.operators import labels as L
from chamberflow.operators.intervals import pad_periods
from chamberflow.operators.metadata import treatment_session_summary
from chamberflow.plans.sessions import (
    numbered_periods,
    readings,
    session_rows_job,
    session_summary_job,
)
from chamberflow.session import materialize
from chamberflow.sources.chambers import chambers_table


def session_summary_all_gases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.session_summary_all_gases(session_rows_job(spark, tables_dir))


def merged_cut_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.merged_cut_ranges(readings(spark, tables_dir), pad_periods(numbered_periods(spark, tables_dir)))


def overlapping_session_cuts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.overlapping_cuts(readings(spark, tables_dir), pad_periods(numbered_periods(spark, tables_dir)))


def treatment_session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treatment_session_summary(session_summary_job(spark, tables_dir), chambers_table(spark, tables_dir))


def _slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings(spark, tables_dir)
    numbered = numbered_periods(spark, tables_dir)
    return FX.gas_slopes(FX.period_points(r, numbered), numbered)


def session_gas_slopes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _slopes(spark, tables_dir).select(
        "session_number",
        "chamber_id",
        "start_time",
        "end_time",
        "n_ch4",
        "ch4_slope",
        "ch4_r2",
        "co2_slope",
        "n2o_slope",
    )


def session_flux_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.session_flux(_slopes(spark, tables_dir), chambers_table(spark, tables_dir))


def treatment_daily_flux_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.treatment_daily_flux(session_flux_job(spark, tables_dir))


def diurnal_flux_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.diurnal_flux_profile(session_flux_job(spark, tables_dir))


def seasonal_cumulative_emission_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.seasonal_cumulative_emission(session_flux_job(spark, tables_dir))


def ch4_step_events_job(
    spark: SparkSession, tables_dir: str, threshold: float = FX.DEFAULT_STEP_THRESHOLD
) -> DataFrame:
    r = readings(spark, tables_dir)
    numbered = numbered_periods(spark, tables_dir)
    return FX.ch4_steps(FX.period_points(r, numbered, exclude_nan_status=False), threshold)


def trimmed_session_slopes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed CH4 slopes; each round's state is written to the shared folder."""
    r = readings(spark, tables_dir)
    numbered = numbered_periods(spark, tables_dir)
    return FX.trimmed_slopes(
        FX.period_points(r, numbered), cut_lineage=lambda df: materialize(df, "trimmed_round")
    )


def label_session_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.match_labels(L.labels_table(spark, tables_dir), numbered_periods(spark, tables_dir))


def label_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_agreement(L.labels_table(spark, tables_dir))


def approx_ch4_quantiles_by_chamber_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.chamber_ch4_quantiles(readings(spark, tables_dir))


def approx_session_ch4_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.session_ch4_percentiles(session_rows_job(spark, tables_dir))


def approx_active_chambers_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.active_chambers_per_day(readings(spark, tables_dir))


def sample_sessions_per_chamber_job(
    spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42
) -> DataFrame:
    return A.sample_sessions(session_summary_job(spark, tables_dir), k, seed)
