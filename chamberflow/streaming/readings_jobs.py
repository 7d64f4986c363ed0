"""Streaming jobs over arriving readings.

Each ``run_*`` function consumes every file available in ``source`` and
updates the job's table at ``out``; ``read_*`` returns the current result.
Calling ``run_*`` again after more files arrive continues from the checkpoint.

The aggregates keep no state in the stream. Each micro-batch is aggregated on
its own and written as one partition; reading the table adds the partitions up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chamberflow.functions import (
    CHAMBER,
    STATUS,
    TS,
    epoch_micros,
    is_active,
    micros_to_seconds,
    nan_to_null,
    truncate_time,
)
from chamberflow.operators.upsert import CuratedReadings
from chamberflow.session import stored_table
from chamberflow.streaming.common import file_stream, run_available, write_batch_partition


def _keyed(batch: DataFrame) -> DataFrame:
    return batch.where(F.col(CHAMBER).isNotNull() & F.col(TS).isNotNull())


def _run_partials(
    spark: SparkSession, source: str, out: str, checkpoint: str, partial: Callable[[DataFrame], DataFrame]
) -> None:
    """Write ``partial`` of each micro-batch's usable rows as a partition of ``out``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(partial(_keyed(batch)), out, batch_id)

    run_available(file_stream(spark, source), handle, checkpoint)


# Upserted readings: each micro-batch merged by (chamber, time), latest delivery wins.


def run_upsert_readings(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    table = CuratedReadings(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"stream-{batch_id}")

    run_available(file_stream(spark, source), handle, checkpoint)


def read_upsert_readings(spark: SparkSession, out: str) -> DataFrame:
    return CuratedReadings(spark, out).table()


# Latest reading per chamber by sample time, with the number of readings seen.

LATEST_COLUMNS = [CHAMBER, TS, STATUS, "CH4", "CO2", "ChamberTC", "ingested_at"]
_LATEST_SCHEMA = (
    f"{CHAMBER} bigint, {TS} timestamp_ntz, {STATUS} double, CH4 double, CO2 double, "
    "ChamberTC double, ingested_at timestamp_ntz, readings bigint"
)


def _latest(rows: DataFrame, readings: F.Column) -> DataFrame:
    newest = F.max_by(F.struct(*LATEST_COLUMNS), F.struct(TS, "ingested_at"))
    found = rows.groupBy(CHAMBER).agg(newest.alias("_r"), readings.cast("long").alias("readings"))
    return found.select("_r.*", "readings")


def run_chamber_latest_reading(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    _run_partials(spark, source, out, checkpoint, lambda rows: _latest(rows, F.count(F.lit(1))))


def read_chamber_latest_reading(spark: SparkSession, out: str) -> DataFrame:
    return _latest(stored_table(spark, out, _LATEST_SCHEMA), F.sum("readings"))


# One-minute windows of mean CH4 and CO2 per chamber; no reading is dropped for lateness.

_MINUTE_SCHEMA = (
    f"{CHAMBER} bigint, window_start timestamp_ntz, readings bigint, active_readings bigint, "
    "sum_ch4 double, n_ch4 bigint, sum_co2 double, n_co2 bigint"
)


def _minute_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(CHAMBER, truncate_time(TS, 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_active(STATUS)).alias("active_readings"),
        F.sum(nan_to_null("CH4")).alias("sum_ch4"),
        F.count(nan_to_null("CH4")).alias("n_ch4"),
        F.sum(nan_to_null("CO2")).alias("sum_co2"),
        F.count(nan_to_null("CO2")).alias("n_co2"),
    )


def run_minute_gas_means(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    _run_partials(spark, source, out, checkpoint, _minute_sums)


def read_minute_gas_means(spark: SparkSession, out: str) -> DataFrame:
    sums = stored_table(spark, out, _MINUTE_SCHEMA)

    def mean(gas: str) -> F.Column:
        return F.try_divide(F.sum(f"sum_{gas}"), F.sum(f"n_{gas}")).alias(f"mean_{gas}")

    return sums.groupBy(CHAMBER, "window_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("active_readings").alias("active_readings"),
        mean("ch4"),
        mean("co2"),
    )


# Hourly logging volume per chamber: readings, distinct files, last ingestion.

_HOURLY_SCHEMA = (
    f"{CHAMBER} bigint, hour_start timestamp_ntz, source_file string, readings bigint, "
    "last_ingested timestamp_ntz"
)


def _hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(CHAMBER, truncate_time(TS, 3600).alias("hour_start"), "source_file").agg(
        F.count(F.lit(1)).alias("readings"), F.max("ingested_at").alias("last_ingested")
    )


def run_hourly_readings(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    _run_partials(spark, source, out, checkpoint, _hourly_counts)


def read_hourly_readings(spark: SparkSession, out: str) -> DataFrame:
    counts = stored_table(spark, out, _HOURLY_SCHEMA)
    return counts.groupBy(CHAMBER, "hour_start").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("source_file").alias("files"),
        F.max("last_ingested").alias("last_ingested"),
    )


# Rows that arrive behind their chamber's event-time progress by more than an hour.

LATE_AFTER_SECONDS = 3600.0
_LATE_SCHEMA = (
    f"{CHAMBER} bigint, {TS} timestamp_ntz, ingested_at timestamp_ntz, "
    "source_file string, lag_seconds double"
)
_PROGRESS_SCHEMA = (
    f"{CHAMBER} bigint, ingested_at timestamp_ntz, reached timestamp_ntz, "
    "seen_max timestamp_ntz, batch_id bigint"
)


def _progress(marks: DataFrame) -> DataFrame:
    """Per delivery of a chamber, the greatest time in it and in all earlier ones."""
    earlier = Window.partitionBy(CHAMBER).orderBy(epoch_micros("ingested_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    deliveries = marks.groupBy(CHAMBER, "ingested_at").agg(F.max("reached").alias("reached"))
    return deliveries.withColumn("seen_max", F.max("reached").over(earlier))


def run_late_rows(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    late_after_seconds: float = LATE_AFTER_SECONDS,
) -> None:
    """Flag late rows; each chamber's progress is kept per batch id.

    Files must arrive in the order of ``ingested_at``; one delivery may be split over
    several files and micro-batches. So the progress names the newest delivery apart from
    all earlier ones. That after batch ``b`` is written as partition ``b``, computed from
    the latest earlier one, so a replayed batch gives the same progress and the same flags.
    Rows without an ingestion time are behind nothing, and nothing is behind them.
    """
    state_path = f"{out.rstrip('/')}/_state"
    rows_path = f"{out.rstrip('/')}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _keyed(batch).where(F.col("ingested_at").isNotNull())
        prior = stored_table(spark, state_path, _PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id)
        last = prior.agg(F.max("batch_id")).first()[0]
        state = prior.where(F.col("batch_id") == last)
        just_before = F.col("ingested_at") - F.expr("INTERVAL '0.000001' SECOND")
        marks = (
            rows.select(CHAMBER, "ingested_at", F.col(TS).alias("reached"))
            .unionByName(state.select(CHAMBER, "ingested_at", "reached"))
            .unionByName(state.select(CHAMBER, just_before.alias("ingested_at"), F.col("seen_max").alias("reached")))
        )
        progress = _progress(marks)
        lag = micros_to_seconds(epoch_micros("seen_max") - epoch_micros(TS))
        late = rows.join(progress, [CHAMBER, "ingested_at"]).where(lag > F.lit(late_after_seconds))
        late = late.select(CHAMBER, TS, "ingested_at", "source_file", lag.alias("lag_seconds"))
        write_batch_partition(late, rows_path, batch_id)
        newest = F.max_by(F.struct("ingested_at", "reached", "seen_max"), "ingested_at")
        newest = progress.groupBy(CHAMBER).agg(newest.alias("_r")).select(CHAMBER, "_r.*")
        write_batch_partition(newest, state_path, batch_id)

    run_available(file_stream(spark, source), handle, checkpoint)


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    return stored_table(spark, f"{out.rstrip('/')}/rows", _LATE_SCHEMA)
