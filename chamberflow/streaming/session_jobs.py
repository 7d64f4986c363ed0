"""Streaming jobs whose results depend on whole runs: session summary and long closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflow.functions import CHAMBER, epoch_micros, micros_to_seconds
from chamberflow.plans.incremental import ChamberSessionStore
from chamberflow.streaming.common import file_stream, run_available

DEFAULT_CLOSURE_LIMIT_SECONDS = 1800.0


def run_session_store(
    spark: SparkSession, source: str, store_path: str, checkpoint: str, sessions: bool = True
) -> None:
    """Feed each micro-batch to a chamber session store, keyed by its batch id.

    A replayed batch rewrites the same load partitions, so the store ends the
    same after a restart. With ``sessions=False`` only runs are kept, which is
    all the long-closure alerts need.
    """
    store = ChamberSessionStore(spark, store_path, sessions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add_load(batch, batch_id)

    run_available(file_stream(spark, source), handle, checkpoint)


def read_session_summary(spark: SparkSession, store_path: str) -> DataFrame:
    return ChamberSessionStore(spark, store_path).summary()


def read_long_closures(
    spark: SparkSession, store_path: str, limit_seconds: float = DEFAULT_CLOSURE_LIMIT_SECONDS
) -> DataFrame:
    """Runs of non-zero status lasting longer than ``limit_seconds``."""
    found = ChamberSessionStore(spark, store_path).runs()
    open_s = micros_to_seconds(epoch_micros("run_end") - epoch_micros("run_start"))
    return found.where(open_s > F.lit(limit_seconds)).select(
        CHAMBER, "run_start", "run_end", open_s.alias("open_seconds")
    )
