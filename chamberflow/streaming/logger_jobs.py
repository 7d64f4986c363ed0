"""Streaming ingestion of logger export lines into readings and a quarantine.

Each micro-batch is parsed with the batch parser and written as its own
partition (``batch_id``); a replayed batch overwrites its partition. A line
that arrives twice, in one batch or in two, is counted once when the tables
are read, since copies of a (file, line number) are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chamberflow.session import materialize, stored_table
from chamberflow.sources.logger_files import (
    LOGGER_LINES_SCHEMA,
    parse_logger_lines,
    parsed_readings,
    quarantined_lines,
)
from chamberflow.sources.readings import READINGS_SCHEMA
from chamberflow.streaming.common import file_stream, run_available, write_batch_partition

_PARSED_SCHEMA = T.StructType(LOGGER_LINES_SCHEMA.fields[:2] + READINGS_SCHEMA.fields)
_QUARANTINE_SCHEMA = T.StructType(LOGGER_LINES_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def run_ingest_logger_lines(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    base = out.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_logger_lines(batch), "parsed_lines")
        write_batch_partition(parsed_readings(parsed), f"{base}/readings", batch_id)
        write_batch_partition(quarantined_lines(parsed), f"{base}/quarantine", batch_id)

    run_available(file_stream(spark, source, LOGGER_LINES_SCHEMA), handle, checkpoint)


def read_ingested_readings(spark: SparkSession, out: str) -> DataFrame:
    stored = stored_table(spark, f"{out.rstrip('/')}/readings", _PARSED_SCHEMA)
    return stored.dropDuplicates(["file_name", "line_no"])


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    stored = stored_table(spark, f"{out.rstrip('/')}/quarantine", _QUARANTINE_SCHEMA)
    return stored.dropDuplicates(["file_name", "line_no"])


__all__ = ["read_ingested_readings", "read_quarantine", "run_ingest_logger_lines"]
