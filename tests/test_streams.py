"""Streams over small made-up deliveries, stored tables without rows, and large chambers on write."""

import datetime
import glob
import io
import os
import random
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from chamberflow.operators import extract as ex
from chamberflow.operators import runs
from chamberflow.operators.numbering import number_sessions
from chamberflow.plans import sessions
from chamberflow.plans.incremental import ChamberSessionStore
from chamberflow.session import fresh_dir
from chamberflow.sinks import csv as C
from chamberflow.sinks.tables import read_by_chamber, write_by_chamber
from chamberflow.sources.logger_files import LOGGER_LINES_SCHEMA
from chamberflow.sources.readings import RAW_READINGS_SCHEMA, READINGS_SCHEMA
from chamberflow.streaming import logger_jobs, readings_jobs
from tests.compare import assert_same_rows, spark_frame
from tests.fixtures import golden_rows, reading, readings_df

HOUR = 3600


def _delivered(spark, rows):
    """Readings made up for the test: (chamber, seconds, number of the delivery)."""
    at = [None if n is None else datetime.datetime(2025, 6, 1, n) for _, _, n in rows]
    data = [reading(c, t, 1.0) + ("f.csv", d) for (c, t, _), d in zip(rows, at, strict=True)]
    return spark.createDataFrame(data, RAW_READINGS_SCHEMA)


def _late(spark, parts):
    src, out, checkpoint = (fresh_dir(spark, f"t_late_{x}") for x in ("in", "out", "checkpoint"))
    for i, part in enumerate(parts):
        _delivered(spark, part).write.parquet(f"{src}/g{i}")
        readings_jobs.run_late_rows(spark, f"{src}/*/*.parquet", out, checkpoint)
    found = readings_jobs.read_late_rows(spark, out).collect()
    return sorted((r.ChamberID, r.ingested_at.hour, r.lag_seconds) for r in found)


def test_late_rows_do_not_depend_on_how_deliveries_are_split(spark):
    first = [(1, 0, 1), (1, 3 * HOUR, 1), (2, 0, 1)]
    second = [(1, 9 * HOUR, 2), (1, HOUR, 2), (1, 2 * HOUR, 2), (2, HOUR, 2)]
    third = [(1, 5 * HOUR, 3), (2, 0, None)]
    expected = [(1, 2, 2.0 * HOUR), (1, 3, 4.0 * HOUR)]
    assert _late(spark, [first + second + third]) == expected
    assert _late(spark, [first, second[:1], second[1:2], second[2:], third]) == expected


def test_no_late_rows(spark):
    assert _late(spark, [[(1, 0, 1)], [(1, 1, 2)]]) == []


def test_minute_means_add_up_over_batches(spark):
    src, out, checkpoint = (fresh_dir(spark, f"t_minute_{x}") for x in ("in", "out", "checkpoint"))
    for i, part in enumerate([[(1, 0, 1), (1, 10, 1)], [(1, 50, 2), (1, 70, 2)]]):
        _delivered(spark, part).write.parquet(f"{src}/g{i}")
        readings_jobs.run_minute_gas_means(spark, f"{src}/*/*.parquet", out, checkpoint)
    found = readings_jobs.read_minute_gas_means(spark, out).orderBy("window_start").collect()
    assert [(r.readings, r.mean_ch4) for r in found] == [(3, 20.0), (1, 70.0)]


def test_logger_lines_without_bad_ones(spark):
    src, out, checkpoint = (fresh_dir(spark, f"t_lines_{x}") for x in ("in", "out", "checkpoint"))
    # A line made up for the test.
    lines = [("f.csv", 2, "2025-05-01 00:00:00,7" + ",0" * 9)]
    spark.createDataFrame(lines, LOGGER_LINES_SCHEMA).write.parquet(f"{src}/g0")
    logger_jobs.run_ingest_logger_lines(spark, f"{src}/*/*.parquet", out, checkpoint)
    assert logger_jobs.read_ingested_readings(spark, out).count() == 1
    assert logger_jobs.read_quarantine(spark, out).count() == 0


def test_store_whose_first_load_is_idle(spark):
    idle = [r + ("f.csv", None) for r in golden_rows() if r[1] == 5]
    rest = [r + ("f.csv", None) for r in golden_rows() if r[1] != 5]
    store = ChamberSessionStore(spark, fresh_dir(spark, "t_idle"))
    store.add_load(spark.createDataFrame(idle, RAW_READINGS_SCHEMA), 0)
    assert store.summary().count() == 0 and store.session_rows().count() == 0
    store.add_load(spark.createDataFrame(rest, RAW_READINGS_SCHEMA), 1)
    _, expected = ex.extract_sessions(readings_df(spark, golden_rows()))
    assert_same_rows(spark_frame(store.summary()), spark_frame(expected))


def test_no_sessions_to_publish(spark):
    _, summary = ex.extract_sessions(readings_df(spark, []))
    path = fresh_dir(spark, "t_none")
    write_by_chamber(summary, path)
    assert read_by_chamber(spark, path, C.SUMMARY_SCHEMA).columns == ex.SUMMARY_COLUMNS


def test_several_tasks_write_a_large_chamber(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    rows = readings_df(spark, [reading(1, t, 1.0) for t in range(400)])
    path = fresh_dir(spark, "t_large")
    spark.conf.set(key, "false")
    try:
        write_by_chamber(rows, path, "ChamberID", "TIMESTAMP")
    finally:
        spark.conf.unset(key)
    assert len(glob.glob(f"{path}/ChamberID=1/*.parquet")) > 1
    assert_same_rows(spark_frame(read_by_chamber(spark, path, rows.schema)), spark_frame(rows))


def test_lookup_reads_only_the_sessions_chamber(spark, odd):
    rows = sessions.session_rows_job(spark, odd)
    key = rows.agg(F.min("session_key")).first()[0]
    found = sessions.session_extract_lookup_job(spark, odd, key)
    assert_same_rows(spark_frame(found), spark_frame(rows.where(F.col("session_key") == key).drop("session_key")))
    plan = io.StringIO()
    with redirect_stdout(plan):
        found.explain("formatted")
    assert "EqualTo(ChamberID," in plan.getvalue()
    assert sessions.session_extract_lookup_job(spark, odd, "none").count() == 0


def _cycles(spark, chamber_cycles):
    """Readings made up for the test: a chamber closes for three readings out of five, again and again."""
    value = random.Random(1).random
    rows = [
        (datetime.datetime(2025, 6, 1) + datetime.timedelta(minutes=i), c, float(i % 5 < 3), *(value() for _ in range(8)))
        for c, cycles in chamber_cycles.items()
        for i in range(5 * cycles)
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)
