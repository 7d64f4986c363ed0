"""Rows that land after their month was first loaded, odd logger lines, and clock changes."""

import datetime

from pyspark.sql import functions as F

from chamberflow.functions import epoch_micros, seconds_between
from chamberflow.operators import extract as ex
from chamberflow.operators.upsert import CURATED_COLUMNS, latest_per_key, merged_days, upsert_by_arrival
from chamberflow.plans import sessions
from chamberflow.plans.incremental import incremental_refresh
from chamberflow.session import fresh_dir, path_exists
from chamberflow.sources.logger_files import parse_logger_lines
from chamberflow.sources.readings import RAW_READINGS_SCHEMA
from tests.compare import assert_same_rows, spark_frame
from tests.fixtures import golden_rows


def _arrivals(spark, count=None):
    rows = golden_rows()
    stamps = [datetime.datetime(2025, 6, 1, 0, 0, i) for i in range(len(rows))]
    return spark.createDataFrame(
        [r + ("f.csv", t) for r, t in zip(rows, stamps)][:count], RAW_READINGS_SCHEMA
    )


def test_upsert_takes_rows_that_land_in_a_merged_month(spark):
    path = fresh_dir(spark, "t_upsert")
    upsert_by_arrival(_arrivals(spark, 9), path)
    merged = upsert_by_arrival(_arrivals(spark), path)
    assert_same_rows(spark_frame(merged), spark_frame(latest_per_key(_arrivals(spark))))


def test_refresh_takes_rows_that_land_in_a_loaded_month(spark):
    path = fresh_dir(spark, "t_refresh")
    incremental_refresh(_arrivals(spark, 9), path)
    refreshed = incremental_refresh(_arrivals(spark), path)
    _, expected = ex.extract_sessions(_arrivals(spark).drop("source_file", "ingested_at"))
    assert_same_rows(spark_frame(refreshed), spark_frame(expected))


def test_chambers_that_are_no_numbers_are_quarantined(spark):
    # Lines made up for the test.
    rest = ",".join(["0"] * 9)
    lines = [("f.csv", i + 2, f"2025-05-01 00:00:0{i},{c},{rest}") for i, c in enumerate(["NAN", "1e30", "7"])]
    parsed = parse_logger_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [r.reason for r in parsed.orderBy("line_no").collect()] == ["chamber", "chamber", None]


def test_seconds_between_does_not_depend_on_the_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        times = "TIMESTAMP_NTZ'2025-09-28 02:30:00' AS a", "TIMESTAMP_NTZ'2025-09-28 03:30:00.25' AS b"
        row = spark.range(1).selectExpr(*times).select(seconds_between("a", "b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == 3600.25


def test_microseconds_are_a_plain_difference(spark):
    texts = ["1969-12-31 23:59:59.999999", "0001-01-01 00:00:00", "2025-03-09 02:30:00.123456", "9999-12-31 23:59:59.999999"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    found = times.select(epoch_micros("t"))
    start, step = datetime.datetime(1970, 1, 1), datetime.timedelta(microseconds=1)
    assert [r[0] for r in found.collect()] == [(datetime.datetime.fromisoformat(t) - start) // step for t in texts]
    assert "extract" not in found.columns[0]  # a time isn't taken apart for each reading


def test_pair_summaries_do_not_depend_on_partitions(spark, sf001):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    expected = spark_frame(sessions.session_summary_all_pairs_job(spark, sf001))
    spark.conf.set(key, "1b")
    try:
        found = spark_frame(sessions.session_summary_all_pairs_job(spark, sf001))
    finally:
        spark.conf.unset(key)
    assert len(found)
    assert_same_rows(found, expected)


def test_paths_with_and_without_a_scheme(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and path_exists(spark, f"file:{tmp_path}")
    assert not path_exists(spark, str(tmp_path / "none"))


def test_merging_moves_the_readings_once(spark):
    days = _arrivals(spark).select(*CURATED_COLUMNS, F.to_date("TIMESTAMP").alias("_day"))
    plan = merged_days(days, days)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
