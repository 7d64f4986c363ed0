"""The session store equals a full recomputation after every load, whatever the load order."""

import datetime

import pytest
from pyspark.sql import functions as F

from chamberflow.operators import extract as ex
from chamberflow.operators.upsert import CuratedReadings
from chamberflow.plans.incremental import ChamberSessionStore
from chamberflow.session import between_all, fresh_dir
from chamberflow.sources.readings import RAW_READINGS_SCHEMA
from tests.compare import assert_same_rows, spark_frame
from tests.fixtures import at, golden_rows, reading


def _raw(spark, rows):
    stamp = datetime.datetime(2025, 6, 1)
    return spark.createDataFrame([r + ("f.csv", stamp) for r in rows], RAW_READINGS_SCHEMA)


@pytest.mark.parametrize("search_seconds", [86400.0, 1.0, 0.001])
def test_late_idle_readings_split_runs(spark, search_seconds):
    rows = golden_rows()
    # The idle readings between chamber 1's two runs arrive last: until then the runs are one.
    late = [r for r in rows if r[1] == 1 and r[0].second in (17, 18)]
    early = [r for r in rows if r not in late]
    loads = [early[: len(early) // 2], early[len(early) // 2 :], late]
    store = ChamberSessionStore(spark, fresh_dir(spark, "t_store"), search_seconds=search_seconds)
    seen = []
    for i, load in enumerate(loads):
        seen += load
        store.add_load(_raw(spark, load), i)
        _, expected = ex.extract_sessions(_raw(spark, seen).drop("source_file", "ingested_at"))
        assert_same_rows(spark_frame(store.summary()), spark_frame(expected))
        expected_rows, _ = ex.extract_sessions(_raw(spark, seen).drop("source_file", "ingested_at"))
        assert_same_rows(spark_frame(store.session_rows()), spark_frame(expected_rows))


def test_replayed_load_changes_nothing(spark):
    rows = golden_rows()
    store = ChamberSessionStore(spark, fresh_dir(spark, "t_store_replay"))
    store.add_load(_raw(spark, rows[:20]), 0)
    store.add_load(_raw(spark, rows[20:]), 1)
    before = spark_frame(store.summary())
    store.add_load(_raw(spark, rows[20:]), 1)
    assert_same_rows(spark_frame(store.summary()), before)
    assert store.summary().where(F.col("session_number") < 1).count() == 0


@pytest.mark.parametrize("search_seconds", [86400.0, 0.5])
def test_odd_tables_in_weekly_loads(spark, odd, search_seconds):
    from chamberflow.plans import sessions as S
    from chamberflow.sources.readings import readings_table

    raw = readings_table(spark, odd)
    weeks = [r.w for r in raw.select(F.date_trunc("week", "ingested_at").alias("w")).distinct().collect()]
    weeks = sorted(w for w in weeks if w is not None)[:8]
    store = ChamberSessionStore(spark, fresh_dir(spark, "t_store_odd"), search_seconds=search_seconds)
    for i, w in enumerate(weeks):
        store.add_load(raw.where(F.date_trunc("week", "ingested_at") == F.lit(w)), i)
    loaded = raw.where(F.date_trunc("week", "ingested_at").isin(weeks))
    expected = ex.session_summary(
        ex.session_rows(
            S.normalize_readings(loaded), S.number_sessions(S.runs.periods_contiguous(S.normalize_readings(loaded)))
        )
    )
    assert_same_rows(spark_frame(store.summary()), spark_frame(expected))


def test_files_of_a_load_do_not_grow_with_chambers(spark, tmp_path):
    rows = [reading(c, s, float(2 <= s < 5)) for c in range(1, 301) for s in range(8)]
    store = ChamberSessionStore(spark, str(tmp_path))
    store.add_load(_raw(spark, rows), 0)
    assert store.summary().count() == 300
    assert len(list(tmp_path.rglob("*.parquet"))) < 100


def test_unfinished_load_is_not_read(spark, monkeypatch):
    first, second = [reading(1, s, 1.0) for s in range(5)], [reading(1, s, 1.0) for s in range(5, 9)]
    store = ChamberSessionStore(spark, fresh_dir(spark, "t_store_stopped"))
    store.add_load(_raw(spark, first), 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "_record", lambda *_: None)
        store.add_load(_raw(spark, second), 1)
    assert [r.total_records for r in store.summary().collect()] == [5]
    store.add_load(_raw(spark, second), 1)
    assert [r.total_records for r in store.summary().collect()] == [9]
    assert store.session_rows().count() == 9


def _scan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 2000)  # else filters are cut off
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return next(line for line in lines if "FileScan parquet" in line)


def test_loads_read_only_what_they_touch(spark):
    store = ChamberSessionStore(spark, fresh_dir(spark, "t_store_scan"))
    store.add_load(_raw(spark, golden_rows()), 0)
    spans = spark.createDataFrame([(1, at(0), at(5)), (3, at(2), at(9))], "ChamberID long, _a timestamp_ntz, _b timestamp_ntz")
    scan = _scan(between_all(store.stored_readings(spans), "TIMESTAMP", spans, "_a", "_b"))
    assert "PartitionFilters: [_chamber" in scan and "_chamber#" in scan and " IN (" in scan
    pushed = scan.split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(TIMESTAMP," in pushed and "LessThanOrEqual(TIMESTAMP," in pushed
    assert {r.ChamberID for r in store.stored_readings(spans).collect()} == {1, 3}

    table = CuratedReadings(spark, fresh_dir(spark, "t_curated_scan"))
    table.merge(_raw(spark, [reading(1, day * 86_400, 0.0) for day in range(5)]), "first")
    days = spark.createDataFrame([(at(86_400).date(),), (at(3 * 86_400).date(),)], "_day date")
    assert "PartitionFilters: [_day" in _scan(table.stored_days(days))
    assert {r.TIMESTAMP for r in table.stored_days(days).collect()} == {at(86_400), at(3 * 86_400)}
