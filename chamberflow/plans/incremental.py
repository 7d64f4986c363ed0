"""Incremental session outputs: recompute only what new readings can change.

A ``ChamberSessionStore`` keeps the readings loaded so far and results derived from
them: runs of non-zero status, the session summary and session rows (without global
numbers). Each load writes its readings and results under its own load id (a replayed load
overwrites the same partitions) and leaves those of earlier loads as they are. For every
chamber that received readings in ``[a, b]`` the refresh finds the region ``(L, U)`` around
them bounded by fully idle times, re-detects runs only there and recomputes only the sessions
whose cuts meet it. The region is stored with the load: when results are read, it hides
those of earlier loads that meet it. So a load writes what it changed and no more, into few
files however many chambers there are. Results of a load count once it is recorded as done.
Global session numbers depend on every chamber, so they are assigned when the stored tables
are read, from the per-chamber periods; a new period therefore renumbers later sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.functions import (
    CHAMBER,
    READING_COLUMNS,
    STATUS,
    TS,
    is_active,
    session_key,
    shift_seconds,
)
from chamberflow.operators import extract as ex
from chamberflow.operators import runs
from chamberflow.operators.intervals import DEFAULT_PADDING_SECONDS
from chamberflow.operators.numbering import global_numbers
from chamberflow.operators.upsert import arrival_batches, ingested_between
from chamberflow.session import among, between_all, fresh_dir, materialize, stored_table
from chamberflow.sinks.csv import SUMMARY_SCHEMA, WRITTEN_ROW_SCHEMA
from chamberflow.sources.readings import READINGS_SCHEMA, normalize_readings, readings_table

# How far beyond the readings next to new ones the first search for idle bounds looks.
DEFAULT_SEARCH_SECONDS = 86400.0
# Folders that the readings of a load are spread over by chamber.
CHAMBER_FOLDERS = 32

# Columns of the stored tables; a load may leave any of them without rows.
_CHAMBER_FIELD = T.StructField(CHAMBER, T.LongType())
_LOAD_FIELD = T.StructField("load_id", T.LongType())
_RUNS = T.StructType(
    [
        _CHAMBER_FIELD,
        T.StructField("run_start", T.TimestampNTZType()),
        T.StructField("run_end", T.TimestampNTZType()),
        T.StructField("run_rows", T.LongType()),
        T.StructField("min_status", T.DoubleType()),
        T.StructField("max_status", T.DoubleType()),
    ]
)
_SUMMARY = T.StructType(
    [_CHAMBER_FIELD] + [f for f in SUMMARY_SCHEMA if f.name not in ("session_key", "chamber_id", "session_number")]
)
_SESSION_ROWS = T.StructType([f for f in WRITTEN_ROW_SCHEMA if f.name != "session_number"])
_REGIONS = T.StructType(
    [_CHAMBER_FIELD, T.StructField("_L", T.TimestampNTZType()), T.StructField("_U", T.TimestampNTZType())]
)


def _folder() -> Column:
    return F.pmod(F.col(CHAMBER), F.lit(CHAMBER_FOLDERS)).cast("long").alias("_chamber")


class ChamberSessionStore:
    """Stored readings and per-chamber results; ``sessions=False`` keeps runs only."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sessions: bool = True,
        search_seconds: float = DEFAULT_SEARCH_SECONDS,
    ):
        self.spark = spark
        self.sessions = sessions
        self.search_seconds = search_seconds
        self.path = path.rstrip("/")
        self.readings_path = f"{self.path}/readings"
        self.summary_path = f"{self.path}/summary"
        self.rows_path = f"{self.path}/session_rows"
        self.runs_path = f"{self.path}/runs"
        self.loads_path = f"{self.path}/_loads"
        self.regions_path = f"{self.path}/_regions"

    # Loading

    def add_load(self, raw: DataFrame, load_id: int, mark: str | None = None) -> int:
        """Store a load's usable readings and refresh what they can change.

        Loads must come with ascending ids. Returns the number of chambers that received readings.
        """
        usable = normalize_readings(raw)
        (
            usable.withColumn("load_id", F.lit(load_id).cast("long"))
            .withColumn("_chamber", _folder())
            .repartitionByRange("_chamber", TS)
            .sortWithinPartitions("_chamber", TS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_chamber", "load_id")
            .parquet(self.readings_path)
        )
        spans = materialize(
            usable.groupBy(CHAMBER).agg(F.min(TS).alias("_a"), F.max(TS).alias("_b")), "load_spans"
        )
        touched = spans.count()
        if touched:
            self.refresh(spans, load_id)
        self._record(load_id, mark)
        return touched

    def _record(self, load_id: int, mark: str | None) -> None:
        self.spark.createDataFrame(
            [(int(load_id), mark)], "load_id bigint, mark string"
        ).write.mode("append").parquet(self.loads_path)

    def loads(self) -> DataFrame:
        return stored_table(self.spark, self.loads_path, "load_id bigint, mark string")

    def stored_readings(self, spans: DataFrame) -> DataFrame:
        """Stored readings of the chambers in ``spans``; folders without any of them aren't read."""
        folder = T.StructField("_chamber", T.LongType())
        stored = stored_table(self.spark, self.readings_path, T.StructType([*READINGS_SCHEMA.fields, folder]))
        stored = among(stored, spans.select(_folder()), "_chamber")
        return stored.join(spans, CHAMBER, "left_semi").select(*READING_COLUMNS)

    # Results of a load

    def _write(self, df: DataFrame, path: str, load_id: int) -> DataFrame:
        """Write a load's part of a table, and return it as stored."""
        (
            df.withColumn("load_id", F.lit(load_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(path)
        )
        stored = stored_table(self.spark, path, T.StructType([*df.schema.fields, _LOAD_FIELD]))
        return stored.where(F.col("load_id") == load_id).drop("load_id")

    def _current(self, path: str, schema: T.StructType, lo: Column, hi: Column, load_id: int | None = None) -> DataFrame:
        """Stored results with range ``[lo, hi]`` that no later load has replaced.

        During a load, ``load_id`` names it; otherwise only finished loads count.
        """
        found = stored_table(self.spark, path, T.StructType([*schema.fields, _LOAD_FIELD]))
        regions = stored_table(self.spark, self.regions_path, T.StructType([*_REGIONS.fields, _LOAD_FIELD]))
        if load_id is None:
            done = self.loads().select("load_id").distinct()
            found, regions = (df.join(done, "load_id", "left_semi") for df in (found, regions))
        else:
            found, regions = (df.where(F.col("load_id") <= load_id) for df in (found, regions))
        later = regions.select(F.col(CHAMBER).alias("_of"), F.col("load_id").alias("_later"), "_L", "_U")
        replaced = (F.col(CHAMBER) == F.col("_of")) & (F.col("_later") > F.col("load_id")) & self._in_region(lo, hi)
        return found.join(later, replaced, "left_anti").select(*schema.names, "load_id")

    def _idle_edges(self, readings: DataFrame, spans: DataFrame, suffix: str) -> DataFrame:
        times = (
            readings.join(spans.select(CHAMBER, "_a", "_b"), CHAMBER, "inner")
            .where((F.col(TS) < F.col("_a")) | (F.col(TS) > F.col("_b")))
            .groupBy(CHAMBER, TS, "_a", "_b")
            .agg(F.max(is_active(STATUS)).alias("_any_active"))
            .where(~F.col("_any_active"))
        )
        return times.groupBy(CHAMBER).agg(
            F.max(F.when(F.col(TS) < F.col("_a"), F.col(TS))).alias("_L" + suffix),
            F.min(F.when(F.col(TS) > F.col("_b"), F.col(TS))).alias("_U" + suffix),
        )

    def _bounds(self, stored: DataFrame, spans: DataFrame) -> DataFrame:
        """Per chamber, the region ``(L, U)`` the new readings ``[a, b]`` can change.

        ``L`` is the last time before ``a`` and ``U`` the first time after ``b``
        at which every stored reading is idle: no run crosses such a time, so
        runs ending before ``L`` or starting after ``U`` keep their readings and
        their neighbours. NULL means the region is open on that side.

        One pass finds the stored times next to ``[a, b]``. The search looks
        ``search_seconds`` beyond these first; a chamber's wider history is
        searched only when it has readings on a side but no idle time there.
        """
        w = self.search_seconds
        around = materialize(
            stored.join(spans, CHAMBER, "inner")
            .groupBy(CHAMBER, "_a", "_b")
            .agg(
                F.max(F.when(F.col(TS) < F.col("_a"), F.col(TS))).alias("_before"),
                F.min(F.when(F.col(TS) > F.col("_b"), F.col(TS))).alias("_after"),
            )
            .withColumn("_from", shift_seconds(F.coalesce("_before", "_a"), -w))
            .withColumn("_to", shift_seconds(F.coalesce("_after", "_b"), w)),
            "load_neighbours",
        )
        near = between_all(stored, TS, around, "_from", "_to").join(
            around.select(CHAMBER, "_from", "_to"), CHAMBER, "inner"
        )
        near = near.where(F.col(TS).between(F.col("_from"), F.col("_to"))).select(*READING_COLUMNS)
        first = materialize(around.join(self._idle_edges(near, around, ""), CHAMBER, "left"), "load_bounds")
        need = first.where(
            (F.col("_L").isNull() & F.col("_before").isNotNull())
            | (F.col("_U").isNull() & F.col("_after").isNotNull())
        ).select(CHAMBER, "_a", "_b")
        if need.isEmpty():
            return first.select(*_REGIONS.names)
        wide = self._idle_edges(stored, need, "_wide")
        return first.join(wide, CHAMBER, "left").select(
            CHAMBER, F.coalesce("_L", "_L_wide").alias("_L"), F.coalesce("_U", "_U_wide").alias("_U")
        )

    @staticmethod
    def _in_region(lo: Column, hi: Column) -> Column:
        """Rows whose closed range ``[lo, hi]`` meets the open region ``(L, U)``."""
        return (F.col("_L").isNull() | (hi > F.col("_L"))) & (
            F.col("_U").isNull() | (lo < F.col("_U"))
        )

    def refresh(self, spans: DataFrame, load_id: int) -> None:
        stored = self.stored_readings(spans)
        bounds = self._write(self._bounds(stored, spans), self.regions_path, load_id)
        region = between_all(stored, TS, bounds, "_L", "_U").join(bounds, CHAMBER, "inner").where(
            self._in_region(F.col(TS), F.col(TS))
        ).select(*READING_COLUMNS)
        self._write(runs.detect_runs(region).select(*_RUNS.names), self.runs_path, load_id)
        if self.sessions:
            self._refresh_sessions(stored, bounds, load_id)

    def _refresh_sessions(self, stored: DataFrame, bounds: DataFrame, load_id: int) -> None:
        pad = DEFAULT_PADDING_SECONDS
        found = self._current(self.runs_path, _RUNS, F.col("run_start"), F.col("run_end"), load_id)
        periods = found.where(F.col("run_end") > F.col("run_start")).select(
            CHAMBER,
            F.col("run_start").alias("start_time"),
            F.col("run_end").alias("end_time"),
            runs.whole_seconds_between("run_start", "run_end").alias("duration_seconds"),
        )
        cut_lo = shift_seconds("start_time", -pad)
        cut_hi = shift_seconds("end_time", pad)
        # Chamber and times tell the periods apart; numbers are given when the tables are read.
        affected = (
            periods.join(bounds, CHAMBER, "inner")
            .where(self._in_region(cut_lo, cut_hi))
            .select(*periods.columns, F.lit(0).cast("long").alias("session_number"))
        )
        affected = materialize(affected, "load_periods")
        window = affected.groupBy(CHAMBER).agg(F.min(cut_lo).alias("_w0"), F.max(cut_hi).alias("_w1"))
        near = (
            between_all(stored, TS, window, "_w0", "_w1")
            .join(window, CHAMBER, "inner")
            .where((F.col(TS) >= F.col("_w0")) & (F.col(TS) <= F.col("_w1")))
            .select(*READING_COLUMNS)
        )
        rows = self._write(ex.session_rows(near, affected).select(*_SESSION_ROWS.names), self.rows_path, load_id)
        summary = ex.session_summary(
            rows.withColumn("session_number", F.lit(0)).withColumn("session_key", F.lit(""))
        ).withColumnRenamed("chamber_id", CHAMBER)
        self._write(summary.select(*_SUMMARY.names), self.summary_path, load_id)

    # Reading with global numbers

    def _numbered_summary(self) -> DataFrame:
        pad = DEFAULT_PADDING_SECONDS
        cut = shift_seconds("active_start", -pad), shift_seconds("active_end", pad)
        stored = self._current(self.summary_path, _SUMMARY, *cut)
        return stored.join(self._numbers(), [CHAMBER, "active_start", "active_end"], "inner")

    def summary(self) -> DataFrame:
        return self._numbered_summary().select(
            session_key(CHAMBER, "session_number").alias("session_key"),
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

    def session_rows(self) -> DataFrame:
        """The rows that each session's last load wrote."""
        keys = [CHAMBER, "active_start", "active_end", "load_id"]
        stored = stored_table(self.spark, self.rows_path, T.StructType([*_SESSION_ROWS.fields, _LOAD_FIELD]))
        j = stored.join(self._numbered_summary().select(*keys, "session_number"), keys, "inner")
        return j.select(
            *ex.SESSION_ROW_COLUMNS[:-1], session_key(CHAMBER, "session_number").alias("session_key")
        )

    def runs(self) -> DataFrame:
        found = self._current(self.runs_path, _RUNS, F.col("run_start"), F.col("run_end"))
        return found.select(*_RUNS.names)

    def _numbers(self) -> DataFrame:
        periods = (
            self.runs()
            .where(F.col("run_end") > F.col("run_start"))
            .select(CHAMBER, F.col("run_start").alias("active_start"), F.col("run_end").alias("active_end"))
        )
        return global_numbers(periods, CHAMBER, "active_start", ["active_end"], "session_number")


#: Recorded for rows without an ingestion time.
NO_TIME = "no ingestion time"


def incremental_refresh(raw: DataFrame, store_path: str, unit: str = "month") -> DataFrame:
    """Load ``raw`` in successive cuts of ingestion time, refreshing after each.

    The last ingestion time loaded is recorded with each load, and only later rows are
    loaded, so a rerun continues where it stopped, also within a ``unit`` that was loaded
    in part. All rows of one ingestion time must be in the table when it is loaded.
    """
    spark = raw.sparkSession
    store = ChamberSessionStore(spark, store_path)
    loads = store.loads().collect()
    number = max((r.load_id for r in loads), default=-1) + 1
    loaded = max((r.mark for r in loads if r.mark and r.mark != NO_TIME), default=None)
    later = raw
    if loaded is not None:
        later = raw.where(F.col("ingested_at") > F.lit(loaded).cast(raw.schema["ingested_at"].dataType))
    for _, first, last in arrival_batches(later, unit):
        store.add_load(ingested_between(later, first, last), number, last)
        number += 1
    unloaded = raw.where(F.col("ingested_at").isNull())
    if not unloaded.isEmpty() and all(r.mark != NO_TIME for r in loads):
        store.add_load(unloaded, number, NO_TIME)
    return store.summary()


def incremental_session_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_refresh(readings_table(spark, tables_dir), fresh_dir(spark, "session_store"))
