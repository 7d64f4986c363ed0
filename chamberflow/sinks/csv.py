"""CSV exports of session rows, the summary and per-chamber histories.

Each export is a Spark CSV write with a header, replaced whole on every run.
Groups (one per session or per chamber) are written as ``partitionBy``
folders. Rows are range-partitioned on (group, order columns) and sorted
within each task, so a large group is spread over several tasks whose part
files, read in name order, hold the group's rows in order. Timestamps keep
microseconds and booleans are written as true/false.

There are as many session groups as sessions, each with few rows. On a disk or mount,
Hadoop starts several processes for each new file, to set its permissions, which takes
far longer than the rows. There the tasks save these groups themselves.

Rows of sessions that overlap heavily repeat the same readings hundreds of times. They are written as
compressed columns instead, with pages that hold many sessions, so that a repeated reading takes next to no
space. Each session's rows stand together there, and the readers below take either form.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.functions import CHAMBER, TS
from chamberflow.session import mounted_folder, path_exists
from chamberflow.sources.readings import READINGS_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": "",
    "nanValue": "NaN",
}

# Folder of rows that are stored as columns, within an export.
_COLUMNS_FOLDER = "rows.parquet"

_COLUMNS_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size": str(8 << 20),
    "parquet.page.row.count.limit": str(1 << 20),
    "parquet.block.row.count.limit": str(8 << 20),
}
# Chambers whose files a task keeps open at once; it sorts the rows of any further ones.
_OPEN_CHAMBERS = 8
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SESSION_EXTRA_FIELDS = [
    T.StructField("session_number", T.LongType()),
    T.StructField("active_start", T.TimestampNTZType()),
    T.StructField("active_end", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
]

# Columns written for each session row: the readings and the session's metadata.
WRITTEN_ROW_SCHEMA = T.StructType(READINGS_SCHEMA.fields + SESSION_EXTRA_FIELDS)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("session_key", T.StringType()),
        T.StructField("chamber_id", T.LongType()),
        T.StructField("session_number", T.LongType()),
        T.StructField("active_start", T.TimestampNTZType()),
        T.StructField("active_end", T.TimestampNTZType()),
        T.StructField("duration_seconds", T.LongType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("active_records", T.LongType()),
        T.StructField("avg_ch4", T.DoubleType()),
        T.StructField("avg_co2", T.DoubleType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("min_timestamp", T.TimestampNTZType()),
        T.StructField("max_timestamp", T.TimestampNTZType()),
    ]
)

WRITTEN_ROW_COLUMNS = [f.name for f in WRITTEN_ROW_SCHEMA.fields]


def _writer(df: DataFrame):
    return df.write.mode("overwrite").options(**_CSV_OPTIONS)


def _reader(spark: SparkSession, schema: T.StructType):
    return spark.read.options(**_CSV_OPTIONS).schema(schema)


def write_sessions(rows: DataFrame, path: str) -> None:
    """One CSV group per session_key, rows in time order."""
    out = rows.select(*WRITTEN_ROW_COLUMNS, "session_key")
    out = out.repartitionByRange("session_key", TS).sortWithinPartitions("session_key", TS)
    folder = mounted_folder(rows.sparkSession, path)
    if folder is None:
        _writer(out).partitionBy("session_key").csv(path)
    else:
        _save_session_groups(out, path, folder)


def _save_session_groups(out: DataFrame, path: str, folder: str) -> None:
    """Write the same groups as ``partitionBy`` would, with files that the tasks open themselves.

    A file gets its name when it is whole, so a repeated task replaces it; readers skip names with ``_``.
    """

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        lines = (pair for b in batches for pair in zip(*(c.to_pylist() for c in b.columns), strict=True))
        files = 0
        for key, group in groupby(lines, itemgetter(0)):
            group_folder = f"{folder}/session_key={key}"
            os.makedirs(group_folder, exist_ok=True)
            unfinished = f"{group_folder}/_{task.taskAttemptId()}"
            with open(unfinished, "w", encoding="utf-8", newline="") as file:
                file.write(",".join(WRITTEN_ROW_COLUMNS) + "\n")
                file.writelines(f"{text}\n" for _, text in group)
            os.replace(unfinished, f"{group_folder}/part-{task.partitionId():05d}.csv")
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    no_rows = _writer(out.sparkSession.createDataFrame([], out.schema)).partitionBy("session_key")
    # An export that was there is replaced first; the new one is marked as complete last.
    no_rows.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path)
    line = F.to_csv(F.struct(*WRITTEN_ROW_COLUMNS), _CSV_OPTIONS)
    out.select("session_key", line).mapInArrow(save, "files long").agg(F.sum("files")).collect()
    no_rows.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode("append").csv(path)


def _replaced(spark: SparkSession, path: str) -> str:
    """Empty an export of either form; returns the folder for rows that are stored as columns."""
    no_rows = spark.createDataFrame([], T.StructType([*WRITTEN_ROW_SCHEMA.fields, T.StructField("group", T.LongType())]))
    _writer(no_rows).partitionBy("group").csv(path)
    return f"{path}/{_COLUMNS_FOLDER}"


def write_overlapping_sessions(rows: DataFrame, path: str) -> None:
    """All session rows as columns, in the order they come in: by session, then time."""
    out = rows.select(*WRITTEN_ROW_COLUMNS, "session_key")
    out.write.options(**_COLUMNS_OPTIONS).parquet(_replaced(rows.sparkSession, path))


def write_overlapping_chambers(rows: DataFrame, path: str) -> None:
    """One group per chamber with all its session rows as columns, in the order they come in.

    Spark would sort the rows by chamber first, which takes disk for all of them. It doesn't
    where tasks may keep the files of several chambers open.
    """
    spark = rows.sparkSession
    out = rows.select(F.col(CHAMBER).alias("chamber"), *WRITTEN_ROW_COLUMNS)
    folder = _replaced(spark, path)
    before = spark.conf.get(_OPEN_FILES_KEY)
    spark.conf.set(_OPEN_FILES_KEY, _OPEN_CHAMBERS)
    try:
        out.write.options(**_COLUMNS_OPTIONS).partitionBy("chamber").parquet(folder)
    finally:
        spark.conf.set(_OPEN_FILES_KEY, before)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The session groups, with ``session_key`` from the folder of each file.

    Spark's own search for partition columns takes time that grows with the square of the
    number of folders, so the key is taken from the path.
    """
    if path_exists(spark, f"{path}/{_COLUMNS_FOLDER}"):
        schema = T.StructType([*WRITTEN_ROW_SCHEMA.fields, T.StructField("session_key", T.StringType())])
        return spark.read.schema(schema).parquet(f"{path}/{_COLUMNS_FOLDER}")
    rows = _reader(spark, WRITTEN_ROW_SCHEMA).option("recursiveFileLookup", "true").csv(path)
    return rows.select("*", F.regexp_extract("_metadata.file_path", "/session_key=([^/]+)/", 1).alias("session_key"))


def write_summary(summary: DataFrame, path: str) -> None:
    """The summary as one CSV file in session order.

    One file takes one task, which sorts the summary (one row per session) and spills if need be.
    """
    columns = summary.select(*[f.name for f in SUMMARY_SCHEMA.fields])
    _writer(columns.repartition(1).sortWithinPartitions("session_number")).csv(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return _reader(spark, SUMMARY_SCHEMA).csv(path)


def write_chambers(rows: DataFrame, path: str) -> None:
    """One CSV group per chamber with all its session rows, by session then time.

    The group folder is labelled with the true chamber id (a copy named
    ``chamber``), so the ``ChamberID`` column stays in the file.
    """
    out = rows.select(F.col(CHAMBER).alias("chamber"), *WRITTEN_ROW_COLUMNS)
    out = out.repartitionByRange("chamber", "session_number", TS).sortWithinPartitions(
        "chamber", "session_number", TS
    )
    _writer(out).partitionBy("chamber").csv(path)


def read_chambers(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(WRITTEN_ROW_SCHEMA.fields + [T.StructField("chamber", T.LongType())])
    if path_exists(spark, f"{path}/{_COLUMNS_FOLDER}"):
        df = spark.read.schema(schema).parquet(f"{path}/{_COLUMNS_FOLDER}")
    else:
        df = _reader(spark, schema).csv(path)
    return df.select("chamber", *WRITTEN_ROW_COLUMNS)


__all__ = [
    "SUMMARY_SCHEMA",
    "WRITTEN_ROW_COLUMNS",
    "read_chambers",
    "read_sessions",
    "read_summary",
    "write_chambers",
    "write_overlapping_chambers",
    "write_overlapping_sessions",
    "write_sessions",
    "write_summary",
]
