"""A curated readings table keyed by (chamber, time) where the latest delivery wins.

Arrivals are merged in batches of ascending ``ingested_at``. The table is
stored as Parquet partitioned by the reading's day; a batch rewrites only the
days it touches. After each merged batch its id is appended to a commit log
next to the table, so a restarted run skips merged batches and re-merges a
batch whose commit was lost. A batch that has grown since it was merged is merged
again. Re-merging is harmless: keeping the greatest
``ingested_at`` per key gives the same table however often a batch is applied
and however arrivals are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.functions import CHAMBER, READING_COLUMNS, TS
from chamberflow.session import among, materialize, stored_table
from chamberflow.sources.readings import RAW_READINGS_SCHEMA

CURATED_COLUMNS = [CHAMBER, TS] + READING_COLUMNS[2:] + ["source_file", "ingested_at"]
_STORED_SCHEMA = T.StructType(
    [RAW_READINGS_SCHEMA[c] for c in CURATED_COLUMNS] + [T.StructField("_day", T.DateType())]
)
_LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType())])


def latest_per_key(df: DataFrame) -> DataFrame:
    """One whole row per (chamber, time): the one with the greatest ingested_at."""
    return _latest(df, CHAMBER, TS).select("_r.*")


def _latest(df: DataFrame, *keys: str) -> DataFrame:
    row = F.struct(*[F.col(c) for c in CURATED_COLUMNS])
    usable = df.where(F.col(CHAMBER).isNotNull() & F.col(TS).isNotNull())
    return usable.groupBy(*keys).agg(F.max_by(row, F.col("ingested_at")).alias("_r"))


def merged_days(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The latest row per key of both, with its ``_day``, in the order in which days are written.

    Tasks get ranges of day, chamber and time. All rows of a key are in one range, so the
    rows move only once for the merge and the write, and several tasks share a large day.
    """
    ranges = current.unionByName(incoming).repartitionByRange("_day", CHAMBER, TS)
    return _latest(ranges, "_day", CHAMBER, TS).select("_r.*", "_day")


class CuratedReadings:
    """The curated table at ``path`` with its commit log at ``path + '/_batches'``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.log_path = f"{self.path}/_batches"

    def merged_batches(self) -> set[str]:
        return {r.batch_id for r in stored_table(self.spark, self.log_path, _LOG_SCHEMA).collect()}

    def table(self) -> DataFrame:
        return stored_table(self.spark, self.data_path, _STORED_SCHEMA).drop("_day")

    def stored_days(self, days: DataFrame) -> DataFrame:
        """Stored rows of the given days; no others are read."""
        stored = stored_table(self.spark, self.data_path, _STORED_SCHEMA)
        return among(stored, days, "_day").join(days, "_day", "left_semi")

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch unless it is already committed; returns whether it ran."""
        if batch_id in self.merged_batches():
            return False
        incoming = batch.select(*CURATED_COLUMNS).withColumn("_day", F.to_date(TS))
        incoming = incoming.where(F.col(CHAMBER).isNotNull() & F.col(TS).isNotNull())
        days = materialize(incoming.select("_day").distinct(), "curated_days")
        current = self.stored_days(days)
        # Only whole days are replaced, after all tasks have ended, so they can be read until then.
        (
            merged_days(current, incoming)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_day")
            .parquet(self.data_path)
        )
        self.spark.createDataFrame([(batch_id,)], _LOG_SCHEMA).write.mode("append").parquet(
            self.log_path
        )
        return True


def arrival_batches(raw: DataFrame, unit: str = "month") -> list[tuple[str, str, str]]:
    """Id, first and last ingestion time of each batch, in ascending order.

    The id names the number of rows, so a batch that has grown is merged again. One
    row per ``unit`` of the ingestion calendar reaches the driver, however many rows
    the table holds.
    """
    rows = (
        raw.where(F.col("ingested_at").isNotNull())
        .groupBy(F.date_trunc(unit, "ingested_at").alias("_b"))
        .agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"), F.count("*").alias("n"))
        .orderBy("_b")
        .collect()
    )
    return [(f"{r['_b']:%Y-%m-%d %H:%M:%S}, {r['n']} rows", str(r["first"]), str(r["last"])) for r in rows]


def ingested_between(raw: DataFrame, first: str, last: str) -> DataFrame:
    """Rows ingested in a closed range; the filter reaches the scan of the table."""
    kind = raw.schema["ingested_at"].dataType
    return raw.where(F.col("ingested_at").between(F.lit(first).cast(kind), F.lit(last).cast(kind)))


def upsert_by_arrival(
    raw: DataFrame, path: str, unit: str = "month", stop_after: int | None = None
) -> DataFrame:
    """Merge every arrival batch of ``raw`` into the curated table at ``path``.

    ``stop_after`` stops after that many merges in this call (as a stop would);
    calling again resumes with the next unmerged batch.
    """
    table = CuratedReadings(raw.sparkSession, path)
    done = 0
    for batch_id, first, last in arrival_batches(raw, unit):
        if stop_after is not None and done >= stop_after:
            break
        if table.merge(ingested_between(raw, first, last), batch_id):
            done += 1
    return table.table()
