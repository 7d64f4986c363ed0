"""Stream sources, the runner and the batch partitions used by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chamberflow.sources.readings import RAW_READINGS_SCHEMA

#: Files that one micro-batch takes at most; its tasks share them.
FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_READINGS_SCHEMA,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """A stream over Parquet files arriving in ``path``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_available(
    stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``: a later call resumes after the last
    committed batch, so nothing is lost or repeated.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    query = writer.foreachBatch(handle_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's output as partition ``batch_id``; a replay overwrites it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
