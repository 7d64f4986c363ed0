"""Parquet tables partitioned by chamber, replaced one chamber at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chamberflow.session import stored_table


def write_by_chamber(
    df: DataFrame, path: str, chamber_col: str = "chamber_id", time_col: str = "active_start"
) -> None:
    """Write ``df`` partitioned by chamber, replacing only the chambers it holds.

    Dynamic partition overwrite leaves the partitions of other chambers as
    they are, so a run over new chambers adds to the table. Tasks get ranges of
    chamber and time, so several of them write a large chamber.
    """
    (
        df.repartitionByRange(chamber_col, time_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(chamber_col)
        .parquet(path)
    )


def read_by_chamber(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``; its declared schema holds also when no chamber was written."""
    return stored_table(spark, path, schema)


__all__ = ["read_by_chamber", "write_by_chamber"]
