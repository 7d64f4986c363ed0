"""Reading the raw readings table and handing on the eleven reading columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.functions import CHAMBER, TS
from chamberflow.session import table_path

# Declared schema of the logged readings, in logger column order.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("TIMESTAMP", T.TimestampNTZType()),
        T.StructField("ChamberID", T.LongType()),
        T.StructField("ChamberStatus", T.DoubleType()),
        T.StructField("ChamberTC", T.DoubleType()),
        T.StructField("CH4", T.DoubleType()),
        T.StructField("CO2", T.DoubleType()),
        T.StructField("N2O", T.DoubleType()),
        T.StructField("H2O_LI7810", T.DoubleType()),
        T.StructField("H2O_LI7820", T.DoubleType()),
        T.StructField("PPFD", T.DoubleType()),
        T.StructField("PS01", T.DoubleType()),
    ]
)

# The stored table adds where each row came from and when it landed.
RAW_READINGS_SCHEMA = T.StructType(
    READINGS_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)


# Text exports carry the time as text and may write the chamber as 101.0.
TEXT_READINGS_SCHEMA = T.StructType(
    [T.StructField("TIMESTAMP", T.StringType()), T.StructField("ChamberID", T.DoubleType())]
    + RAW_READINGS_SCHEMA.fields[2:11]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)


def read_raw_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored readings table with a declared schema (no inference).

    Columnar formats use the typed schema. CSV and JSON exports are read with
    the time as text and the chamber as a number; :func:`normalize_readings`
    casts them once (a space or ``T`` between date and time both parse; a
    malformed time is an error).
    """
    if fmt in ("csv", "json"):
        reader = spark.read.schema(TEXT_READINGS_SCHEMA)
        if fmt == "csv":
            reader = reader.option("header", True).option("nanValue", "NaN")
        raw = reader.format(fmt).load(path)
        return raw.withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))
    return spark.read.schema(RAW_READINGS_SCHEMA).format(fmt).load(path)


def readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``chamber_readings`` table of a folder of Parquet tables."""
    return read_raw_readings(spark, table_path(tables_dir, "chamber_readings"))


def normalize_readings(raw: DataFrame) -> DataFrame:
    """The eleven reading columns of rows that can be placed on a chamber's time line.

    Rows with a NULL chamber or time are dropped; every other row is kept as it
    is, repeats, NULL and NaN values included. A text time column is cast to
    TIMESTAMP_NTZ and a fractional chamber id is kept whole (truncated).
    """
    cols = []
    for field in READINGS_SCHEMA.fields:
        c = F.col(field.name)
        if dict(raw.dtypes).get(field.name) != field.dataType.simpleString():
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols).where(F.col(CHAMBER).isNotNull() & F.col(TS).isNotNull())


def load_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a readings table and return its usable rows (see :func:`normalize_readings`)."""
    return normalize_readings(read_raw_readings(spark, path, fmt))


def dropped_row_counts(raw: DataFrame) -> DataFrame:
    """One row counting what :func:`normalize_readings` drops, by reason."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(CHAMBER).isNull()).alias("null_chamber"),
        F.count_if(F.col(TS).isNull()).alias("null_time"),
        F.count_if(F.col(CHAMBER).isNull() | F.col(TS).isNull()).alias("dropped"),
    )


__all__ = [
    "READINGS_SCHEMA",
    "RAW_READINGS_SCHEMA",
    "TEXT_READINGS_SCHEMA",
    "dropped_row_counts",
    "load_readings",
    "normalize_readings",
    "read_raw_readings",
    "readings_table",
]
