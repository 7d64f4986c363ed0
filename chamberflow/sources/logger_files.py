"""Parsing raw logger export lines into typed readings, with a quarantine.

Each row of the input is one text line of a CSV export file
(``file_name, line_no, line``). Parsing uses only built-in column functions
(split, trim, regular expressions and try_cast), so it runs in the JVM on every
partition; files are never gathered in one place.

Rules: a file's line 1, and any line whose first field (unquoted, trimmed) is
``TIMESTAMP`` or ``TS``, is a header or units line and is dropped. A trailing
carriage return and spaces around fields are ignored and double quotes around
a field are removed. A data line parses when it has exactly 11 fields, the
first is a date-time ``YYYY-MM-DD hh:mm:ss[.ffffff]`` with a space or ``T``,
and the others are numbers, empty (NULL) or ``NAN`` in any case (NaN); the
chamber must be a whole number (``101`` or ``101.0``). Lines repeated with the
same file name and line number count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.functions import READING_COLUMNS
from chamberflow.session import materialize, table_path

LOGGER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FIELD_COUNT = len(READING_COLUMNS)
HEADER_NAMES = ("TIMESTAMP", "TS")
# Accepted date-time text: date, a space or T, time, optional fraction of a second.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
# Accepted number text: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

PARSED_COLUMNS = ["file_name", "line_no"] + READING_COLUMNS
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def logger_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LOGGER_LINES_SCHEMA).parquet(table_path(tables_dir, "logger_lines"))


def _clean_field(c: Column) -> Column:
    trimmed = F.trim(c)
    return F.when(trimmed.startswith('"'), F.regexp_replace(trimmed, r'^"(.*)"$', "$1")).otherwise(trimmed)


def _number(c: Column) -> Column:
    """``value`` and whether it is ``ok``: empty is NULL, NAN is NaN, else a number matching the pattern."""

    def read(value: Column, ok: bool) -> Column:
        return F.struct(value.cast("double").alias("value"), F.lit(ok).alias("ok"))

    return (
        F.when(c.rlike(NUMBER_PATTERN), read(c.try_cast("double"), True))
        .when(c == F.lit(""), read(F.lit(None), True))
        .when(F.upper(c) == F.lit("NAN"), read(F.lit(float("nan")), True))
        .otherwise(read(F.lit(None), False))
    )


def split_logger_lines(lines: DataFrame) -> DataFrame:
    """Distinct data lines with their cleaned fields, header and units lines removed."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    text = F.regexp_replace(F.col("line"), r"\r+$", "")
    fields = F.transform(F.split(text, ",", -1), _clean_field)
    with_fields = distinct.withColumn("_f", fields)
    first = F.upper(_clean_field(F.substring_index(text, ",", 1)))
    is_header = (F.col("line_no") == 1) | first.isin(*HEADER_NAMES)
    return with_fields.where(~is_header)


def parse_logger_lines(lines: DataFrame) -> DataFrame:
    """Every distinct data line with its parsed readings and a failure reason.

    ``reason`` is NULL for lines that parse; otherwise one of
    ``field_count``, ``timestamp``, ``number`` or ``chamber``.

    One expression reads the number of any field. Written out for each of them, the
    generated code is too long for the JVM to compile, and parsing takes several times as long.
    """
    numbers = F.transform("_f", _number)
    df = split_logger_lines(lines).withColumn("_v", numbers)
    f = F.col("_f")
    n_ok = F.size(f) == F.lit(FIELD_COUNT)
    first = F.get(f, 0)
    ts_text = F.regexp_replace(first, "T", " ")
    ts = F.when(first.rlike(TIMESTAMP_PATTERN), ts_text.try_cast("timestamp_ntz"))
    values = [F.get("_v", F.lit(i)).getField("value") for i in range(1, FIELD_COUNT)]
    numbers_ok = F.forall(F.slice("_v", 2, FIELD_COUNT), lambda v: v.getField("ok"))
    chamber = values[0]
    chamber_ok = chamber.isNull() | (
        ~F.isnan(chamber) & (chamber == F.floor(chamber)) & (F.abs(chamber) < F.lit(9.0e15))
    )
    reason = (
        F.when(~n_ok, F.lit("field_count"))
        .when(ts.isNull(), F.lit("timestamp"))
        .when(~numbers_ok, F.lit("number"))
        .when(~chamber_ok, F.lit("chamber"))
    )
    cols = [ts.alias("TIMESTAMP"), chamber.try_cast("long").alias("ChamberID")]
    cols += [v.alias(name) for v, name in zip(values[1:], READING_COLUMNS[2:])]
    return df.select("file_name", "line_no", "line", reason.alias("reason"), *cols)


def parsed_readings(parsed: DataFrame) -> DataFrame:
    """The lines that parsed, as readings keyed by file and line number."""
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The lines that failed, with file, line number, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_logger_files(lines: DataFrame, readings_path: str, quarantine_path: str) -> DataFrame:
    """Parse lines, write the readings and quarantine tables, return the readings table.

    Both outputs are replaced whole, so a rerun over the same files gives the
    same tables. Parsing runs once: the parsed lines are written to the
    readings and quarantine tables from one written result.
    """
    parsed = materialize(parse_logger_lines(lines), "parsed_lines")
    parsed_readings(parsed).write.mode("overwrite").parquet(readings_path)
    quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    spark = lines.sparkSession
    return spark.read.parquet(readings_path)
