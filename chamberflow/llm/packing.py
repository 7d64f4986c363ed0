"""A table's own columns packed into one, so that no name used by an operator clashes with theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed_row(df: DataFrame, without: str) -> Column:
    """All columns but one as a struct named ``row``."""
    others = [c for c in df.columns if c != without]
    return F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(None).cast("string").alias("nothing")]).alias("row")


def packed(df: DataFrame, text_col: str) -> DataFrame:
    """The column ``text``, and all others as the struct ``row``."""
    return df.select(F.col(f"`{text_col}`").alias("text"), packed_row(df, text_col))


def unpacked(df: DataFrame, columns: list[str], text_col: str, results: list[str], keep_text: bool = True) -> DataFrame:
    """``columns`` as they were before :func:`packed`, then ``results``, which replace columns of their names."""
    replaced = {r.lower() for r in results} | (set() if keep_text else {text_col.lower()})
    own = [c for c in columns if c.lower() not in replaced]
    return df.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in own], *results)
