"""Vectors as whole numbers, so that sums over any number of rows are exact and repeatable."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflow.llm.packing import packed_row
from chamberflow.session import materialize


def whole_number_vectors(df: DataFrame, vector_col: str, steps: int) -> tuple[DataFrame, int]:
    """``row`` and ``x``, each component c as floor(steps * c), written once; and the vectors' length.

    Left out are vectors that are null or empty, that hold a null or a number that isn't finite,
    and those of another length than most (the longer one, if lengths tie). The length is 0 if no
    vector is left.
    """
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= sys.float_info.max, F.lit(False)))
    rows = df.where(finite & (F.size(vector) > 0)).select(
        packed_row(df, vector_col),
        F.size(vector).alias("length"),
        F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x"),
    )
    rows = materialize(rows, "whole_number_vectors")
    usual = rows.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 0
    return rows.where(F.col("length") == length).drop("length"), length


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
