"""Whitening of embeddings: principal components scaled to unit variance.

The components come from an orthogonal factorisation of the centred rows themselves (shifted
Cholesky QR), not from their covariance matrix, whose rounding errors would hide components
of small variance. One pass over the rows gives their Gram matrix. Its Cholesky factor, made safe
by a small shift, nearly orthogonalises the rows, which the next pass repeats. The product of
the factors is the rows' triangular factor R, and its singular vectors are the components.
Only matrices of the vectors' length squared reach the driver.

Vectors are taken as whole numbers and equal ones count once, so that a vector repeated many
times doesn't turn the components towards itself.

Defined results: vectors that are null or empty, hold a null or a number that isn't finite, or have
another length than most take no part. There are no more components than directions in which
different vectors vary: an empty table, or one whose vectors are all equal, has none. A deviation
beyond 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.llm.vectors import matrix, whole_number_vectors
from chamberflow.session import materialize, table_path

#: Whole-number steps for each unit of a component.
STEPS = 256
COMPONENTS = 4
#: Times that the rows are orthogonalised; the last Gram matrix corrects what is left.
PASSES = 2
#: Directions in which rows vary less than this, relative to the greatest, are rounding errors.
LEAST_VARIATION = 1e-12
#: Rows that a task handles at once.
BATCH_ROWS = 4_096


@dataclass
class Whitening:
    """What turns a vector of whole numbers into whitened components.

    ``rows`` different vectors with the sums ``sums``; ``components`` has a column for each
    component, ``deviations`` their standard deviations and ``explained`` their shares of the
    whole variance. ``identity_error`` is the largest entry by which the covariance of the whitened
    vectors differs from the identity.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.rows)
        return (x - whole) - rest / self.rows

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / self.deviations

    def squared_deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (rows * x - sums) ** 2 over the components of each vector, exactly."""
        whole, rest = np.divmod(self.sums, self.rows)
        y, n = x - whole, self.rows
        constant = sum(int(r) ** 2 for r in rest)
        exact = (n * n * a - 2 * n * b + constant for a, b in zip((y * y).sum(1).tolist(), (y @ rest).tolist(), strict=True))
        return [v if v < 2**63 else None for v in exact]


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, by substitution."""
    solved = np.empty_like(rows)
    for j in range(len(upper)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ upper[:j, j]) / upper[j, j]
    return solved


def gram_matrix(vectors: DataFrame, length: int, function: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of y y' over all rows y of ``function(x)``; each task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                y = function(matrix(batch.column(0).slice(start, BATCH_ROWS), length))
                total += y.T @ y
        yield pa.RecordBatch.from_pydict({"line": pa.array(range(width), pa.int32()), "cells": list(total)})

    partial = vectors.select("x").mapInArrow(run, "line int, cells array<double>")
    total = partial.groupBy("line").agg(vector_to_array(Summarizer.sum(array_to_vector("cells"))).alias("cells"))
    gram = np.zeros((width, width))
    for row in total.collect():  # a row for each component
        gram[row["line"]] = row["cells"]
    return (gram + gram.T) / 2


def fit_whitening(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of the different vectors ``x``; None without any."""
    different = materialize(vectors.select("x").distinct(), "different_vectors")
    found = different.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n"))
    totals = {r["pos"]: r for r in found.collect()}  # a row for each component
    if not totals:
        return None
    sums = np.array([totals[i]["total"] for i in range(length)], np.int64)
    fit = Whitening(totals[0]["n"], sums, np.zeros((length, 0)), np.zeros(0), np.zeros(0))

    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        rows = fit.centred(x)
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    gram = gram_matrix(different, length, orthogonalised, length)
    if not gram.any():
        return fit
    for _ in range(PASSES):
        shift = 11 * length * (length + 1) * np.finfo(float).eps * np.trace(gram)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(length)).T)
        gram = gram_matrix(different, length, orthogonalised, length)
    values, directions = np.linalg.eigh(gram)
    triangular = np.sqrt(np.maximum(values, 0))[:, None] * directions.T
    for factor in reversed(factors):
        triangular = triangular @ factor
    _, spreads, axes = np.linalg.svd(triangular)
    varied = int((spreads > LEAST_VARIATION * spreads[0]).sum())
    kept = min(components, varied)
    fit.explained = spreads[:kept] ** 2 / (spreads**2).sum()
    fit.components, fit.deviations = axes[:kept].T, spreads[:kept] / np.sqrt(fit.rows)
    covariance = gram_matrix(different, length, fit.whitened, kept) / fit.rows
    fit.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return fit


def whiten(vectors: DataFrame, length: int, fit: Whitening) -> DataFrame:
    """``row``, ``deviation`` and ``whitened``, an array with a number for each component."""
    kept = vectors.select("row", "x")
    outputs = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(start, BATCH_ROWS)
                x = matrix(rows.column(1), length)
                arrays = [rows.column(0), pa.array(fit.squared_deviations(x), pa.int64()), pa.array(list(fit.whitened(x)), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["row", "deviation", "whitened"])

    return kept.mapInArrow(run, T.StructType([kept.schema["row"], *outputs]))


def whiten_vectors(
    df: DataFrame, vector_col: str, components: int = COMPONENTS, steps: int = STEPS
) -> tuple[DataFrame, Whitening | None]:
    """All usable vectors whitened, and the fit; the other columns come back in the struct ``row``."""
    vectors, length = whole_number_vectors(df, vector_col, steps)
    fit = fit_whitening(vectors, length, components)
    if fit is None:
        empty = vectors.select("row", F.lit(None).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
        return empty, None
    return whiten(vectors, length, fit), fit


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding, a row for each."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    whitened, fit = whiten_vectors(table, "embedding")
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]) if fit else F.array().cast("array<double>")
    return whitened.select(
        F.col("row.vec_id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.rows if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
