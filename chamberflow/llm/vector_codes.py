"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of the others, nearest first. A
search reads the list of the best entry so far; an entry nearer to the vector takes over, and its own
list is read from the start. Entries seen before are skipped. By the triangle inequality no entry can be
nearer that lies beyond twice the current distance from the current one, so there the search ends, with
exactly the nearest entry (of equally near ones the first).

Codebooks are refined as in k-means, in whole numbers, so that results don't depend on the order of
rows. Tasks add up their own vectors for each entry; only these sums are shuffled.

Defined results: vectors that are null or empty, hold a null or a number that isn't finite, or have another
length than most take no part; nor do the last components that fill no equal part. With fewer vectors
than entries, codebooks are as small. Repeated rows get equal codes; an empty table gives none.
Components are exact up to about 10 million in size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.llm.vectors import matrix, whole_number_vectors
from chamberflow.session import materialize, table_path

#: Whole-number steps for each unit of a component.
STEPS = 1_024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Entries of a list that are read at once.
READ_AHEAD = 16
#: Vectors that are searched for at once.
BATCH_ROWS = 4_096
#: Groups whose sums are sent to every task; more of them are joined by salted keys.
MOST_BROADCAST_GROUPS = 100_000
SALTS = 64

_BEYOND = np.iinfo(np.int64).max


class Codebook:
    """Entries of one part position, each with a list of all entries by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(-1)
        self.lists = np.pad(np.argsort(apart, 1, "stable"), ((0, 0), (0, READ_AHEAD)))
        self.apart = np.pad(np.sort(apart, 1), ((0, 0), (0, READ_AHEAD)), constant_values=_BEYOND)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each point."""
        count = len(self.entries)
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(1)
        seen = np.zeros((len(points), count), bool)
        seen[:, 0] = True
        place = np.zeros(len(points), np.int64)
        going = np.arange(len(points))
        while len(going):
            at = best[going, None], place[going, None] + np.arange(READ_AHEAD)
            entry, within = self.lists[at], self.apart[at] <= 4 * distance[going, None]
            row, column = np.nonzero(within & ~seen[going[:, None], entry])
            point, new = going[row], entry[row, column]
            seen[point, new] = True
            # Distance and number as one, so that the lesser number wins a tie.
            ranks = np.full(entry.shape, _BEYOND)
            ranks[row, column] = ((points[point] - self.entries[new]) ** 2).sum(1) * count + new
            least = ranks.min(1)
            nearer = least < distance[going] * count + best[going]
            moved = going[nearer]
            distance[moved], best[moved] = np.divmod(least[nearer], count)
            place[going] += READ_AHEAD
            place[moved] = 0
            going = going[nearer | within[:, -1]]
        return best, distance


def _searched(batches: Iterator[pa.RecordBatch], books: np.ndarray, length: int):
    """Batches of rows with their vectors' parts, codes and squared distances, by part."""
    parts, _, width = books.shape
    codebooks = [Codebook(entries) for entries in books]
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            rows = batch.slice(start, BATCH_ROWS)
            x = matrix(rows.column(0), length)[:, : parts * width].reshape(-1, parts, width)
            found = [book.nearest(x[:, i]) for i, book in enumerate(codebooks)]
            yield rows, x, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def _refined(vectors: DataFrame, length: int, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for _, x, codes, _ in _searched(batches, books, length):
            for i in range(parts):
                np.add.at(total[i], codes[i], x[:, i])
                count[i] += np.bincount(codes[i], minlength=entries)
        part, entry = np.nonzero(count)
        columns = {"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": count[part, entry]}
        yield pa.RecordBatch.from_pydict({**columns, "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    partial = vectors.select("x").mapInArrow(run, "part int, entry int, n long, total array<long>")
    sums = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")
    )
    refined = books.copy()
    for row in sums.collect():  # a row for each entry at most
        refined[row["part"], row["entry"]] = np.array(row["total"], np.int64) // row["n"]
    return refined


def learn_codebooks(
    vectors: DataFrame, length: int, order: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks by part, entry and component, from whole-number vectors ``x``.

    They start as the parts of the first vectors by ``order``, a column of ``row``.
    """
    first = vectors.orderBy(F.col("row")[order].asc_nulls_last(), "x").limit(entries).select("x").collect()
    width = length // parts
    books = np.array([r["x"] for r in first], np.int64).reshape(len(first), length)[:, : parts * width]
    books = books.reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        books = _refined(vectors, length, books)
    return books


def encode_vectors(vectors: DataFrame, length: int, books: np.ndarray) -> DataFrame:
    """``row``, the ``codes`` of a vector's parts, and ``error``, the sum of their squared distances."""
    kept = vectors.select("x", "row")
    outputs = [T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, codes, distances in _searched(batches, books, length):
            arrays = [rows.column(1), pa.array(list(codes.T.astype(np.int32))), pa.array(distances.sum(0))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "codes", "error"])

    return kept.mapInArrow(run, T.StructType([kept.schema["row"], *outputs]))


def decode_vectors(encoded: DataFrame, books: np.ndarray, steps: int = STEPS) -> DataFrame:
    """``encoded`` with ``decoded``, the vector that its codes stand for."""
    entries = [F.array(*[F.array(*[F.lit(int(x) / steps) for x in entry]) for entry in book]) for book in books]
    return encoded.withColumn("decoded", F.concat(*[entry[F.col("codes")[i]] for i, entry in enumerate(entries)]))


def compress_vectors(df: DataFrame, vector_col: str, order: str, steps: int = STEPS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks; the other columns come back in the struct ``row``."""
    vectors, length = whole_number_vectors(df, vector_col, steps)
    books = learn_codebooks(vectors, length, order)
    return encode_vectors(vectors, length, books), books


def with_group_sum(df: DataFrame, group: str, value: str, into: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows of the same ``group``, nulls together.

    A group may hold most rows: its rows stay in their tasks, or are spread over salted keys.
    """
    key = F.col(group)
    totals = materialize(df.groupBy(key.alias("_group")).agg(F.sum(value).alias(into)), "group_sums")
    if totals.limit(MOST_BROADCAST_GROUPS + 1).count() <= MOST_BROADCAST_GROUPS:
        return df.join(F.broadcast(totals), key.eqNullSafe(F.col("_group")), "left").drop("_group")
    salted = df.withColumn("_salt", (F.rand(7) * SALTS).cast("int"))
    copies = totals.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = key.eqNullSafe(F.col("_group")) & (F.col("_salt") == F.col("_copy"))
    return salted.join(copies, same, "left").drop("_group", "_salt", "_copy")


def codebook_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding", "label")
    encoded, books = compress_vectors(table, "embedding", "vec_id")
    coded = materialize(encoded, "vector_codes").select(
        F.col("row.vec_id").alias("vec_id"),
        F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error",
        F.col("row.label").alias("label"),
    )
    return with_group_sum(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
