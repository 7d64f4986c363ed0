"""Removes long byte strings that an earlier document, or an earlier place, has already.

Every window of :data:`LENGTH` bytes is filed under the least hash of the short strings in it,
so equal windows are filed alike, and neighbouring windows mostly together. Values that occur
once need no further look. Of neighbouring windows that occur together elsewhere, as in copies of
a text, all but the first occurrence are repeated. The bytes around the first ones are dealt out by
value; a task builds a suffix array over its share by Larsson-Sadakane refinement, which sorts
groups of equal prefixes of doubled length until windows of the full length are told apart. In each
group of equal windows all but the first are repeated.

Defined results: a null text counts as empty; texts shorter than a window stay whole; documents
are ordered by id, null first, and then by a hash of the text; rows of equal id and text are the
same document; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.llm.batches import list_array, with_text_columns
from chamberflow.session import materialize, table_path, temporary_table

LENGTH = 100
#: Bytes of the short strings that windows are filed by.
PART = 32
#: Bytes that a suffix array is built over, or those of one value if they are more.
SHARD_BYTES = 1_000_000

_PLACE = np.uint64((1 << 24) - 1)
_RUNS = T.StructType(
    [
        T.StructField("value", T.ArrayType(T.LongType())),
        T.StructField("at", T.ArrayType(T.IntegerType())),
        T.StructField("windows", T.ArrayType(T.IntegerType())),
        T.StructField("digest", T.ArrayType(T.LongType())),
    ]
)


def window_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that are filed alike: value, first byte and number of windows."""
    windows = len(data) - LENGTH + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    hashes, factor, width = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < PART:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64) | 1, width * 2
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    # The place goes with the hash, so that a string that recurs within a text starts a new run.
    place = np.arange(len(hashes), dtype=np.uint64) & _PLACE
    least, width, parts = hashes & ~_PLACE | place, 1, LENGTH - PART + 1
    while width * 2 <= parts:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:windows], least[parts - width : parts - width + windows])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    number = np.diff(np.append(first, windows))
    of = first + ((least[first] - first.astype(np.uint64)) & _PLACE).astype(np.int64)
    return hashes[of].view(np.int64), first.astype(np.int32), number.astype(np.int32)


def equal_windows(data: np.ndarray) -> np.ndarray:
    """For each byte a number that is equal for equal strings of :data:`LENGTH` bytes from there."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    first = np.zeros(n, np.uint64)
    for k in range(8):
        first = first << np.uint64(8) | padded[k : k + n]
    order = np.argsort(first)
    new = np.concatenate([[True], first[order][1:] != first[order][:-1]])
    rank = np.empty(n + LENGTH, np.int64)
    rank[n:] = 0
    depth = 8
    while True:
        group = np.flatnonzero(new)
        sizes = np.diff(np.append(group, n))
        rank[order] = np.repeat(group + 1, sizes)
        if depth == LENGTH:
            return rank[:n]
        # Strings that are unique already stay where they are.
        step = min(depth, LENGTH - depth)
        open_places = np.flatnonzero(np.repeat(sizes > 1, sizes))
        members = order[open_places]
        keys = rank[members] * (n + 1) + rank[members + step]
        sort = np.argsort(keys)
        order[open_places] = members[sort]
        keys = keys[sort]
        new[open_places] = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        depth += step


def repeated_spans(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of windows in ``rows`` that an earlier document or place has too, merged.

    A row holds the bytes of a run of windows, and the document and place that it is from.
    """
    ids = rows.groupby(["id", "text_hash"], sort=True)
    number, sizes = ids.ngroup().to_numpy(), rows["bytes"].str.len().to_numpy()
    data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    row = np.repeat(np.arange(len(rows)), sizes)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = inside <= sizes[row] - LENGTH
    group, doc = equal_windows(data)[whole], number[row[whole]]
    place = inside[whole] + rows["at"].to_numpy()[row[whole]]
    order = np.lexsort((place, doc, group))
    group, doc, place = group[order], doc[order], place[order]
    first = np.searchsorted(group, group)
    again = (doc != doc[first]) | (place != place[first])
    order = np.lexsort((place[again], doc[again]))
    doc, place = doc[again][order], place[again][order]
    apart = (np.diff(doc, prepend=-1) != 0) | (np.diff(place, prepend=0) > LENGTH)
    cut = np.flatnonzero(apart)
    names = ids.size().index[doc[cut]]
    return pd.DataFrame(
        {
            "id": names.get_level_values(0).to_numpy(np.int64),
            "text_hash": names.get_level_values(1).to_numpy(np.int32),
            "start": place[cut],
            "end": place[np.append(cut[1:], len(doc))[: len(cut)] - 1] + LENGTH,
        }
    )


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by value, in parts that hold all rows of their values."""
    kept: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        kept.append(batch)
        size += batch["bytes"].str.len().sum()
        if size >= SHARD_BYTES:
            rows = pd.concat(kept)
            last = rows["value"].to_numpy() == rows["value"].iloc[-1]
            if not last.all():
                yield rows[~last]
            kept = [rows[last]]
            size = kept[0]["bytes"].str.len().sum()
    if kept:
        yield pd.concat(kept)


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield from (repeated_spans(rows) for rows in _shards(batches) if len(rows))


def _runs_of(texts: list[str]) -> list[pa.Array]:
    runs = []
    for text in texts:
        data = text.encode("utf-8", "replace")
        value, first, number = window_runs(data)
        ends = (first + number + (LENGTH - 1)).tolist()
        digests = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), ends, strict=True)]
        runs.append((value, first, number, np.array(digests, np.uint64).view(np.int64)))
    sizes = np.array([len(run[0]) for run in runs])
    return [list_array(np.concatenate(x), sizes) for x in zip(*runs, strict=True)]


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the windows of each run."""
    names = ["id", "text_hash", "value", "at", "bytes"]
    for batch in batches:
        found, size = [], 0
        for text, id_, text_hash, runs in zip(*(batch[c] for c in ("text", "id", "text_hash", "runs")), strict=True):
            data = text.encode("utf-8", "replace")
            for run in runs:
                own = data[run["at"] : run["at"] + run["windows"] + LENGTH - 1]
                found.append((id_, text_hash, run["value"], run["at"], own))
                size += len(own)
            if size >= SHARD_BYTES:
                yield pd.DataFrame(found, columns=names)
                found, size = [], 0
        if found:
            yield pd.DataFrame(found, columns=names)


def _repeats(docs: DataFrame) -> DataFrame:
    """``id``, ``text_hash`` and sorted ``spans`` of the documents with repeated strings."""
    runs = with_text_columns(docs, "text", _RUNS, lambda: _runs_of, False)
    runs = runs.select("id", "text_hash", F.explode(F.arrays_zip("value", "at", "windows", "digest")).alias("run"))
    with temporary_table(runs.select("id", "text_hash", "run.*"), "window_runs") as every:
        common = every.groupBy("value").count().where("count > 1").select("value")
        # Written first, so that the join can split the runs of one very common value.
        common = materialize(common, "common_values")
        runs = materialize(every.join(common, "value", "left_semi"), "common_runs")
    place = F.struct("id", "text_hash", "at")
    first = runs.groupBy("value", "digest", "windows").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first = materialize(first, "first_runs")
    again = runs.join(first.where("n > 1").drop("n"), ["value", "digest", "windows"])
    again = again.where(place != F.col("first")).select(
        "id", "text_hash", F.col("at").alias("start"), (F.col("at") + F.col("windows") + (LENGTH - 1)).alias("end")
    )
    run = F.struct("value", "first.at", "windows")
    differing = first.groupBy("value").count().where("count > 1").select("value")
    first = first.join(differing, "value", "left_semi")
    wanted = first.groupBy("first.id", "first.text_hash").agg(F.collect_list(run).alias("runs"))
    strings = docs.join(wanted, ["id", "text_hash"]).mapInPandas(
        _surroundings, "id long, text_hash int, value long, at int, bytes binary"
    )
    spans = strings.repartition("value").sortWithinPartitions("value").mapInPandas(
        _find, "id long, text_hash int, start int, end int"
    )
    return spans.union(again).groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def remove_repeated(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with ``kept_bytes``, the text without strings that occur earlier.

    ``removed_bytes`` counts what is missing, ``removed_runs`` the gaps.
    """
    names = [c for c in df.columns if c.lower() not in ("kept_bytes", "removed_bytes", "removed_runs")]
    df = df.select(F.struct("*").alias("_row"))  # so that no column takes a name that is used here
    text = F.coalesce(F.col("_row")[text_col], F.lit(""))
    keys = [F.coalesce(F.col("_row")[id_col].cast("long"), F.lit(-(2**63))).alias("id"), F.hash(text).alias("text_hash")]
    docs = df.select(*keys, text.alias("text")).where(F.octet_length("text") >= LENGTH)
    repeats = materialize(_repeats(docs), "repeats")
    data = text.cast("binary")

    def step(done: Column, span: Column) -> Column:
        new = (span["start"] > done["at"]) | (done["at"] == 0)
        return F.struct(
            F.concat(
                done["kept"], F.substring(data, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
            ).alias("kept"),
            F.greatest(done["at"], span["end"]).alias("at"),
            (done["runs"] + new.cast("long")).alias("runs"),
        )

    start = F.struct(F.lit("").cast("binary").alias("kept"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("runs"))
    rest = F.lit(2**31 - 1)
    ended = F.aggregate(
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")),
        start,
        step,
        lambda done: F.struct(F.concat(done["kept"], F.substring(data, done["at"] + 1, rest)).alias("kept"), done["runs"].alias("runs")),
    )
    found = df.withColumn("_key", F.struct(*keys)).join(
        repeats.select(F.struct("id", "text_hash").alias("_key"), "spans"), "_key", "left"
    )
    return found.withColumn("_done", ended).select(
        *[F.col("_row")[c].alias(c) for c in names],
        F.col("_done.kept").alias("kept_bytes"),
        (F.octet_length(data) - F.octet_length("_done.kept")).cast("long").alias("removed_bytes"),
        F.col("_done.runs").alias("removed_runs"),
    )


def deduplicated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of the remaining bytes of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("removed_bytes").alias("n_removed"),
        F.col("removed_runs").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
