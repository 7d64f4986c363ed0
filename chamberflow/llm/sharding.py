"""Shards of nearly equal size, with rows of equal key together where they fit.

A sample of keys, drawn by size, gives quantile boundaries that cut the rows into many
ranges. A range that is overfull, as one key may hold a third of all rows, is subdivided by
a hash of the whole row. The exact size of every range then says where it begins among all
bytes, and each row goes to the shard in which it begins.

Defined results: rows with a null key are a group like any other; equal rows are counted,
not compared, and dealt out one by one; rows without size or an empty table give slots from
0 as well; columns named ``shard`` or ``slot`` are replaced. Columns of a map type can't be
grouped and must be left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chamberflow.session import materialize, table_path

SHARDS = 24
#: Ranges cut for each shard, and sampled keys for each range.
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 100

_FRACTION = 1 << 30


def _boundaries(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut the rows into ranges of about equal size, from a sample by size."""
    samples = ranges * SAMPLES_PER_RANGE
    expected = F.col("_size") * F.col("_copies") * samples / F.lit(float(max(total, 1)))
    place = F.pmod(F.xxhash64("_row", F.lit(1)), F.lit(_FRACTION)) / float(_FRACTION)
    drawn = rows.select("_key", F.floor(expected + place).alias("_times")).where("_times > 0")
    cuts = ", ".join(str(i / ranges) for i in range(1, ranges))
    row = drawn.agg(F.expr(f"percentile(_key, array({cuts}), _times)").alias("cuts")).first()
    return sorted({int(c) for c in row["cuts"] or []})


def shard_by_size(df: DataFrame, shards: int, size: Column, key: Column) -> DataFrame:
    """``df`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, from 0 in each shard."""
    names = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    columns = [F.col(f"`{c}`") for c in names]
    sized = df.select(
        F.struct(*columns).alias("_all"),
        size.cast("long").alias("_size"),
        F.shiftright(F.xxhash64(key), 12).alias("_key"),
        F.xxhash64(*columns).alias("_row"),
    )
    rows = materialize(sized.groupBy(sized.columns).agg(F.count("*").alias("_copies")), "shard_rows")
    weight = F.col("_size") * F.col("_copies")
    total = rows.agg(F.sum(weight)).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD

    cuts = F.lit(_boundaries(rows, total, ranges)).cast("array<bigint>")
    ranged = rows.withColumn("_range", F.size(F.filter(cuts, lambda c: c <= F.col("_key"))))
    most = max(2 * total // ranges, 1)
    parts = ranged.groupBy("_range").agg(F.ceil(F.sum(weight) / most).alias("_parts"))
    # At most one row for each range, and for each part of one.
    ranged = ranged.join(F.broadcast(parts), "_range").withColumn(
        "_part", F.pmod("_row", F.greatest("_parts", F.lit(1)))
    )
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_range", "_part")
        .agg(F.sum(weight).alias("_bytes"), F.sum("_copies").alias("_rows"))
        .select(
            "_range",
            "_part",
            F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_range_byte"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_range_slot"),
        )
    )
    inside = Window.partitionBy("_range", "_part").orderBy("_key", "_row", "_all")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    copy = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_copy")
    placed = (
        ranged.join(F.broadcast(starts), ["_range", "_part"])
        .withColumn("_byte", F.col("_range_byte") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .withColumn("_slot", F.col("_range_slot") + F.coalesce(F.sum("_copies").over(inside), F.lit(0)))
        .select("*", copy)
        .select(
            "_all",
            F.least(
                F.floor((F.col("_byte") + F.col("_copy") * F.col("_size")) * F.lit(shards) / F.lit(max(total, 1))),
                F.lit(shards - 1),
            )
            .cast("int")
            .alias("shard"),
            (F.col("_slot") + F.col("_copy")).alias("_slot"),
        )
    )
    placed = materialize(placed, "shard_places")
    first = placed.groupBy("shard").agg(F.min("_slot").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *[F.col("_all")[c].alias(c) for c in names], "shard", (F.col("_slot") - F.col("_first")).alias("slot")
    )


def document_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; equal texts are neighbours."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    return shard_by_size(docs, SHARDS, F.col("size"), F.col("text_key")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
