"""Documents that contain a benchmark item, however long they are.

Items are short and documents long, so what counts is the share of an item's shingles of
words that occur in a document. The items' shingles are ordered by one hash function; an
item keeps its least values, one more than it may miss, so a document that holds enough of
the item holds one of them. How many that are depends on the item's size, as does the least
size of a document. The pairs found are verified on all shingles of the item.

Defined results: upper case, punctuation and white space don't matter; an item of fewer than
five words is one shingle, all of them, and is found wherever they follow each other; null and empty
texts contain nothing and occur nowhere; repeated items and documents give a row each; empty
tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflow.session import materialize, table_path

WORDS = 5
#: Share of an item's shingles that a document must hold.
CONTAINED = 0.8
#: Rows of shingles that are sent to every executor; more are joined by shuffling.
BROADCAST_ROWS = 1_000_000


def _runs(found: Column, words: int) -> Column:
    """Hashes of all runs of so many words in a list of words."""
    starts = F.sequence(F.lit(0), F.size(found) - words)
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(words)]))
    return F.when(F.size(found) >= words, runs).otherwise(F.array().cast("array<bigint>"))


def _from_words(text: Column, function: Callable[[Column], Column]) -> Column:
    parts = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(F.array(parts), function)[0]  # so that the text is split once


def item_shingles(text: Column) -> Column:
    """Hashes of an item's runs of five words, or of all its words if it has fewer."""
    return _from_words(
        text,
        lambda found: F.coalesce(
            *[F.when(F.size(found) == n, _runs(found, n)) for n in range(1, WORDS)], _runs(found, WORDS)
        ),
    )


def shingles(text: Column, lengths: Sequence[int] = (WORDS,)) -> Column:
    """Hashes of all runs of words of the given lengths."""
    return _from_words(text, lambda found: F.concat(*[_runs(found, n) for n in lengths]))


def _sent(rows: DataFrame) -> DataFrame:
    """Rows of a written table, marked to be broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def contained_items(
    documents: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Pairs of ``text_key`` (MD5 of a document's text) and item with the item's share in it."""
    item_text = items.select(F.col(item_col).alias("item_id"), F.array_distinct(item_shingles(F.col("text"))).alias("s"))
    sized = item_text.distinct().withColumn("n", F.size("s")).withColumn("needed", F.ceil(F.col("n") * CONTAINED))
    all_values = materialize(
        sized.select("item_id", "n", "needed", F.posexplode(F.array_sort("s")).alias("place", "value")), "item_shingles"
    )
    sketch = all_values.where("place <= n - needed").select("item_id", "needed", "value")

    # Shorter runs are made of the documents only for the lengths of short items, four at most.
    size = _from_words(F.col("text"), F.size)
    short = items.select(size.alias("n")).where(F.col("n").between(1, WORDS - 1)).distinct().collect()
    in_documents = shingles(F.col("text"), [WORDS, *sorted(r["n"] for r in short)])

    docs = documents.select(F.col(f"`{text_col}`").alias("text")).where("text is not null")
    keyed = docs.select(F.md5("text").alias("text_key"), in_documents.alias("s"))
    values = keyed.select("text_key", F.size("s").alias("held"), F.explode("s").alias("value"))
    found = materialize(
        values.join(_sent(sketch), "value").where("held >= needed").select("text_key", "item_id").distinct(),
        "item_candidates",
    )

    keys = _sent(found.select("text_key").distinct())
    texts = docs.withColumn("text_key", F.md5("text")).join(keys, "text_key", "left_semi")
    texts = texts.dropDuplicates(["text_key"])
    held = texts.select("text_key", F.explode(F.array_distinct(in_documents)).alias("value"))
    return (
        held.join(_sent(all_values), "value")
        .groupBy("text_key", "item_id", "n", "needed")
        .agg(F.count("*").alias("shared"))
        .where("shared >= needed")
        .join(found, ["text_key", "item_id"], "left_semi")
        .select("text_key", "item_id", (F.col("shared") / F.col("n")).alias("contained"))
    )


def without_items(documents: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that contain no item, as they are."""
    found = _sent(materialize(contained_items(documents, items, text_col).select("text_key").distinct(), "found_texts"))
    key = F.coalesce(F.md5(F.col(f"`{text_col}`")), F.lit(""))
    return documents.join(found, key == found["text_key"], "left_anti")


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and the share found."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = _sent(materialize(contained_items(docs, items), "found_items"))
    return docs.select("doc_id", F.md5("text").alias("text_key")).join(found, "text_key").drop("text_key")
