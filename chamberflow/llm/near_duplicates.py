"""Groups of texts whose sets of shingles are nearly equal.

One hash function orders all shingles; a text keeps the least of them as its sketch. Inverted
lists of the kept values bring texts together. The rarest values of a sketch are enough for
that: two texts that share half of their sketches share one of these. A list of many texts,
such as the copies of one page, doesn't give all pairs: its members are compared with
members chosen as centres. What two sketches share estimates the similarity of
a pair, and pairs that may reach the threshold are verified on the full sets. A pair is
verified only while its texts aren't known to be in one group.

Where a long list still holds texts of several groups after that, inverted lists of their full
sets find the pairs that are left: similar texts share one of the rarest shingles of each, of
which so many are taken as may be missing in the other text, and one more.

Defined results: equal texts are one group, found without comparing them; a text without
words, null and empty ones too, is linked with nothing, not even its like; rows with equal
ids count as one document each; an empty table gives an empty one; columns named like a
result are replaced, all others come back as they are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.llm.batches import list_array, with_text_columns
from chamberflow.llm.components import connected_components
from chamberflow.llm.packing import packed, unpacked
from chamberflow.llm.shingles import shingle_sets
from chamberflow.session import materialize, table_path

#: Values in a sketch. Of a pair at 85 % similarity fewer than half are shared once in two
#: million pairs.
SKETCH = 32
#: Values in the longer sketch that pairs of long lists are told apart by. It understates a
#: similarity of 80 % or more by over so many per cent in fewer than one of ten million pairs.
LONG_SKETCH, MARGIN = 128, 20
#: Members up to which all pairs of a list are compared.
SHORT_LIST = 40

_SKETCHES = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("sketch", T.ArrayType(T.LongType()))])
_SETS = T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))])


def _key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def _sketches(words: int):
    def sketch(texts: list[str]) -> list[pa.Array]:
        sets = [(len(s), s[:SKETCH].view(np.int64)) for s in shingle_sets(texts, words)]
        sizes = np.array([n for n, _ in sets], np.int64)
        return [pa.array(sizes), list_array(np.concatenate([s for _, s in sets]), np.minimum(sizes, SKETCH))]

    return sketch


def _full_sets(words: int):
    def full(texts: list[str]) -> list[pa.Array]:
        sets = list(shingle_sets(texts, words))
        return [list_array(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]))]

    return full


def _lists(texts: DataFrame, column: str, percent: int) -> DataFrame:
    """The inverted lists: each text with the rarest values of a column that another text has too.

    ``rarer`` counts the text's values that come before one in the order of rarity. Two texts share one of these if they share ``percent`` of the values of each.
    """
    values = texts.select("key", F.explode(column).alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    shared = values.join(common, "value").groupBy("key")
    # At most as many values as the text has.
    shared = shared.agg(
        F.array_sort(F.collect_list(F.struct("members", "value"))).alias("shared"), F.sum("members").alias("central")
    )
    rarest = F.size(column) - F.ceil(F.size(column) * percent / 100) + 1
    unshared = F.size(column) - F.size("shared")
    wanted = F.greatest((rarest - unshared).cast("int"), F.lit(0))
    return texts.join(shared, "key").select(
        "key", "sketch", "central", unshared.alias("unshared"), F.posexplode(F.slice("shared", F.lit(1), wanted)).alias("n", "of")
    ).select("key", "sketch", "central", (F.col("unshared") + F.col("n")).alias("rarer"), "of.members", "of.value")


def _candidates(lists: DataFrame) -> DataFrame:
    """Pairs of keys whose sketches share at least half, with the number of values shared."""
    right = lists.select("value", F.col("key").alias("other"), F.col("sketch").alias("other_sketch"))
    overlap = F.size(F.array_intersect("sketch", "other_sketch"))
    enough = overlap * 2 >= F.greatest(F.size("sketch"), F.size("other_sketch")) - 1

    short = lists.where(F.col("members") <= SHORT_LIST)
    short_pairs = short.join(right, "value").where((F.col("key") < F.col("other")) & enough)

    long = lists.where(F.col("members") > SHORT_LIST)
    row = F.struct(F.col("key").alias("other"), F.col("sketch").alias("other_sketch"))
    centres = long.groupBy("value").agg(
        F.max_by(row, F.struct("central", "key")).alias("most_shared"),
        F.max_by(row, F.xxhash64("key", "value")).alias("any"),
    )
    centres = centres.select("value", F.explode(F.array("most_shared", "any")).alias("centre")).select("value", "centre.*")
    long_pairs = long.join(centres, "value").where((F.col("key") != F.col("other")) & enough)

    pairs = [
        p.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b"), overlap.alias("overlap"))
        for p in (short_pairs, long_pairs)
    ]
    return materialize(reduce(DataFrame.union, pairs).distinct(), "candidates")


def _sets_of(pairs: DataFrame, long: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The full set of shingles of each text that is in a pair or in a long list."""
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(long.select("key")).distinct()
    wanted = texts.withColumn("key", _key()).join(keys, "key", "left_semi").dropDuplicates(["key"])
    return materialize(with_text_columns(wanted, "text", _SETS, lambda: _full_sets(words), False), "full_sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("own"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("other"))
    both = F.size(F.array_intersect("own", "other"))
    similar = both * 100 >= (F.size("own") + F.size("other") - both) * percent
    return materialize(pairs.join(left, "a").join(right, "b").where(similar).select("a", "b"), "verified")


def _left_pairs(long: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts of different groups that a long list holds and that may be similar."""
    group = F.coalesce("component", "key").alias("group")
    members = long.select("value", "key").join(groups, F.col("key") == F.col("node"), "left").select("value", "key", group)
    mixed = members.groupBy("value").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    members = members.join(mixed.where("least != most"), "value").select("key", "group").distinct()
    texts = materialize(sets.join(members, "key").select("key", "group", "shingles"), "mixed_lists")
    # The hashes are ordered as unsigned numbers; with the first bit changed, signed ones have that order.
    sketch = F.transform(F.slice("shingles", 1, LONG_SKETCH), lambda x: x.bitwiseXOR(F.lit(-(2**63))))
    lists = _lists(texts.withColumn("sketch", sketch), "shingles", percent)
    lists = lists.join(texts.select("key", "group", F.size("shingles").alias("n")), "key")
    columns = ["key", "group", "n", "rarer", "sketch"]
    lists = materialize(lists.select("value", *columns), "full_lists")
    right = lists.select("value", *[F.col(c).alias(f"other_{c}") for c in columns])
    apart = (F.col("key") < F.col("other_key")) & (F.col("group") != F.col("other_group"))
    # In the list of the rarest shingle that they share, two texts share none of the rarer ones.
    most = F.least(F.col("n") - F.col("rarer"), F.col("other_n") - F.col("other_rarer"))
    possible = most * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent
    # The least values of both sets together are a sample of their union, whatever the sets' sizes.
    cut = F.greatest("n", "other_n") > LONG_SKETCH
    both = F.sort_array(F.array_union("sketch", "other_sketch"))
    sample = F.when(cut, F.slice(both, 1, LONG_SKETCH)).otherwise(both)
    shared = F.size(F.array_intersect(F.array_intersect("sketch", "other_sketch"), sample))
    similar = shared * 100 >= F.size(sample) * (percent - F.when(cut, MARGIN).otherwise(0))
    pairs = lists.join(right, "value").where(apart & possible & similar)
    return materialize(pairs.select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct(), "left_pairs")


def near_duplicate_groups(
    df: DataFrame, words: int = 5, percent: int = 80, text_col: str = "text", keep_text: bool = True
) -> DataFrame:
    """``df`` with ``n_shingles`` and ``text_group``: equal for texts that similar pairs connect.

    Texts are linked if their sets share at least ``percent`` of their union.
    """
    docs = packed(df, text_col)
    keyed = docs.withColumn("key", _key())
    rows = materialize(with_text_columns(keyed, "text", _SKETCHES, lambda: _sketches(words), keep_text), "sketches")
    different = rows.where("n_shingles > 0").select("key", "sketch").dropDuplicates(["key"])
    lists = materialize(_lists(different, "sketch", 50), "inverted_lists")
    long = lists.where(F.col("members") > SHORT_LIST)
    pairs = _candidates(lists)
    sets = _sets_of(pairs, long, docs.select("text"), words)

    # First the best partner of each text; then the pairs that this leaves in different groups.
    best = pairs.select("a", "b", "overlap").union(pairs.select("b", "a", "overlap")).groupBy("a")
    best = best.agg(F.max_by("b", F.struct("overlap", "b")).alias("b"))
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = _verified(materialize(best, "best_pairs"), sets, percent)
    groups = connected_components(links)
    of = {x: groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"}
    rest = pairs.join(best, ["a", "b"], "left_anti").join(of["a"], "a", "left").join(of["b"], "b", "left")
    rest = rest.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    links = links.union(_verified(materialize(rest, "other_pairs"), sets, percent))
    left = _left_pairs(long, sets, connected_components(links), percent)
    groups = connected_components(links.union(_verified(left, sets, percent)))
    group = F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("key")))
    grouped = rows.join(groups, F.col("key") == F.col("node"), "left").withColumn("text_group", group)
    return unpacked(grouped, df.columns, text_col, ["n_shingles", "text_group"], keep_text)


def first_of_groups(
    df: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True
) -> DataFrame:
    """``df`` with ``n_shingles``, the least id of its group as ``component_id``, and ``kept``.

    A row without a group is a component of its own.
    """
    own_id = F.col("row")[id_col]
    grouped = near_duplicate_groups(packed(df, text_col), words, percent, keep_text=keep_text)
    least = grouped.where("text_group is not null").groupBy("text_group").agg(F.min(own_id).alias("least"))
    first = grouped.join(least, "text_group", "left").withColumn("component_id", F.coalesce("least", own_id))
    first = first.withColumn("kept", own_id.eqNullSafe(F.col("component_id")))
    return unpacked(first, df.columns, text_col, ["n_shingles", "component_id", "kept"], keep_text)


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, on shingles of three words at 85 %."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return first_of_groups(docs, words=3, percent=85, keep_text=False)
