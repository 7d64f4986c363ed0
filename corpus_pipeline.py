"""From raw documents to token ids: the stages of a training corpus, one after the other.

Each stage takes the documents that its predecessor kept and returns them with the same
columns; the last one returns token ids. A stage's result is written to the shared folder and
read again, so that a lost executor repeats one stage at most.

Documents may have further columns with any names, nulls in any column, repeated rows and
very long texts; an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflow.llm.decontamination import without_items
from chamberflow.llm.language import (
    UNDETERMINED,
    default_vocabulary_file,
    learn_languages,
    predict_languages,
)
from chamberflow.llm.near_duplicates import near_duplicate_groups
from chamberflow.llm.secrets import redact_secrets
from chamberflow.llm.sentencepieces import default_model_file, encode_texts
from chamberflow.session import materialize, table_path

#: A document's language must have this share of the likelihood.
LEAST_SCORE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that no result takes the name of a column."""
    return docs.select("text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("_rest"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    def of(column: str) -> Column:
        return F.col("text") if column == "text" else F.col("_rest")[column].alias(column)

    return docs.select(*map(of, columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus names; all of them if it names none."""
    model = learn_languages(docs, default_vocabulary_file())
    if not model.languages:
        return docs
    found = predict_languages(_packed(docs), model)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)
    return _unpacked(found.where(known), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the least id; all without words.

    Groups are formed and chosen from without the texts, which are moved only once, at the end.
    """
    names = [f"`{c}`" for c in docs.columns if c != "text"]
    row = F.struct(*names, F.md5("text").alias("text")).alias("_row")
    grouped = near_duplicate_groups(docs.select("text", row), keep_text=False).where("text_group is not null")
    grouped = materialize(grouped.select("_row", "text_group"), "text_groups")
    first = F.min(F.struct(F.col("_row.doc_id").alias("doc_id"), "_row")).alias("first")
    kept = grouped.groupBy("text_group").agg(first).select(F.col("first._row").alias("_row"), F.lit(True).alias("_kept"))
    copies = grouped.groupBy("_row").agg(F.count("*").alias("_copies")).join(kept, "_row", "left")
    # Most rows are neither left out nor repeated: only the others are joined to the texts.
    others = materialize(copies.where("_kept is null or _copies > 1").select("_row", F.col("_kept").isNotNull().alias("_kept")), "other_rows")
    marked = docs.select(F.struct("*").alias("_doc"), row).join(others, "_row", "left")
    repeated = marked.where("_kept").select("_doc").distinct()
    return marked.where("_kept is null").select("_doc").union(repeated).select("_doc.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return without_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return _unpacked(redact_secrets(_packed(docs)), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the bytes of its text that each token stands for."""
    return encode_texts(docs.select("doc_id", "text"), default_model_file(), keep_text=False).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark texts", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
