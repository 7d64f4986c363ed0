"""Allows or blocks web pages by their url: listed rules first, a trained model for the rest.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled urls.

Defined results: a null url, or one without ``://``, has an empty host and path, fits no
rule and is allowed; repeated rows give repeated results; an empty table gives an empty
one; columns named like a result are replaced; of rules of equal length the one that is
listed first holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflow.llm.packing import packed, unpacked
from chamberflow.session import table_path

#: Rules as verdict and url prefix; a host stands for its subdomains too.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Words in hosts and paths of unwanted pages, and of ordinary ones, that the labelled urls
#: are made up from.
UNWANTED = (
    "casino win bet bets jackpot poker slots pills viagra pharmacy cheap replica loans payday adult "
    "porn xxx sex escort spam farm links ads track tracker click popup warez crack free-money"
).split()
ORDINARY = (
    "news city weather library school garden music science history museum travel recipes sport "
    "health forum wiki blog docs university law books art film nature radio house river market"
).split()

NGRAM = 4
FEATURES = 1 << 14
#: A page that no rule judges is blocked if that is at least twice as likely as not.
BLOCK_CHANCE = 2 / 3


def with_url_parts(df: DataFrame, url_col: str = "url") -> DataFrame:
    """``df`` with the host, its letters A-Z lower-cased, and the path of the url."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return df.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()),
            "path": F.regexp_extract(url, parts, 2),
        }
    )


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Verdict and rule of the longest rule that fits ``host`` and ``path``, else null.

    The rules become one expression; the list is meant to be short.
    """
    fits = F.lit(None)
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        outcome = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits = F.when(own & F.col("path").startswith(slash + path), outcome).otherwise(fits)
    return fits


def _ngrams(df: DataFrame) -> DataFrame:
    """``df`` with the character n-grams of host and path, each marked with its part."""

    def of(part: str) -> Column:
        text = F.concat(F.lit("^"), F.regexp_replace(part, "[0-9]+", "0"), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - NGRAM + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(f"{part}:"), F.substring(text, i, F.lit(NGRAM))))

    return df.withColumn("ngrams", F.concat(of("host"), of("path")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table: made-up urls with unwanted or ordinary words in host or path.

    Each word is joined with others of its kind. Ordinary urls are five times as many, so
    that a url of unknown words is allowed.
    """
    rows = []
    for label, words, others in ((1.0, UNWANTED, 2), (0.0, ORDINARY, 10)):
        for n in range(len(words) * others):
            i, step = n % len(words), n // len(words) + 1
            word, other, ending = words[i], words[(i + step) % len(words)], ("com", "org", "net")[n % 3]
            before, lang = ("www.", "blog.", "m.", "")[n % 4], ("en", "de", "fr", "es")[n // 2 % 4]
            rows += [
                (f"https://{before}{word}-{other}.example.{ending}/{lang}/{n}", label),
                (f"http://{before}{word}{other}.example.{ending}/{lang}/{n}.html", label),
                (f"https://{before}{word}.{ending}/{other}/{n}/", label),
            ]
    return spark.createDataFrame(rows, "url string, label double")


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """A classifier of urls, from rows with a url and a label: 1 to block, 0 to allow."""
    stages = [
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.001, maxIter=50, standardization=False),
    ]
    return Pipeline(stages=stages).fit(_ngrams(with_url_parts(labelled)))


def judge_urls(
    df: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url"
) -> DataFrame:
    """``df`` with host, path, the rule that fits, the verdict, and the model's chance of a block."""
    parts = with_url_parts(packed(df, url_col), "text")
    scored = model.transform(_ngrams(parts)).withColumn("block_chance", vector_to_array("probability")[1])
    fits = matching_rule(rules)
    judged = F.when((F.col("host") != "") & (F.col("block_chance") >= BLOCK_CHANCE), "block").otherwise("allow")
    found = scored.withColumns({"rule": fits["rule"], "verdict": F.coalesce(fits["verdict"], judged)})
    return unpacked(found, df.columns, url_col, ["host", "path", "rule", "verdict", "block_chance"])


def page_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    model = train_url_model(labelled_urls(spark))
    return judge_urls(pages, model).select("page_id", "host", "path", "rule", "verdict", "block_chance")
