"""Quality grades of texts from an ordinal cumulative-link regression.

Grades are ordered classes. The chance that a text's grade is above a threshold is a
logistic function of one weighted sum over its hashed words, less that threshold: the
weights are shared, the thresholds are ordered. From the chances follow the expected
grade and the chance of at least a wanted grade, by which texts are selected.

Defined results: a null or empty text has no words, is graded by the thresholds alone, and
is not selected; repeated rows give repeated results, repeated ratings count once; without
ratings every grade is equally likely; an empty table gives an empty one; columns named
like a result are replaced.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.llm.batches import with_text_columns
from chamberflow.session import table_path

#: Hashed words that have a weight.
FEATURES = 1 << 17
#: Expected number of rated texts that the weights are learnt from, at most.
TRAINING_TEXTS = 16_000
STEPS = 40
#: Weight of the squared weights in what is minimised.
SHRINKAGE = 1e-4
#: A text is selected if the wanted grade is at least this likely.
LEAST_CHANCE = 0.5

#: Grades of a document.
HARMFUL, POOR, GOOD = 0, 1, 2

_TOKENS = re.compile(r"[^\W_]+|[^\w\s]+|_+")
RESULT = T.StructType(
    [T.StructField("expected_grade", T.DoubleType()), T.StructField("wanted_chance", T.DoubleType())]
)


def hashed_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each text's different words and signs in turn, and their count.

    One more feature of a text says how varied its words are.
    """
    tokens = []
    for text in texts:
        found = _TOKENS.findall(text.lower())
        different = set(found)
        if found:
            different.add(f"varied {round(20 * math.log(len(different) + 1) / math.log(len(found) + 1))}")
        tokens.append(different)
    counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
    known = pa.array([t for own in tokens for t in own], pa.string()).dictionary_encode()
    numbers = [zlib.crc32(t.encode("utf-8", "replace")) % FEATURES for t in known.dictionary.to_pylist()]
    return np.array(numbers, np.int64)[known.indices.to_numpy()], counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class GradeModel:
    """A weight for each hashed word, and the threshold of each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: list[str]) -> np.ndarray:
        """For each text the chance of a grade above each threshold."""
        features, counts = hashed_tokens(texts)
        return _sigmoid(_sums(self.weights, features, counts)[:, None] - self.thresholds)


def _sums(weights: np.ndarray, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weighted sum of each text."""
    total = np.concatenate([[0], np.cumsum(weights[features])])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], state: np.ndarray) -> np.ndarray:
    """Minimum of a smooth function that returns its value and slope, by limited-memory BFGS."""
    value, slope = loss(state)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(STEPS):
        way, kept = -slope, []
        for move, turn in reversed(moves):
            kept.append(move @ way / (move @ turn))
            way = way - kept[-1] * turn
        if moves:
            way = way * (moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1]))
        for (move, turn), part in zip(moves, reversed(kept), strict=True):
            way = way + move * (part - turn @ way / (move @ turn))
        size = 1.0 if moves else 1 / max(np.abs(slope).sum(), 1e-9)
        while (found := loss(state + size * way))[0] > value + 1e-4 * size * (slope @ way) and size > 1e-8:
            size /= 2
        move, turn = size * way, found[1] - slope
        if found[0] >= value - 1e-9 * abs(value):
            break
        state, value, slope = state + move, *found
        if move @ turn > 1e-12:
            moves = [*moves[-9:], (move, turn)]
    return state


def fit_grades(texts: list[str], grades: np.ndarray, count: int) -> GradeModel:
    """Maximise the likelihood of the ratings, grades 0 to ``count`` - 1, less a penalty on weights."""
    features, counts = hashed_tokens(texts)
    share = np.array([(grades > k).mean() for k in range(count - 1)]).clip(0.001, 0.999)
    start, split = np.log(1 / share - 1), count - 1

    def thresholds_of(state: np.ndarray) -> np.ndarray:
        """From the first threshold and the logarithms of the gaps to the next ones."""
        return state[0] + np.concatenate([[0], np.cumsum(np.exp(state[1:split]))])

    def loss(state: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds = np.concatenate([[-np.inf], thresholds_of(state), [np.inf]])
        weights = state[split:]
        score = _sums(weights, features, counts)
        at_least, above = _sigmoid(score - thresholds[grades]), _sigmoid(score - thresholds[grades + 1])
        at_least[grades == 0], above[grades == split] = 1, 0
        likely = np.maximum(at_least - above, 1e-12)
        lower, upper = at_least * (1 - at_least) / likely, above * (1 - above) / likely
        by_threshold = (np.bincount(grades, -lower, count + 1) + np.bincount(grades + 1, upper, count + 1))[1:-1]
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        by_gap[1:] *= np.exp(state[1:split])
        by_weight = np.bincount(features, np.repeat(1 - at_least - above, counts), FEATURES)
        slope = -np.concatenate([by_gap, by_weight]) / len(texts)
        slope[split:] += SHRINKAGE * weights
        return -np.log(likely).mean() + SHRINKAGE / 2 * (weights @ weights), slope

    first = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 0.01)), np.zeros(FEATURES)])
    state = minimise(loss, first)
    return GradeModel(state[split:], thresholds_of(state))


def learn_grades(rated: DataFrame, grades: int, text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Fit a model to rated texts in one task; their number must be bounded by the caller."""

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        model = fit_grades(rows["text"].tolist(), rows["grade"].to_numpy(), grades)
        return pd.DataFrame({"weights": [model.weights], "thresholds": [model.thresholds]})

    rows = rated.select(F.col(text_col).alias("text"), F.col(grade_col).cast("long").alias("grade")).dropna()
    fitted = rows.groupBy().applyInPandas(learn, "weights array<double>, thresholds array<double>")
    for row in fitted.collect():
        return GradeModel(np.array(row["weights"]), np.array(row["thresholds"]))
    return GradeModel(np.zeros(FEATURES), np.log(np.arange(1, grades) / np.arange(grades - 1, 0, -1)))


def grade_texts(
    df: DataFrame, model: GradeModel, wanted: int, text_col: str = "text", keep_text: bool = True
) -> DataFrame:
    """``df`` with ``expected_grade``, and ``wanted_chance`` of a grade of at least ``wanted``."""

    def grade(texts: list[str]) -> list[pa.Array]:
        above = model.chances(texts)
        return [pa.array(above.sum(1)), pa.array(above[:, wanted - 1])]

    return with_text_columns(df, text_col, RESULT, lambda: grade, keep_text)


def rated_documents(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """Texts with a grade from their labels, about ``texts`` of them, taken by a hash of the id."""
    grade = F.when(F.col("toxic") == 1, HARMFUL).when(F.col("quality") == 0, POOR).otherwise(GOOD)
    rated = labels.where("doc_id is not null and quality is not null and toxic is not null")
    rated = rated.select("doc_id", grade.alias("grade")).distinct()
    share = min(1.0, texts / max(rated.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    found = docs.select("doc_id", "text").join(F.broadcast(rated.where(place < share)), "doc_id")
    return found.dropDuplicates(["doc_id", "grade"])


def selected_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are likely good, with their expected grade and that chance."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = learn_grades(rated_documents(docs, labels), grades=GOOD + 1)
    graded = grade_texts(docs.where("text != ''"), model, wanted=GOOD, keep_text=False)
    return graded.where(F.col("wanted_chance") >= LEAST_CHANCE)
