"""Language of whole texts, from unigram models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word
can be cut into pieces in many ways; a forward pass adds up the probabilities of all of
them. The probabilities are learnt by expectation maximisation: the expected number of
times that each piece is used, over all segmentations of the words seen.

Defined results: a text without a letter (null and empty ones too) gets ``und`` and the
score 0; equal texts get equal results; in an empty table nothing is learnt and nothing
returned; languages that tie are taken in alphabetical order; columns named like a
result are replaced. Letters are those of any script; digits, also those such as ² and Ⅳ, aren't.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chamberflow.llm.batches import with_text_columns
from chamberflow.session import table_path

UNDETERMINED = "und"
#: Letters that are scored at once; longer words are scored stretch by stretch.
STRETCH = 24
#: Different words that are scored at once.
WORD_BLOCK = 8_192
#: Expected number of texts of each language that a model is learnt from, at most.
TRAINING_TEXTS = 1_000
ROUNDS = 4
#: Uses that every piece is granted beforehand, so that none is impossible.
PRIOR_USES = 0.02
#: Chance of a letter outside the vocabulary.
UNKNOWN_LETTER = 1e-7

_WORDS = re.compile(r"[^\W\d_]+")
RESULT = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    words = _WORDS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()  # without numerals such as ²


class Pieces:
    """The letter sequences of a vocabulary, and where they occur in words."""

    def __init__(self, vocabulary: list[str]):
        found = sorted({p for p in vocabulary if 0 < len(p) <= STRETCH}, key=lambda p: (len(p), p))
        self.count = len(found)
        self.longest = max(map(len, found), default=1)
        keys = self._keys(found)
        self.numbers, self.hashes = [], []
        for length in range(1, self.longest + 1):
            own = np.flatnonzero([len(p) == length for p in found])
            hashes = keys[length - 1][own, 0]
            order = np.argsort(hashes)
            self.hashes.append(hashes[order])
            self.numbers.append(own[order])

    def _keys(self, words: list[str]) -> list[np.ndarray]:
        """For each length, the hash of the letters from each position on."""
        width = max(map(len, words), default=1)
        points = np.zeros((len(words), width), np.uint64)
        letters = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
        points[:] = letters
        factor, mixed, keys = np.uint64(0x9E3779B97F4A7C15), points + np.uint64(1), []
        keys.append(mixed)
        for length in range(2, min(self.longest, width) + 1):
            tail = np.zeros_like(points)
            tail[:, : width - length + 1] = points[:, length - 1 :] + np.uint64(1)
            mixed = (mixed ^ mixed >> np.uint64(29)) * factor + tail
            keys.append(mixed)
        return keys

    def within(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece at each (length, word, first letter), or the count of pieces if none; word lengths."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max())
        found = np.full((self.longest, len(words), width), self.count, np.int32)
        for row, keys in enumerate(self._keys(words)[:width]):
            hashes, numbers = self.hashes[row], self.numbers[row]
            if not len(hashes):
                continue
            inside = np.arange(width) + row < sizes[:, None]
            wanted = keys[inside]
            at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            found[row][inside] = np.where(hashes[at] == wanted, numbers[at], self.count)
        return found, sizes


def _chance(chances: np.ndarray, piece: np.ndarray, length: int) -> np.ndarray:
    chance = chances[piece]
    return np.maximum(chance, UNKNOWN_LETTER) if length == 1 else chance


def forward(found: np.ndarray, sizes: np.ndarray, chances: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
    """Chance of each word's first 0, 1, 2... letters, summed over all segmentations.

    Words come longest first. ``chances`` has a row for each piece and a last one of
    zeros; a column for each language. ``known`` has the first results, if there are any.
    """
    lengths, words, width = found.shape
    total = np.zeros((width + 1, words, chances.shape[1]))
    start = 1 if known is None else len(known)
    total[:start] = 1 if known is None else known
    for end in range(start, width + 1):
        n = np.searchsorted(-sizes, -end, "right")  # words with so many letters
        for length in range(1, min(lengths, end) + 1):
            piece = found[length - 1, :n, end - length]
            total[end, :n] += total[end - length, :n] * _chance(chances, piece, length)
    return total


def log_chances(pieces: Pieces, words: list[str], chances: np.ndarray) -> np.ndarray:
    """Logarithm of each word's chance in each language; words come longest first.

    Pieces may reach from one stretch of letters into the next, so the results for the last letters
    of a stretch are carried over, scaled to keep them from vanishing.
    """
    overlap = pieces.longest - 1
    logs, known, lead = np.zeros((len(words), chances.shape[1])), None, 0
    for start in range(0, len(words[0]), STRETCH):
        words = [w for w in words if len(w) > start]
        found, sizes = pieces.within([w[start - lead : start + STRETCH] for w in words])
        total = forward(found, sizes, chances, None if known is None else known[:, : len(words)])
        going = sum(len(w) > start + STRETCH for w in words)
        ended = np.arange(going, len(words))
        logs[ended] += np.log(np.maximum(total[sizes[ended], ended], 1e-300))
        lead = min(overlap, start + STRETCH)
        known = total[len(total) - 1 - lead :, :going]
        scale = np.maximum(known.max(0), 1e-300)
        known = known / scale
        logs[:going] += np.log(scale)
    return logs


def expected_uses(found: np.ndarray, sizes: np.ndarray, times: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``times`` of each word, over all segmentations."""
    lengths, words, width = found.shape
    before = forward(found, sizes, chances[:, None])[:, :, 0]
    after = np.zeros((width + 1, words))
    after[sizes, np.arange(words)] = 1
    uses = np.zeros(len(chances))
    whole = times / before[sizes, np.arange(words)]
    for start in range(width - 1, -1, -1):
        for length in range(1, min(lengths, width - start) + 1):
            n = np.searchsorted(-sizes, -(start + length), "right")
            piece = found[length - 1, :n, start]
            rest = _chance(chances, piece, length) * after[start + length, :n]
            after[start, :n] += rest
            uses += np.bincount(piece, whole[:n] * before[start, :n] * rest, len(chances))
    uses[-1] = 0
    return uses


@dataclass
class LanguageModel:
    """Piece probabilities of some languages."""

    languages: list[str]
    vocabulary: list[str]
    chances: np.ndarray

    def scorer(self):
        """A function from texts to the most likely language and its share of the likelihood."""
        pieces = Pieces(self.vocabulary)

        def score(texts: list[str]) -> list[pa.Array]:
            words = [words_of(t) for t in texts]
            counts = np.array([len(w) for w in words])
            labels, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if counts.any() and self.languages:
                known = pa.array([w for own in words for w in own]).dictionary_encode()
                different = np.array(known.dictionary.to_pylist(), object)
                order = np.argsort([-len(w) for w in different], kind="stable")
                logs = np.empty((len(order), len(self.languages)))
                for start in range(0, len(order), WORD_BLOCK):
                    block = order[start : start + WORD_BLOCK]
                    logs[block] = log_chances(pieces, different[block].tolist(), self.chances)
                logs = logs[known.indices.to_numpy()]
                has = np.flatnonzero(counts)
                first = (np.cumsum(counts) - counts)[has]
                total = np.add.reduceat(logs, first)
                best = total.argmax(1)
                labels[has] = np.array(self.languages, object)[best]
                scores[has] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            return [pa.array(labels.tolist(), pa.string()), pa.array(scores)]

        return score


def public_vocabulary(model_file: str) -> list[str]:
    """Lower-case letter sequences in a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).strip("▁").lower() for i in range(model.vocab_size()))
    return sorted({p for p in pieces if p.isalpha()})


def learn_languages(
    labelled: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang", texts: int = TRAINING_TEXTS
) -> LanguageModel:
    """Piece probabilities of each language of ``labelled``, one task for each language.

    Of a language with more than ``texts`` rows a share is taken by a hash of the text,
    about ``texts`` of them; repeated texts count once.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], np.zeros((1, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    vocabulary = public_vocabulary(model_file)

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        pieces = Pieces(vocabulary)
        words = (w for t in group["text"] for w in words_of(t))
        stretches = [w[i : i + STRETCH] for w in words for i in range(0, len(w), STRETCH)]
        seen = pd.Series(stretches, dtype=object).value_counts()
        chances = np.full(pieces.count + 1, 1 / pieces.count)
        chances[-1] = 0
        if len(seen):
            seen = seen.sort_index(key=lambda words: -words.str.len())
            found, sizes = pieces.within(list(seen.index))
            for _ in range(ROUNDS):
                uses = expected_uses(found, sizes, seen.to_numpy(float), chances)
                uses[:-1] += PRIOR_USES
                chances = uses / uses.sum()
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "chances": [chances]})

    models = (
        rows.where(place < share[F.col("lang")])
        .distinct()
        .groupBy("lang")
        .applyInPandas(learn, "lang string, chances array<double>")
        .orderBy("lang")
        .collect()
    )  # a row for each language
    return LanguageModel(
        [m["lang"] for m in models], vocabulary, np.array([m["chances"] for m in models]).reshape(len(models), -1).T
    )


def predict_languages(df: DataFrame, model: LanguageModel, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, its share of the likelihood of all languages."""
    return with_text_columns(df, text_col, RESULT, model.scorer, keep_text)


def default_vocabulary_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(id_col: str = "doc_id"):
    """A fifth of the documents, by a checksum of the id, that no model is learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = learn_languages(docs.where(~held_out()), default_vocabulary_file())
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predict_languages(rows, model, keep_text=False)
