"""Personal data in texts: known forms, and identifiers found by the words around them.

Addresses, card and phone numbers of a known form are found by pattern. They are the seeds of a
search for identifiers in other forms, such as customer or passport numbers: words that stand around
seeds ("call me on", "account no.") probably stand around other personal data too. All tokens
with a digit and the contexts that they occur in make up a graph, which is scored in rounds:

* a context's confidence is the share of personal data among the different tokens in it, counted
  as if it had one more other token, so that a few chance finds aren't enough. Long numbers that
  may yet turn out to be personal data count little against it;
* such a number gets the confidence of its best context if that is high, and from the next round
  on it counts as so much personal data in its other contexts.

A context is the two words before a token. An ordinary one such as "of the" stands before all sorts of words:
only contexts that personal data may follow in a good part of their documents are used. For this the
texts are read again, and those contexts counted that enough such tokens follow.

In the end, long enough numbers in contexts of high confidence are personal data.

Defined results: a null or empty text has no spans; repeated rows get repeated results, but a token
counts once for each context, however often it is repeated; an empty table gives an empty one.
Columns of any name come back in the struct ``row``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from chamberflow.llm.batches import text_slices, with_text_columns
from chamberflow.llm.shingles import shingle_sets
from chamberflow.llm.packing import packed
from chamberflow.session import materialize, table_path

KINDS = ("email", "ip", "card", "phone", "context")
#: Digits of a number that may be found by its context.
LEAST_DIGITS = 6
#: Characters before a token that its context is taken from.
NEAR = 80
#: Share of a context's documents in which personal data may follow it.
LEAST_FOLLOWED = 0.3
#: Share of personal data in a context from which on it is trusted.
LEAST_CONFIDENCE = 0.8
ROUNDS = 3
#: Weight against a context of a number that may be personal data but isn't known to be.
OPEN_WEIGHT = 0.1
#: Bits of the table that tells most uninteresting contexts from those to be counted.
FILTER_BITS = 24

# A domain is looked for first, since most words that could start an address have none.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
# Numbers can only start where a run of digits does, or tests of long runs would take square time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NO_DIGIT = re.compile(r"[^0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
_EDGES = "\"'`.,;:!?()[]{}<>*%&#$|=+-"

_SPAN = [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), *_SPAN]))
MENTIONS = T.ArrayType(
    T.StructType(
        [
            *_SPAN,
            T.StructField("token", T.StringType()),
            T.StructField("seed", T.BooleanType()),
            T.StructField("context", T.StringType()),
        ]
    )
)
SCANNED = T.StructType([T.StructField("known_spans", SPANS), T.StructField("mentions", MENTIONS)])


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and _LOCAL_END.match(text, start - 1):
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Place in :data:`KINDS`, start and end of all personal data of a known form, in this order."""
    found = [(0, *span) for span in _emails(text)] if "@" in text else []
    found += [(1, *m.span()) for m in _IP.finditer(text) if max(map(_small_number, m[0].split("."))) <= 255]
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text) if kind == 2 or "+" in text else ():
            digits = _NO_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind != 2 or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _small_number(digits: str) -> int:
    """The number, or 999 for any with more than three digits that count."""
    digits = digits.lstrip("0")
    return int(digits or 0) if len(digits) <= 3 else 999


def context_before(text: str, start: int) -> str | None:
    """The two words before a token, with A-Z in lower case; None if there are fewer."""
    words = _WORD.findall(text, max(0, start - NEAR), start)[-2:]
    return " ".join(words).encode("utf-8", "replace").lower().decode() if len(words) == 2 else None


def scan_text(text: str) -> tuple[list[dict], list[dict]]:
    """Spans of a known form, and all tokens with a digit in their contexts; seeds are whole spans."""
    known = known_spans(text)
    spans = [(start, end, True) for _, start, end in known]
    for m in _TOKEN.finditer(text):
        token = m[0].strip(_EDGES)
        start = m.start() + m[0].find(token)
        spans.append((start, start + len(token), False))
    mentions, reach = [], 0
    for start, end, seed in sorted(spans, key=lambda s: (s[0], not s[2])):
        if mentions and start < reach and seed and not mentions[-1]["seed"]:
            mentions.pop()  # a token that a known span begins in
        elif start < reach:
            continue
        reach = end
        context = context_before(text, start)
        mentions.append({"start": start, "end": end, "token": text[start:end], "seed": seed, "context": context})
    return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in known], mentions


def _scan(texts: list[str]) -> list[pa.Array]:
    found = [scan_text(t) for t in texts]
    types = [to_arrow_type(f.dataType) for f in SCANNED.fields]
    return [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), types, strict=True)]


def _may_be_found(token: Column) -> Column:
    return F.length(F.regexp_replace(token, "[^0-9]", "")) >= LEAST_DIGITS


def _context_hashes(contexts: DataFrame) -> DataFrame:
    """``contexts`` with ``hash``, that of the two words among the shingles of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [h[0] for h in shingle_sets(batch.column(0).to_pylist(), 2)]
            yield batch.append_column("hash", pa.array(np.array(hashes, np.uint64).view(np.int64)))

    return contexts.mapInArrow(run, T.StructType([*contexts.schema.fields, T.StructField("hash", T.LongType())]))


def context_documents(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """``contexts`` with ``documents``, the number of texts that hold each context."""
    hashed = materialize(_context_hashes(contexts), "context_hashes")
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")
    words = hashed.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)  # so many words at most, 2 MB
    for row in words:
        table[row["word"]] = row["bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = [h[wanted[h >> np.uint64(64 - FILTER_BITS)]] for h in shingle_sets(rows.column(0).to_pylist(), 2)]
                hashes, count = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "n": count})

    counts = texts.select("text").where("text is not null").mapInArrow(run, "hash long, n long")
    return hashed.join(counts.groupBy("hash").agg(F.sum("n").alias("documents")), "hash").drop("hash")


def context_graph(texts: DataFrame, mentions: DataFrame, least: float = LEAST_CONFIDENCE) -> DataFrame:
    """Different ``token``s of each usable ``context``: whether they are a ``seed`` or still ``open``.

    ``mentions`` has ``number``, that of the text, ``token``, ``seed`` and ``context``.
    """
    known = mentions.where("context is not null")
    edges = known.groupBy("context", "token").agg(F.max("seed").alias("seed"))
    edges = materialize(edges.withColumn("open", ~F.col("seed") & _may_be_found(F.col("token"))), "context_graph")
    # With fewer tokens than this a context can't reach the least confidence.
    enough = edges.groupBy("context").agg(F.count_if(F.col("seed") | F.col("open")).alias("tokens"))
    enough = enough.where(F.col("tokens") >= least * (F.col("tokens") + 1)).select("context")
    followed = (
        known.where(F.col("seed") | _may_be_found(F.col("token")))
        .join(enough, "context", "left_semi")
        .select("context", "number")
        .distinct()
        .groupBy("context")
        .agg(F.count("*").alias("followed"))
    )
    usable = context_documents(texts, followed).where(F.col("followed") >= LEAST_FOLLOWED * F.col("documents"))
    return materialize(edges.join(usable, "context", "left_semi"), "usable_contexts")


def trusted_contexts(edges: DataFrame, rounds: int = ROUNDS, least: float = LEAST_CONFIDENCE) -> DataFrame:
    """``context`` and ``confidence`` of the contexts in a graph that personal data is found by."""
    found = edges.select("token", F.lit(0.0).alias("score")).limit(0)
    for last in range(rounds):
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))
        weight = F.when(F.col("open"), F.greatest(score, F.lit(OPEN_WEIGHT))).otherwise(1.0)
        trusted = (
            edges.join(found, "token", "left")
            .groupBy("context")
            .agg((F.sum(score) / (F.sum(weight) + 1)).alias("confidence"))
            .where(F.col("confidence") >= least)
        )
        trusted = materialize(trusted, "trusted_contexts")
        if last < rounds - 1:
            scored = edges.where("open").join(trusted, "context")
            found = materialize(scored.groupBy("token").agg(F.max("confidence").alias("score")), "found_tokens")
            if found.isEmpty():  # further rounds would change nothing
                break
    return trusted


def find_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``row``, ``known_spans`` and ``all_spans``: kind, start and end in code points.

    Spans come by kind, then start; those found by their context are of the kind ``context``.
    """
    texts = packed(df, text_col)
    scanned = with_text_columns(texts, "text", SCANNED, lambda: _scan, keep_text=False)
    scanned = materialize(scanned.withColumn("number", F.monotonically_increasing_id()), "personal_data_scan")
    mentions = scanned.select("number", F.inline("mentions"))
    candidates = mentions.where(~F.col("seed") & _may_be_found(F.col("token")))
    found = (
        candidates.join(trusted_contexts(context_graph(texts, mentions)), "context", "left_semi")
        .groupBy("number")
        .agg(F.array_sort(F.collect_set(F.struct(F.lit(KINDS[-1]).alias("kind"), "start", "end"))).alias("found_spans"))
    )
    every = F.concat("known_spans", F.coalesce("found_spans", F.array().cast(SPANS)))
    return scanned.join(found, "number", "left").select("row", "known_spans", every.alias("all_spans"))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the spans of a known form and all spans of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long")

    return find_personal_data(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:-1]],
        F.sha2(spans_text("known_spans"), 256).alias("base_sha256"),
        spans_text("all_spans").alias("spans"),
    )
