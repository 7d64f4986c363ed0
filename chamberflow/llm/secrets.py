"""Secrets in texts: known credential forms, and tokens that pass tests of randomness.

Credentials of a known form (a value assigned to a password-like name, an access key,
a long hexadecimal number) are found by pattern. Any other long token is tested, and of a
token with ``=`` inside, such as name=value, each side. Where no alphabet holds all characters,
as in many urls, the parts between ``/`` and ``+`` and those between ``-`` and ``_`` are tested:

* its encoding is the smallest usual alphabet that holds all its characters;
* a runs test and a lag-1 serial correlation must not contradict a random order;
* its chi-squared distance from a uniform use of the alphabet must be smaller than
  written text of that length would show. The chance of so small a distance under
  written text is the token's p-value.

Longer tokens give stronger evidence, so false discoveries are controlled within
classes of length, by the Benjamini-Hochberg rule over the tokens of all texts.

Defined results: a null or empty text has no spans; repeated rows give repeated results;
an empty table gives an empty one; columns named like a result are replaced.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from chamberflow.llm.batches import with_text_columns
from chamberflow.llm.packing import packed, unpacked
from chamberflow.session import materialize, table_path

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 12, 18, 16

#: Shortest token that is tested for randomness.
LEAST_TOKEN = 20
#: Share of false discoveries accepted in each class of length.
FALSE_DISCOVERIES = 0.01
#: A token whose order is less likely than this in random data isn't random.
LEAST_ORDER_P = 0.001
#: Chance that two letters of written text are equal.
TEXT_COLLISION = 0.065
#: The same for two characters of an ordinary number.
NUMBER_COLLISION = 0.1
#: Evidence is counted in tenths of a power of ten, up to this many.
MOST_EVIDENCE = 300

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from the smallest to the largest, each with its symbols in their usual order.
ALPHABETS = (
    _DIGITS,
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
)

#: What stands between equals signs; at a token's end they are padding.
_SIDE = re.compile(r"[^=]+(?:=+\Z)?")
#: Each of the two largest alphabets lacks one of these pairs; a text with both is in no alphabet.
_SEPARATORS = (re.compile(r"[+/]"), re.compile(r"[_-]"))
_PARTS = (re.compile(r"[^+/]+"), re.compile(r"[^_-]+"))

_SPAN = [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), *_SPAN]))
_TESTED = T.ArrayType(
    T.StructType(
        [*_SPAN, T.StructField("size_class", T.IntegerType()), T.StructField("evidence", T.IntegerType())]
    )
)
SCANNED = T.StructType([T.StructField("known_spans", SPANS), T.StructField("tested_tokens", _TESTED)])


def order_p(symbols: np.ndarray, alphabet: int) -> float:
    """The smaller p-value of a runs test and a lag-1 serial correlation."""
    n = len(symbols)
    high = symbols * 2 >= alphabet
    above, below = int(high.sum()), int(n - high.sum())
    if not above or not below:
        return 0.0
    runs = 1 + int(np.count_nonzero(high[1:] != high[:-1]))
    mean = 1 + 2 * above * below / n
    spread = math.sqrt((mean - 1) * max(mean - 2, 1e-9) / (n - 1))
    centred = symbols - symbols.mean()
    power = float(centred @ centred)
    correlation = float(centred[1:] @ centred[:-1]) / power if power else 1.0
    z = max(abs(runs - mean) / spread, abs(correlation) * math.sqrt(n))
    return math.erfc(z / math.sqrt(2))


def randomness(token: str) -> int:
    """Evidence that a token is random, in tenths of a power of ten; 0 for none."""
    token = token.rstrip("=")
    alphabet = next((a for a in ALPHABETS if not set(token) - set(a)), None)
    if alphabet is None or len(token) < 2:
        return 0
    size, n = len(alphabet), len(token)
    symbols = np.fromiter(map(alphabet.index, token), float, n)
    if order_p(symbols, size) < LEAST_ORDER_P:
        return 0
    distance = size / n * float((np.bincount(symbols.astype(int)) ** 2).sum()) - n
    shift = n * (size * (NUMBER_COLLISION if size <= 16 else TEXT_COLLISION) - 1)
    if shift <= 0:  # decimal digits: an ordinary number looks as random
        return 0
    mean, spread = size - 1 + shift, math.sqrt(2 * (size - 1) + 4 * shift)
    p = math.erfc((mean - distance) / spread / math.sqrt(2)) / 2
    return min(MOST_EVIDENCE, int(-10 * math.log10(max(p, 1e-300))))


def tested_parts(token: str) -> list[tuple[int, int, int]]:
    """Start, end and evidence of what is tested in a token; of parts that overlap the one most random for its length."""
    found = set()
    for side in _SIDE.finditer(token):
        mixed = all(separators.search(side[0]) for separators in _SEPARATORS)
        parts = (m for p in _PARTS for m in p.finditer(token, *side.span())) if mixed else (side,)
        found.update(m.span() for m in parts if m.end() - m.start() >= LEAST_TOKEN)
    taken, kept = bytearray(len(token)), []
    for evidence, start, end in sorted(((randomness(token[a:b]), a, b) for a, b in found), key=lambda x: (-x[0] / (x[2] - x[1]), x)):
        if taken.find(1, start, end) < 0:
            taken[start:end] = b"\1" * (end - start)
            kept.append((start, end, evidence))
    return sorted(kept)


def _runs(inside: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of each unbroken run of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist(), strict=True))


def _members(characters: str) -> np.ndarray:
    table = np.zeros(129, bool)
    table[[ord(c) for c in characters]] = True
    return table


_HEX = _members(_DIGITS + "abcdef")
_TOKEN = _members(_DIGITS + _LOWER + _UPPER + "+/_=-")


def scan_text(text: str, hex_runs: list[tuple[int, int]], tokens: list[tuple[int, int]]) -> tuple[list, list]:
    """Spans of known forms, sorted, and the tested tokens that none of them touches."""
    known = [(start, KINDS.index("hex"), end) for start, end in hex_runs]
    if "AKIA" in text:
        found = (m.span() for m in ACCESS_KEY.finditer(text))
        known += [(a, KINDS.index("access"), b) for a, b in found if b - a >= LEAST_ACCESS]
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found = (m for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED)
        known += [(m.start(), KINDS.index("assign"), m.end()) for m in found]
    known.sort()
    starts = [start for start, _, _ in known]
    reach = [0, *accumulate((end for _, _, end in known), max)]
    tested = []
    for first, last in tokens:
        for a, b, evidence in tested_parts(text[first:last]):
            start, end = first + a, first + b
            if reach[bisect_left(starts, end)] <= start:
                size_class = (end - start).bit_length()
                tested.append({"start": start, "end": end, "size_class": size_class, "evidence": evidence})
    return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in known], tested


def _scan(texts: list[str]) -> list[pa.Array]:
    points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.minimum(points, 128)
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    by_text: list[tuple[list, list]] = [([], []) for _ in texts]
    for which, (table, least) in enumerate(((_HEX, LEAST_HEX), (_TOKEN, LEAST_TOKEN))):
        spans = _runs(table[points], least)
        for (start, end), i in zip(spans, np.searchsorted(first, [s for s, _ in spans], "right") - 1, strict=True):
            by_text[i][which].append((int(start - first[i]), int(end - first[i])))
    found = [scan_text(t, *spans) for t, spans in zip(texts, by_text, strict=True)]
    types = [to_arrow_type(f.dataType) for f in SCANNED.fields]
    return [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), types, strict=True)]


def evidence_needed(scanned: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each class of length the least evidence that counts as a discovery."""
    token = F.explode("tested_tokens").alias("t")
    counts = scanned.select(token).groupBy("t.size_class", "t.evidence").agg(F.count("*").alias("n"))
    stronger = Window.partitionBy("size_class").orderBy(F.desc("evidence"))
    rows = (
        counts.withColumn("found", F.sum("n").over(stronger))
        .withColumn("tested", F.sum("n").over(Window.partitionBy("size_class")))
        .where(
            (F.col("evidence") > 0)
            & (F.pow(F.lit(10.0), -F.col("evidence") / 10) * F.col("tested") <= false_discoveries * F.col("found"))
        )
        .groupBy("size_class")
        .agg(F.min("evidence").alias("least"))
    )
    return {r["size_class"]: r["least"] for r in rows.collect()}  # a row for each bit length


def find_secrets(df: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``df``, without the text if asked, with ``known_spans`` and ``secret_spans``: kind, start and end in code points.

    ``secret_spans`` holds the known spans and those of tokens found to be random, by
    start and then kind.
    """
    texts = packed(df, text_col)
    scanned = materialize(with_text_columns(texts, "text", SCANNED, lambda: _scan, keep_text), "secret_scan")
    least = evidence_needed(scanned)
    needed = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else None

    def discovered(token: Column) -> Column:
        return token["evidence"] >= needed[token["size_class"]] if least else F.lit(False)

    random_spans = F.transform(
        F.filter("tested_tokens", discovered),
        lambda t: F.struct(F.lit("random").alias("kind"), t["start"].alias("start"), t["end"].alias("end")),
    )
    by_start = F.transform(
        F.concat("known_spans", random_spans),
        lambda s: F.struct(
            s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"]
        ),
    )
    spans = F.transform(F.array_sort(by_start), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    found = scanned.withColumn("secret_spans", spans)
    return unpacked(found, df.columns, text_col, ["known_spans", "secret_spans"], keep_text)


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def redact_secrets(df: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``df`` with every found secret replaced by ``mask``; other texts stay as they are."""
    text = F.col("text")

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mask)))
            .otherwise(done["text"])
            .alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    rest = F.lit(2**31 - 1)
    cleaned = F.aggregate(
        "secret_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        step,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, rest)),
    )
    found = find_secrets(packed(df, text_col))
    masked = found.withColumn("text", F.when(F.size("secret_spans") > 0, cleaned).otherwise(text))
    return unpacked(masked, df.columns, text_col, [])


def document_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the known spans and all spans of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_secrets(docs, keep_text=False)

    def count(kind: str) -> Column:
        return F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(spans_text("known_spans"), 256).alias("base_sha256"),
        spans_text("secret_spans").alias("spans"),
    )
