"""SentencePiece encoding that keeps the source bytes of every piece, and decoding.

A text is normalised as its model asks: at each position the longest entry of
the compiled character map is replaced, white space is trimmed, escaped and
prefixed. Normalising records which source byte each normalised byte stems from,
so a piece is projected back to the bytes of the original text.

Each different word of a batch of normalised texts is segmented once. That is exact
when no piece of the vocabulary goes on from one word to the next; for a vocabulary
that has such pieces, texts are segmented whole.

Defined results: a null text counts as an empty one, which has the end id alone;
repeated rows give repeated results; an empty table gives an empty one; columns
named like a result are replaced.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from chamberflow.llm.batches import list_array, with_text_columns
from chamberflow.session import table_path

SPACE = "▁"
#: Bytes of text encoded at once: many numbers are kept for each byte meanwhile.
SLICE_BYTES = 2_000_000
_SPACE_BYTES = SPACE.encode()

ENCODED = T.StructType(
    [
        T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
        T.StructField("piece_starts", T.ArrayType(T.IntegerType())),
        T.StructField("piece_ends", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()),
    ]
)


class CharacterMap:
    """The compiled character map of a model: a double-array trie and its replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.replacements = blob[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that begins at ``start``."""
        found = None
        at = self._child(self.units[0])
        for end in range(start, len(data)):
            at ^= data[end]
            if at >= len(self.units) or self.units[at] & 0x800000FF != data[end]:
                break
            unit = self.units[at]
            at ^= self._child(unit)
            if unit >> 8 & 1:
                found = end + 1 - start, self.units[at] & 0x7FFFFFFF
        if found is None:
            return None
        length, place = found
        return length, self.replacements[place : self.replacements.index(b"\0", place)]

    @staticmethod
    def _child(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)


class Normalizer:
    """A model's normalisation with the source byte of every normalised byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix = spec.add_dummy_prefix
        self.trim = spec.remove_extra_whitespaces

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end a source offset."""
        data = text.encode()
        source = np.arange(len(data) + 1)
        if self.map:
            data, source = self._mapped(data)
        if self.trim:
            data, source = self._trimmed(data, source)
        if not data:
            return "", source[-1:]
        if self.prefix:
            data, source = b" " + data, np.concatenate([source[:1], source])
        width = np.ones(len(source), np.int64)
        width[:-1][np.frombuffer(data, np.uint8) == 0x20] = len(_SPACE_BYTES)
        return data.replace(b" ", _SPACE_BYTES).decode(), np.repeat(source, width)

    def _mapped(self, data: bytes) -> tuple[bytes, np.ndarray]:
        out, source, at = bytearray(), [], 0
        while at < len(data):
            found = self.map.longest(data, at)
            if found is None:
                lead = data[at]
                length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                found = length, data[at : at + length]
            out += found[1]
            source += [at] * len(found[1])
            at += found[0]
        return bytes(out), np.array([*source, len(data)])

    @staticmethod
    def _trimmed(data: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        space = np.frombuffer(data, np.uint8) == 0x20
        keep = ~(space & np.concatenate([[True], space[:-1]])) if len(space) else space
        kept = np.flatnonzero(keep)
        if len(kept) and space[kept[-1]]:
            kept = kept[:-1]
        end = source[kept[-1] + 1] if len(kept) else source[-1]
        return np.frombuffer(data, np.uint8)[kept].tobytes(), np.append(source[kept], end)


class PieceEncoder:
    """Encodes texts with a model file, an end id included, and decodes them again."""

    def __init__(self, model_file: str):
        model = ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        self.decoder = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.end = self.decoder.eos_id()
        self.normalize = Normalizer(model.normalizer_spec)
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in model.pieces)
        kinds = ModelProto.SentencePiece
        sizes = [{kinds.UNKNOWN: 0, kinds.BYTE: 1}.get(p.type, len(p.piece.encode())) for p in model.pieces]
        self.piece_bytes = np.array(sizes, np.int64)
        # Words are given to this one as they stand in the normalised text.
        model.normalizer_spec.Clear()
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())

    def _words(self, data: bytes, text_starts: np.ndarray) -> np.ndarray:
        """First bytes of the parts of normalised texts that are segmented on their own."""
        starts = np.zeros(len(data) + 1, bool)
        if self.by_word:
            byte = np.frombuffer(data, np.uint8)
            space = (byte[:-2] == _SPACE_BYTES[0]) & (byte[1:-1] == _SPACE_BYTES[1]) & (byte[2:] == _SPACE_BYTES[2])
            starts[: len(space)] = space
            starts[3 : len(space)] &= ~space[:-3]
        starts[text_starts] = True
        starts[-1] = False
        return np.flatnonzero(starts)

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of pieces of each word, and the id and normalised bytes of each piece."""
        own = self.segmenter.encode(words)
        counts = np.fromiter(map(len, own), np.int64, len(own))
        ids = np.fromiter(chain.from_iterable(own), np.int32, counts.sum())
        sizes = self.piece_bytes[ids]
        first = np.cumsum(counts) - counts
        # Unknown pieces are as long as the text that they stand for.
        for word in np.unique(np.searchsorted(first, np.flatnonzero(sizes == 0), "right") - 1):
            pieces = self.segmenter.encode(words[word], out_type=str)
            sizes[first[word] : first[word] + len(pieces)] = [
                self.piece_bytes[i] or len(p.encode()) for i, p in zip(own[word], pieces, strict=True)
            ]
        return counts, ids, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of pieces of each text; id, first byte and end byte of all pieces in turn.

        The end id of a text is an empty span.
        """
        normal, sources = zip(*map(self.normalize, texts), strict=True)
        data = "".join(normal).encode()
        text_ends = np.cumsum([len(s) - 1 for s in sources])
        text_starts = np.concatenate([[0], text_ends[:-1]])
        starts = self._words(data, text_starts)
        edges = pa.array(np.append(starts, len(data)).astype(np.int32))
        words = pa.StringArray.from_buffers(len(starts), edges.buffers()[1], pa.py_buffer(data))
        known = words.dictionary_encode()
        counts, ids, sizes = self._segment(known.dictionary.to_pylist())
        first = np.cumsum(counts) - counts
        word = known.indices.to_numpy()
        count = counts[word]
        piece_ends = np.cumsum(count)
        piece = np.arange(count.sum()) + np.repeat(first[word] - piece_ends + count, count)
        before = np.concatenate([[0], piece_ends])[np.searchsorted(starts, np.append(text_starts, len(data)))]
        number = np.diff(before)
        # Source offsets of a text number one more than its bytes: the last is its end.
        text = np.repeat(np.arange(len(texts)), number)
        at = np.cumsum(sizes[piece])
        source = np.concatenate(sources)
        spans = source[at - sizes[piece] + text], source[at + text]
        end_at, length = before[1:], source[text_ends + np.arange(len(texts))]
        return (
            number + 1,
            np.insert(ids[piece], end_at, self.end),
            *(np.insert(x, end_at, length).astype(np.int32) for x in spans),
        )

    def columns(self, texts: list[str]) -> list[pa.Array]:
        number, ids, starts, ends = self.encode(texts)
        decoded = self.decoder.decode(np.split(ids, np.cumsum(number)[:-1]))
        return [*(list_array(x, number) for x in (ids, starts, ends)), pa.array(decoded, pa.string())]


def encode_texts(df: DataFrame, model_file: str, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``df``, without the text if asked, with the piece ids of each whole text, their byte spans, and the decoded text.

    ``model_file`` is a path that every executor can open.
    """
    return with_text_columns(
        df, text_col, ENCODED, lambda: PieceEncoder(model_file).columns, keep_text, SLICE_BYTES
    )


def default_model_file() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ids and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    ids = F.concat_ws(" ", F.col("piece_ids").cast("array<string>"))
    return encode_texts(docs, default_model_file(), keep_text=False).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
