"""Hashed shingles of words of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's different runs of so many words.

    Words are what stands between ASCII white space; letters A-Z count as lower case. A text
    of fewer words has one shingle, all of them; one without words has none.
    """
    parts = [t.encode("utf-8", "replace").lower() for t in texts]
    data = b"\n".join([*parts, b""])
    space = np.concatenate([[True], _SPACE[np.frombuffer(data, np.uint8)]])
    edges = np.flatnonzero(space[1:] != space[:-1]).astype(np.int32)  # a word, white space, a word...
    starts = edges[::2]
    runs = pa.BinaryArray.from_buffers(
        pa.binary(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges), pa.py_buffer(data)]
    ).dictionary_encode()
    known = [xxhash.xxh3_64_intdigest(w) for w in runs.dictionary.to_pylist()]
    word = _mixed(np.array(known, np.uint64)[runs.indices.to_numpy()[::2]])
    whole = word.copy()
    for k in range(1, min(words, len(word))):
        whole[: len(word) - k] = _mixed(whole[: len(word) - k] * _ODD + word[k:])
    ends = np.cumsum([len(p) + 1 for p in parts])
    first = np.searchsorted(starts, np.concatenate([[0], ends]))
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= words:
            yield np.unique(whole[start : end - words + 1])
        elif end > start:
            yield np.array([xxhash.xxh3_64_intdigest(word[start:end].tobytes())], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
