"""Columns computed in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at once in a Python worker; one longer text is handled alone.
SLICE_BYTES = 4_000_000

_TEXT = "__text_to_read"

TextFunction = Callable[[list[str]], list[pa.Array]]


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of a batch with about ``size`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    outputs: T.StructType,
    prepare: Callable[[], TextFunction],
    keep_text: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns ``outputs``, computed from whole texts in Python workers.

    ``prepare()`` runs once per task and returns a function from a list of texts
    to one Arrow array per output column. A null text is passed as an empty one.
    Columns of ``df`` that have a name of ``outputs`` are replaced; the text column is
    left out unless ``keep_text``.
    """
    new = {f.name.lower() for f in outputs.fields} | ({text_col.lower()} if not keep_text else set())
    kept = [c for c in df.columns if c.lower() not in new]
    read = text_col if text_col in kept else _TEXT  # a text that is kept is sent to Python only once
    extra = [F.col(f"`{text_col}`").alias(_TEXT)] if read == _TEXT else []
    source = df.select(*[F.col(f"`{c}`") for c in kept], *extra)
    schema = T.StructType([*df.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, *outputs.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for rows in text_slices(batch, read, slice_bytes):
                texts = [t or "" for t in rows.column(read).to_pylist()]
                arrays = function(texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(i) for i in range(len(kept))] + arrays, names=schema.fieldNames()
                )

    return source.mapInArrow(run, schema)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
