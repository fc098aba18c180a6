"""Helpers for operators that read whole texts in Arrow batches.

Texts reach Python as UTF-8 bytes.  ``bytes.split`` and ``bytes.strip`` treat
exactly the six ASCII white-space characters as space, and ``bytes.lower``
changes only A-Z, so words and keys do not depend on Unicode tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows are handed to an operator in slices of about this many bytes, so that its
# working arrays stay small whatever the batch size; one long text is a slice.
SLICE_BYTES = 4 << 20

Texts = Sequence[bytes | None]


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Consecutive row slices of ``batch`` with their texts as bytes."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
    start, held = 0, 0
    for row, length in enumerate(pa.compute.binary_length(column).fill_null(0).to_pylist()):
        if held and held + length > size:
            yield batch.slice(start, row - start), column.slice(start, row - start).to_pylist()
            start, held = row, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start), column.slice(start).to_pylist()


def map_texts(docs: DataFrame, prepare: Callable[[], Callable[[Texts], dict]], columns: str,
              text: str = "text", passing: Iterable[str] | None = None) -> DataFrame:
    """``docs`` with columns derived from each text, row by row and without a shuffle.

    ``prepare`` runs once per partition and returns the function that turns a
    list of texts into the new columns, declared by the DDL text ``columns``.
    The columns named by ``passing`` (all, if not given) are kept; one whose
    name clashes with a new column is replaced by it.
    """
    new = T.StructType.fromDDL(columns)
    names = {f.name.lower() for f in new}
    wanted = {c.lower() for c in (docs.columns if passing is None else passing)} - names
    kept = [f for f in docs.schema if f.name.lower() in wanted]
    source = docs.select(*(f.name for f in kept), *([] if text.lower() in wanted else [text]))
    schema = T.StructType(kept + list(new))
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = prepare()
        for batch in batches:
            for part, texts in slices(batch, text):
                made = derive(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index(f.name)) for f in kept]
                    + [pa.array(made[f.name], kind) for f, kind in zip(new, types)], names=schema.names)

    return source.mapInArrow(run, schema)


def word_codes(texts: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of all texts in a row, and where each text's words begin.

    The second array has one entry more than there are texts.
    """
    digests, ends = [], [0]
    for words in texts:
        digests.append(b"".join(map(xxhash.xxh3_64_digest, words)))
        ends.append(ends[-1] + len(words))
    return np.frombuffer(b"".join(digests), np.uint64), np.array(ends, np.int64)


def window_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit code for each run of ``n`` consecutive words."""
    size = max(0, len(codes) - n + 1)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += codes[i:i + size]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total


def inside(ends: np.ndarray, n: int) -> np.ndarray:
    """Positions at which a run of ``n`` words lies within one text."""
    mask = np.ones(max(0, int(ends[-1]) - n + 1), bool)
    for back in range(1, n):
        at = ends[1:-1] - back
        mask[at[(at >= 0) & (at < len(mask))]] = False
    return np.flatnonzero(mask)


def covered(starts: np.ndarray, n: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``n`` words from one of ``starts``."""
    change = np.bincount(starts, minlength=size + 1)[:size + 1] - np.bincount(starts + n, minlength=size + 1)[:size + 1]
    return np.cumsum(change[:size]) > 0


class RecentlyUsed(dict):
    """Results per word that keep the words in recent use, ``size`` to twice as many."""

    def __init__(self, compute: Callable, size: int = 250_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
