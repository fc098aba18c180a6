"""Looking up keys of a whole corpus without moving each occurrence.

Documents are dealt into blocks that fit in memory.  A block sends each of its
distinct keys once, to the bin that is responsible for it; the bin answers the
blocks that asked, and the answers meet the block's texts again.  A key held by
a third of all documents thus costs a bin one entry for each block, not for
each document, and no task ever holds more than a block or a bin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text in a block, and text whose keys a bin answers for.  While they are
# worked on, both take some ten times as much memory.
BLOCK_BYTES = 8 << 20
BIN_BYTES = 12 << 20
# Rows are gathered up to this size before they are dealt out to blocks and compressed.
GATHERED_BYTES = 64 << 20
# What bins send to this number meets no texts; it serves for totals over all bins.
NO_BLOCK = -1

Keys = Iterable[tuple[int, np.ndarray, bytes]]


def block_and_bin_count(docs: DataFrame, text: str) -> tuple[int, int]:
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return -(-size // BLOCK_BYTES) or 1, -(-size // BIN_BYTES) or 1


def pack(docs: DataFrame, assign: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """``block, chunk``: the rows of ``docs``, compressed, by the block that ``assign`` gives each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > GATHERED_BYTES:
                yield from deal(pa.Table.from_batches(held))
                held = []
        if held:
            yield from deal(pa.Table.from_batches(held))

    def deal(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        # Tasks already use all cores, so Arrow starts no threads of its own.
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        blocks = assign(rows)
        order = np.argsort(blocks, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            if len(part):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_table(rows.take(part))
                yield pa.RecordBatch.from_arrays([pa.array([blocks[part[0]]], pa.int32()),
                                                  pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "chunk"])

    return docs.mapInArrow(run, "block int, chunk binary")


def unpack(packed: pa.Table) -> pa.Table:
    """The rows behind ``chunk``, all of one block."""
    return pa.concat_tables(pa.ipc.open_stream(c.as_buffer()).read_all() for c in packed.column("chunk"))


def ordered(table: pa.Table, by: str) -> pa.Table:
    return table.take(np.argsort(table.column(by).to_numpy(), kind="stable"))


def entries(made: Keys, name: str, owner: int, other: str) -> pa.Table:
    """Messages from block or bin ``owner`` to the others named in ``made``."""
    made = [(to, to_planes(keys), extra) for to, keys, extra in made]
    return pa.table({other: pa.array([m[0] for m in made], pa.int32()), name: pa.array([owner] * len(made), pa.int32()),
                     "keys": pa.array([m[1] for m in made], pa.binary()), "extra": pa.array([m[2] for m in made], pa.binary())})


def look_up(packed: DataFrame, ask: Callable[[pa.Table], Keys],
            answer: Callable[[list[int], list[np.ndarray], list[bytes]], Keys],
            finish: Callable[[pa.Table | None, list[np.ndarray], list[bytes]], pa.Table], schema: str) -> DataFrame:
    """What ``finish`` makes of each block's rows and the answers to its keys.

    ``ask(rows)`` yields bins, 64-bit keys and extra data.  ``answer`` gets all
    that blocks sent to one bin, by block number, and yields blocks, arrays of
    64-bit values and extra data, which ``finish`` gets by bin number.  Its rows
    are None for what was sent to ``NO_BLOCK``.
    """
    def run_ask(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return entries(ask(unpack(rows)), "block", key[0].as_py(), "bin")

    def run_answer(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
        asked = ordered(asked, "block")
        return entries(answer(asked.column("block").to_pylist(), *contents(asked)), "bin", key[0].as_py(), "block")

    def run_finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return finish(unpack(rows) if rows.num_rows else None, *contents(ordered(answers, "bin")))

    asked = packed.groupBy("block").applyInArrow(run_ask, "bin int, block int, keys binary, extra binary")
    answers = asked.groupBy("bin").applyInArrow(run_answer, "block int, bin int, keys binary, extra binary")
    return packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run_finish, schema)


def contents(table: pa.Table) -> tuple[list[np.ndarray], list[bytes]]:
    return [from_planes(k.as_buffer()) for k in table.column("keys")], table.column("extra").to_pylist()


def to_planes(keys: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: leading bytes of sorted keys then compress well."""
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(planes: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
