"""Removal of lines that many documents repeat.

Two Bloom filters hold the lines seen once and those seen again.  Both are
split over tasks, which get the filter positions of all lines; a position that
comes again goes to the second filter.  The first grows with the corpus.  The
second, which few lines reach, is folded to a size that every task can hold.
Only lines that it knows are shuffled, as whole texts, to count their documents
exactly and to choose the first one, so chance hits never change a result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.texts import slices

# The first filter has a bit for each 4 bytes of text, some forty for a usual line.
BYTES_PER_BIT = 4
# The second has a sixteenth of that, up to this size.  Beyond some 300 GB of text more
# lines then pass as suspects, with the same results; executors with more memory can hold more.
FILTER_BYTES = 128 << 20
FOLD, MOST_FOLD = 16, 1024
# Bits of the second filter that one group of the merge works on, and line codes sent at a time.
PIECE_BITS = 1 << 19
SENT_CODES = 1 << 20
# Confirmed lines are sent to every task up to this size; more are joined to their documents.
BROADCAST_BYTES = 32 << 20

Lines = dict[bytes, int | None]
# Columns that exist only on the way through.
OWN_ID, OWN_LINES = "__own_id", "__own_lines"
OWN_LINES_TYPE = "array<struct<line:binary,first_id:bigint>>"


def line_keys(text: bytes | None) -> list[bytes]:
    """A key for each line: without outer ASCII white space, A-Z in lower case."""
    return [line.strip().lower() for line in (text or b"").split(b"\n")]


def line_codes(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit codes for each key, one row per key."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.uint64).reshape(-1, 2)


def positions(codes: np.ndarray, bits: int) -> np.ndarray:
    """The codes' places in a filter of ``bits``, a power of two."""
    return (codes & np.uint64(bits - 1)).astype(np.int64)


def filter_sizes(text_bytes: int, filter_bytes: int = FILTER_BYTES) -> tuple[int, int]:
    """Bits of the first and of the second filter, both powers of two."""
    wanted = 1 << max(24, (text_bytes // BYTES_PER_BIT).bit_length())
    second = max(PIECE_BITS, min(wanted // FOLD, 1 << ((filter_bytes * 8).bit_length() - 1)))
    return min(wanted, second * MOST_FOLD), second


def holds(packed: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each row of positions, whether the filter has them all."""
    return ((packed[at >> 3] >> (at & 7)) & 1).all(axis=1)


def insert(packed: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(packed, at >> 3, (1 << (at & 7)).astype(np.uint8))


def sent_positions(codes: np.ndarray, first: int, second: int, repeated: bool) -> pa.RecordBatch:
    """The places of ``codes`` in the first filter, by the piece of the second to which they fold."""
    at = positions(codes, first).ravel()
    piece = (at & (second - 1)) // PIECE_BITS
    order = np.argsort(piece, kind="stable")
    pieces, starts = np.unique(piece[order], return_index=True)
    within = (at // second * PIECE_BITS + at % PIECE_BITS)[order].astype(np.uint32)
    return pa.RecordBatch.from_pydict({
        "piece": pa.array(pieces, pa.int64()), "repeated": pa.array([repeated] * len(pieces), pa.bool_()),
        "places": pa.array([part.tobytes() for part in np.split(within, starts[1:])][:len(pieces)], pa.binary())})


def repeat_filter(docs: DataFrame, text: str, first: int, second: int) -> np.ndarray:
    """The filter of lines seen in more than one document: ``second`` bits, 8 in a byte.

    ``first`` is the size of the filter of lines seen once, a multiple of it.
    """
    def send(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        codes = np.concatenate(held)
        _, which, copies = np.unique(codes[:, 0], return_inverse=True, return_counts=True)
        yield sent_positions(codes, first, second, False)
        yield sent_positions(codes[copies[which] > 1], first, second, True)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, texts in slices(batch, text):
                for t in texts:
                    if keys := list({k for k in line_keys(t) if k}):
                        held.append(line_codes(keys))
                        size += len(keys)
                        if size >= SENT_CODES:
                            yield from send(held)
                            held, size = [], 0
        if held:
            yield from send(held)

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros((2, first // second * PIECE_BITS // 8), np.uint8)
        for batch in batches:
            for repeated, places in zip(batch.column("repeated").to_pylist(), batch.column("places").to_pylist()):
                at = np.frombuffer(places, np.uint32).astype(np.int64)
                insert(again, at if repeated else at[holds(once, at[:, None])])
                insert(once, at)
        folded = np.bitwise_or.reduce(again.reshape(first // second, -1))
        yield pa.RecordBatch.from_pydict({"piece": pa.array([key[0].as_py()], pa.int64()),
                                          "again": [zlib.compress(folded.tobytes(), 1)]})

    pieces = (docs.select(text).mapInArrow(fill, "piece long, repeated boolean, places binary")
              .groupBy("piece").applyInArrow(merge, "piece long, again binary"))
    merged = np.zeros((second // PIECE_BITS, PIECE_BITS // 8), np.uint8)
    for row in pieces.toLocalIterator():
        merged[row.piece] = np.frombuffer(zlib.decompress(row.again), np.uint8)
    return merged.ravel()


def repeated_lines(spark: SparkSession, docs: DataFrame, min_documents: int, doc_id: str = "doc_id",
                   text: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``line, documents, first_id`` of every line key found in ``min_documents`` or more.

    Each row of ``docs`` is a document; ``first_id`` is the smallest integer id
    that has the line, null if there is none.  Blank lines have no key.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    first_bits, bits = filter_sizes(size, filter_bytes)
    seen_again = spark.sparkContext.broadcast(repeat_filter(docs, text, first_bits, bits))
    schema = "line binary, documents long, first_id long"

    def suspects(batches):
        known = seen_again.value
        for batch in batches:
            for part, texts in slices(batch, text):
                count: Counter[bytes] = Counter()
                first: Lines = {}
                for i, t in zip(part.column(0).to_pylist(), texts):
                    if keys := list({k for k in line_keys(t) if k}):
                        for at in np.flatnonzero(holds(known, positions(line_codes(keys), bits))).tolist():
                            key = keys[at]
                            count[key] += 1
                            if i is not None:
                                first[key] = min(i, first.get(key, i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(count, pa.binary()), pa.array(count.values(), pa.int64()),
                     pa.array(map(first.get, count), pa.int64())], ["line", "documents", "first_id"])

    return (docs.select(F.col(doc_id).try_cast("long"), text).mapInArrow(suspects, schema)
            .groupBy("line").agg(F.sum("documents").alias("documents"), F.min("first_id").alias("first_id"))
            .where(F.col("documents") >= min_documents))


def strip_lines(text: bytes | None, drop: Lines, doc_id: int | None, keep_first: bool,
                keep_within: bool = False) -> tuple[bytes | None, int, int]:
    """The text that stays, its lines before and those dropped."""
    lines, keys = (text or b"").split(b"\n"), line_keys(text)
    kept, used = [], set()
    for line, key in zip(lines, keys):
        if key in drop:
            if not keep_first or (key in used and not keep_within) or doc_id is None or drop[key] != doc_id:
                continue
            used.add(key)
        kept.append(line)
    return text if len(kept) == len(lines) else b"\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_documents: int = 10, keep_first: bool = False,
                        doc_id: str = "doc_id", text: str = "text",
                        broadcast_bytes: int = BROADCAST_BYTES, keep_within: bool = False) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` or more of them have.

    All of a repeated line's copies go, or all but the first in the document
    with the smallest id (``keep_first``); with ``keep_within`` too, that
    document also keeps its own repeats.  Adds ``n_lines`` (before) and
    ``n_dropped``.  A null or empty text is one blank line and stays as it is;
    blank lines are never dropped.  Integer ids are needed only for ``keep_first``.
    """
    found = repeated_lines(spark, docs, min_documents, doc_id, text).checkpoint()
    size = found.agg(F.sum(F.octet_length("line") + 100)).first()[0] or 0
    own_id = F.col(doc_id).cast("long") if keep_first else F.col(doc_id).try_cast("long")
    source = docs.drop("n_lines", "n_dropped").withColumn(OWN_ID, own_id)
    if size <= broadcast_bytes:
        sent = spark.sparkContext.broadcast({bytes(r.line): r.first_id for r in found.toLocalIterator()})
        source = source.withColumn(OWN_LINES, F.lit(None).cast(OWN_LINES_TYPE))
    else:
        sent = None
        source = with_own_lines(source, found, text)
    schema = source.drop(OWN_ID, OWN_LINES).withColumns(
        {"n_lines": F.lit(None).cast("long"), "n_dropped": F.lit(None).cast("long")}).schema

    def run(batches):
        shared = sent.value if sent else None
        for batch in batches:
            for part, texts in slices(batch, text):
                column = {n: part.column(i) for i, n in enumerate(part.schema.names)}
                ids, own = column.pop(OWN_ID).to_pylist(), column.pop(OWN_LINES).to_pylist()
                made = [strip_lines(t, shared if sent else {x["line"]: x["first_id"] for x in lines or ()}, i, keep_first, keep_within)
                        for t, i, lines in zip(texts, ids, own)]
                column[text] = pa.array([m[0] for m in made], pa.binary()).cast(pa.string())
                column |= {n: pa.array([m[i] for m in made], pa.int64()) for i, n in enumerate(("n_lines", "n_dropped"), 1)}
                yield pa.RecordBatch.from_pydict(column)

    return source.mapInArrow(run, schema)


def with_own_lines(docs: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """``docs`` with the lines of ``found`` that each has, for more lines than a task can hold.

    Rows with the same id and text have the same lines, so these two are the key.
    """
    blank, capitals = " \t\n\x0b\f\r", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keyed = docs.withColumn("__text_code", F.xxhash64(text))
    key = F.transform(F.split(text, "\n", -1), lambda line: F.translate(
        F.btrim(line, F.lit(blank)), capitals, capitals.lower()).cast("binary"))
    own = (keyed.select(OWN_ID, "__text_code", F.explode(F.array_distinct(key)).alias("line"))
           .distinct().join(found, "line").groupBy(OWN_ID, "__text_code")
           .agg(F.collect_list(F.struct("line", "first_id")).alias(OWN_LINES))
           .withColumnsRenamed({OWN_ID: "__id", "__text_code": "__code"}))
    same = F.col(OWN_ID).eqNullSafe(F.col("__id")) & (F.col("__text_code") == F.col("__code"))
    return keyed.join(own, same, "left").drop("__id", "__code", "__text_code")
