"""Removal of passages that documents with smaller ids already hold.

Suffixes of texts, one from each word on, are split by prefixes of variable
length: a prefix that starts too many suffixes is extended by more words until
its group fits in memory.  A group's suffixes are sorted by their words.
Neighbours that share enough words lie below one deep internal node of the
group's suffix tree: a repeat.  Repeats that follow each other in a text join
up to maximal ones.

Sent one by one, the suffixes would take many times the size of the text.  So
each run of words that may repeat goes to the group of one suffix within it,
its anchor, which is the same wherever the run occurs.  Neighbouring runs
mostly share their anchor and travel as one stretch of text.  Hashes only
choose anchors and groups; repeats are told by comparing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.llm import blocks
from jobfeed.llm.texts import covered, inside, slices, window_codes, word_codes

# Group sizes are estimated from about this much text; they never change a result.
SAMPLE_BYTES = 32 << 20
# A prefix is extended if its suffixes would fill more than this share of a bin.
FULL_SHARE = 1 / 16
# The low bits of a rank hold the place of an anchor in its run.
PLACE_BITS = np.uint64(16)
NO_ID = np.iinfo(np.int64).max
CODEC = "zstd"


def prefix_lengths(depth: int) -> list[int]:
    return [n for n in (2, 4, 8) if n < depth] or [1]


def slot(codes: np.ndarray, slots: int) -> np.ndarray:
    """A slot, of a power of two, for each code."""
    return (codes & np.uint64(slots - 1)).astype(np.int64)


def crowded_prefixes(docs: DataFrame, text: str, depth: int, bins: int, size: int) -> dict[int, np.ndarray]:
    """For each prefix length, which slots of prefixes start too many suffixes."""
    lengths = prefix_lengths(depth)
    slots = 1 << max(12, int(4 * bins / FULL_SHARE).bit_length())

    def count(batches):
        for batch in batches:
            for _, texts in slices(batch, text):
                codes, _ = word_codes((t or b"").split() for t in texts)
                for n in lengths:
                    found, times = np.unique(slot(window_codes(codes, n), slots), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"length": pa.array([n] * len(found), pa.int32()), "slot": found, "n": times})

    share = min(1.0, SAMPLE_BYTES / max(size, 1))
    rows = (docs.select(text).sample(share, seed=0).mapInArrow(count, "length int, slot long, n long")
            .groupBy("length", "slot").agg(F.sum("n").alias("n")).toPandas())
    crowded = {n: np.zeros(slots, bool) for n in lengths}
    for n, of_length in rows.groupby("length"):
        crowded[n][of_length["slot"]] = of_length["n"] > of_length["n"].sum() * FULL_SHARE / bins
    return crowded


def run_bins(codes: np.ndarray, at: np.ndarray, depth: int, crowded: dict[int, np.ndarray], bins: int) -> np.ndarray:
    """The bin of each run of ``depth`` words from ``at``, told by its words alone.

    The anchor is the suffix in the run whose first words have the lowest
    rank; crowded prefixes rank last.  Its shortest prefix that isn't crowded
    and lies in the run names the group, or else the whole run does.
    """
    lengths = list(crowded)
    starts = window_codes(codes, lengths[0])
    rank = starts >> np.uint64(1) | crowded[lengths[0]][slot(starts, len(crowded[lengths[0]]))].astype(np.uint64) << np.uint64(63)
    rank = rank >> PLACE_BITS << PLACE_BITS
    size = max(0, len(codes) - depth + 1)
    lowest = rank[:size]
    for place in range(1, depth - lengths[0] + 1):
        lowest = np.minimum(lowest, rank[place:place + size] | np.uint64(place))
    places = (lowest[at] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    group = window_codes(codes, depth)[at]
    for n in reversed(lengths):
        within = places + n <= depth
        prefix = window_codes(codes, n)[at + np.where(within, places, 0)]
        group = np.where(within & ~crowded[n][slot(prefix, len(crowded[n]))], prefix, group)
    return ((group >> np.uint64(20)) % np.uint64(bins)).astype(np.uint16 if bins < 1 << 16 else np.int64)


def numbered(text: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For words that each end with a space: where they begin and the last ends, their numbers, and all distinct words."""
    starts = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(text)])
    words = words.dictionary_encode()
    return starts, words.indices.to_numpy(), words.dictionary


def sorted_suffixes(words: np.ndarray, at: np.ndarray, depth: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes from ``at`` ordered by their first ``depth`` words, and whether each shares them with the one before.

    ``codes`` are equal where these words are.  A suffix whose code stands
    alone shares them with no other and is left out.  Equal suffixes keep
    their order.  As many words as fit are compared at once.
    """
    by_code = np.argsort(codes)
    equal = codes[by_code[1:]] == codes[by_code[:-1]]
    several = np.sort(by_code[np.append(equal, False) | np.append(False, equal)] if len(at) else by_code)
    at = at[several]
    bits = max(1, int(words.max(initial=0)).bit_length())
    together = min(64 // bits, depth)
    size = max(0, len(words) - together + 1)
    packed = np.zeros(size, np.uint64)
    for i in range(together):
        packed = packed << np.uint64(bits) | words[i:i + size].astype(np.uint64)
    columns = [packed[at + i] for i in (*range(0, depth - together, together), depth - together)]
    order = np.lexsort(columns[::-1])
    shared = np.zeros(len(at), bool)
    shared[1:] = np.logical_and.reduce([c[order[1:]] == c[order[:-1]] for c in columns])
    return several[order], shared


def id_ranges(docs: DataFrame, count: int, most: int) -> np.ndarray:
    """The first ids of ranges whose texts have about ``most`` bytes, or one id's if these have more."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, held, last = [], most, None
        for batch in batches:
            for i, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if i != last and held + size > most:
                    firsts.append(i)
                    held = 0
                held, last = held + size, i
        yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64())], ["first"])

    sizes = docs.where("id IS NOT NULL").select("id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    rows = sizes.repartitionByRange(-(-count // 16), "id").sortWithinPartitions("id").mapInArrow(cut, "first long")
    return np.sort(rows.toPandas()["first"].to_numpy(np.int64))


def ids_of(rows: pa.Table) -> np.ndarray:
    return rows.column("id").fill_null(NO_ID).to_numpy()


def drop_repeated_passages(docs: DataFrame, min_words: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, passages, text`` for every document.

    A run of ``min_words`` words that a document with a smaller id also holds
    is removed; runs are judged on the texts as given.  ``passages`` are the
    maximal removed spans, ``[start, end)`` in words, and ``text`` the other
    words, joined by single spaces.  Words are separated by ASCII white space.
    Null texts have no words.  A null id counts as larger than all others;
    documents with the same id, or with none, do not remove each other's words.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    count, bins = blocks.block_and_bin_count(source, "text")
    crowded = crowded_prefixes(source, "text", min_words, bins, count * blocks.BLOCK_BYTES)
    firsts = id_ranges(source, count, blocks.BLOCK_BYTES)

    def prepared(rows):
        """A block's rows by id, their words, and those runs that no earlier row of the block holds, by bin."""
        rows = rows.take(pa.compute.sort_indices(rows, [("id", "ascending"), ("text", "ascending")]))
        split = [(t.as_buffer().to_pybytes() if t.is_valid else b"").split() for t in rows.column("text")]
        ends = np.cumsum([0, *map(len, split)])
        joined = b"".join(b" ".join(words) + b" " for words in split if words)
        starts, words, known = numbered(joined)
        codes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, known.to_pylist())), np.uint64)[words]
        at = inside(ends, min_words)
        order, shared = sorted_suffixes(words, at, min_words, window_codes(codes, min_words)[at])
        new = np.delete(np.arange(len(at)), order[shared])
        owners = run_bins(codes, at[new], min_words, crowded, bins)
        by_bin = np.argsort(owners, kind="stable")
        parts = np.split(new[by_bin], np.flatnonzero(np.diff(owners[by_bin])) + 1) if len(new) else []
        return rows, split, ends, joined, starts, at, order, shared, parts, owners[by_bin]

    def ask(rows):
        _, _, _, joined, starts, at, _, _, parts, owners = prepared(rows)
        done = 0
        for part in parts:
            runs = at[part]
            breaks = np.flatnonzero(np.diff(runs) != 1) + 1
            first, last = runs[np.append(0, breaks)], runs[np.append(breaks, len(runs)) - 1] + min_words
            stretches = b"".join([joined[a:b] for a, b in zip(starts[first].tolist(), starts[last].tolist())])
            yield int(owners[done]), (last - first).astype(np.uint64), pa.compress(stretches, CODEC, asbytes=True) + len(stretches).to_bytes(8)
            done += len(part)

    def held_before(asking, lengths, stretches):
        """For each block, which of its runs an earlier block, with smaller ids, also sent."""
        _, words, _ = numbered(b"".join(pa.decompress(s[:-8], int.from_bytes(s[-8:]), CODEC, asbytes=True) for s in stretches))
        at = inside(np.cumsum(np.append(0, np.concatenate(lengths).astype(np.int64))), min_words)
        order, shared = sorted_suffixes(words, at, min_words, window_codes(words.astype(np.uint64), min_words)[at])
        again = np.zeros(len(at), bool)
        again[order] = shared
        sent = np.cumsum([int(n.sum()) - (min_words - 1) * len(n) for n in lengths])
        for block, own in zip(asking, np.split(again, sent[:-1])):
            yield block, np.zeros(0, np.uint64), np.packbits(own).tobytes()

    def remove(rows, _, before):
        rows, split, ends, joined, starts, at, order, shared, parts, _ = prepared(rows)
        repeated = np.zeros(len(at), bool)
        for part, bits in zip(parts, before):
            repeated[part] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(part))
        # Equal runs follow each other in ``order``, the first one in the document with the smallest id.
        ids = ids_of(rows)[np.searchsorted(ends, at, side="right") - 1][order]
        first = np.maximum.accumulate(np.where(shared, 0, np.arange(len(order))))
        repeated[order] = repeated[order][first] | (ids[first] < ids)
        gone = covered(at[repeated], min_words, int(ends[-1]))
        spans, kept = [], []
        for words, a, b in zip(split, ends[:-1].tolist(), ends[1:].tolist()):
            own = gone[a:b]
            spans.append(np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2).tolist() if own.any() else [])
            kept.append(b" ".join(compress(words, ~own)))
        counts = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({"id": rows.column("id"), "n_words": np.diff(ends), "n_removed": np.diff(counts[ends]),
                         "passages": pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                         "text": pa.array(kept, pa.binary()).cast(pa.string())})

    packed = blocks.pack(source, lambda rows: np.searchsorted(firsts, ids_of(rows), side="right").astype(np.int32))
    found = blocks.look_up(packed, ask, held_before, remove, "id long, n_words long, n_removed long, passages array<array<int>>, text string")
    return found.withColumnsRenamed({"id": doc_id, "text": text})
