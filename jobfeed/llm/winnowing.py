"""Benchmark decontamination by winnowed fingerprints.

Every window of ``window`` words holds ``window - gram + 1`` grams of ``gram``
words; the smallest of their hashes is its fingerprint.  Equal windows have
equal fingerprints, so any shared passage of a window or more is found.  A
document's windows are looked up among the benchmark's fingerprints, and each
hit is extended to the full window and compared word by word, by 64-bit codes
of the words.

Benchmark items shorter than a window count as one window of their own length.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.texts import covered, inside, map_texts, window_codes, word_codes

# Letters and digits of ASCII, in lower case, and all other characters make up words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
# Benchmark text sent to every task at once; a larger benchmark takes several passes.
PART_BYTES = 16 << 20


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def fingerprints(codes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """The smallest gram hash of each window."""
    least = window_codes(codes, gram)
    span, wanted = 1, window - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least


class Benchmark:
    """Windows of one length over benchmark items, to be looked up in documents.

    All it holds are arrays: a code for each word of the items, and for each
    different window a code, one place where it stands, and the items that have it.
    """

    def __init__(self, window: int, items: list[tuple[int, list[bytes]]]):
        self.window, self.gram = window, (window + 1) // 2
        self.words, ends = word_codes(words for _, words in items)
        at = inside(ends, window)
        self.prints = np.unique(fingerprints(self.words, window, self.gram)[at])
        # A table over the leading bits turns most other fingerprints away at once.
        self.leading = np.zeros(1 << 20, bool)
        self.leading[self.prints >> np.uint64(44)] = True
        codes = window_codes(self.words, window)[at]
        order = np.argsort(codes, kind="stable")
        codes, at = codes[order], at[order]
        numbers = np.array([number for number, _ in items], np.int32)
        owners = numbers[np.searchsorted(ends, at, side="right") - 1]
        new = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
        self.codes, self.places, self.owners, self.edges = codes[new], at[new], owners, np.append(new, len(codes))

    def find(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the texts' words begin a window that the benchmark has, and the number of that window."""
        prints = fingerprints(codes, self.window, self.gram)
        at = np.flatnonzero(self.leading[prints >> np.uint64(44)])
        at = at[np.isin(prints[at], self.prints)]
        text = np.searchsorted(ends, at, side="right") - 1
        at = at[at + self.window <= ends[text + 1]]
        if not len(at):
            return at, at
        # The hit is extended to the whole window: its code leads to the only candidate, whose words are then compared.
        spans = at[:, None] + np.arange(self.window)
        own = codes[spans]
        which = np.minimum(np.searchsorted(self.codes, window_codes(own.ravel(), self.window)[::self.window]), len(self.codes) - 1)
        same = (own == self.words[self.places[which][:, None] + np.arange(self.window)]).all(axis=1)
        return at[same], which[same]

    def items(self, window: int) -> np.ndarray:
        return self.owners[self.edges[window]:self.edges[window + 1]]


def mark_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 10,
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       passing: list[str] | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` and the ``items`` found in each text.

    ``hit_words`` are the positions (from 0) of all words inside an occurrence
    of a benchmark window, ``items`` the ids, as strings in order, of the items
    whose windows occur.  Null texts have no words.  Items that share an id
    count as one; a null id is the empty string.  The benchmark is sent to the
    tasks in parts of bounded size, each of which scans the documents in turn.
    """
    sized = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                         F.coalesce(item_text, F.lit("")).cast("binary").alias("text"))
    total = sized.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    parts = max(1, -(-total // part_bytes))
    before = {"hit_words": "hits_before", "items": "items_before"}
    found = docs.withColumns({"hit_words": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    for part in range(parts):
        chosen = sized.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        texts = ((r.item, bytes(r.text)) for r in chosen.toLocalIterator())
        sent = spark.sparkContext.broadcast(benchmarks(texts, window))
        last = part == parts - 1
        kept = None if passing is None else [*passing, *before.values(), *([] if last else [text])]
        found = map_texts(found.withColumnsRenamed(before), _finder(sent),
                          "n_words long, hit_words array<int>, items array<string>", text, kept)
        found = found.withColumns({new: F.array_sort(F.array_union(old, new)) for new, old in before.items()})
        found = found.drop(*before.values())
        if not last:
            found = found.checkpoint()
    return found


def benchmarks(items: Iterable[tuple[str, bytes]], window: int) -> tuple[list[str], list[Benchmark]]:
    """The items' names, and their windows by length."""
    names: list[str] = []
    by_length: dict[int, list[tuple[int, list[bytes]]]] = {}
    for name, item in items:
        if words := words_of(item):
            by_length.setdefault(min(window, len(words)), []).append((len(names), words))
            names.append(name)
    return names, [Benchmark(n, own) for n, own in sorted(by_length.items())]


def _finder(sent):
    def prepare():
        names, by_length = sent.value

        def derive(texts):
            codes, ends = word_codes(map(words_of, texts))
            hits, items = np.zeros(len(codes), bool), [set() for _ in texts]
            for benchmark in by_length:
                at, windows = benchmark.find(codes, ends)
                if len(at):
                    hits |= covered(at, benchmark.window, len(codes))
                    found = np.unique(np.stack([np.searchsorted(ends, at, side="right") - 1, windows], axis=1), axis=0)
                    for text, which in found.tolist():
                        items[text].update(benchmark.items(which).tolist())
            places = np.split(np.flatnonzero(hits), np.searchsorted(np.flatnonzero(hits), ends[1:-1]))
            return {"n_words": np.diff(ends), "hit_words": [own - start for own, start in zip(places, ends[:-1])],
                    "items": [sorted({names[i] for i in own}) for own in items]}

        return derive

    return prepare
