"""Language-model scores by deleted interpolation.

The model mixes maximum-likelihood estimates of a word given the one before,
of the word alone, and of any word.  How much each counts depends on how often
the word before was seen.  The mixture weights are learned by expectation-
maximisation on deleted counts: each training token is predicted from the
counts of all others.

Counts cover all training texts and are looked up in blocks, so the vocabulary
and its word pairs are never held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobfeed.llm.blocks import NO_BLOCK, block_and_bin_count, from_planes, look_up, pack, to_planes
from jobfeed.llm.texts import word_codes
from jobfeed.session import scratch_path

START, END = np.uint64(0x9E3779B97F4A7C15), b" end"
ONE = np.uint64(1)
# Contexts are grouped by the power of two of their count.
BUCKETS = 64
# For learning the weights only, probabilities are rounded to a quarter of a
# natural logarithm; step 0 stands for probability 0.
STEPS_PER_E, STEPS = 4, 200
ADDED = 0.1
SLICE_TOKENS = 1 << 18
# ``known_score`` is the sum of log10 of each token's count with ADDED; ``vocabulary`` is set in one row without a text.
COUNTED_COLUMNS = "doc_id long, training boolean, n_tokens long, n_known long, known_score double, counts binary, vocabulary long"
SCORE_COLUMNS = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
CODEC = "zstd"


class Totals(NamedTuple):
    """Training tokens, training texts and distinct training words."""

    tokens: int
    texts: int
    vocabulary: int


def tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each text's words and word pairs, its end included, and where texts begin.

    Keys of words are odd, those of pairs even.
    """
    codes, ends = word_codes([*(t.as_buffer().to_pybytes() if t.is_valid else b"").lower().split(), END]
                             for t in rows.column("text"))
    before = np.roll(codes, 1)
    before[ends[:-1]] = START
    pairs = (before * np.uint64(0xD6E8FEB86659FD93)) ^ (codes * np.uint64(0xA0761D6478BD642F))
    return codes | ONE, (pairs ^ (pairs >> np.uint64(32))) & ~ONE, ends


def bucket(count: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the power of two of its count."""
    return np.frexp(np.maximum(count, 0).astype(float))[1]


def estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood estimates of words given their context, and alone."""
    return pair / np.maximum(context, 1), word / max(total, 1)


def contexts(words: np.ndarray, ends: np.ndarray, starts: int) -> np.ndarray:
    """How often the word before each token was seen, for texts that begin at ``ends``."""
    before = np.roll(words, 1)
    before[ends] = starts
    return before


def counted(docs: DataFrame) -> DataFrame:
    """Each text with the training counts of its words and pairs, and a row with the size of the vocabulary."""
    blocks, bins = block_and_bin_count(docs, "text")
    width = (1 << 64) // bins + 1
    edges = np.array([i * width for i in range(1, bins)], np.uint64)

    def ask(rows):
        words, pairs, ends = tokens(rows)
        training = np.repeat(rows.column("training").to_numpy(), np.diff(ends))
        keys, where = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        counts = np.bincount(where, np.tile(training, 2), len(keys)).astype(np.uint32)
        cuts = np.searchsorted(keys, edges)
        for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))):
            if len(k):
                yield i, k, c.tobytes()

    def answer(asking, keys, counts):
        counts = [np.frombuffer(c, np.uint32) for c in counts]
        known, where = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(where, np.concatenate(counts), len(known)).astype(np.uint64)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        for block, own in zip(asking, np.split(totals[where], cuts)):
            yield block, own, b""
        yield NO_BLOCK, np.array([np.count_nonzero(totals[(known & ONE) == ONE])], np.uint64), b""

    def finish(rows, totals, _):
        if rows is None:
            return pa.Table.from_pylist([{"vocabulary": int(np.concatenate(totals).sum())}], schema)
        words, pairs, ends = tokens(rows)
        keys, where = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        counts = np.concatenate(totals)[where].astype(np.int64)
        word, pair = counts[:len(words)], counts[len(words):]
        return pa.table({
            "doc_id": rows.column("doc_id"), "training": rows.column("training"), "n_tokens": np.diff(ends),
            "n_known": np.add.reduceat(word > 0, ends[:-1], dtype=np.int64),
            "known_score": np.add.reduceat(np.log10(word + ADDED), ends[:-1]),
            "counts": pa.array([pa.compress(to_planes(np.concatenate([word[a:b], pair[a:b]])), CODEC, asbytes=True)
                                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()),
            "vocabulary": pa.nulls(rows.num_rows, pa.int64())})

    def assign(rows):
        # Lengths part texts that have no id.
        ids, lengths = (c.fill_null(0).to_numpy().astype(np.uint64)
                        for c in (rows.column("doc_id"), pa.compute.binary_length(rows.column("text"))))
        return (((ids + (lengths << ONE)) * START >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32)

    schema = to_arrow_schema(T.StructType.fromDDL(COUNTED_COLUMNS))
    return look_up(pack(docs, assign), ask, answer, finish, COUNTED_COLUMNS)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``SLICE_TOKENS`` tokens, or one longer text."""
    for batch in batches:
        ends = np.cumsum(batch.column(batch.schema.get_field_index("n_tokens")).to_numpy())
        cuts = np.flatnonzero(np.diff(ends // SLICE_TOKENS)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word counts, pair counts and first tokens of a batch of counted texts."""
    stored, sizes = (batch.column(batch.schema.get_field_index(c)) for c in ("counts", "n_tokens"))
    sizes = sizes.to_numpy()
    counts = [from_planes(pa.decompress(c.as_buffer(), 16 * n, CODEC)).view(np.int64).reshape(2, -1)
              for c, n in zip(stored, sizes.tolist())]
    return *np.concatenate(counts, axis=1), np.cumsum(sizes) - sizes


def learn_weights(texts: DataFrame, totals: Totals, rounds: int = 50) -> np.ndarray:
    """Shares of the pair, word and uniform estimate for each context bucket.

    Sums over all training tokens go into a grid of bounded size, on which the
    weights are learned.
    """
    def step(p):
        return np.where(p > 0, np.clip(STEPS - 1 + np.round(STEPS_PER_E * np.log(np.maximum(p, 1e-300))), 1, STEPS - 1), 0).astype(np.int64)

    def tally(batches):
        for batch in pieces(batches):
            word, pair, first = flat(batch)
            context = contexts(word, first, totals.texts) - 1
            p = estimates(pair - 1, context, word - 1, totals.tokens - 1)
            cells, n = np.unique((bucket(context) * STEPS + step(p[0])) * STEPS + step(p[1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    training = texts.where("training").select("n_tokens", "counts")
    grid = training.mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cell, n = grid["cell"].to_numpy(np.int64), grid["n"].to_numpy(float)
    which = cell // STEPS ** 2
    given = [np.where(s > 0, np.exp((s - STEPS + 1) / STEPS_PER_E), 0.0) for s in (cell // STEPS % STEPS, cell % STEPS)]
    p = np.stack([*given, np.full(len(cell), 1 / (totals.vocabulary + 1))], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[which] * p
        share *= (n / share.sum(axis=1))[:, None]
        # One token's worth of each estimate keeps every word possible in every bucket.
        sums = 1 + np.stack([np.bincount(which, share[:, i], BUCKETS) for i in range(3)], axis=1)
        weights = sums / sums.sum(axis=1, keepdims=True)
    # After a word that was never seen, the pair estimate is 0; its share goes to the others.
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, training, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Tokens are words between ASCII white space, with A-Z in lower case, and one
    end per text; null is an empty text.  The model learns from the rows for
    which ``training`` holds.  ``score`` is its log10 probability of the text,
    ``base_score`` that of single words with a tenth added to each count, and
    ``n_known`` the number of tokens that occur in training texts.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                         F.col(text).alias("text"))
    # Two passes follow; the counts are smaller than the texts and are stored once.
    path = scratch_path(spark, "token-counts")
    counted(source).write.parquet(path)
    stored = spark.read.parquet(path)
    texts = stored.where("vocabulary IS NULL")
    totals = Totals(*(n or 0 for n in stored.agg(
        F.sum(F.when(F.col("training"), F.col("n_tokens"))), F.count(F.when(F.col("training"), 1)), F.sum("vocabulary")).first()))
    weights = learn_weights(texts, totals)
    each = np.log10(totals.tokens + ADDED * (totals.vocabulary + 1))

    def score(batches):
        for batch in pieces(batches):
            column = dict(zip(batch.schema.names, batch.columns))
            word, pair, first = flat(batch)
            context = contexts(word, first, totals.texts)
            by_pair, by_word = estimates(pair, context, word, totals.tokens)
            share = weights[bucket(context)]
            p = share[:, 0] * by_pair + share[:, 1] * by_word + share[:, 2] / (totals.vocabulary + 1)
            yield pa.RecordBatch.from_pydict(
                {c: column[c] for c in ("doc_id", "training", "n_tokens", "n_known")}
                | {"train_tokens": np.full(batch.num_rows, totals.tokens),
                   "base_score": column["known_score"].to_numpy() - column["n_tokens"].to_numpy() * each,
                   "score": np.add.reduceat(np.log10(p), first)})

    return texts.mapInArrow(score, SCORE_COLUMNS).withColumnRenamed("doc_id", doc_id)
