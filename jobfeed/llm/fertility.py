"""Quality rules: simple counts, and how well a public vocabulary fits a text.

Tokeniser fertility measures text against a vocabulary trained on ordinary
prose: characters per token, the share of tokens that fall back to single
bytes, and how evenly the tokens are used.  What is usual differs between
languages, so each language gets its own rejection bands, set from all its
documents that pass the simple counts.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobfeed.llm.texts import RecentlyUsed, map_texts

SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
CONTINUATION = bytes(range(0x80, 0xC0))
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# Bands reach at least this far beyond the quartiles, however alike the texts are.  For
# byte_share, it lets a text of 50 words have a character outside the vocabulary.
LEAST_ROOM = {"chars_per_token": 0.1, "byte_share": 0.05, "token_entropy": 0.08}
COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "chars_per_token double, byte_share double, token_entropy double")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside runs of ``window`` words that the text holds twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    count = Counter(runs)
    if len(count) == len(runs):
        return 0
    starts = np.fromiter((count[r] > 1 for r in runs), bool, len(runs))
    inside = np.zeros(len(words), bool)
    for i in range(window):
        inside[i:i + len(runs)] |= starts
    return int(inside.sum())


def repeated_line_count(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def entropy(ids: np.ndarray) -> float:
    """Entropy of the token distribution as a share of its greatest possible value."""
    if len(ids) < 2:
        return 1.0
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return float(-(share * np.log2(share)).sum() / math.log2(len(ids)))


def measure(docs: DataFrame, vocabulary: bytes, text: str = "text", passing: list[str] | None = None) -> DataFrame:
    """``docs`` with counts and fertility measures of each text.

    ``vocabulary`` is a sentencepiece model with byte fallback.  Measures of a
    text without words are null; a null text has no words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        model = SentencePieceProcessor(model_proto=sent.value)
        fallback = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        tokens = RecentlyUsed(lambda word: np.array(model.encode(word.decode()), np.uint16).tobytes())

        def row(text):
            text = text or b""
            words = text.split()
            chars = len(text.translate(None, CONTINUATION + b" \t\n\r\x0b\f"))
            out = [len(words), chars, len(text.translate(None, NOT_SYMBOLS)), repeated_line_count(text), repeated_words(words)]
            ids = np.frombuffer(b"".join(map(tokens.__getitem__, words)), np.uint16)
            return out + ([chars / len(ids), float(fallback[ids].mean()), entropy(ids)] if len(ids) else [None] * 3)

        names = [c.split(" ")[0] for c in COLUMNS.split(", ")]
        return lambda texts: dict(zip(names, zip(*map(row, texts))))

    return map_texts(docs, prepare, COLUMNS, text, passing)


def bands(passed: DataFrame, groups: list[str], fence: float) -> DataFrame:
    """For each group its number of ``documents`` and, for each measure, the least and greatest value to accept."""
    quartiles = {m: F.percentile_approx(m, [0.25, 0.75], 10_000) for m in MEASURES}
    found = passed.groupBy(*groups).agg(F.count(F.lit(1)).alias("documents"), *(q.alias(m) for m, q in quartiles.items()))
    room = {m: F.greatest(fence * (F.col(m)[1] - F.col(m)[0]), F.lit(LEAST_ROOM[m])) for m in MEASURES}
    return found.select(*groups, "documents", F.struct(
        *(F.struct((F.col(m)[0] - room[m]).alias("low"), (F.col(m)[1] + room[m]).alias("high")).alias(m) for m in MEASURES)).alias("band"))


def judge(spark: SparkSession, docs: DataFrame, vocabulary: bytes, group: str = "lang", doc_id: str = "doc_id",
          text: str = "text", min_words: int = 50, max_repeat_percent: int = 50, fence: float = 3.0,
          even_documents: int = 100) -> DataFrame:
    """``doc_id``, all measures, ``base_failed`` and ``kept`` for every document.

    A text fails the base rules when it has fewer than ``min_words`` words or
    over ``max_repeat_percent`` percent of them lie in repeated runs.  Others
    are kept if all their measures lie within the bands of their ``group`` (a
    language or script; null is one of its own) and length, by powers of two,
    as measures settle when texts get longer.  Bands reach ``fence``
    interquartile ranges, and at least ``LEAST_ROOM``, beyond the quartiles of
    the distinct texts that pass.  A length's own bands and its group's are
    averaged; both have the same weight when the length has ``even_documents``
    distinct texts, and its own has more the more there are.
    """
    measured = measure(docs.select(F.col(doc_id), F.col(group).alias("__group"), text, F.xxhash64(text).alias("__code")),
                       vocabulary, text, [doc_id, "__group", "__code"])
    # Measuring is the heavy part and is needed for the bands and the verdict: stored once.
    found = measured.withColumns({
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        "__length": F.floor(F.log2(F.greatest("n_words", F.lit(1))))}).checkpoint()
    passed = found.where(~F.col("base_failed")).select("__group", "__length", "__code", *MEASURES).distinct()
    of_group = bands(passed, ["__group"], fence).select(F.col("__group").alias("g1"), F.col("band").alias("group_band"))
    of_length = bands(passed, ["__group", "__length"], fence).select(
        F.col("__group").alias("g2"), F.col("__length").alias("l2"), F.col("band").alias("length_band"),
        (F.col("documents") / (F.col("documents") + even_documents)).alias("own_weight"))
    judged = (found.join(of_group, F.col("__group").eqNullSafe(F.col("g1")), "left")
              .join(of_length, F.col("__group").eqNullSafe(F.col("g2")) & (F.col("__length") == F.col("l2")), "left"))
    within = ~F.col("base_failed")
    for m in MEASURES:
        low, high = (F.col("own_weight") * F.col("length_band")[m][end] + (1 - F.col("own_weight")) * F.col("group_band")[m][end]
                     for end in ("low", "high"))
        within &= F.coalesce(F.col(m).between(low, high), F.lit(True))
    return judged.withColumn("kept", within).drop("__group", "__length", "__code", "g1", "g2", "l2", "group_band", "length_band", "own_weight")
