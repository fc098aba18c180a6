"""The operators applied to whole tables, with the digests that compare results.

Each query takes ``(spark, data_dir)`` and reads ``documents``, ``benchmark``
or ``pages`` from ``data_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.bpe import encode_documents
from jobfeed.llm.fertility import judge
from jobfeed.llm.fill_in_middle import fill_in_middle, restored
from jobfeed.llm.interpolation import score_texts
from jobfeed.llm.language import identify
from jobfeed.llm.line_dedup import drop_repeated_lines
from jobfeed.llm.passages import drop_repeated_passages
from jobfeed.llm.secrets import KINDS, find_secrets
from jobfeed.llm.simhash import near_duplicates
from jobfeed.llm.winnowing import mark_contamination
from jobfeed.sources.tables import read_table


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def digest(column: str) -> F.Column:
    """SHA-256 of a text or binary column in lower-case hexadecimal; null counts as empty."""
    return F.sha2(F.coalesce(F.col(column).cast("binary"), F.lit(b"")), 256)


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that ten or more documents have."""
    kept = drop_repeated_lines(spark, texts(spark, data_dir), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", digest("text").alias("kept_sha256"))


def vocabulary_fit(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's quality counts, its fit to a public vocabulary, and whether to keep it."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        judged = judge(spark, read_table(spark, data_dir, "documents"), f.read())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "chars_per_token", "byte_share", "token_entropy")


def fold(parts: int) -> F.Column:
    """A document's part in a stable split by id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; every third document by id is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold(3) == 1).alias("held_out"))
    return identify(spark, docs, ~F.col("held_out"), passing=["doc_id", "held_out"])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint of 3-word shingles and its class of near copies."""
    found = near_duplicates(texts(spark, data_dir), shingle_words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of ten words or more of the benchmark."""
    found = mark_contamination(spark, texts(spark, data_dir), read_table(spark, data_dir, "benchmark"),
                               window=10, passing=["doc_id"])
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def repeated_passages_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of 13 words or more that earlier documents hold."""
    kept = drop_repeated_passages(texts(spark, data_dir), min_words=13)
    return kept.select("doc_id", "n_words", "n_removed", digest("text").alias("kept_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a model of the corpus; every tenth document by id is held out."""
    scored = score_texts(spark, texts(spark, data_dir), fold(10) != 0)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token count, token ids and decoded text under a public vocabulary."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(spark, texts(spark, data_dir), file, passing=["doc_id"])
    return encoded.select("doc_id", "n_tokens", digest("ids").alias("ids_sha256"), digest("decoded").alias("decoded_sha256"))


def rearranged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle text, with digests of it and of the text restored from it."""
    made = fill_in_middle(texts(spark, data_dir))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       digest("text").alias("output_sha256"),
                       F.sha2(restored(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: counts and a digest of those that patterns find, and all spans as text."""
    found = find_secrets(texts(spark, data_dir), passing=["doc_id"])
    by_pattern = F.filter("secrets", lambda s: s.kind.isin(*KINDS[:3]))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
