"""Turn a table of documents into training tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns they came with; the last returns tokens.  ``run``
writes every stage's result to shared storage, so a lost executor or a later
stage's failure never repeats the work of the stages before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.bpe import encode_documents
from jobfeed.llm.language import UNDETERMINED, identify
from jobfeed.llm.line_dedup import drop_repeated_lines
from jobfeed.llm.simhash import near_duplicates
from jobfeed.llm.winnowing import mark_contamination
from jobfeed.session import scratch_path
from jobfeed.sources.tables import read_table

# A document whose likeliest language is less likely than all others together is rejected.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told, with ``lang`` set to it.

    The labelled documents teach the model.  Null texts and texts without a
    letter are rejected.
    """
    told = identify(spark, docs, F.lit(True))
    known = told.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents; a line that ten or more of them share stays only in the one with the smallest id.

    So a text with many copies stays whole in its first copy.  ``n_chars`` is counted anew.
    """
    kept = drop_repeated_lines(spark, docs, min_documents=10, keep_first=True, keep_within=True)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that share an id stay or go together.
    """
    classes = near_duplicates(docs, shingle_words=3, distance=2)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with the benchmark in ``data_dir``."""
    marked = mark_contamination(spark, docs, read_table(spark, data_dir, "benchmark"), window=10)
    return marked.where(F.size("hit_words") == 0).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, ids, decoded``: each document's tokens, and what they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark, docs, file, passing=["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the stored result of the last."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
