"""Dated CSV hand-off between the cleanse and the mart job.

The options make the round trip lossless: no white-space trimming on write,
quotes escaped by doubling, a control character no title holds for null, and
multi-line records on read so that embedded line breaks survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARKER = "\x01"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {**_COMMON, "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "quoteAll": "false"}
READ_OPTIONS = {**_COMMON, "multiLine": "true", "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "enforceSchema": "true"}


def dated_csv_path(root: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/{run_date}_vacancies_cleaned.csv"


def write_dated_csv(df: DataFrame, root: str, run_date: str) -> str:
    """Overwrite the run date's CSV dataset under ``root``; returns its path."""
    path = dated_csv_path(root, run_date)
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv_by_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV dataset with a declared schema, matching columns by position.

    A schema with fewer fields than the file returns the leading columns; the
    header is skipped, not used for names.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
