"""Readers for the landed tables.

Every landed table is Parquet under one directory, ``<data_dir>/<name>.parquet``.
The readers only declare scans; Catalyst prunes columns and pushes filters into
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VACANCY_RECORDS = "vacancy_records"
SEARCH_REQUESTS = "search_requests"
SNAPSHOT_LINES = "snapshot_lines"
RATE_DOCUMENTS = "rate_documents"
SEARCH_RESPONSES = "search_responses"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vacancy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item a search page returned, plus the landing columns."""
    return read_table(spark, data_dir, VACANCY_RECORDS)


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search API request log, one row per page request."""
    return read_table(spark, data_dir, SEARCH_REQUESTS)


def snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of landed snapshot files: ``path, line_no, line``."""
    return read_table(spark, data_dir, SNAPSHOT_LINES)


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored exchange-rate XML documents: ``file_name, fetched_at, content``."""
    return read_table(spark, data_dir, RATE_DOCUMENTS)


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded search API responses, one row per page request."""
    return read_table(spark, data_dir, SEARCH_RESPONSES)
