"""Join helpers whose broadcast decisions rest on a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task instead of
# shuffling the large side.  A rate table holds one row per currency code.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, int]:
    """``small`` marked for broadcast if it really has at most ``max_rows`` rows.

    The side is cached and counted first (a cheap job on a dimension table),
    so the broadcast never depends on an estimate.  A larger side is returned
    unmarked and the join falls back to a shuffle join planned by Catalyst
    and adaptive execution.  Returns the side and its row count.
    """
    cached = small.cache()
    n = cached.count()
    return (F.broadcast(cached) if n <= max_rows else cached), n


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Like ``sized_broadcast`` but returns only the side."""
    return sized_broadcast(small, max_rows)[0]


def attach_rate(df: DataFrame, rates: DataFrame, currency: str = "salary.currency",
                default: float | None = 1.0, rate_col: str = "rate",
                matched_col: str | None = None) -> DataFrame:
    """Left-join the rate of the exactly equal currency code onto ``df``.

    ``rates`` holds ``currency, rate`` with one row per code, so the row count
    of ``df`` never changes.  A null, unknown or rate-less code gets
    ``default`` (1.0: treated as roubles; ``None`` keeps it null).  Matching
    is case-sensitive.
    """
    key = "__rate_currency"
    right = rates.select(F.col("currency").alias(key), F.col("rate").alias("__rate"))
    joined = df.withColumn(key, F.col(currency)).join(right, key, "left")
    out = joined.withColumn(
        rate_col,
        F.coalesce(F.col("__rate"), F.lit(default).cast("double")) if default is not None
        else F.col("__rate"))
    if matched_col:
        out = out.withColumn(matched_col, F.col("__rate").isNotNull())
    return out.drop(key, "__rate")
