"""Exact-size stratified sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, per_stratum: int, seed: int,
                      salt_buckets: int = 32) -> DataFrame:
    """Up to ``per_stratum`` rows of each stratum, each subset equally likely.

    Every row gets a seeded 64-bit hash of its content as a random key; the
    rows with the smallest keys form the sample, so reruns with the same seed
    agree.  Selection is two-staged so that a stratum holding a large share
    of the data is spread over ``salt_buckets`` tasks: each (stratum, salt)
    keeps its ``per_stratum`` smallest keys, and only those candidates
    (at most ``per_stratum * salt_buckets`` per stratum) meet in the final
    ranking.
    """
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    keyed = df.withColumn("__key", key).withColumn("__salt", F.pmod(F.col("__key"), F.lit(salt_buckets)))
    first = Window.partitionBy(stratum, "__salt").orderBy("__key")
    candidates = keyed.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= per_stratum)
    final = Window.partitionBy(stratum).orderBy("__key")
    return (candidates.withColumn("__r", F.row_number().over(final))
            .where(F.col("__r") <= per_stratum)
            .drop("__key", "__salt", "__r"))
