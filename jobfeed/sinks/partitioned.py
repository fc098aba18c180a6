"""Tables stored in partitions that a run replaces one by one."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobfeed.sinks.snapshots import holds_data


def replace_partitions(df: DataFrame, by: str, path: str, emptied: Iterable = (), kind: str = "parquet",
                       options: dict[str, str] | None = None, clustered: bool = False) -> None:
    """Replace the partitions ``by`` that ``df`` has rows of, and those of ``emptied`` values by empty ones.

    Other partitions stay as they are.  Adaptive execution splits a heavy
    partition over several tasks.  Rows that are ``clustered``, so that each task
    has few partitions' rows already, are written as they lie.
    """
    ((df if clustered else df.hint("rebalance", by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**(options or {})).partitionBy(by).format(kind).save(path))
    for value in emptied:
        partition = f"{path}/{by}={value}"
        if holds_data(df.sparkSession, partition):
            df.drop(by).limit(0).write.mode("overwrite").options(**(options or {})).format(kind).save(partition)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table, or one without rows where nothing is stored yet."""
    if not holds_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
