"""Landing daily snapshots to shared storage.

Snapshots are JSON Lines partitioned by ``run_date``.  Spark's JSON writer
stores non-ASCII text unescaped, and dynamic partition overwrite replaces
exactly the dates a run writes.  The daily jobs land them compressed with gzip,
which Spark's readers undo by the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobfeed.schemas import ITEM_SCHEMA

SNAPSHOT_SCHEMA = T.StructType(ITEM_SCHEMA.fields + [
    T.StructField("keyword", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("run_date", T.DateType()),
])


def land_daily_snapshots(df: DataFrame, root: str, compression: str = "none") -> None:
    """Write each run date's rows as that date's snapshot partition.

    A rerun replaces only the dates present in ``df``; a date without rows
    writes nothing, and an empty batch changes nothing.
    """
    # Rebalance by date: adaptive execution sizes the files of each date and
    # splits a heavy date over several tasks, instead of every task writing a
    # small file into every date.
    (df.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "true").option("compression", compression).partitionBy("run_date").json(root))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All landed snapshot partitions, parsed with the declared schema."""
    return spark.read.schema(SNAPSHOT_SCHEMA).json(root)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds at least one non-empty committed data file.

    Files under hidden names (``_temporary`` left by an interrupted write,
    ``_SUCCESS``, ``.crc``) do not count, so a landing that failed half-way
    can be retried.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    root = fs.makeQualified(p).toUri().getPath().rstrip("/")
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        relative = status.getPath().toUri().getPath()[len(root):].strip("/")
        if status.getLen() > 0 and not any(part.startswith(("_", ".")) for part in relative.split("/")):
            return True
    return False


def land_if_absent(df: DataFrame, path: str) -> bool:
    """Publish ``df`` to ``path`` only if nothing is stored there yet.

    Returns whether it wrote.  An existing target is never overwritten.
    """
    if holds_data(df.sparkSession, path):
        return False
    # Append, not overwrite: an empty target directory is filled, never removed.
    df.write.mode("append").json(path)
    return True
