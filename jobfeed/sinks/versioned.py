"""Tables published as immutable versions with a commit log.

Each version is written once into its own new directory; a small commit file,
written last, names it.  Readers take the newest committed version, so an
interrupted write is never visible and nothing is ever deleted or
overwritten.  All I/O goes through the Hadoop file system, so the root may be
any shared storage URI.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commit_path(self, version: int):
        return self._path(f"{self.root}/_commits/{version:010d}.json")

    def commits(self) -> list[dict]:
        """Committed versions, oldest first."""
        return [self._read(path) for path in self._commit_files()]

    def latest(self) -> dict | None:
        """The newest committed version; older commits are not opened."""
        files = self._commit_files()
        return self._read(files[-1]) if files else None

    def _commit_files(self) -> list:
        d = self._path(f"{self.root}/_commits")
        if not self._fs.exists(d):
            return []
        paths = [status.getPath() for status in self._fs.listStatus(d)]
        return sorted((p for p in paths if p.getName().endswith(".json")), key=lambda p: p.getName())

    def _read(self, path) -> dict:
        stream = self._fs.open(path)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def read(self) -> DataFrame | None:
        """The newest committed version, or None before the first commit."""
        head = self.latest()
        return None if head is None else self.spark.read.parquet(head["path"])

    def publish(self, df: DataFrame, version: int, **meta) -> bool:
        """Write ``df`` as ``version`` unless that version is already committed.

        Returns whether it wrote.  A version whose commit exists is left as it
        is, which makes a replayed publish a no-op.  ``meta`` is stored in the
        commit; for layered tables, ``deltas`` gets the new path appended and
        ``compacted=True`` makes the new path the ``base``.
        """
        if self._fs.exists(self._commit_path(version)):
            return False
        path = f"{self.root}/v={version:010d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        record = {"version": version, "path": path, **meta}
        if meta.get("compacted"):
            record["base"] = path
        elif "deltas" in meta:
            record["deltas"] = [*meta["deltas"], path]
        out = self._fs.create(self._commit_path(version), False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        return True
