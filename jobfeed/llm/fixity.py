"""Fixity audit of web archives with Merkle trees.

Each archive's records are hashed, then ranges of offsets over their records,
then ranges of ranges, up to one root.  Replicas whose roots agree are equal.
Where roots differ, only the children of differing nodes are compared, down to
the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of an archive under one leaf; a record belongs to the range it begins in.
LEAF_BYTES = 1 << 20
FANOUT = 16
ARCHIVE_BYTES = 64 << 20


def archive_index(pages: DataFrame, archives: int | None = None, page_id: str = "page_id", url: str = "url",
                  html: str = "html") -> DataFrame:
    """``archive, offset, length, digest, page_id, url``: the records of ``pages`` packed into archives.

    A record is a response with its target and payload; null is an empty
    string.  Pages are dealt out by a hash of their id and lie in an archive in
    the order of id, url and digest, so equal tables give equal indexes.  About
    ``ARCHIVE_BYTES`` go to an archive unless their number is given.
    """
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                      F.lit("\r\nContent-Length: "), F.octet_length(F.coalesce(html, F.lit(""))).cast("string"),
                      F.lit("\r\n\r\n"), F.coalesce(html, F.lit("")), F.lit("\r\n\r\n"))
    archives = archives or archive_count(pages, html)
    hashed = pages.select(F.pmod(F.xxhash64(page_id), F.lit(archives)).alias("archive"), F.octet_length(record).cast("long").alias("length"),
                          F.sha2(record, 256).alias("digest"), F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    return hashed.selectExpr(
        "archive", "sum(length) OVER (PARTITION BY archive ORDER BY page_id, url, digest "
        "ROWS UNBOUNDED PRECEDING) - length AS offset", "length", "digest", "page_id", "url")


def archive_count(pages: DataFrame, html: str = "html") -> int:
    size = pages.agg(F.sum(F.octet_length(html))).first()[0] or 0
    return -(-size // ARCHIVE_BYTES) or 1


def _parents(nodes: DataFrame, position: F.Column) -> DataFrame:
    """``archive, node, digest``: a hash over the ordered digests below each node."""
    below = F.array_sort(F.collect_list(F.struct("position", "digest")))
    return (nodes.withColumn("node", position).groupBy("archive", "node")
            .agg(F.sha2(F.array_join(F.transform(below, lambda c: F.concat_ws(":", c["position"], c["digest"])), "\n"), 256).alias("digest")))


def merkle_levels(index: DataFrame, height: int) -> list[DataFrame]:
    """Nodes of each level from the leaves up, as ``archive, position, digest``."""
    step = F.floor(F.col("position") / LEAF_BYTES)
    levels, nodes = [], index.select("archive", F.col("offset").alias("position"), "digest")
    for _ in range(height):
        nodes = _parents(nodes, step).withColumnRenamed("node", "position").checkpoint()
        levels.append(nodes)
        step = F.floor(F.col("position") / FANOUT)
    return levels


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """``archive, position, left_digest, right_digest`` where the two disagree or one has nothing."""
    a, b = (d.select("archive", "position", F.col("digest").alias(name)) for d, name in ((left, "left_digest"), (right, "right_digest")))
    return a.join(b, ["archive", "position"], "full").where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """``archive, offset, left_digest, right_digest, damage`` for every record that differs.

    Both are indexes with ``archive, offset, digest``, at most one record an
    offset.  ``damage`` is ``changed``, or ``missing`` or ``extra`` on the right.
    """
    left, right = (i.select("archive", "offset", "digest").checkpoint() for i in (left, right))
    last = max(i.agg(F.max("offset")).first()[0] or 0 for i in (left, right)) // LEAF_BYTES
    height = 1
    while last:
        height, last = height + 1, last // FANOUT
    trees = [merkle_levels(i, height) for i in (left, right)]
    below = [[i.withColumnRenamed("offset", "position")] + t for i, t in zip((left, right), trees)]
    suspects = differing(below[0][height], below[1][height])
    for level in range(height - 1, -1, -1):
        parent = F.floor(F.col("position") / (FANOUT if level else LEAF_BYTES))
        branches = suspects.select("archive", F.col("position").alias("parent"))
        suspects = differing(*(b[level].withColumn("parent", parent).join(branches, ["archive", "parent"], "left_semi") for b in below))
    damage = F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "extra").otherwise("changed")
    return suspects.withColumnRenamed("position", "offset").withColumn("damage", damage)
