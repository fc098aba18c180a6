"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, cut into ``distance + 5`` blocks.  Two fingerprints
that differ in at most ``distance`` bits agree on all blocks but ``distance``
of them, so they share at least one key made of the other five blocks.  Keys
are long (46 of 64 bits at distance 2), so few unrelated fingerprints meet,
and a key's group holds at most as many fingerprints as the free bits allow.
Within a group Hamming distances are verified and only links that join new
sets are passed on, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.texts import map_texts
from jobfeed.operators.graph import connected_components

BITS = 64
# Shingle hashes are counted bit by bit in pieces of this many.
PIECE = 1 << 16
# Distances are computed for this many fingerprints against their group at a time.
ROWS = 512


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The bits set in over half of the text's shingle hashes; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    begins = np.cumsum([0, *(len(w) + 1 for w in words)])
    n = max(1, len(words) - shingle_words + 1)
    stops = begins[len(words) - n + 1:] - 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, PIECE):
        spans = zip(begins[at:min(n, at + PIECE)].tolist(), stops[at:at + PIECE].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text",
                 passing: list[str] | None = None) -> DataFrame:
    """``docs`` with ``simhash``, the signed 64-bit fingerprint of the text.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words than a shingle is hashed as a whole; null or blank gives 0.
    """
    def prepare():
        return lambda texts: {"simhash": [simhash(t, shingle_words) for t in texts]}

    return map_texts(docs, prepare, "simhash long", text, passing)


def block_masks(distance: int) -> list[int]:
    """Signed bit masks, one for each way to leave out ``distance`` of the blocks."""
    n = distance + 5
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, n - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def group_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Pairs within ``distance`` bits that connect the same sets as all such pairs would."""
    # Counting bits of signed numbers would count those of the absolute value.
    codes = prints.view(np.uint64)
    root = np.arange(len(prints))
    links = []
    for at in range(0, len(prints), ROWS):
        near = np.bitwise_count(codes[at:at + ROWS, None] ^ codes[None, :]) <= distance
        for row, others in enumerate(near, at):
            roots = np.unique(root[others])
            if len(roots) > 1:
                links += [(int(prints[r]), int(prints[roots[0]])) for r in roots[1:]]
                joined = np.zeros(len(prints), bool)
                joined[roots] = True
                root[joined[root]] = roots[0]
    return links


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``src, dst``: links between distinct fingerprints of ``prints(simhash)``.

    Their connected components are those of all pairs that differ in at most
    ``distance`` bits.
    """
    masks = block_masks(distance)
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("block"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(masks))))
    # Fingerprints are few bytes and may have been merged into few partitions; their many keys are made in as many as a
    # shuffle has.  They are dealt out in turn, as Spark leaves out a repartition by a column they are already grouped by.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = (spread.select("simhash", keys.alias("key")).groupBy("key")
              .agg(F.collect_list("simhash").alias("members")).where(F.size("members") > 1).select("members"))

    def link(batches):
        for batch in batches:
            found = [pair for members in batch.column(0) for pair in
                     group_links(np.sort(members.values.to_numpy()), distance)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["src", "dst"])

    return groups.mapInArrow(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, simhash, component_id`` for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the own
    one included.  Copies share a fingerprint and enter the search once.  A
    null id stays null and is never the smallest while others are present.
    """
    # The fingerprints are small and read three times: stored once, in shared storage.
    found = fingerprints(docs, shingle_words, text, [doc_id]).checkpoint()
    prints = found.groupBy("simhash").agg(F.min(doc_id).alias("smallest"))
    joined = connected_components(near_links(prints.select("simhash"), distance))
    linked = prints.join(joined, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "smallest", F.coalesce("component", "simhash").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = linked.join(smallest, "component").select("simhash", "component_id")
    return found.join(classes, "simhash").select(doc_id, "simhash", "component_id")
