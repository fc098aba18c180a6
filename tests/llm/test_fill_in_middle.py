"""Fill-in-the-middle texts against a plain version that cuts lists of units; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from jobfeed.llm.fill_in_middle import Fenwick, fill_in_middle, restored

ODD = [None, "", "a", "é", "\n\n", "abc" * 40_000, "é1 " * 9_000, "keep <S> plain", "<P", "ends <", "日本語 text", "<S<P<M", "\U0001f600" * 300]


def plain_version(key: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or h[2] % 100 >= 90 or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    made = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle), made


def test_texts_are_cut_at_the_drawn_units_and_can_be_restored(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("ab é.<PS>\n") for _ in range(rng.randint(0, 700))) for _ in range(300)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id here", 1), (3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, FORM int").repartition(3)
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars"]
    got = sorted(map(repr, made.select("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text").toLocalIterator()))
    fields = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text")
    assert got == sorted(f"Row({', '.join(f'{k}={v!r}' for k, v in zip(fields, (i, *plain_version(i, t))))})" for i, t, _ in rows)
    back = made.select("doc_id", restored(F.col("text"), F.col("form")).alias("text")).collect()
    assert sorted(map(repr, map(tuple, back))) == sorted(repr((i, t or "")) for i, t, _ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_tree_finds_the_block_of_each_item():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 7, 8, 9, 100):
        counts = rng.integers(0, 4, n)
        tree, ends = Fenwick(counts), np.cumsum(counts)
        assert tree.before(np.arange(n)).tolist() == (ends - counts).tolist()
        ranks = np.arange(ends[-1])
        blocks, rest = tree.find(ranks)
        expected = np.searchsorted(ends, ranks, side="right")
        assert blocks.tolist() == expected.tolist() and rest.tolist() == (ranks - (ends - counts)[expected]).tolist()
