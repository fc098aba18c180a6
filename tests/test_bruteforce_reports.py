"""Reports without reference SQL against plain-Python computations over the same rows."""

from __future__ import annotations

import collections
import os

import pytest
import regex

from jobfeed.plans import feed, pipeline
from jobfeed.plans.common import distinct_items


def _records(spark, d):
    return spark.read.parquet(os.path.join(d, "vacancy_records.parquet")).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snippet_term_counts(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    counts = collections.Counter()
    for item in distinct_items(spark, sf001).select("snippet.requirement").collect():
        text = item.requirement
        if text is None:
            continue
        text = text.replace("<highlighttext>", "").replace("</highlighttext>", "").lower()
        counts.update(set(regex.findall(r"[\p{L}\p{Nd}]+", text)))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.term, r.items, r.rank) for r in feed.snippet_term_counts(spark, sf001).orderBy("rank").collect()]
    assert got == [(t, n, i + 1) for i, (t, n) in enumerate(ranked)]


def test_title_variant_groups(spark, odd_dir):
    names = collections.Counter(r.name for r in _records(spark, odd_dir))
    groups = collections.defaultdict(lambda: [set(), 0])
    for name, n in names.items():
        if name is None:
            continue
        folded = regex.sub(r"\s+", " ", name).strip(" ").lower()
        if folded:
            groups[folded][0].add(name)
            groups[folded][1] += n
    expected = {k: (len(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2}
    got = {r.folded: (r.variants, r.rows) for r in feed.title_variant_groups(spark, odd_dir).collect()}
    assert got == expected


def test_union_batches_counts(spark, sf001):
    got = {(r.source, str(r.run_date)): r.rows for r in pipeline.union_batches(spark, sf001).collect()}
    file_dates = {d for s, d in got if s == "files"}
    per_date = collections.Counter(str(r.run_date) for r in _records(spark, sf001))
    assert {d: n for (s, d), n in got.items() if s == "records"} == {d: per_date[d] for d in file_dates
                                                                    if per_date[d]}
