"""The paged search source against recorded responses written by the test."""

from __future__ import annotations

import json
import os
import urllib.parse

import pytest

from jobfeed.sources.search_api import paged_search_source

TRANSPORT = "jobfeed.sources.search_api:replay_transport"


def _record(root, keyword, page, status, items=None, pages=None):
    d = os.path.join(root, urllib.parse.quote(keyword, safe=""))
    os.makedirs(d, exist_ok=True)
    body = None if status != 200 else {"items": items or [], "pages": pages}
    with open(os.path.join(d, f"{page}.json"), "w", encoding="utf-8") as fh:
        json.dump({"status": status, "body": body}, fh, ensure_ascii=False)


def _items(prefix, n):
    # Made-up vacancy items for the test.
    return [{"id": f"{prefix}{i}", "name": f"Разработчик {i}"} for i in range(n)]


def test_pages_until_the_reported_count(spark, tmp_root):
    _record(tmp_root, "python", 0, 200, _items("p", 100), 3)
    _record(tmp_root, "python", 1, 200, _items("q", 100), 3)
    _record(tmp_root, "python", 2, 200, _items("r", 50), 3)
    _record(tmp_root, "c++", 0, 200, _items("c", 2), 1)
    df = paged_search_source(spark, ["python", "c++"], TRANSPORT, tmp_root)
    counts = {(r.keyword, r.page): r["count"] for r in df.groupBy("keyword", "page").count().collect()}
    assert counts == {("python", 0): 100, ("python", 1): 100, ("python", 2): 50, ("c++", 0): 2}
    assert "Разработчик" in df.where("keyword = 'c++'").first().item_json


def test_failed_page_keeps_earlier_pages(spark, tmp_root):
    _record(tmp_root, "java", 0, 200, _items("j", 100), 3)
    _record(tmp_root, "java", 1, 500)
    _record(tmp_root, "java", 2, 200, _items("k", 10), 3)
    _record(tmp_root, "sql", 0, 200, _items("s", 5), 1)
    df = paged_search_source(spark, ["java", "sql"], TRANSPORT, tmp_root)
    assert {(r.keyword, r["count"]) for r in df.groupBy("keyword").count().collect()} == {("java", 100), ("sql", 5)}
    with pytest.raises(Exception):
        paged_search_source(spark, ["java"], TRANSPORT, tmp_root, on_error="fail").collect()


def test_overlapping_keywords_dedup_to_one_item(spark, tmp_root):
    shared = {"id": "7", "name": "python data engineer"}
    _record(tmp_root, "python", 0, 200, [shared], 1)
    _record(tmp_root, "data engineer", 0, 200, [shared], 1)
    df = paged_search_source(spark, ["python", "data engineer"], TRANSPORT, tmp_root)
    assert df.count() == 2
    assert df.select("item_json").distinct().count() == 1


def test_search_and_land(spark, tmp_root):
    from jobfeed.plans.pipeline import search_and_land

    rec = os.path.join(tmp_root, "responses")
    # Made-up items with nested fields for the test.
    items = [{"id": "1", "name": "Аналитик", "salary": {"from": 100, "to": 200, "currency": "RUR"},
              "extra": {"x": 1}},
             {"id": "2", "name": "Dev", "area": {"id": "1", "name": "Столичный"}}]
    _record(rec, "python", 0, 200, items, 1)
    out = os.path.join(tmp_root, "snapshots")
    landed = search_and_land(spark, ["python"], TRANSPORT, rec, "2026-09-01", out)
    got = sorted((r.id, r.name, r.keyword, r.page, str(r.run_date)) for r in landed.collect())
    assert got == [("1", "Аналитик", "python", 0, "2026-09-01"), ("2", "Dev", "python", 0, "2026-09-01")]
    assert landed.where("id = '1'").first().salary["from"] == 100
