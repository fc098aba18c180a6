"""Checks on landed files and forecasts against plain versions, on the tables and on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobfeed.plans import demand, landed
from jobfeed.schemas import RECORD_SCHEMA

from conftest import rows_of

DATED = re.compile(r"(?:^|/)(\d{4}-\d\d-\d\d)_vacancies\.json$")


def items_of(spark, folder) -> dict:
    """Items of each dated file, read with the json module."""
    found = {}
    for r in spark.read.parquet(f"{folder}/snapshot_lines.parquet").collect():
        if DATED.search(r.path):
            try:
                value = json.loads(r.line.lstrip("﻿"))
            except ValueError:
                value = []
            found.setdefault(r.path, []).extend(value if isinstance(value, list) else [value])
    return found


def walk(value, path, out):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    inside = [(f"{path}.{k}".lstrip("."), v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
    for name, v in inside:
        out.add((name, names[type(v)]))
        if isinstance(v, (dict, list)):
            walk(v, name, out)


def drift(by_file: dict) -> list:
    days = defaultdict(Counter)
    for path, items in by_file.items():
        for item in items:
            out = set()
            walk(item, "", out)
            days[dt.date.fromisoformat(DATED.search(path)[1])].update(out)
    rows, before = [], None
    for day in sorted(days):
        rows += [(day, *f, n, None if before is None else "same" if f in before else "new") for f, n in days[day].items()]
        rows += [(day, *f, 0, "gone") for f in before or () if f not in days[day]]
        before = days[day]
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_drift_matches_a_plain_walk(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert sorted(map(str, rows_of(landed.snapshot_field_drift(spark, data)))) == sorted(map(str, drift(items_of(spark, data))))


def test_fields_that_come_and_go(spark, tmp_path):
    # Made-up items: a field changes type, another vanishes, and one date has an item without fields.
    lines = [("2026-09-01", '{"a": 1, "b": [{"c": null}, [true]]}'), ("2026-09-02", '{"a": "1", "a": 2}'), ("2026-09-04", "{}"), ("2026-09-05", "oops")]
    spark.createDataFrame([(f"x/{day}_vacancies.json", 0, text) for day, text in lines], "path string, line_no long, line string"
                          ).write.parquet(f"{tmp_path}/snapshot_lines.parquet")
    got = {(r.run_date.day, r.field, r.type): (r["items"], r.change) for r in landed.snapshot_field_drift(spark, str(tmp_path)).collect()}
    first = {("a", "number"), ("b", "array"), ("b[]", "object"), ("b[]", "array"), ("b[].c", "null"), ("b[][]", "boolean")}
    assert got == ({(1, *f): (1, None) for f in first} | {(2, *f): (0, "gone") for f in first if f[0] != "a"}
                   | {(2, "a", "number"): (1, "same"), (2, "a", "string"): (1, "new"), (4, "a", "number"): (0, "gone"), (4, "a", "string"): (0, "gone")})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_counting_equal_items(spark, data_root, tmp_root, folder):
    data = os.path.join(data_root, folder)
    records = spark.read.parquet(f"{data}/vacancy_records.parquet")
    names = [f.name for f in RECORD_SCHEMA if f.name not in ("run_date", "crawl_id", "keyword", "page", "fetched_at")]
    shape = {f.name: f.dataType for f in RECORD_SCHEMA}

    def conform(value, kind):
        """A file's value with just the declared fields."""
        if value is None:
            return None
        if kind.typeName() == "struct":
            return tuple(conform(value.get(f.name), f.dataType) for f in kind)
        if kind.typeName() == "array":
            return tuple(conform(v, kind.elementType) for v in value)
        return str(value) if kind.typeName() == "string" else value

    plain = lambda v: tuple(map(plain, v)) if isinstance(v, (tuple, list)) else v
    table = defaultdict(list)
    for r in records.collect():
        table[r.run_date, r.crawl_id].append(tuple(plain(r[n]) for n in names))
    expected = []
    for path, items in items_of(spark, data).items():
        crawl = re.search(r"crawl=(\d+)", path)
        own = Counter(tuple(conform(i.get(n), shape[n]) for n in names) for i in items)
        other = Counter(table[dt.date.fromisoformat(DATED.search(path)[1]), int(crawl[1])] if crawl else [])
        ids = {i[0] for i in other} - {i[0] for i in own} - {None}
        expected.append((path, own.total(), other.total(), (own & other).total(), len(ids)))
    got = landed.audit_landed_snapshots(spark, data, f"{tmp_root}/report")
    assert rows_of(got) == sorted(expected)
    report = {(r.path, r.side): r.n for r in spark.read.parquet(f"{tmp_root}/report").groupBy("path", "side").agg(F.sum("copies").alias("n")).collect()}
    assert report == {(path, side): total - both for path, f, t, both, _ in expected for side, total in (("file", f), ("table", t)) if total > both}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_is_no_worse_than_repeating_the_last_week(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    rows = demand.forecast_new_vacancies(spark, data).collect()
    dates = sorted(r[0] for r in spark.read.parquet(f"{data}/vacancy_records.parquet").select("run_date").distinct().collect())
    areas = {r.area_id for r in rows}
    assert len(rows) == len({(r.area_id, r.run_date) for r in rows}) == 28 * len(areas) and all(r.predicted >= 0 for r in rows)
    assert {r.run_date for r in rows if r.actual is None} == {dates[-1] + dt.timedelta(days=i) for i in range(1, 15)}
    counts = Counter()
    from jobfeed.operators.state import summarize_rows
    for r in summarize_rows(spark.read.parquet(f"{data}/vacancy_records.parquet")).select("area_id", "first_run_date").collect():
        counts[r.area_id, r.first_run_date] += 1
    known = [r for r in rows if r.actual is not None]
    assert all(r.actual == counts[r.area_id, r.run_date] for r in known)
    repeated = {day: dates[-21 + i % 7] for i, day in enumerate(dates[-14:])}
    naive = sum((counts[r.area_id, repeated[r.run_date]] - r.actual) ** 2 for r in known)
    assert sum((r.predicted - r.actual) ** 2 for r in known) <= 1.05 ** 2 * naive
