"""Snapshot parsing, CSV hand-off, landing, JDBC publishing and the daily job's guarantees."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from jobfeed.operators.daily import clean_by_run_date
from jobfeed.operators.marts import conform_mart
from jobfeed.plans import pipeline
from jobfeed.schemas import AVERAGE_SALARY_SCHEMA, CLEAN_SCHEMA, MART_INPUT_SCHEMA
from jobfeed.sinks.csv import read_csv_by_position, write_dated_csv
from jobfeed.sinks.snapshots import SNAPSHOT_SCHEMA, land_daily_snapshots, land_if_absent, read_snapshots
from jobfeed.sources.snapshots import extract_items, scan_status

BOM = "﻿"


def _python_status(line: str):
    text = line[1:] if line.startswith(BOM) else line
    if text.strip() == "":
        return "empty", 0
    try:
        value = json.loads(text)
    except ValueError:
        return "malformed", 0
    if isinstance(value, dict):
        return "ok", 1
    if isinstance(value, list) and all(isinstance(v, dict) for v in value):
        return "ok", len(value)
    return "malformed", 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_status_matches_python_json(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    lines = spark.read.parquet(os.path.join(sf001, "snapshot_lines.parquet"))
    got = {(r.path, r.line_no): (r.status, r.items) for r in scan_status(lines).collect()}
    expected = {(r.path, r.line_no): _python_status(r.line) for r in lines.collect()}
    assert got == expected


def test_scan_status_odd_lines(spark):
    # Made-up landed lines for the test: BOM, truncation, arrays, scalars.
    rows = ['{"id": 5, "name": "a"}', BOM + '{"id": "9"}', '[{"id": "1"}, {"id": 2, "x": {"y": 1}}]',
            '[{"id": "1"}, {"id"', '{"id": "7", "na', "", "   ", "[]", "null", '"str"', "[1, 2]",
            '{"id": 1} {"id": 2}']
    lines = spark.createDataFrame([("f.json", i, t) for i, t in enumerate(rows)], "path string, line_no long, line string")
    got = [(r.status, r.items) for r in scan_status(lines).orderBy("line_no").collect()]
    assert got == [_python_status(t) for t in rows]


def test_extract_items_reads_dated_files_only(spark):
    # Made-up snapshot lines: a dated file, its .bak copy and a merged file.
    rows = [("landing/crawl=1/2026-09-01_vacancies.json", 0, '{"id": 80797401481, "name": "A", "department": {"x": 1}}'),
            ("landing/crawl=1/2026-09-01_vacancies.json", 1, '[{"id": "1", "name": "B"}, {"id": "2"}]'),
            ("landing/crawl=1/2026-09-01_vacancies.json.bak", 0, '{"id": "3"}'),
            ("landing/crawl=1/raw_vacancies.json", 0, '{"id": "4"}')]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = sorted((r.line_no, r.item_index, r.id, r.name) for r in extract_items(lines).collect())
    assert got == [(0, 0, "80797401481", "A"), (1, 0, "1", "B"), (1, 1, "2", None)]
    kept = extract_items(lines).where("line_no = 0").first().item_json
    assert "department" in kept


def test_csv_round_trip_keeps_text(spark, tmp_root):
    # Made-up titles with separators, quotes, line breaks and padding.
    titles = ['Dev, "senior"', "line\nbreak", "  padded  ", "", "Разработчик", "no break", None, "back\\slash"]
    rows = [(i, t, "E", "R", 1.5 * i, 1, "full", "2026-09-01T10:00:00+0300", 1, 7, 1, 9, 2026)
            for i, t in enumerate(titles)]
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    path = write_dated_csv(clean, tmp_root, "2026-09-01")
    write_dated_csv(clean, tmp_root, "2026-09-01")  # a rerun replaces the first write
    back = read_csv_by_position(spark, path, MART_INPUT_SCHEMA)
    assert sorted(back.collect(), key=lambda r: r.vacancy_id) == [
        (str(i), t, "E", "R", 1.5 * i) for i, t in enumerate(titles)]
    assert read_csv_by_position(spark, path, CLEAN_SCHEMA).count() == len(titles)


def _snap(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, keyword string, page int, run_date date")


def test_daily_snapshots_rerun_and_empty_batch(spark, tmp_root):
    d1, d2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    land_daily_snapshots(_snap(spark, [("1", "Тест", "python", 0, d1), ("2", "b", "java", 0, d2)]), tmp_root)
    land_daily_snapshots(_snap(spark, [("3", "c", "python", 1, d1), ("3", "c", "python", 1, d1)]), tmp_root)
    land_daily_snapshots(_snap(spark, []), tmp_root)
    got = sorted((str(r.run_date), r.id, r.name) for r in read_snapshots(spark, tmp_root).collect())
    assert got == [("2026-09-01", "3", "c"), ("2026-09-01", "3", "c"), ("2026-09-02", "2", "b")]
    raw = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(tmp_root) for f in fs
                    if f.endswith(".json") and "2026-09-02" in dp), encoding="utf-8").read()
    assert "\\u" not in raw


def test_jobs_land_compressed_snapshots(spark, sf001, tmp_root):
    landed = pipeline.daily_extract_and_land(spark, sf001, tmp_root)
    files = [os.path.join(d, f) for d, _, names in os.walk(tmp_root) for f in names if f.startswith("part-")]
    lines = [line for f in files for line in gzip.open(f, "rt", encoding="utf-8")]
    assert len(lines) == landed.count() and "\\u" not in "".join(lines)
    assert sum(map(os.path.getsize, files)) * 4 < sum(len(line.encode()) for line in lines)


def test_land_if_absent_never_overwrites(spark, tmp_root):
    target = os.path.join(tmp_root, "2026-09-01_vacancies.json")
    first = _snap(spark, [("1", "a", "python", 0, dt.date(2026, 9, 1))])
    assert land_if_absent(first, target)
    assert not land_if_absent(_snap(spark, [("9", "z", "java", 0, dt.date(2026, 9, 1))]), target)
    assert [r.id for r in spark.read.json(target).collect()] == ["1"]


def test_conform_mart_requires_columns(spark):
    with pytest.raises(ValueError):
        conform_mart(spark.createDataFrame([("a", 1.0)], "vacancy_name string, average_salary double"),
                     AVERAGE_SALARY_SCHEMA)


def test_daily_run_fails_without_rates(spark, sf001, tmp_root):
    snaps = _snap(spark, [("1", "a", "python", 0, dt.date(2026, 1, 1))])
    rates = spark.createDataFrame([(dt.date(2026, 9, 1), "USD", 90.0)], "rate_date date, currency string, rate double")
    with pytest.raises(ValueError):
        pipeline.process_run_dates(spark, snaps, rates, [dt.date(2026, 1, 1)], tmp_root)
    assert not os.path.exists(os.path.join(tmp_root, "clean"))


def test_daily_cleanse_merges_equal_items_only(spark):
    item = ('{"id": "1", "name": "A", "employer": {"id": "5", "name": "E"}, "area": {"name": "R"}, "salary": {"from": 10, "to": 20, "currency": "USD"}, '
            '"experience": {"name": "Нет опыта"}, "employment": {"name": "F"}, "published_at": "2026-09-01T10:00:00+0300", "address": {"lat": %s}, "run_date": "%s"}')
    rows = [(item % x,) for x in (("0.0", "2026-09-01"), ("-0.0", "2026-09-01"), ("1.5", "2026-09-01"), ("0.0", "2026-09-02"))]
    snaps = spark.createDataFrame(rows, "item string").select(F.from_json("item", SNAPSHOT_SCHEMA).alias("item")).select("item.*")
    rates = spark.createDataFrame([(dt.date(2026, 9, 1), "USD", 90.0)], "rate_date date, currency string, rate double")
    clean = clean_by_run_date(snaps, rates, dt.date(2026, 9, 2))
    assert sorted((r.run_date.day, r.average_salary) for r in clean.collect()) == [(1, 1350.0), (1, 1350.0), (2, 1350.0)]


def test_backfill_resumes_after_a_stop(spark, sf001, tmp_root):
    full = {tuple(r) for r in pipeline.backfill_run_dates(spark, sf001, "2026-09-01", "2026-09-20",
                                                        output_root=os.path.join(tmp_root, "a"),
                                                        chunk_days=7).collect()}
    # A stopped run: only the first chunk recorded as done.
    b = os.path.join(tmp_root, "b")
    pipeline.backfill_run_dates(spark, sf001, "2026-09-01", "2026-09-07", output_root=b, chunk_days=7)
    log = pipeline.ProgressLog(spark, os.path.join(b, "_progress"))
    assert len(log.completed()) == 7
    resumed = {tuple(r) for r in pipeline.backfill_run_dates(spark, sf001, "2026-09-01", "2026-09-20",
                                                           output_root=b, chunk_days=7).collect()}
    assert resumed == full
    assert len(log.completed()) == 20


def test_merge_and_union_count_all_items(spark, sf001):
    merged = pipeline.merge_snapshot_history(spark, sf001)
    lines = spark.read.parquet(os.path.join(sf001, "snapshot_lines.parquet"))
    dated = [r for r in lines.collect() if r.path.endswith("_vacancies.json")
             and len(os.path.basename(r.path)) == len("2026-09-01_vacancies.json")]
    assert merged.count() == sum(_python_status(r.line)[1] for r in dated if _python_status(r.line)[0] == "ok")
    union = pipeline.union_batches(spark, sf001)
    files = union.where("source = 'files'").agg(F.sum("rows")).first()[0]
    assert files == merged.count()


def test_merge_snapshot_files_from_storage(spark, tmp_root):
    from jobfeed.sources.snapshots import merge_snapshot_files

    # Made-up landed files: JSON Lines, a single-line array, a .bak copy and a merged file.
    files = {
        "crawl=1/2026-09-01_vacancies.json": '{"id": "1", "name": "Аналитик"}\n\n{"id": 2}\n{"id": "3", "na\n',
        "crawl=2/2026-09-02_vacancies.json": BOM + '[{"id": "4"}, {"id": "4"}]\n',
        "crawl=2/2026-09-02_vacancies.json.bak": '{"id": "5"}\n',
        "crawl=2/raw_vacancies.json": '{"id": "6"}\n',
    }
    for name, text in files.items():
        path = os.path.join(tmp_root, "landing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    out = os.path.join(tmp_root, "merged")
    items = merge_snapshot_files(spark, os.path.join(tmp_root, "landing"), out)
    assert sorted(r.id for r in items.collect()) == ["1", "2", "4", "4"]
    assert sorted(r["id"] for r in spark.read.json(out).collect()) == ["1", "2", "4", "4"]


def test_land_if_absent_retries_after_an_interrupted_write(spark, tmp_root):
    target = os.path.join(tmp_root, "2026-09-02_vacancies.json")
    # An interrupted write leaves an uncommitted task attempt behind.
    leftover = os.path.join(target, "_temporary", "0", "_temporary", "attempt_0001_m_000000_0")
    os.makedirs(leftover)
    with open(os.path.join(leftover, "part-00000.json"), "w", encoding="utf-8") as fh:
        fh.write('{"id": "half"}\n')
    assert land_if_absent(_snap(spark, [("1", "a", "python", 0, dt.date(2026, 9, 2))]), target)
    assert [r.id for r in spark.read.json(target).collect()] == ["1"]


def test_mart_job_from_the_dated_csv(spark, sf001, tmp_root):
    from conftest import rows_of
    from jobfeed.plans import core
    from jobfeed.sinks.csv import dated_csv_path

    core.cleanse_vacancies(spark, sf001, output_root=tmp_root, run_date="2026-10-01")
    url = f"jdbc:derby:{tmp_root}/marts;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    published = pipeline.publish_mart_from_csv(spark, dated_csv_path(tmp_root, "2026-10-01"), url, props)
    assert rows_of(published) == rows_of(core.mart_average_salary(spark, sf001))


def test_lines_that_are_not_standard_json_are_malformed(spark):
    # Deliberately broken lines, made up for the test.
    bad = ['[{"a":1}] junk', '{"a":1}]', "{'a':1}", '{"a":NaN}', '["{abc"]', '{"a":1},{"a":2}', "{", "1"]
    good = {'{"a":1}': 1, '[{"a":1},{"id":2}]': 2, ' {"id":"x"} ': 1, "[]": 0}
    lines = spark.createDataFrame([("d/2026-09-01_vacancies.json", i, t) for i, t in enumerate([*bad, *good])],
                                  "path string, line_no long, line string")
    got = {r.line_no: (r.status, r["items"]) for r in scan_status(lines).collect()}
    assert [got[i] for i in range(len(bad))] == [("malformed", 0)] * len(bad)
    assert [got[len(bad) + i] for i in range(len(good))] == [("ok", n) for n in good.values()]
