"""Recorded searches, the daily job over them, and the order in which keywords cover vacancies."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from jobfeed.plans import crawl, history, pipeline, searches
from jobfeed.plans.common import rate_table
from jobfeed.schemas import RECORD_SCHEMA
from jobfeed.sinks.snapshots import SNAPSHOT_SCHEMA
from jobfeed.streaming import jobs

from conftest import duckdb_rows, rows_of

DAY = dt.date(2026, 9, 2)
RESPONSES = "crawl_id long, run_date date, keyword string, page int, status int, body string"


def item(number, name="Аналитик", low=100, high=300, **more):
    # A made-up vacancy.
    return {"id": str(number), "name": name, "employer": {"id": "e1", "name": "E"}, "area": {"id": "1", "name": "R "},
            "salary": {"from": low, "to": high, "currency": "RUR"}, "experience": {"name": "Нет опыта"},
            "employment": {"name": "Full"}, "published_at": "2026-09-01T10:00:00+0300",
            "created_at": "2026-09-01T10:00:00+0300"} | more


def answer(page, items, pages, keyword="python", crawl_id=1, status=200, day=DAY):
    return crawl_id, day, keyword, page, status, json.dumps({"items": items, "pages": pages})


def write_tables(spark, folder, answers, with_rates_of=None):
    spark.createDataFrame(answers, RESPONSES).write.mode("overwrite").parquet(f"{folder}/search_responses.parquet")
    if with_rates_of:
        os.symlink(f"{with_rates_of}/rate_documents.parquet", f"{folder}/rate_documents.parquet")


def test_paging_follows_the_page_count_and_stops_at_failures(spark, tmp_root):
    broken = (4, DAY, "python", 0, 200, '{"items": [1], "pages": NaN}')
    write_tables(spark, tmp_root, [
        answer(0, [{"id": 7}], 1), answer(1, [{"id": "b"}], 2), answer(2, [None], 2), answer(3, [item(9)], 9),
        answer(0, [item(1)], 5, crawl_id=2), answer(1, [item(2)], 5, crawl_id=2, status=500), answer(2, [item(3)], 5, crawl_id=2),
        answer(0, [item(4)], 5, crawl_id=3), answer(2, [item(5)], 5, crawl_id=3),
        broken, answer(0, [item(6)], True, crawl_id=5), answer(0, [], 0, crawl_id=6)])
    found = searches.searched_items(spark, tmp_root).orderBy("crawl_id", "page").collect()
    assert [(r.crawl_id, r.page, r.item_index, r.id) for r in found] == [
        (1, 0, 0, "7"), (1, 1, 0, "b"), (1, 2, 0, None), (2, 0, 0, "1"), (3, 0, 0, "4")]
    assert json.loads(found[3].item_json) == item(1)


def test_no_response_stops_the_job(spark, sf001, tmp_root):
    # Made-up responses: names with half an emoji and a whole one, an item nested deeply, and bodies nested more deeply still.
    nested: list = []
    for _ in range(1500):
        nested = [nested]
    deep = [(c, DAY, "python", 0, 200, text * 100_000) for c, text in ((2, "["), (3, '{"items":'))]
    write_tables(spark, tmp_root, [answer(0, [item(1, "a\ud83d"), item(2, "b\U0001f600"), item(3, "c", more=nested)], 0), *deep,
                                   (4, DAY, "python", 0, 200, None)], sf001)
    found = searches.searched_items(spark, tmp_root).orderBy("item_index").collect()
    assert [(r.crawl_id, r.name) for r in found] == [(1, "a\ufffd"), (1, "b\U0001f600"), (1, "c")]
    assert json.loads(found[0].item_json) == item(1, "a\ufffd")
    mart = searches.daily_search_to_marts(spark, tmp_root, output_root=f"{tmp_root}/out")
    assert {r.vacancy_name for r in mart.collect()} >= {"a\ufffd", "b\U0001f600"}
    assert searches.employer_real_openings(spark, tmp_root).count() == 1


def test_daily_job_replaces_one_date(spark, sf001, tmp_root):
    out = f"{tmp_root}/out"
    earlier = answer(0, [item(5, "Other")], 0, day=dt.date(2026, 9, 1), crawl_id=2)
    write_tables(spark, tmp_root, [answer(0, [item(1), item(2, low=300, high=500)], 0), earlier,
                                   answer(0, [item(1)], 0, keyword="sql")], sf001)
    searches.daily_search_to_marts(spark, tmp_root, "2026-09-01", out)
    assert rows_of(searches.daily_search_to_marts(spark, tmp_root, output_root=out)) == [(DAY, "Аналитик", "R", 300.0, 2)]
    write_tables(spark, tmp_root, [answer(0, [item(1, salary=None)], 0)])
    assert searches.daily_search_to_marts(spark, tmp_root, output_root=out).count() == 0
    assert [r.vacancy_name for r in pipeline.published_groups(spark, out).collect()] == ["Other"]
    assert searches.daily_search_to_marts(spark, tmp_root, "2026-09-09", f"{tmp_root}/none").count() == 0
    assert not os.path.exists(f"{tmp_root}/none")


def test_keywords_in_order_of_what_they_add(spark, tmp_root):
    finds = {"a": [1, 2, 3], "b": [3, 4, 5], "c": [1, 2, 6], "d": [], "B": [3]}
    rows = [(keyword, str(i)) for keyword, ids in finds.items() for i in ids or ["no id"]]
    table = spark.createDataFrame(rows, "keyword string, id string")
    table.select(*(F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in RECORD_SCHEMA)).write.parquet(f"{tmp_root}/vacancy_records.parquet")
    assert [tuple(r) for r in crawl.keyword_cover_order(spark, tmp_root).orderBy("rank").collect()] == [
        ("a", 1, 3, 3, 3, 0.5), ("b", 2, 3, 2, 5, 5 / 6), ("c", 3, 3, 1, 6, 1.0), ("B", 4, 1, 0, 6, 1.0), ("d", 5, 0, 0, 6, 1.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_rows_reach_the_outputs(spark, data_root, tmp_root, folder):
    data = os.path.join(data_root, folder)
    in_time = crawl.paged_search_kept_items(spark, data).where(pipeline.on_time())
    pipeline.run_over(spark, in_time, rate_table(spark, data), tmp_root)
    redone = pipeline.redo_late_run_dates(spark, data, tmp_root)
    assert rows_of(redone) == duckdb_rows(pipeline.REDO_LATE_RUN_DATES_SQL, data)[1]
    assert rows_of(pipeline.published_groups(spark, tmp_root)) == duckdb_rows(pipeline.DAILY_VACANCY_RUN_SQL, data)[1]


def test_pages_in_any_batches_give_the_outputs_of_one_run(spark, data_root, tmp_root):
    data = os.path.join(data_root, "sf0.001")
    pages, rates = spark.read.parquet(f"{data}/search_responses.parquet"), rate_table(spark, data).cache()
    outputs = lambda root: [rows_of(spark.read.option("header", True).csv(f"{root}/clean")), rows_of(pipeline.published_groups(spark, root)),
                            rows_of(spark.read.parquet(f"{root}/marts/weekday_activity"))]
    once = f"{tmp_root}/once"
    for day in sorted(r[0] for r in pages.select("run_date").distinct().collect()):
        searches.daily_search_to_marts(spark, data, str(day), once)
    expected = outputs(once)
    part = F.pmod(F.hash("keyword", "page"), F.lit(3))
    for i in (2, 0, 2, 1):  # a batch comes again
        pages.where(part == i).coalesce(1).write.mode("append").parquet(f"{tmp_root}/pages")
    for _ in range(2):  # a restart finds nothing new
        source = spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_root}/pages")
        mart = jobs.run_search_stream(spark, source, rates, f"{tmp_root}/streamed")
        assert rows_of(mart) == expected[1] and outputs(f"{tmp_root}/streamed") == expected


def test_late_first_page_brings_in_the_pages_behind_it(spark, sf001, tmp_root):
    rates, out = rate_table(spark, sf001).cache(), f"{tmp_root}/out"
    other = dt.date(2026, 9, 3)
    frame = lambda *answers: spark.createDataFrame(list(answers), RESPONSES)
    jobs.add_search_pages(frame(answer(1, [item(2, "Second")], 1), answer(0, [item(7, "Other")], 0, day=other, crawl_id=2)), rates, out)
    assert [r.vacancy_name for r in pipeline.published_groups(spark, out).collect()] == ["Other"]
    files = {f for d, _, names in os.walk(f"{out}/marts") for f in names if "2026-09-03" in d}
    jobs.add_search_pages(frame(answer(0, [item(1, "First")], 1)), rates, out)
    assert {r.vacancy_name for r in pipeline.published_groups(spark, out).collect()} == {"Other", "First", "Second"}
    assert files == {f for d, _, names in os.walk(f"{out}/marts") for f in names if "2026-09-03" in d}


def test_erased_employer_leaves_every_output(spark, data_root, tmp_root):
    data, without = os.path.join(data_root, "sf0.001"), f"{tmp_root}/without"
    records = spark.read.parquet(f"{data}/vacancy_records.parquet").where("run_date < DATE'2026-09-08'")
    # The employer of most rows, and every row of one run date, so that the date has nothing left.
    gone = records.where("employer.id IS NOT NULL").groupBy("employer.id").count().orderBy(F.desc("count")).first()[0]
    day = records.agg(F.min("run_date")).first()[0]
    records = records.withColumn("employer", F.when(F.col("run_date") == day, F.struct(
        F.lit(gone).alias("id"), F.lit("E").alias("name"), F.lit(True).alias("trusted"))).otherwise(F.col("employer")))
    for folder, kept in ((f"{tmp_root}/with", records), (without, records.where(~F.col("employer.id").eqNullSafe(gone)))):
        kept.write.parquet(f"{folder}/vacancy_records.parquet")
        for table in ("search_requests", "rate_documents"):
            os.symlink(f"{data}/{table}.parquet", f"{folder}/{table}.parquet")
        pipeline.daily_vacancy_run(spark, folder, f"{folder}/out")
        for name, job in (("current", history.vacancy_current_state_upsert), ("versions", history.vacancy_version_history)):
            job(spark, folder, f"{folder}/{name}")
    tables = {name: f"{tmp_root}/with/{name}" for name in ("current", "versions")}
    stored = lambda folder: [
        rows_of(spark.read.schema(SNAPSHOT_SCHEMA).json(f"{folder}/out/snapshots")), rows_of(spark.read.option("header", True).csv(f"{folder}/out/clean")),
        rows_of(pipeline.published_groups(spark, f"{folder}/out")), rows_of(spark.read.parquet(f"{folder}/out/marts/weekday_activity")),
        *(rows_of(spark.read.parquet(f"{folder}/{name}/{part}")) for name in tables for part in (name, "rows"))]
    before = {r.run_date: r.n for r in pipeline.published_groups(spark, f"{tmp_root}/with/out").groupBy("run_date").agg(F.sum("demand_count").alias("n")).collect()}
    erase = lambda: pipeline.erase_employer(spark, rate_table(spark, data), gone, f"{tmp_root}/with/out", tables).collect()
    removed = erase()
    assert stored(f"{tmp_root}/with") == stored(without)
    assert all(r.clean_before == before.get(r.run_date, 0) and r.clean_before - r.clean_after <= r.removed_rows for r in removed)
    assert [r.clean_after for r in removed if r.run_date == day] == [0] and erase() == []
