"""Streams split into several batches, restarts, and the current-state merge."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobfeed.operators.state import (
    StateTable, add_landed_rows, erase_landed_rows, merge_summaries, public_state, summarize_rows, version_history,
)
from jobfeed.plans.common import clean_rows, rates_at
from jobfeed.streaming import jobs

from conftest import rows_of


def _split_records(spark, sf_dir, root, parts=4):
    """Write the landed rows as several files, landed in shuffled run-date order."""
    records = spark.read.parquet(os.path.join(sf_dir, "vacancy_records.parquet"))
    bucket = F.pmod(F.hash("run_date"), F.lit(parts))
    for i in (2, 0, 3, 1):
        records.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"part{i}"))
    return records.schema


def _stream(spark, schema, root):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(root))


def test_clean_stream_in_batches_equals_batch_cleanse(spark, sf001, tmp_root):
    src = os.path.join(tmp_root, "src")
    schema = _split_records(spark, sf001, src)
    rates = rates_at(spark, sf001)
    out = os.path.join(tmp_root, "out")
    first = jobs.run_clean_stream(spark, _stream(spark, schema, src), out, rates=rates)
    expected = rows_of(clean_rows(spark, sf001))
    assert rows_of(first) == expected
    # A restart on the same checkpoint reprocesses nothing.
    again = jobs.run_clean_stream(spark, _stream(spark, schema, src), out, rates=rates)
    assert rows_of(again) == expected


def test_state_merge_is_order_and_split_independent(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "vacancy_records.parquet"))
    one_pass = rows_of(public_state(summarize_rows(records)))
    a = records.where("run_date < DATE'2026-10-01'")
    b = records.where("run_date >= DATE'2026-10-01' AND run_date < DATE'2026-11-01'")
    c = records.where("run_date >= DATE'2026-11-01'")
    merged = merge_summaries(summarize_rows(c), summarize_rows(a), summarize_rows(b))
    assert rows_of(public_state(merged)) == one_pass


def test_state_table_skips_replayed_batches(spark, sf001, tmp_root):
    records = spark.read.parquet(os.path.join(sf001, "vacancy_records.parquet"))
    table = StateTable(spark, os.path.join(tmp_root, "state"))
    late = records.where("run_date >= DATE'2026-10-15'")
    early = records.where("run_date < DATE'2026-10-15'")
    assert table.upsert(late, 0)
    assert table.upsert(early, 1)
    assert not table.upsert(late, 0)
    assert rows_of(table.read()) == rows_of(public_state(summarize_rows(records)))


def test_landing_counts_stream_restart(spark, sf001, tmp_root):
    src = os.path.join(tmp_root, "src")
    schema = _split_records(spark, sf001, src)
    out = os.path.join(tmp_root, "counts")
    for _ in range(2):
        q = (jobs.landing_counts(_stream(spark, schema, src)).writeStream.outputMode("complete")
             .option("checkpointLocation", os.path.join(out, "_ckpt"))
             .foreachBatch(jobs._publish_each_batch(os.path.join(out, "table")))
             .trigger(availableNow=True).start())
        q.awaitTermination()
    records = spark.read.parquet(os.path.join(sf001, "vacancy_records.parquet"))
    assert rows_of(jobs.read_published(spark, os.path.join(out, "table"))) == rows_of(jobs.landing_counts(records))


def test_weekday_stream_in_batches_equals_batch_mart(spark, sf001, tmp_root):
    from jobfeed.functions.calendar import iso_weekday
    from jobfeed.operators.marts import mart_weekday_activity

    src = os.path.join(tmp_root, "src")
    schema = _split_records(spark, sf001, src)
    clean = jobs.clean_stream(_stream(spark, schema, src), rates_at(spark, sf001))
    counts = (clean.groupBy(iso_weekday(F.col("publish_date")).alias("weekday"))
              .agg(F.count(F.lit(1)).alias("vacancy_count")))
    out = os.path.join(tmp_root, "weekday")
    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", os.path.join(out, "_ckpt"))
         .foreachBatch(jobs._publish_each_batch(os.path.join(out, "table"))).trigger(availableNow=True).start())
    q.awaitTermination()
    assert rows_of(jobs.read_published(spark, os.path.join(out, "table"))) == \
        rows_of(mart_weekday_activity(clean_rows(spark, sf001)))


def test_upsert_stream_in_batches_equals_one_pass(spark, sf001, tmp_root):
    src = os.path.join(tmp_root, "src")
    schema = _split_records(spark, sf001, src)
    table = StateTable(spark, os.path.join(tmp_root, "state"))
    for _ in range(2):  # the second start finds every batch committed
        jobs.upsert_stream(_stream(spark, schema, src), table, os.path.join(tmp_root, "_ckpt")).awaitTermination()
    records = spark.read.parquet(os.path.join(sf001, "vacancy_records.parquet"))
    assert rows_of(table.read()) == rows_of(public_state(summarize_rows(records)))
    assert table.last_batch() == 3
    lost = jobs.upsert_stream(_stream(spark, schema, src), table, os.path.join(tmp_root, "_new_ckpt"))
    with pytest.raises(StreamingQueryException, match="belongs to another stream"):
        lost.awaitTermination()


def test_state_table_appends_deltas_and_compacts(spark, sf001, tmp_root):
    records = spark.read.parquet(os.path.join(sf001, "vacancy_records.parquet"))
    table = StateTable(spark, os.path.join(tmp_root, "state"), compact_every=3)
    months = ["2026-09", "2026-10", "2026-11"]
    for i, month in enumerate(months + ["2026-09"]):
        batch = records.where(F.date_format("run_date", "yyyy-MM") == month)
        wrote = table.upsert(batch, i % 3)
        assert wrote == (i < 3)
        head = table.versions.latest()
        assert len(head["deltas"]) + (1 if head["base"] else 0) >= 1
    assert table.versions.latest()["base"] is not None  # the third batch compacted
    assert rows_of(table.read()) == rows_of(public_state(summarize_rows(records)))


ONE_PASS = {"current": lambda records: public_state(summarize_rows(records)), "versions": version_history}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", sorted(ONE_PASS))
def test_rows_of_a_run_date_may_come_in_any_batches(spark, data_root, tmp_root, table, folder):
    records = spark.read.parquet(os.path.join(data_root, folder, "vacancy_records.parquet"))
    part = F.pmod(F.hash(F.to_json(F.struct(*records.columns))), F.lit(3))  # copies of a row stay together
    batches = [records.where(part == i) for i in range(3)]
    everything = rows_of(ONE_PASS[table](records))
    for i in (2, 0, 2, 1):
        stored = add_landed_rows(batches[i], tmp_root, table, buckets=2)
    assert rows_of(stored) == everything
    assert rows_of(add_landed_rows(records, tmp_root, table, buckets=2)) == everything


def test_a_batch_rewrites_only_the_buckets_it_adds_to(spark, sf001, tmp_root):
    records = spark.read.parquet(os.path.join(sf001, "vacancy_records.parquet"))
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(tmp_root) for f in names if f.endswith(".parquet")}
    add_landed_rows(records.where("id <> '7'"), tmp_root, "current", buckets=16)
    first = files()
    add_landed_rows(records, tmp_root, "current", buckets=16)
    assert files() == first
    one = records.limit(1).withColumn("id", F.lit("7"))
    assert add_landed_rows(one, tmp_root, "current", buckets=16).where("vacancy_id = 7").count() == 1
    assert {os.path.basename(os.path.dirname(f)) for f in files() ^ first} == {os.path.basename(os.path.dirname(f)) for f in files() - first}
    assert len({os.path.dirname(f) for f in files() - first}) == 2  # one bucket of the rows and one of the table


@pytest.mark.parametrize("table", sorted(ONE_PASS))
def test_erased_rows_leave_the_stored_tables(spark, sf001, tmp_root, table):
    records = spark.read.parquet(os.path.join(sf001, "vacancy_records.parquet"))
    some = records.where("run_date < DATE'2026-09-05'")
    gone = some.where("employer.id IS NOT NULL").first().employer.id
    add_landed_rows(some, tmp_root, table, buckets=100)
    erase_landed_rows(spark, tmp_root, table, F.col("employer_id") == gone, buckets=100)
    stored = spark.read.parquet(f"{tmp_root}/{table}").drop("bucket")
    assert rows_of(stored) == rows_of(ONE_PASS[table](some.where(~F.col("employer.id").eqNullSafe(gone))))


def test_later_row_closes_the_open_version(spark, tmp_root):
    schema = ("id string, name string, employer struct<id string>, area struct<id string>, "
              "salary struct<from bigint, to bigint, currency string>, published_at string, "
              "fetched_at timestamp, run_date date")
    days = [datetime(2026, 9, d, 12) for d in (1, 2, 3)]
    rows = [("7", name, None, None, None, "p", day, day.date()) for name, day in zip(["Cook", "Cook", "Chef"], days)]
    root = os.path.join(tmp_root, "history")
    for row in rows:
        table = add_landed_rows(spark.createDataFrame([row], schema), root, "versions")
    got = [(r.version, r.name, r.valid_from, r.valid_to, r.rows) for r in table.orderBy("version").collect()]
    assert got == [(1, "Cook", days[0], days[2], 2), (2, "Chef", days[2], None, 1)]
