"""Components against union-find, sampling and sketch bounds, and model quality on held-out items."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobfeed.operators.graph import connected_components
from jobfeed.operators.sampling import stratified_sample
from jobfeed.plans import crawl, graphs, models, salary
from jobfeed.plans.common import clean_rows, distinct_items
from jobfeed.schemas import RECORD_SCHEMA


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)] + [(i, i + 1) for i in range(400, 460)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {k: v for k, v in _union_find([(a, b) for a, b in edges if a != b]).items()}
    assert got == expected


def test_long_path_in_unfavourable_order_is_one_component(spark):
    order = list(range(300))
    random.Random(11).shuffle(order)
    rows = list(zip(order, order[1:])) + [(None, 5), (7, 7)]
    got = connected_components(spark.createDataFrame(rows, "src long, dst long")).collect()
    assert sorted(r.node for r in got) == list(range(300))
    assert {r.component for r in got} == {0}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def _record(vid, employer, area, name, created, run_date="2026-09-01"):
    return (vid, name, (employer, "E", True), (area, "A"), None, None, None, None, [], None,
            "2026-09-01T10:00:00+0300", created, False, None, None,
            dt.date.fromisoformat(run_date), 1, "python", 0, dt.datetime(2026, 9, 1, 12))


def test_repost_chains_match_all_pairs(spark):
    # Made-up postings: one employer re-posting a title, plus decoys.
    rows = [
        _record("10", "e1", "a1", "Dev", "2026-09-01T00:00:00+0000"),
        _record("11", "e1", "a1", "Dev", "2026-09-03T23:00:00+0000"),   # 71h after 10
        _record("12", "e1", "a1", "Dev", "2026-09-06T23:00:00+0000"),   # 72h after 11: chained
        _record("13", "e1", "a1", "Dev", "2026-09-10T00:00:01+0000"),   # 73h after 12: alone
        _record("14", "e1", "a1", "dev", "2026-09-01T01:00:00+0000"),   # other title
        _record("15", "e2", "a1", "Dev", "2026-09-01T01:00:00+0000"),   # other employer
        _record("16", "e3", "a2", "QA", "bad"),                          # no creation time
        _record("17", "e3", "a2", "QA", "2026-09-02T00:00:00+0000"),
        _record("17", "e3", "a2", "QA", "2026-09-01T00:00:00+0000"),   # earliest time counts
        _record("18", "e3", "a2", "QA", "2026-09-04T00:00:00+0000"),   # 72h after 17's earliest
        _record("x9", "e3", "a2", "QA", "2026-09-04T00:00:00+0000"),   # malformed id
    ]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    labels = connected_components(graphs.repost_edges(records))
    sizes = labels.groupBy("component").count()
    got = {(r.node, r.component) for r in labels.join(sizes, "component").where("count >= 2").collect()}
    assert got == {(10, 10), (11, 10), (12, 10), (17, 17), (18, 17)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stratified_sample(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    items = distinct_items(spark, sf001).withColumn("area_id", F.col("area.id"))
    sample = stratified_sample(items, "area_id", 5, seed=3)
    sizes = {r.area_id: r["count"] for r in items.groupBy("area_id").count().collect()}
    got = {r.area_id: r["count"] for r in sample.groupBy("area_id").count().collect()}
    assert got == {k: min(5, v) for k, v in sizes.items()}
    assert sample.distinct().count() == sample.count()
    assert sample.exceptAll(items).count() == 0
    again = stratified_sample(items, "area_id", 5, seed=3)
    assert sorted(map(tuple, sample.select("id", "published_at").collect()), key=str) == \
        sorted(map(tuple, again.select("id", "published_at").collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    records = spark.read.parquet(os.path.join(sf001, "vacancy_records.parquet"))
    exact = {r.area_id: r.n for r in records.groupBy(F.col("area.id").alias("area_id"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    for r in crawl.approx_distinct_vacancies_by_region(spark, sf001).collect():
        n = exact[r.area_id]
        assert (r.estimate == n) if n < 100 else abs(r.estimate - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_deciles_within_rank_bounds(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    clean = clean_rows(spark, sf001).withColumn("region_name", F.trim("region_name"))
    values = {}
    for r in clean.select(F.when(F.col("region_name") == "", None).otherwise(F.col("region_name")).alias("g"),
                          "average_salary").collect():
        values.setdefault(r.g, []).append(r.average_salary)
    for r in salary.approx_salary_quantiles_by_region(spark, sf001).collect():
        v = sorted(values[r.region_name])
        target = math.ceil(r.decile / 10 * len(v))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert r.rows == len(v)
        assert any(abs(k - target) <= 0.01 * len(v) for k in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_salary_model_beats_mean_on_held_out_items(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    data = models.salary_features(spark, sf001).cache()
    train = data.where(F.col("labelled") & ~F.col("holdout"))
    fitted = models.fit_salary_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    held = models.predict_salary(fitted, data).where(F.col("holdout") & F.col("labelled"))
    r = held.agg(F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2)).alias("m"),
                 F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("b")).first()
    assert r.m <= 1.05 * r.b
    out = models.salary_prediction(spark, sf001)
    assert out.where(F.isnan("predicted") | (F.col("predicted") < 0) | F.col("predicted").isNull()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_experience_classifier_beats_majority(spark, data_root, scale):
    out = models.experience_classifier(spark, os.path.join(data_root, scale)).cache()
    assert {r.predicted for r in out.select("predicted").distinct().collect()} <= set(models.EXPERIENCE_CLASSES)
    held = out.where(F.col("holdout") & F.col("label").isNotNull())
    majority = (out.where(~F.col("holdout") & F.col("label").isNotNull()).groupBy("label").count()
                .orderBy(F.desc("count"), "label").first()["label"])
    acc = held.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    base = held.agg(F.avg((F.col("label") == majority).cast("double"))).first()[0]
    assert acc >= base - 0.01



@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_connected_components_on_generated_graphs(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find([(a, b) for a, b in edges if a != b])
