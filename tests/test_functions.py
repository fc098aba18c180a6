"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobfeed.functions import (
    calendar_parts, experience_years, fold_title, lenient_id_cast, salary_midpoint, trim_to_null,
)
from jobfeed.functions.rates import fx_unit_rate
from jobfeed.functions.titles import profession_key
from jobfeed.operators.joins import attach_rate

RATES = [("USD", 96.5), ("EUR", 102.25), ("KZT", 0.203125)]


def test_lenient_id_cast(spark):
    rows = [("7",), (" 7",), ("x7",), ("12.5",), ("",), (None,), ("+7",), ("-3",),
            ("9223372036854775807",), ("9223372036854775808",), ("1e3",), ("7 ",)]
    out = spark.createDataFrame(rows, "id string").select("id", lenient_id_cast("id").alias("v")).collect()
    got = {r.id: r.v for r in out}
    assert got == {"7": 7, " 7": 7, "x7": None, "12.5": None, "": None, None: None, "+7": 7, "-3": -3,
                   "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
                   "1e3": None, "7 ": 7}


@pytest.mark.parametrize("label,years", [
    ("Нет опыта", 0), ("От 1 года до 3 лет", 1), ("От 3 до 6 лет", 3), ("Более 6 лет", 6),
    ("От 3 лет", None), ("от 1 до 3", None), (None, None), ("Более года", None),
    (" Нет опыта", None), ("Не указан", None), (" От 1 года до 3 лет ", 1),
])
def test_experience_years(spark, label, years):
    df = spark.createDataFrame([(label,)], "label string")
    assert df.select(experience_years("label")).first()[0] == years


SALARY_CASES = [
    # from, to, currency, daily cleanse, keeping one-sided ranges
    (100, 200, "USD", 14475.0, 14475.0),
    (101, 200, "RUR", 150.5, 150.5),
    (100, 0, "USD", 9650.0, 9650.0),
    (0, 200, "KZT", 40.625, 40.625),
    (0, 0, "USD", 0.0, 0.0),
    (100, None, "USD", None, 9650.0),
    (None, 200, "EUR", None, 20450.0),
    (None, None, "USD", None, None),
    (100, 200, "XXX", 150.0, 150.0),
    (100, 200, "usd", 150.0, 150.0),
    (100, 200, None, 150.0, 150.0),
]


@pytest.mark.parametrize("lo,hi,cur,drop,keep", SALARY_CASES)
def test_salary_in_roubles(spark, lo, hi, cur, drop, keep):
    df = spark.createDataFrame([(lo, hi, cur)], "lo long, hi long, currency string")
    rates = spark.createDataFrame(RATES, "currency string, rate double")
    priced = attach_rate(df, rates, "currency")
    row = priced.select((salary_midpoint("lo", "hi") * F.col("rate")).alias("d"),
                        (salary_midpoint("lo", "hi", "keep") * F.col("rate")).alias("k")).first()
    assert (row.d, row.k) == (drop, keep)


def test_rate_lookup_keeps_row_count(spark):
    df = spark.createDataFrame([(c,) for c in ["USD", "USD", None, "usd", "XXX"]], "currency string")
    rates = spark.createDataFrame(RATES, "currency string, rate double")
    out = attach_rate(df, rates, "currency", matched_col="matched").collect()
    assert len(out) == 5
    assert sorted((r.currency or "", r.rate, r.matched) for r in out) == [
        ("", 1.0, False), ("USD", 96.5, True), ("USD", 96.5, True), ("XXX", 1.0, False), ("usd", 1.0, False)]


@pytest.mark.parametrize("text,parts", [
    ("2023-10-01T12:00:00+0300", (1, 7, 9, 1, 10, 2023)),
    ("2023-10-31T12:00:00+0300", (3, 2, 9, 31, 10, 2023)),
    ("2023-11-15T12:00:00+0300", (1, 3, 9, 15, 11, 2023)),
    ("2024-01-01T01:30:00+0300", (3, 7, 22, 31, 12, 2023)),
    ("2024-01-01T01:30:00-0500", (1, 1, 6, 1, 1, 2024)),
    ("bad", (None,) * 6),
    ("", (None,) * 6),
    (None, (None,) * 6),
])
def test_calendar_parts_in_utc(spark, text, parts):
    df = spark.createDataFrame([(text,)], "t string")
    p = calendar_parts("t")
    row = df.select(*[p[k] for k in ("day_of_week", "iso_weekday", "hour", "day", "month", "year")]).first()
    assert tuple(row) == parts


def test_calendar_parts_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("2024-01-01T01:30:00+0300",)], "t string")
    p = calendar_parts("t")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(p["hour"], p["day"]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (22, 31)


def test_fx_unit_rate(spark):
    rows = [("96,5000", "1"), ("20,3125", "100"), ("n/a", "1"), ("10,0", "0"), ("10,0", "x"), (None, "1")]
    out = [r[0] for r in spark.createDataFrame(rows, "v string, n string")
           .select(fx_unit_rate("v", "n")).collect()]
    assert out == [96.5, 0.203125, None, None, None, None]


def test_text_keys(spark):
    rows = [("  Data Engineer ",), ("",), ("   ",), (None,), ("Data  Engineer",)]
    out = spark.createDataFrame(rows, "t string").select(trim_to_null("t"), fold_title("t")).collect()
    assert [tuple(r) for r in out] == [
        ("Data Engineer", "data engineer"), (None, ""), (None, ""), (None, None),
        ("Data  Engineer", "data engineer")]
    nbsp = spark.createDataFrame([("Backend\u00a0developer",)], "t string").select(fold_title("t")).first()[0]
    assert nbsp == "backend developer"


def test_calendar_parts_in_another_zone(spark):
    # 2026-03-29 01:30 UTC is 03:30 in Berlin (after the spring change) and 04:30 in Moscow.
    df = spark.createDataFrame([("2026-03-29T01:30:00+0000",), ("2026-01-15T23:30:00+0000",)], "t string")
    berlin, moscow = calendar_parts("t", "Europe/Berlin"), calendar_parts("t", "Europe/Moscow")
    got = [tuple(r) for r in df.select(berlin["hour"], berlin["day"], moscow["hour"], moscow["day"],
                                       moscow["iso_weekday"]).collect()]
    assert got == [(3, 29, 4, 29, 7), (0, 16, 2, 16, 5)]


def test_local_path():
    from jobfeed.session import local_path

    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("hdfs://nn/x") is None
    assert local_path("/tmp/y") == "/tmp/y"


def test_cli_lists_every_job(capsys):
    from jobfeed.cli import JOBS, main

    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == len(JOBS)


def test_cli_runs_a_job_to_a_new_path(spark, sf001, tmp_root):
    import os

    from jobfeed.cli import main

    out = os.path.join(tmp_root, "weekday")
    assert main(["run", "mart_weekday_activity", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 7


def test_id_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("7\n",), ("7\r",), (" 7 ",), ("+7",)], "id string")
    assert [r[0] for r in rows.select(lenient_id_cast("id")).collect()] == [None, None, 7, 7]


@pytest.mark.parametrize("title,same_as", [
    ("Kotlin разработчик в продуктовую команду", "Kotlin разработчик"),
    ("Инженер данных в команду платежей", "Data  Engineer / remote"),
    ("Senior Python developer (remote)", "Python-разработчик, стажер"),
    ("Руководитель", "руководитель "),
])
def test_variants_of_a_title_share_a_profession_key(spark, title, same_as):
    a, b = spark.createDataFrame([(title, same_as)], "a string, b string").select(
        profession_key("a"), profession_key("b")).first()
    assert a == b != ""


def test_different_professions_keep_different_keys(spark):
    titles = ["C++ engineer", "C# engineer", "Rust engineer", "Руководитель", "Ведущий", "(QA)", "?", ""]
    keys = spark.createDataFrame([(t,) for t in titles], "t string").select(profession_key("t")).collect()
    assert len({k[0] for k in keys}) == len(titles)
