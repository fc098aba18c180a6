"""Properties over generated rows: dedup is idempotent, lookups keep rows, marts add up."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobfeed.operators.cleanse import clean_vacancies
from jobfeed.operators.dedup import dedup_items
from jobfeed.operators.joins import attach_rate
from jobfeed.operators.marts import mart_demand, mart_weekday_activity
from jobfeed.schemas import RECORD_SCHEMA

LABELS = ["Нет опыта", "От 1 года до 3 лет", "От 3 до 6 лет", "Более 6 лет", "Более года", None]
CURRENCIES = ["RUR", "USD", "usd", "XXX", None]

record = st.tuples(
    st.sampled_from(["1", " 2", "x3", "4.5", None]),
    st.sampled_from(["Dev", " Dev ", "dev", "", None]),
    st.sampled_from(["E1", None]),
    st.sampled_from(["R1", "R1 ", None]),
    st.one_of(st.none(), st.tuples(st.sampled_from([0, 100, None]), st.sampled_from([0, 300, None]),
                                   st.sampled_from(CURRENCIES))),
    st.sampled_from(LABELS),
    st.sampled_from(["2026-09-01T10:00:00+0300", "2026-09-07T23:30:00-0100", "bad", None]),
    st.sampled_from(["python", "java"]),
)


def _rows(spark, recs):
    rows = []
    for rid, name, employer, area, sal, exp, pub, kw in recs:
        rows.append((rid, name, (None, employer, None) if employer else None, (None, area) if area else None,
                     (sal[0], sal[1], sal[2], None) if sal else None, (None, exp) if exp else None,
                     (None, "full"), None, [], None, pub, None, None, None, None,
                     dt.date(2026, 9, 1), 1, kw, 0, dt.datetime(2026, 9, 1, 12)))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=0, max_size=25))
def test_properties(spark, recs):
    records = _rows(spark, recs)
    once = dedup_items(records)
    assert sorted(map(str, dedup_items(once).collect())) == sorted(map(str, once.collect()))
    rates = spark.createDataFrame([("USD", 90.0)], "currency string, rate double")
    assert attach_rate(records, rates).count() == records.count()
    clean = clean_vacancies(records, rates).cache()
    n = clean.count()
    assert (mart_demand(clean).agg(F.sum("demand_count")).first()[0] or 0) == n
    assert (mart_weekday_activity(clean).agg(F.sum("vacancy_count")).first()[0] or 0) == n
    assert clean.where(" OR ".join(f"{c} IS NULL" for c in clean.columns)).count() == 0


def test_digest_dedup_gives_the_same_clean_table(spark, sf001, odd_dir):
    from conftest import rows_of
    from jobfeed.plans.common import clean_rows

    for d in (sf001, odd_dir):
        assert rows_of(clean_rows(spark, d, dedup_method="digest")) == rows_of(clean_rows(spark, d))


def _python_id(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    value = int(t)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def _python_years(label):
    import re

    if label is None:
        return None
    if label == "Нет опыта":
        return 0
    if ("От" in label and "до" in label) or "Более" in label:
        m = re.search(r"[0-9]+", label)
        return int(m.group(0)) if m and int(m.group(0)) < 2 ** 31 else None
    return None


id_text = st.one_of(st.none(), st.text(alphabet=" +-0123456789x.٣", max_size=22),
                    st.integers(-(2 ** 64), 2 ** 64).map(str))
label_text = st.one_of(st.none(), st.sampled_from(LABELS[:-1]),
                       st.lists(st.sampled_from(["От", "до", "Более", "Нет опыта", " ", "1", "3", "12", "лет",
                                                 "года", "x", "٣"]), max_size=6).map("".join))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(id_text, label_text), min_size=1, max_size=40))
def test_id_and_label_rules_match_python(spark, rows):
    from jobfeed.functions import experience_years, lenient_id_cast

    df = spark.createDataFrame(rows, "id string, label string")
    got = [(r.v, r.y) for r in df.select(lenient_id_cast("id").alias("v"), experience_years("label").alias("y")).collect()]
    assert got == [(_python_id(i), _python_years(label)) for i, label in rows]
