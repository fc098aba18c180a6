"""Rate documents built here as windows-1251 XML, including broken ones."""

from __future__ import annotations

import datetime as dt
from jobfeed.sources.rates import load_rate_table, rates_for_date, validate_documents


def _doc(entries, truncate: bool = False) -> bytes:
    body = "".join(
        f'<Valute ID="Q{i}"><NumCode>{100 + i}</NumCode><CharCode>{code}</CharCode>'
        f"<Nominal>{nominal}</Nominal><Name>Валюта {code}</Name><Value>{value}</Value></Valute>"
        for i, (code, nominal, value) in enumerate(entries))
    text = ('<?xml version="1.0" encoding="windows-1251"?><ValCurs Date="01.10.2026" name="Курсы валют">'
            + body + "</ValCurs>")
    if truncate:
        text = text[: len(text) // 2]
    return text.encode("cp1251")


def _docs(spark):
    t = dt.datetime(2026, 10, 1, 8, 0)
    rows = [
        ("rates/2026-10-01.xml", t, _doc([("USD", "1", "96,5000"), ("EUR", "1", "102,2500"),
                                          ("KZT", "100", "20,3125"), ("USD", "1", "99,0000")])),
        # the same download stored twice
        ("rates/2026-10-01.xml", t, _doc([("USD", "1", "96,5000"), ("EUR", "1", "102,2500"),
                                          ("KZT", "100", "20,3125"), ("USD", "1", "99,0000")])),
        ("rates/2026-10-02.xml", t, _doc([("USD", "1", "n/a"), ("USD", "1", "97,0000"), ("EUR", "0", "1,0")])),
        ("rates/2026-10-03.xml", t, _doc([("USD", "1", "98,0000")], truncate=True)),
        ("rates/2026-10-05.xml", t, _doc([("USD", "1", "100,0000")])),
    ]
    return spark.createDataFrame(rows, "file_name string, fetched_at timestamp, content binary")


def test_load_rate_table(spark):
    got = {(str(r.rate_date), r.currency): r.rate for r in load_rate_table(_docs(spark)).collect()}
    assert got == {
        ("2026-10-01", "USD"): 96.5, ("2026-10-01", "EUR"): 102.25, ("2026-10-01", "KZT"): 0.203125,
        # the first USD entry is malformed and still wins; a zero nominal gives no rate
        ("2026-10-02", "USD"): None, ("2026-10-02", "EUR"): None,
        ("2026-10-05", "USD"): 100.0,
    }


def test_rates_for_date_takes_latest_date_with_rows(spark):
    table = load_rate_table(_docs(spark))
    # 2026-10-03 is truncated, so 2026-10-04 falls back to 2026-10-02
    got = {r.currency: r.rate for r in rates_for_date(table, "2026-10-04").collect()}
    assert got == {"USD": None, "EUR": None}
    assert rates_for_date(table, "2026-09-30").count() == 0


def test_validate_documents(spark):
    got = {r.file_name: tuple(r)[1:] for r in validate_documents(_docs(spark)).collect()}
    assert got == {
        "rates/2026-10-01.xml": (2, True, 4, 3, 1, 0),
        "rates/2026-10-02.xml": (1, True, 3, 2, 1, 2),
        "rates/2026-10-03.xml": (1, False, 0, 0, 0, 0),
        "rates/2026-10-05.xml": (1, True, 1, 1, 0, 0),
    }


def test_rate_entries_parsed(spark, tmp_root):
    from jobfeed.plans import blocks
    from jobfeed.sources.tables import table_path

    _docs(spark).write.parquet(table_path(tmp_root, "rate_documents"))
    got = [(r.file_name[-14:-4], r.position, r.currency, r.value, r.rate)
           for r in blocks.rate_entries_parsed(spark, tmp_root).orderBy("file_name", "position").collect()]
    assert got[:4] == [("2026-10-01", 0, "USD", 96.5, 96.5), ("2026-10-01", 1, "EUR", 102.25, 102.25),
                       ("2026-10-01", 2, "KZT", 20.3125, 0.203125), ("2026-10-01", 3, "USD", 99.0, 99.0)]
    # duplicates of a file are read once; the truncated document yields no entries
    assert [g[0] for g in got].count("2026-10-01") == 4
    assert "2026-10-03" not in {g[0] for g in got}
    assert ("2026-10-02", 0, "USD", None, None) in got


def test_rate_documents_from_files(spark, tmp_root):
    import os

    from jobfeed.sources.rates import rate_documents_from_files

    os.makedirs(os.path.join(tmp_root, "rates"))
    for name, doc in [("2026-10-01.xml", _doc([("USD", "1", "96,5000")])),
                      ("2026-10-02.xml", _doc([("EUR", "1", "102,2500")], truncate=True))]:
        with open(os.path.join(tmp_root, "rates", name), "wb") as fh:
            fh.write(doc)
    docs = rate_documents_from_files(spark, tmp_root)
    assert sorted(r.file_name for r in docs.collect()) == ["rates/2026-10-01.xml", "rates/2026-10-02.xml"]
    assert [(str(r.rate_date), r.currency, r.rate) for r in load_rate_table(docs).collect()] == [
        ("2026-10-01", "USD", 96.5)]


def test_text_after_the_root_and_padded_codes(spark):
    import datetime as dt

    from jobfeed.sources.rates import load_rate_table

    # Documents made up for the test.
    entry = "<Valute><CharCode>{}</CharCode><Nominal>1</Nominal><Value>{}</Value></Valute>"
    good = "<ValCurs>" + entry.format(" USD ", "5,0") + entry.format("USD", "7,0") + "</ValCurs>"
    docs = {"rates/2026-09-01.xml": good + "\n<!-- end -->\n", "rates/2026-09-02.xml": good + "junk",
            "rates/2026-09-03.xml": good + "<ValCurs></ValCurs>", "rates/latest.xml": good, "rates/2026-13-45.xml": good}
    table = spark.createDataFrame([(n, dt.datetime(2026, 9, 1), bytearray(x.encode())) for n, x in docs.items()],
                                  "file_name string, fetched_at timestamp, content binary")
    got = {(str(r.rate_date), r.currency): r.rate for r in load_rate_table(table).collect()}
    assert got == {("2026-09-01", " USD "): 5.0, ("2026-09-01", "USD"): 7.0}
