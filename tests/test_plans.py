"""Physical-plan shape of the main jobs: broadcast rate join, JVM-only expressions, pruned scans."""

from __future__ import annotations

from jobfeed.plans import core, crawl
from jobfeed.plans.common import clean_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleanse_broadcasts_rates_and_stays_on_the_jvm(spark, sf001):
    plan = _plan(clean_rows(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(core.lenient_id_cast(spark, sf001))
    assert "ReadSchema: struct<id:string>" in plan
    plan = _plan(crawl.page_depth_stats(spark, sf001))
    assert "ReadSchema: struct<id:string,crawl_id:bigint,keyword:string,page:int>" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_kept_items_broadcasts_the_failure_table(spark, sf001):
    plan = _plan(crawl.paged_search_kept_items(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_daily_cleanse_broadcasts_the_rate_calendar(spark, sf001):
    import datetime as dt

    from jobfeed.operators.daily import clean_by_run_date
    from jobfeed.plans.common import rate_table
    from jobfeed.sources.tables import vacancy_records

    records = vacancy_records(spark, sf001)
    plan = _plan(clean_by_run_date(records, rate_table(spark, sf001), dt.date(2026, 11, 30)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_daily_cleanse_shuffles_no_item_that_gives_no_clean_row(spark, sf001):
    import datetime as dt

    from jobfeed.operators.daily import clean_by_run_date
    from jobfeed.plans.common import rate_table
    from jobfeed.sources.tables import vacancy_records

    cleaned = lambda **options: clean_by_run_date(vacancy_records(spark, sf001), rate_table(spark, sf001), dt.date(2026, 11, 30), **options)
    for clean in (cleaned(), cleaned(first_fetch=True)):
        before_shuffle = _plan(clean).split("Exchange hashpartitioning(", 1)[1]
        assert "atleastnnonnulls(13" in before_shuffle.lower()
        assert "snippet" not in before_shuffle.split("\n", 1)[0]


def test_version_history_is_dealt_once(spark, sf001):
    from jobfeed.operators.state import version_history
    from jobfeed.sources.tables import vacancy_records

    assert _plan(version_history(vacancy_records(spark, sf001))).count("Exchange hashpartitioning(") == 1
