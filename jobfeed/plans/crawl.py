"""Search-crawl reports: what the paged search kept, coverage and keyword overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobfeed.functions.ids import lenient_id_cast
from jobfeed.functions.text import trim_to_null
from jobfeed.operators.joins import checked_broadcast
from jobfeed.plans.common import VACANCY_ID_SQL
from jobfeed.session import ensure_checkpoint_dir
from jobfeed.sources.tables import search_requests, vacancy_records


def kept_items(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows a serial page-by-page search keeps: pages before the first failed request.

    For each crawl and keyword the first failed page is the smallest page of
    a request with a status other than 200.  Rows on that page or later are
    dropped; rows of a crawl and keyword without failures, or without any
    request rows, are all kept, repeats included.  The failure table has one
    row per (crawl, keyword) that failed, and is broadcast after a size check.
    """
    first_fail = (requests.where(F.col("status") != 200)
                  .groupBy("crawl_id", "keyword").agg(F.min("page").alias("__first_fail")))
    joined = records.join(checked_broadcast(first_fail), ["crawl_id", "keyword"], "left")
    return (joined.where(F.col("__first_fail").isNull() | (F.col("page") < F.col("__first_fail")))
            .select(*records.columns))


def paged_search_kept_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rows the serial search would have kept, all columns unchanged."""
    return kept_items(vacancy_records(spark, data_dir), search_requests(spark, data_dir))


_FIRST_FAIL_CTE = """f AS (SELECT crawl_id, keyword, min(page) AS first_fail FROM search_requests
                           WHERE status <> 200 GROUP BY ALL)"""

PAGED_SEARCH_KEPT_ITEMS_SQL = f"""
WITH {_FIRST_FAIL_CTE}
SELECT v.* FROM vacancy_records v LEFT JOIN f USING (crawl_id, keyword)
WHERE f.first_fail IS NULL OR v.page < f.first_fail"""


def crawl_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: requests, failures, keywords cut short, rows landed and kept."""
    requests = search_requests(spark, data_dir).distinct()
    records = vacancy_records(spark, data_dir)
    failed = F.col("status") != 200
    per_day = (requests.groupBy("run_date")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count(F.when(failed, 1)).alias("failed"),
                    F.count_distinct(F.when(failed, F.struct("crawl_id", "keyword"))).alias("truncated_keywords"),
                    F.avg("elapsed_ms").alias("avg_elapsed_ms")))
    landed = records.groupBy("run_date").agg(F.count(F.lit(1)).alias("landed_rows"))
    kept = (kept_items(records.select("run_date", "crawl_id", "keyword", "page"), requests)
            .groupBy("run_date").agg(F.count(F.lit(1)).alias("kept_rows")))
    return (per_day.join(landed, "run_date", "left").join(kept, "run_date", "left")
            .select("run_date", "requests", "failed", "truncated_keywords",
                    F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
                    F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"), "avg_elapsed_ms"))


CRAWL_HEALTH_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM search_requests), {_FIRST_FAIL_CTE},
d AS (SELECT run_date, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failed,
             count(DISTINCT CASE WHEN status <> 200 THEN crawl_id::VARCHAR || '|' || keyword END) AS truncated_keywords,
             avg(elapsed_ms) AS avg_elapsed_ms FROM r GROUP BY run_date),
l AS (SELECT run_date, count(*) AS landed_rows FROM vacancy_records GROUP BY run_date),
k AS (SELECT v.run_date, count(*) AS kept_rows FROM vacancy_records v LEFT JOIN f USING (crawl_id, keyword)
      WHERE f.first_fail IS NULL OR v.page < f.first_fail GROUP BY v.run_date)
SELECT d.run_date, requests, failed, truncated_keywords, coalesce(landed_rows, 0) AS landed_rows,
       coalesce(kept_rows, 0) AS kept_rows, avg_elapsed_ms
FROM d LEFT JOIN l USING (run_date) LEFT JOIN k USING (run_date)"""


def _ids(records: DataFrame) -> DataFrame:
    return records.withColumn("vacancy_id", lenient_id_cast(F.col("id")))


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: requests, deepest page count, reported matches, rows and distinct ids."""
    requests = search_requests(spark, data_dir).distinct()
    first_page = (requests.where((F.col("page") == 0) & (F.col("status") == 200))
                  .groupBy("crawl_id", "keyword").agg(F.max("found").alias("found")))
    req = (requests.groupBy("keyword")
           .agg(F.count(F.lit(1)).alias("requests"), F.max("pages").alias("max_pages")))
    found = first_page.groupBy("keyword").agg(F.sum("found").alias("reported_found"))
    landed = (_ids(vacancy_records(spark, data_dir)).groupBy("keyword")
              .agg(F.count(F.lit(1)).alias("landed_rows"),
                   F.count_distinct("vacancy_id").alias("distinct_ids")))
    return (req.join(found, "keyword", "left").join(landed, "keyword", "full")
            .select("keyword",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.col("max_pages").cast("int").alias("max_pages"),
                    F.coalesce("reported_found", F.lit(0)).cast("bigint").alias("reported_found"),
                    F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids")))


KEYWORD_COVERAGE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM search_requests),
q AS (SELECT keyword, count(*) AS requests, max(pages) AS max_pages FROM r GROUP BY keyword),
p AS (SELECT keyword, sum(found) AS reported_found FROM
        (SELECT crawl_id, keyword, max(found) AS found FROM r WHERE page = 0 AND status = 200 GROUP BY ALL)
      GROUP BY keyword),
l AS (SELECT keyword, count(*) AS landed_rows, count(DISTINCT {VACANCY_ID_SQL}) AS distinct_ids
      FROM vacancy_records GROUP BY keyword)
SELECT coalesce(q.keyword, l.keyword) AS keyword, CAST(coalesce(requests, 0) AS BIGINT) AS requests,
       CAST(max_pages AS INTEGER) AS max_pages, CAST(coalesce(reported_found, 0) AS BIGINT) AS reported_found,
       CAST(coalesce(landed_rows, 0) AS BIGINT) AS landed_rows, CAST(coalesce(distinct_ids, 0) AS BIGINT) AS distinct_ids
FROM q LEFT JOIN p USING (keyword) FULL JOIN l ON q.keyword = l.keyword"""


def keyword_ids(records: DataFrame) -> DataFrame:
    """Distinct ``(keyword, vacancy_id)`` pairs with a valid id."""
    return (_ids(records).where(F.col("vacancy_id").isNotNull())
            .select("keyword", "vacancy_id").distinct())


def keyword_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword pair, distinct vacancies both found and the Jaccard index.

    The pairs come from a self-join of the distinct (keyword, vacancy) set on
    the vacancy: each vacancy contributes one row per pair of keywords that
    found it, bounded by the square of the number of search keywords rather
    than by the data.
    """
    kv = keyword_ids(vacancy_records(spark, data_dir))
    sizes = kv.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    a, b = kv.alias("a"), kv.alias("b")
    shared = (a.join(b, (F.col("a.vacancy_id") == F.col("b.vacancy_id")) & (F.col("a.keyword") < F.col("b.keyword")))
              .groupBy(F.col("a.keyword").alias("keyword_a"), F.col("b.keyword").alias("keyword_b"))
              .agg(F.count(F.lit(1)).alias("shared")))
    small = checked_broadcast(sizes)
    sa, sb = small.alias("sa"), small.alias("sb")
    return (shared.join(sa, F.col("keyword_a") == F.col("sa.keyword"))
            .join(sb, F.col("keyword_b") == F.col("sb.keyword"))
            .select("keyword_a", "keyword_b", "shared",
                    (F.col("shared") / (F.col("sa.n") + F.col("sb.n") - F.col("shared"))).alias("jaccard")))


KEYWORD_OVERLAP_PAIRS_SQL = f"""
WITH kv AS (SELECT DISTINCT keyword, {VACANCY_ID_SQL} AS vacancy_id FROM vacancy_records
            WHERE ({VACANCY_ID_SQL}) IS NOT NULL),
s AS (SELECT keyword, count(*) AS n FROM kv GROUP BY keyword),
p AS (SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared
      FROM kv a JOIN kv b ON a.vacancy_id = b.vacancy_id AND a.keyword < b.keyword GROUP BY ALL)
SELECT keyword_a, keyword_b, shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM p JOIN s sa ON sa.keyword = keyword_a JOIN s sb ON sb.keyword = keyword_b"""


def page_depth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and page: rows, crawls and distinct vacancies landed."""
    return (_ids(vacancy_records(spark, data_dir)).groupBy("keyword", "page")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("crawl_id").alias("crawls"),
                 F.count_distinct("vacancy_id").alias("distinct_ids")))


PAGE_DEPTH_STATS_SQL = f"""
SELECT keyword, page, count(*) AS rows, count(DISTINCT crawl_id) AS crawls,
       count(DISTINCT {VACANCY_ID_SQL}) AS distinct_ids
FROM vacancy_records GROUP BY ALL"""


def keyword_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vacancies per keyword and run date with the change from the previous date."""
    per_day = (_ids(vacancy_records(spark, data_dir)).groupBy("keyword", "run_date")
               .agg(F.count_distinct("vacancy_id").alias("found")))
    w = Window.partitionBy("keyword").orderBy("run_date")
    return (per_day.withColumn("prev_found", F.lag("found").over(w))
            .withColumn("change", F.col("found") - F.col("prev_found")))


KEYWORD_DAY_OVER_DAY_SQL = f"""
WITH d AS (SELECT keyword, run_date, count(DISTINCT {VACANCY_ID_SQL}) AS found FROM vacancy_records GROUP BY ALL)
SELECT keyword, run_date, found, lag(found) OVER (PARTITION BY keyword ORDER BY run_date) AS prev_found,
       found - lag(found) OVER (PARTITION BY keyword ORDER BY run_date) AS change FROM d"""


def rolling_7day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vacancies per trimmed title and run date, with a trailing 7-day sum."""
    per_day = (_ids(vacancy_records(spark, data_dir))
               .groupBy(trim_to_null("name").alias("title"), "run_date")
               .agg(F.count_distinct("vacancy_id").alias("active"))
               .where(F.col("active") > 0))
    w = Window.partitionBy("title").orderBy(F.unix_date("run_date")).rangeBetween(-6, 0)
    return per_day.withColumn("rolling_7d", F.sum("active").over(w))


ROLLING_7DAY_DEMAND_SQL = f"""
WITH d AS (SELECT nullif(trim(name), '') AS title, run_date, count(DISTINCT {VACANCY_ID_SQL}) AS active
           FROM vacancy_records GROUP BY ALL HAVING count(DISTINCT {VACANCY_ID_SQL}) > 0)
SELECT title, run_date, active,
       CAST(sum(active) OVER (PARTITION BY title ORDER BY run_date
                              RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM d"""


def top_employers_by_postings(spark: SparkSession, data_dir: str, top: int = 25) -> DataFrame:
    """Employers with the most distinct vacancies; ties broken by employer id."""
    per_employer = (_ids(vacancy_records(spark, data_dir)).where(F.col("employer.id").isNotNull())
                    .groupBy(F.col("employer.id").alias("employer_id"))
                    .agg(F.max("employer.name").alias("name"),
                         F.count_distinct("vacancy_id").alias("vacancies")))
    order = [F.col("vacancies").desc(), F.col("employer_id").asc()]
    return (per_employer.orderBy(*order).limit(top)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("employer_id", "name", "vacancies", "rank"))


TOP_EMPLOYERS_BY_POSTINGS_SQL = f"""
WITH e AS (SELECT employer.id AS employer_id, max(employer.name) AS name,
                  count(DISTINCT {VACANCY_ID_SQL}) AS vacancies
           FROM vacancy_records WHERE employer.id IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY vacancies DESC, employer_id ASC) AS INTEGER) AS rank FROM e)
WHERE rank <= 25"""


def _counted(text: str) -> F.Column:
    """Text that a sketch counts even when it is empty."""
    return F.concat(F.lit("="), F.col(text))


def approx_distinct_vacancies_by_region(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Rows and approximate distinct id texts per area id, from mergeable HLL sketches.

    The sketches count exactly while small and keep a relative error near
    ``1.04 / sqrt(2 ** lg_k)`` beyond.
    """
    return (vacancy_records(spark, data_dir).groupBy(F.col("area.id").alias("area_id"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_counted("id"), lg_k)), F.lit(0))
                 .cast("bigint").alias("estimate")))


def approx_distinct_employers_by_keyword(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-null employer ids per keyword and run date."""
    return (vacancy_records(spark, data_dir).groupBy("keyword", "run_date")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_counted("employer.id"), lg_k)), F.lit(0))
                 .cast("bigint").alias("estimate")))


def keyword_cover_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keywords in the order in which each adds most vacancies to those before it.

    Vacancies are first counted per set of keywords that found them.  Each rank
    then needs one small aggregate over these counts and brings one row, the
    chosen keyword, to the driver.  Ties go to the smallest keyword.
    """
    ensure_checkpoint_dir(spark)
    records = vacancy_records(spark, data_dir)
    sets = (keyword_ids(records).groupBy("vacancy_id").agg(F.array_sort(F.collect_list("keyword")).alias("keywords"))
            .groupBy("keywords").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    per_keyword = sets.select(F.explode("keywords").alias("keyword"), "n").groupBy("keyword").agg(F.sum("n").alias("found"))
    # One row per search keyword.
    found = {r.keyword: r.found or 0 for r in records.select("keyword").distinct().join(per_keyword, "keyword", "left").collect()}
    ranked: dict[str, int] = {}
    while True:
        new = sets.where(~F.arrays_overlap("keywords", F.array(*map(F.lit, ranked)).cast("array<string>")))
        best = (new.select(F.explode("keywords").alias("keyword"), "n").groupBy("keyword").agg(F.sum("n").alias("added"))
                .orderBy(F.desc("added"), "keyword").first())
        if best is None:
            break
        ranked[best.keyword] = best.added
    ranked |= {k: 0 for k in sorted(found.keys() - ranked.keys(), key=str.encode)}
    total, covered, rows = sum(ranked.values()), 0, []
    for rank, (keyword, added) in enumerate(ranked.items(), 1):
        covered += added
        rows.append((keyword, rank, found[keyword], added, covered, covered / total if total else None))
    return spark.createDataFrame(rows, "keyword string, rank int, found bigint, added bigint, covered bigint, share double")
