"""Jobs over recorded search responses: paging, the whole daily job, real openings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.ids import lenient_id_cast
from jobfeed.operators.graph import connected_components
from jobfeed.operators.marts import conform_mart
from jobfeed.plans.common import VACANCY_ID_SQL, rate_table
from jobfeed.plans.graphs import REPOST_CHAINS_SQL, repost_edges
from jobfeed.plans.pipeline import run_over
from jobfeed.schemas import AVERAGE_SALARY_SCHEMA
from jobfeed.session import ensure_checkpoint_dir, scratch_path
from jobfeed.sinks.jdbc import publish_table
from jobfeed.sources.search_api import recorded_search, search_items
from jobfeed.sources.tables import search_responses


def searched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item that paging through the recorded responses returns, repeats kept."""
    return (recorded_search(search_responses(spark, data_dir))
            .select("crawl_id", "keyword", "page", "item_index", "id", "name", "published_at", "item_json"))


_SEARCHED_ITEMS = """
WITH RECURSIVE answers AS (
  SELECT crawl_id, keyword, page, b FROM (
    SELECT crawl_id, keyword, page, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS b FROM search_responses)
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.items') = 'ARRAY'
    AND json_type(b, '$.pages') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
paged AS (
  SELECT * FROM answers WHERE page = 0
  UNION ALL
  SELECT a.* FROM paged p JOIN answers a ON a.crawl_id = p.crawl_id AND a.keyword = p.keyword AND a.page = p.page + 1
  WHERE CAST(p.b->>'$.pages' AS DOUBLE) > p.page),
items AS (
  SELECT crawl_id, keyword, page, unnest(json_extract(b, '$.items[*]')) AS item,
         generate_subscripts(json_extract(b, '$.items[*]'), 1) - 1 AS item_index FROM paged)
SELECT crawl_id, keyword, page, CAST(item_index AS INTEGER) AS item_index, item->>'$.id' AS id, item->>'$.name' AS name,
       item->>'$.published_at' AS published_at{more} FROM items"""

# Without the items' JSON text, whose layout is open.
SEARCHED_ITEMS_SQL = _SEARCHED_ITEMS.format(more="")


def daily_search_to_marts(spark: SparkSession, data_dir: str, run_date: str | None = None,
                          output_root: str | None = None, url: str | None = None,
                          properties: dict[str, str] | None = None,
                          table: str = "average_salary_by_city_profession") -> DataFrame:
    """The whole daily job for one run date, the latest unless given.

    The date's search items are landed as its snapshot, cleaned at its rates
    and published as marts; with a database ``url`` the salary ``table`` is
    replaced too.  A rerun replaces the date's outputs and no others.  Returns
    the date's salary-and-demand mart, without rows if the search found nothing.
    """
    responses = search_responses(spark, data_dir)
    day = F.lit(run_date or responses.agg(F.max("run_date")).first()[0]).cast("date")
    ensure_checkpoint_dir(spark)
    pages = recorded_search(responses.where(F.col("run_date") == day)).select("run_date", "keyword", "page", "item_json")
    found = search_items(pages, "run_date").checkpoint()
    mart = run_over(spark, found, rate_table(spark, data_dir).cache(), output_root or scratch_path(spark, "daily"))
    if url and not found.isEmpty():
        publish_table(conform_mart(mart, AVERAGE_SALARY_SCHEMA), url, table, properties or {})
    return mart


def employer_real_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer: postings, the openings behind them once re-posts count as one, and the largest opening."""
    ensure_checkpoint_dir(spark)
    # Paging runs in Python and its items are read several times: stored once.
    items = search_items(recorded_search(search_responses(spark, data_dir)).select("keyword", "page", "item_json")).select(
        "id", "name", "employer", "area", "created_at").checkpoint()
    labels = connected_components(repost_edges(items))
    postings = (items.select(F.col("employer.id").alias("employer_id"), lenient_id_cast(F.col("id")).alias("vacancy_id"))
                .where(F.col("employer_id").isNotNull() & F.col("vacancy_id").isNotNull()).distinct())
    openings = (postings.join(labels, F.col("vacancy_id") == F.col("node"), "left")
                .groupBy("employer_id", F.coalesce("component", "vacancy_id").alias("opening"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (openings.groupBy("employer_id")
            .agg(F.sum("n").alias("postings"), F.count(F.lit(1)).alias("openings"),
                 (F.sum("n") - F.count(F.lit(1))).alias("reposts"), F.max("n").alias("largest")))


EMPLOYER_REAL_OPENINGS_SQL = f"""
WITH found AS MATERIALIZED ({_SEARCHED_ITEMS.format(more=", item")}),
vacancy_records AS MATERIALIZED (
  SELECT id, name, struct_pack(id := item->>'$.employer.id') AS employer, struct_pack(id := item->>'$.area.id') AS area,
         item->>'$.created_at' AS created_at FROM found),
chains AS ({REPOST_CHAINS_SQL}),
p AS (SELECT DISTINCT employer.id AS employer_id, {VACANCY_ID_SQL} AS vacancy_id FROM vacancy_records),
o AS (SELECT employer_id, coalesce(chain_id, vacancy_id) AS opening, count(*) AS n FROM p LEFT JOIN chains USING (vacancy_id)
      WHERE employer_id IS NOT NULL AND vacancy_id IS NOT NULL GROUP BY ALL)
SELECT employer_id, CAST(sum(n) AS BIGINT) AS postings, count(*) AS openings, CAST(sum(n) - count(*) AS BIGINT) AS reposts,
       max(n) AS largest FROM o GROUP BY employer_id"""
