"""Graph reports: keyword components and re-posted vacancy chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.calendar import parse_published
from jobfeed.operators.graph import connected_components
from jobfeed.plans.crawl import keyword_ids
from jobfeed.sources.tables import vacancy_records
from jobfeed.functions.ids import lenient_id_cast
from jobfeed.plans.common import VACANCY_ID_SQL

# Two postings of one employer, region and title created at most this far
# apart are taken to be the same opening re-posted.
REPOST_WINDOW_SECONDS = 72 * 3600


def keyword_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keywords grouped into components linked by shared vacancies.

    Each vacancy links its keywords to the smallest of them (a star, not all
    pairs), which yields the same components.
    """
    records = vacancy_records(spark, data_dir)
    kv = keyword_ids(records)
    smallest = kv.groupBy("vacancy_id").agg(F.min("keyword").alias("dst"))
    edges = (kv.join(smallest, "vacancy_id").select(F.col("keyword").alias("src"), "dst")
             .where(F.col("src") != F.col("dst")).distinct())
    labels = connected_components(edges)
    nodes = records.select("keyword").distinct()
    comp = (nodes.join(labels, nodes["keyword"] == labels["node"], "left")
            .select("keyword", F.coalesce("component", "keyword").alias("component")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("keyword", "component", "size")


def repost_edges(records: DataFrame, window_seconds: int = REPOST_WINDOW_SECONDS) -> DataFrame:
    """Edges whose components are the re-post chains.

    Postings sharing employer id, area id and exact title form a group; a
    group's postings are linked when their creation instants are at most the
    window apart.  Cutting time into window-wide buckets, every posting of a
    bucket links to the bucket's smallest id (all of them are within the
    window of each other), and two neighbouring buckets link when the gap
    between the last instant of one and the first of the next is within the
    window; buckets further apart can never link.  This gives the components
    of the all-pairs graph with one edge per posting, whatever the group size.
    """
    ids = records.withColumn("vacancy_id", lenient_id_cast(F.col("id"))).where(F.col("vacancy_id").isNotNull())
    created = (ids.groupBy("vacancy_id")
               .agg(F.min(F.unix_seconds(parse_published(F.col("created_at")))).alias("t"))
               .where(F.col("t").isNotNull()))
    groups = (ids.select("vacancy_id", F.col("employer.id").alias("g_employer"),
                         F.col("area.id").alias("g_area"), F.col("name").alias("g_name"))
              .where(F.col("g_employer").isNotNull() & F.col("g_area").isNotNull() & F.col("g_name").isNotNull())
              .distinct()
              .join(created, "vacancy_id")
              .withColumn("bucket", F.floor(F.col("t") / window_seconds)))
    keys = ["g_employer", "g_area", "g_name", "bucket"]
    buckets = groups.groupBy(*keys).agg(F.min("vacancy_id").alias("rep"), F.min("t").alias("t_first"),
                                        F.max("t").alias("t_last"))
    members = groups.join(buckets, keys).select(F.col("vacancy_id").alias("src"), F.col("rep").alias("dst"))
    nxt = buckets.select("g_employer", "g_area", "g_name", (F.col("bucket") - 1).alias("bucket"),
                         F.col("rep").alias("next_rep"), F.col("t_first").alias("next_first"))
    bridges = (buckets.join(nxt, keys)
               .where(F.col("next_first") - F.col("t_last") <= window_seconds)
               .select(F.col("rep").alias("src"), F.col("next_rep").alias("dst")))
    return members.unionByName(bridges)


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies in re-post chains of at least two ids, with the chain's smallest id and size."""
    labels = connected_components(repost_edges(vacancy_records(spark, data_dir)))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size"))
    return (labels.join(sizes, "component").where(F.col("chain_size") >= 2)
            .select(F.col("node").alias("vacancy_id"), F.col("component").alias("chain_id"), "chain_size"))


# DuckDB reference SQL: the same components by brute force (all linked pairs,
# then the transitive closure with a recursive query).
KEYWORD_COMPONENTS_SQL = f"""
WITH RECURSIVE kv AS (SELECT DISTINCT keyword, {VACANCY_ID_SQL} AS vid FROM vacancy_records),
e AS (SELECT DISTINCT a.keyword AS src, b.keyword AS dst FROM kv a JOIN kv b ON a.vid = b.vid
      WHERE a.vid IS NOT NULL),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src),
nodes AS (SELECT DISTINCT keyword FROM vacancy_records),
comp AS (SELECT n.keyword, coalesce(min(r.dst), n.keyword) AS component
         FROM nodes n LEFT JOIN reach r ON r.src = n.keyword GROUP BY n.keyword)
SELECT keyword, least(component, keyword) AS component,
       count(*) OVER (PARTITION BY least(component, keyword)) AS size FROM comp"""

REPOST_CHAINS_SQL = f"""
WITH RECURSIVE r AS (SELECT {VACANCY_ID_SQL} AS vid, employer.id AS eid, area.id AS aid, name,
                            epoch(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S%z')) AS t FROM vacancy_records),
n AS (SELECT vid, min(t) AS t FROM r WHERE vid IS NOT NULL GROUP BY vid HAVING min(t) IS NOT NULL),
g AS (SELECT DISTINCT r.vid, eid, aid, name, n.t FROM r JOIN n USING (vid)
      WHERE eid IS NOT NULL AND aid IS NOT NULL AND name IS NOT NULL),
e AS (SELECT DISTINCT a.vid AS src, b.vid AS dst FROM g a JOIN g b
      ON a.eid = b.eid AND a.aid = b.aid AND a.name = b.name AND a.vid <> b.vid AND abs(a.t - b.t) <= 259200),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src),
c AS (SELECT src AS vacancy_id, least(min(dst), src) AS chain_id FROM reach GROUP BY src)
SELECT vacancy_id, chain_id, count(*) OVER (PARTITION BY chain_id) AS chain_size FROM c"""
