"""Reports on the raw feed: item quality, currencies, roles, terms and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from jobfeed.functions.calendar import parse_published
from jobfeed.functions.experience import experience_years
from jobfeed.functions.ids import lenient_id_cast
from jobfeed.functions.salary import salary_midpoint
from jobfeed.functions.text import fold_title, trim_to_null
from jobfeed.functions.titles import profession_key
from jobfeed.operators.sampling import stratified_sample
from jobfeed.plans.common import (
    ITEMS_CTE, MIDPOINT_SQL, PUBLISHED_UTC_SQL, RATES_AT_DEFAULT_CTE, VACANCY_ID_SQL, EXPERIENCE_SQL,
    DEFAULT_RATE_DATE, distinct_items, rates_at,
)
from jobfeed.session import scratch_path
from jobfeed.sources.tables import vacancy_records


def currency_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct salaried items per trimmed region and currency, with the region share."""
    counts = (distinct_items(spark, data_dir).where(F.col("salary").isNotNull())
              .groupBy(trim_to_null(F.col("area.name")).alias("region_name"),
                       F.col("salary.currency").alias("currency"))
              .agg(F.count(F.lit(1)).alias("items")))
    return counts.withColumn(
        "share", F.col("items") / F.sum("items").over(Window.partitionBy("region_name")))


CURRENCY_MIX_BY_REGION_SQL = "WITH " + ITEMS_CTE + """,
c AS (SELECT nullif(trim(area.name), '') AS region_name, salary.currency AS currency, count(*) AS items
      FROM items WHERE salary IS NOT NULL GROUP BY ALL)
SELECT region_name, currency, items, items / sum(items) OVER (PARTITION BY region_name) AS share FROM c"""


def salary_disclosure_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed region: distinct items and how many state both, one or no salary bound."""
    lo, hi = F.col("salary.from"), F.col("salary.to")
    both = lo.isNotNull() & hi.isNotNull()
    one = lo.isNotNull() != hi.isNotNull()
    return (distinct_items(spark, data_dir)
            .groupBy(trim_to_null(F.col("area.name")).alias("region_name"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count(F.when(both, 1)).alias("both_bounds"),
                 F.count(F.when(one, 1)).alias("one_bound"),
                 F.count(F.when(~both & ~one, 1)).alias("no_salary"))
            .withColumn("both_share", F.col("both_bounds") / F.col("items")))


SALARY_DISCLOSURE_BY_REGION_SQL = "WITH " + ITEMS_CTE + """
SELECT nullif(trim(area.name), '') AS region_name, count(*) AS items,
       count(*) FILTER (WHERE salary."from" IS NOT NULL AND salary."to" IS NOT NULL) AS both_bounds,
       count(*) FILTER (WHERE (salary."from" IS NULL) <> (salary."to" IS NULL)) AS one_bound,
       count(*) FILTER (WHERE salary."from" IS NULL AND salary."to" IS NULL) AS no_salary,
       count(*) FILTER (WHERE salary."from" IS NOT NULL AND salary."to" IS NOT NULL) / count(*) AS both_share
FROM items GROUP BY ALL"""


def role_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items per professional role tag; a tag repeated within an item counts once."""
    return (distinct_items(spark, data_dir)
            .select(F.explode(F.array_distinct("professional_roles")).alias("role"))
            .groupBy(F.col("role.id").alias("role_id"), F.col("role.name").alias("role_name"))
            .agg(F.count(F.lit(1)).alias("items")))


ROLE_TAG_COUNTS_SQL = "WITH " + ITEMS_CTE + """
SELECT r.id AS role_id, r.name AS role_name, count(*) AS items
FROM (SELECT unnest(list_distinct(professional_roles)) AS r FROM items) GROUP BY ALL"""

# Search-result markup around highlighted words in snippets.
HIGHLIGHT_TAGS = ["<highlighttext>", "</highlighttext>"]


def snippet_terms() -> F.Column:
    """The different terms of an item's requirement snippet.

    Terms are maximal runs of Unicode letters and digits after removing the
    highlight markup and lower-casing.
    """
    text = F.col("snippet.requirement")
    for tag in HIGHLIGHT_TAGS:
        text = F.replace(text, F.lit(tag), F.lit(""))
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0))


def snippet_term_counts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` terms of requirement snippets by number of distinct items using them.

    Ranking is a distributed top-k.
    """
    counts = (distinct_items(spark, data_dir).where(F.col("snippet.requirement").isNotNull())
              .select(F.explode(snippet_terms()).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("items")))
    order = [F.col("items").desc(), F.col("term").asc()]
    return (counts.orderBy(*order).limit(top)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles equal up to case and white space, with their raw variants and rows."""
    per_name = (vacancy_records(spark, data_dir).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("folded", fold_title(F.col("name")))
                .where(F.col("folded").isNotNull() & (F.col("folded") != "")))
    return (per_name.groupBy("folded")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
            .where(F.col("variants") >= 2))


def employer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer ids seen under several names and names seen under several ids."""
    pairs = (vacancy_records(spark, data_dir)
             .select(F.col("employer.id").alias("eid"), F.col("employer.name").alias("ename"))
             .where(F.col("eid").isNotNull() & F.col("ename").isNotNull()).distinct())
    by_id = (pairs.groupBy("eid").agg(F.count(F.lit(1)).alias("count")).where("count >= 2")
             .select(F.lit("id").alias("kind"), F.col("eid").alias("value"), "count"))
    by_name = (pairs.groupBy("ename").agg(F.count(F.lit(1)).alias("count")).where("count >= 2")
               .select(F.lit("name").alias("kind"), F.col("ename").alias("value"), "count"))
    return by_id.unionByName(by_name)


EMPLOYER_NAME_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT employer.id AS eid, employer.name AS ename FROM vacancy_records
           WHERE employer.id IS NOT NULL AND employer.name IS NOT NULL)
SELECT 'id' AS kind, eid AS value, count(*) AS count FROM p GROUP BY eid HAVING count(*) >= 2
UNION ALL
SELECT 'name' AS kind, ename AS value, count(*) AS count FROM p GROUP BY ename HAVING count(*) >= 2"""

# Leaf fields profiled by the data-quality report, with whether they hold text.
PROFILED_FIELDS = [
    ("id", True), ("name", True), ("employer.id", True), ("employer.name", True),
    ("area.id", True), ("area.name", True), ("salary.from", False), ("salary.to", False),
    ("salary.currency", True), ("experience.name", True), ("employment.name", True),
    ("published_at", True),
]


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, empty and malformed counts per raw field, in one pass over the rows.

    All checks are conditional counts of a single aggregation, unpivoted
    afterwards; only checks with rows appear.
    """
    aggs, labels = [], []
    for field, is_text in PROFILED_FIELDS:
        c = F.col(field)
        aggs.append(F.count(F.when(c.isNull(), 1)))
        labels.append((field, "null"))
        if is_text:
            aggs.append(F.count(F.when(F.trim(c) == "", 1)))
            labels.append((field, "empty"))
    aggs.append(F.count(F.when(F.col("id").isNotNull() & lenient_id_cast(F.col("id")).isNull(), 1)))
    labels.append(("id", "malformed"))
    aggs.append(F.count(F.when(F.col("published_at").isNotNull()
                               & parse_published(F.col("published_at")).isNull(), 1)))
    labels.append(("published_at", "malformed"))
    counts = vacancy_records(spark, data_dir).agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.lit(k).alias("check"), F.col(f"c{i}").alias("rows"))
        for i, (f, k) in enumerate(labels)]))
    return counts.select(stacked.alias("s")).select("s.*").where(F.col("rows") > 0)


def _profile_sql() -> str:
    parts = []
    for field, is_text in PROFILED_FIELDS:
        parts.append(f"SELECT '{field}' AS field, 'null' AS \"check\", count(*) FILTER (WHERE {field} IS NULL) AS rows FROM vacancy_records")
        if is_text:
            parts.append(f"SELECT '{field}', 'empty', count(*) FILTER (WHERE trim({field}) = '') FROM vacancy_records")
    parts.append(f"SELECT 'id', 'malformed', count(*) FILTER (WHERE id IS NOT NULL AND ({VACANCY_ID_SQL}) IS NULL) FROM vacancy_records")
    parts.append("SELECT 'published_at', 'malformed', count(*) FILTER (WHERE published_at IS NOT NULL AND "
                 "try_strptime(published_at, '%Y-%m-%dT%H:%M:%S%z') IS NULL) FROM vacancy_records")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE rows > 0"


DATA_QUALITY_PROFILE_SQL = _profile_sql()

# Quarantine reasons in the order they are checked.
QUARANTINE_REASONS = ["bad_id", "no_title", "no_employer", "no_region", "no_salary",
                      "bad_experience", "no_employment", "bad_time"]


def classify_items(items: DataFrame) -> DataFrame:
    """Items with ``reason``: the first cleanse check each fails, else ``ok``."""
    checks = [
        lenient_id_cast(F.col("id")).isNull(),
        F.col("name").isNull(),
        F.col("employer.name").isNull(),
        F.col("area.name").isNull(),
        salary_midpoint(F.col("salary.from"), F.col("salary.to")).isNull(),
        experience_years(F.col("experience.name")).isNull(),
        F.col("employment.name").isNull(),
        parse_published(F.col("published_at")).isNull(),
    ]
    reason = F.lit("ok")
    for check, name in reversed(list(zip(checks, QUARANTINE_REASONS))):
        reason = F.when(check, F.lit(name)).otherwise(reason)
    return items.withColumn("reason", reason)


def quarantine_invalid_records(spark: SparkSession, data_dir: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """Write failing distinct items with their reason; return items per reason.

    The items are deduplicated once: usable ones are counted while the others are written.
    """
    usable = Observation("usable")
    classified = classify_items(distinct_items(spark, data_dir)).observe(
        usable, F.count(F.when(F.col("reason") == "ok", 1)).alias("items"))
    path = quarantine_path or scratch_path(spark, "quarantine")
    classified.where(F.col("reason") != "ok").write.parquet(path)
    failing = spark.read.parquet(path).groupBy("reason").agg(F.count(F.lit(1)).alias("items"))
    ok = spark.createDataFrame([("ok", usable.get["items"])], "reason string, items bigint")
    return failing.unionByName(ok.where(F.col("items") > 0))


QUARANTINE_INVALID_RECORDS_SQL = "WITH " + ITEMS_CTE + f"""
SELECT CASE WHEN ({VACANCY_ID_SQL}) IS NULL THEN 'bad_id' WHEN name IS NULL THEN 'no_title'
            WHEN employer.name IS NULL THEN 'no_employer' WHEN area.name IS NULL THEN 'no_region'
            WHEN ({MIDPOINT_SQL}) IS NULL THEN 'no_salary' WHEN ({EXPERIENCE_SQL}) IS NULL THEN 'bad_experience'
            WHEN employment.name IS NULL THEN 'no_employment' WHEN {PUBLISHED_UTC_SQL} IS NULL THEN 'bad_time'
            ELSE 'ok' END AS reason, count(*) AS items
FROM items GROUP BY ALL"""


def rate_coverage_check(spark: SparkSession, data_dir: str,
                        rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Salary currencies without a usable rate, which the cleanse treats as roubles."""
    usable = rates_at(spark, data_dir, rate_date).where(F.col("rate").isNotNull()).select("currency")
    per_code = (distinct_items(spark, data_dir).where(F.col("salary.currency").isNotNull())
                .groupBy(F.col("salary.currency").alias("currency"))
                .agg(F.count(F.lit(1)).alias("items")))
    return per_code.join(usable, "currency", "left_anti")


RATE_COVERAGE_CHECK_SQL = "WITH " + RATES_AT_DEFAULT_CTE.lstrip() + "," + ITEMS_CTE + """
SELECT salary.currency AS currency, count(*) AS items FROM items
WHERE salary.currency IS NOT NULL
  AND salary.currency NOT IN (SELECT currency FROM rates WHERE rate IS NOT NULL)
GROUP BY ALL"""


def stratified_sample_by_region(spark: SparkSession, data_dir: str, per_stratum: int = 100,
                                seed: int = 17) -> DataFrame:
    """A seeded uniform sample of up to ``per_stratum`` distinct items per area id."""
    items = distinct_items(spark, data_dir).withColumn("area_id", F.col("area.id"))
    sample = stratified_sample(items, "area_id", per_stratum, seed)
    return sample.select("area_id", "id", "name", "published_at")


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text titles grouped into professions by a canonical title key.

    The key folds case and white space, drops bracketed remarks, the team,
    seniority and work-mode words and punctuation, gives English and Russian
    words for the same work one name, then sorts the words, so that ``Senior
    Python developer (remote)`` and ``Python-разработчик`` meet.  Rows without
    a title are left out.
    """
    per_title = vacancy_records(spark, data_dir).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    keyed = per_title.withColumn("cluster", profession_key(F.col("name"))).where(F.col("name").isNotNull())
    sizes = keyed.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_titles"),
                                         F.sum("rows").alias("cluster_rows"))
    return keyed.join(sizes, "cluster").select(F.col("name").alias("title"), "cluster", "rows",
                                               "cluster_titles", "cluster_rows")


def remote_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed region: distinct items, how many offer remote work, and that share.

    Remote work is the schedule id ``remote``; items without a schedule count
    as not remote.
    """
    remote = F.coalesce(F.col("schedule.id") == "remote", F.lit(False))
    return (distinct_items(spark, data_dir)
            .groupBy(trim_to_null(F.col("area.name")).alias("region_name"))
            .agg(F.count(F.lit(1)).alias("items"), F.count(F.when(remote, 1)).alias("remote_items"))
            .withColumn("remote_share", F.col("remote_items") / F.col("items")))


REMOTE_SHARE_BY_REGION_SQL = "WITH " + ITEMS_CTE + """
SELECT nullif(trim(area.name), '') AS region_name, count(*) AS items,
       count(*) FILTER (WHERE schedule.id = 'remote') AS remote_items,
       count(*) FILTER (WHERE schedule.id = 'remote') / count(*) AS remote_share
FROM items GROUP BY ALL"""
