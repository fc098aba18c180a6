"""Salary reports over the clean table.

All of them are single aggregations (partial aggregation before the shuffle);
rankings run on already aggregated groups, and global top-k uses
``orderBy().limit()`` which Spark executes as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobfeed.functions.calendar import iso_weekday, local_date
from jobfeed.functions.text import trim_to_null
from jobfeed.operators.cleanse import salary_in_roubles
from jobfeed.operators.marts import salary_and_demand, with_mart_keys
from jobfeed.session import ensure_checkpoint_dir
from jobfeed.plans.common import (
    CLEAN_CTE, DEFAULT_RATE_DATE, ITEMS_CTE, MART_KEYS_SQL, MIDPOINT_SQL, RATES_AT_DEFAULT_CTE, clean_rows,
    distinct_items, rates_at,
)


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean, min and max rouble salary per trimmed title and experience years."""
    return (clean_rows(spark, data_dir)
            .groupBy(trim_to_null("vacancy_name").alias("vacancy_name"), "experience")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("average_salary").alias("avg_salary"),
                 F.min("average_salary").alias("min_salary"), F.max("average_salary").alias("max_salary")))


SALARY_BY_EXPERIENCE_SQL = CLEAN_CTE + """
SELECT nullif(trim(vacancy_name), '') AS vacancy_name, experience, count(*) AS rows,
       avg(average_salary) AS avg_salary, min(average_salary) AS min_salary, max(average_salary) AS max_salary
FROM clean GROUP BY ALL"""


def salary_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean rouble salary per trimmed region and employment type."""
    return (clean_rows(spark, data_dir)
            .groupBy(trim_to_null("region_name").alias("region_name"), "employment")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("average_salary").alias("avg_salary")))


SALARY_BY_EMPLOYMENT_SQL = CLEAN_CTE + """
SELECT nullif(trim(region_name), '') AS region_name, employment, count(*) AS rows,
       avg(average_salary) AS avg_salary
FROM clean GROUP BY ALL"""


def salary_rollup_region_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and title, per region, and overall: rows and mean salary.

    ``level`` (2, 1, 0) tells a subtotal from a group whose key is null.
    """
    keyed = clean_rows(spark, data_dir).select(
        trim_to_null("region_name").alias("region_name"),
        trim_to_null("vacancy_name").alias("vacancy_name"), "average_salary")
    return (keyed.rollup("region_name", "vacancy_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("average_salary").alias("avg_salary"),
                 F.grouping_id().alias("gid"))
            .select((F.lit(2) - F.bit_count("gid")).cast("int").alias("level"),
                    "region_name", "vacancy_name", "rows", "avg_salary"))


SALARY_ROLLUP_REGION_TITLE_SQL = CLEAN_CTE + f""",
keyed AS (SELECT {MART_KEYS_SQL}, average_salary FROM clean)
SELECT CAST(2 - (grouping(region_name) + grouping(vacancy_name)) AS INTEGER) AS level,
       region_name, vacancy_name, count(*) AS rows, avg(average_salary) AS avg_salary
FROM keyed GROUP BY ROLLUP (region_name, vacancy_name)"""


def weekday_hour_heatmap(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Clean rows per ISO weekday and hour of publication."""
    return (clean_rows(spark, data_dir, tz=tz)
            .groupBy(iso_weekday(F.col("publish_date"), tz).alias("weekday"), "hour")
            .agg(F.count(F.lit(1)).alias("vacancy_count")))


WEEKDAY_HOUR_HEATMAP_SQL = CLEAN_CTE + """
SELECT CAST(isodow(timezone('UTC', try_strptime(publish_date, '%Y-%m-%dT%H:%M:%S%z'))) AS INTEGER) AS weekday,
       hour, count(*) AS vacancy_count
FROM clean GROUP BY ALL"""


def employer_salary_leaderboard(spark: SparkSession, data_dir: str, min_rows: int = 3,
                                top: int = 50) -> DataFrame:
    """Employers with at least ``min_rows`` clean rows, dense-ranked by mean salary.

    Averages are stored first: summed anew they could differ in the last
    digit.  The ``top`` distinct ones are found with a distributed top-k, ranked
    (at most ``top`` rows) and joined back, so no window ever spans all
    employers.
    """
    ensure_checkpoint_dir(spark)
    per_employer = (clean_rows(spark, data_dir).groupBy("employer_name")
                    .agg(F.count(F.lit(1)).alias("rows"), F.avg("average_salary").alias("avg_salary"))
                    .where(F.col("rows") >= min_rows).checkpoint())
    top_values = (per_employer.select("avg_salary").distinct()
                  .orderBy(F.col("avg_salary").desc()).limit(top)
                  .withColumn("rank", F.row_number().over(Window.orderBy(F.col("avg_salary").desc()))))
    return (per_employer.join(F.broadcast(top_values), "avg_salary")
            .select("employer_name", "rows", "avg_salary", F.col("rank").cast("int").alias("rank")))


EMPLOYER_SALARY_LEADERBOARD_SQL = CLEAN_CTE + """,
e AS (SELECT employer_name, count(*) AS rows, avg(average_salary) AS avg_salary
      FROM clean GROUP BY employer_name HAVING count(*) >= 3),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY avg_salary DESC) AS INTEGER) AS rank FROM e)
SELECT employer_name, rows, avg_salary, rank FROM r WHERE rank <= 50"""


def salary_histogram(spark: SparkSession, data_dir: str, width: int = 25000) -> DataFrame:
    """Clean rows per fixed-width rouble salary band."""
    band = (F.floor(F.col("average_salary") / width) * width).cast("bigint")
    return (clean_rows(spark, data_dir).groupBy(band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("rows")))


SALARY_HISTOGRAM_SQL = CLEAN_CTE + """
SELECT CAST(floor(average_salary / 25000) * 25000 AS BIGINT) AS band_start, count(*) AS rows
FROM clean GROUP BY ALL"""


def salary_median_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of rouble salary per trimmed title.

    Equal values are counted first, then ``percentile`` with frequencies
    interpolates linearly at ``p * (n - 1)``; its per-title state holds only
    the distinct salaries of the title.
    """
    counted = (clean_rows(spark, data_dir)
               .groupBy(trim_to_null("vacancy_name").alias("vacancy_name"), "average_salary")
               .agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile(F.col("average_salary"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    return (counted.groupBy("vacancy_name")
            .agg(F.sum("n").alias("rows"), q.alias("q"))
            .select("vacancy_name", "rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("p75")))


SALARY_MEDIAN_BY_TITLE_SQL = CLEAN_CTE + """
SELECT nullif(trim(vacancy_name), '') AS vacancy_name, count(*) AS rows,
       quantile_cont(average_salary, 0.25) AS p25, quantile_cont(average_salary, 0.5) AS median,
       quantile_cont(average_salary, 0.75) AS p75
FROM clean GROUP BY ALL"""


def approx_salary_quantiles_by_region(spark: SparkSession, data_dir: str,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate salary deciles per trimmed region from mergeable sketches.

    ``percentile_approx`` returns a salary present in the region whose rank is
    within ``rows / accuracy`` of the exact decile rank.
    """
    deciles = F.array(*[F.lit(d / 10) for d in range(1, 10)])
    per_region = (clean_rows(spark, data_dir)
                  .groupBy(trim_to_null("region_name").alias("region_name"))
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.percentile_approx("average_salary", deciles, accuracy).alias("q")))
    return per_region.select("region_name", F.posexplode("q").alias("i", "value"), "rows").select(
        "region_name", (F.col("i") + 1).cast("int").alias("decile"), "rows", "value")


def weekly_salary_trend(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Rows and mean salary per trimmed title and publication week (Monday start)."""
    day = local_date(F.col("publish_date"), tz)
    return (clean_rows(spark, data_dir, tz=tz)
            .groupBy(trim_to_null("vacancy_name").alias("vacancy_name"),
                     F.date_sub(day, F.weekday(day)).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("average_salary").alias("avg_salary")))


WEEKLY_SALARY_TREND_SQL = CLEAN_CTE + """
SELECT nullif(trim(vacancy_name), '') AS vacancy_name,
       CAST(date_trunc('week', CAST(timezone('UTC', try_strptime(publish_date, '%Y-%m-%dT%H:%M:%S%z')) AS DATE)) AS DATE) AS week_start,
       count(*) AS rows, avg(average_salary) AS avg_salary
FROM clean GROUP BY ALL"""


def top_titles_per_region(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The most demanded titles per region, ties included."""
    demand = salary_and_demand(clean_rows(spark, data_dir))
    w = Window.partitionBy("region_name").orderBy(F.col("demand_count").desc())
    return (demand.select("region_name", "vacancy_name", "demand_count",
                          F.rank().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= top))


TOP_TITLES_PER_REGION_SQL = CLEAN_CTE + f""",
d AS (SELECT vacancy_name, region_name, count(*) AS demand_count
      FROM (SELECT {MART_KEYS_SQL} FROM clean) GROUP BY ALL),
r AS (SELECT region_name, vacancy_name, demand_count,
             CAST(rank() OVER (PARTITION BY region_name ORDER BY demand_count DESC) AS INTEGER) AS rank FROM d)
SELECT * FROM r WHERE rank <= 3"""


def region_salary_rank(spark: SparkSession, data_dir: str, min_demand: int = 2) -> DataFrame:
    """Regions ranked by mean salary within each title, among groups with enough rows."""
    groups = salary_and_demand(clean_rows(spark, data_dir)).where(F.col("demand_count") >= min_demand)
    w = Window.partitionBy("vacancy_name")
    return groups.select(
        "vacancy_name", "region_name", "average_salary", "demand_count",
        F.rank().over(w.orderBy(F.col("average_salary").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(w).alias("regions"))


REGION_SALARY_RANK_SQL = CLEAN_CTE + f""",
g AS (SELECT vacancy_name, region_name, avg(average_salary) AS average_salary, count(*) AS demand_count
      FROM (SELECT {MART_KEYS_SQL}, average_salary FROM clean) GROUP BY ALL HAVING count(*) >= 2)
SELECT vacancy_name, region_name, average_salary, demand_count,
       CAST(rank() OVER (PARTITION BY vacancy_name ORDER BY average_salary DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY vacancy_name) AS regions
FROM g"""


def salary_anomaly_flags(spark: SparkSession, data_dir: str, factor: float = 5.0,
                         min_group: int = 5) -> DataFrame:
    """Clean salaries implausible for their title and region.

    A salary is compared with the approximate median of its title in its
    region; if fewer than ``min_group`` rows stand behind that, with the
    title's, then the region's, then the overall median (``level`` says
    which).  It is flagged ``zero`` when 0.0, ``too_high`` when above
    ``factor`` times the median (for example a monthly figure quoted per year,
    or a currency entered as roubles) and ``too_low`` when below the median
    divided by ``factor``.
    """
    ensure_checkpoint_dir(spark)
    clean = with_mart_keys(clean_rows(spark, data_dir)).select(
        "vacancy_id", "vacancy_name", "region_name", "average_salary").checkpoint()
    stats = (F.count(F.lit(1)).alias("rows"), F.percentile_approx("average_salary", 0.5, 1000).alias("median"))
    overall = clean.agg(*stats).first()
    joined, found = clean, []
    for level, keys in (("title and region", ["vacancy_name", "region_name"]), ("title", ["vacancy_name"]),
                        ("region", ["region_name"])):
        name = f"__{len(found)}"
        groups = (clean.groupBy(*(F.col(k).alias(name + k) for k in keys)).agg(*stats)
                  .where(F.col("rows") >= min_group)
                  .select(*(name + k for k in keys), F.struct(F.lit(level).alias("level"), "rows", "median").alias(name)))
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(name + k))
        joined = joined.join(groups, same, "left")
        found.append(F.col(name))
    everything = F.struct(F.lit("all").alias("level"), F.lit(overall["rows"]).alias("rows"),
                          F.lit(overall["median"]).cast("double").alias("median"))
    judged = joined.withColumn("group", F.coalesce(*found, everything))
    s, med = F.col("average_salary"), F.col("group.median")
    flag = (F.when(s == 0, "zero")
            .when((med > 0) & (s > med * factor), "too_high")
            .when((med > 0) & (s < med / factor), "too_low"))
    return (judged.select("vacancy_id", "vacancy_name", "region_name", "average_salary",
                          F.col("group.level").alias("level"), F.col("group.rows").alias("group_rows"),
                          med.alias("group_median"), flag.alias("flag"), F.when(med > 0, s / med).alias("ratio_to_median"))
            .where(F.col("flag").isNotNull()))


def gross_net_salary_by_title(spark: SparkSession, data_dir: str,
                              rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Quoted salaries before and after tax, per trimmed title.

    Over distinct items with a usable salary (midpoint as in the cleanse, at
    the rates of ``rate_date``), grouped by title and the ``gross`` flag
    (null is its own group): items and mean rouble salary.
    """
    priced = salary_in_roubles(distinct_items(spark, data_dir), rates_at(spark, data_dir, rate_date))
    return (priced.where(F.col("average_salary").isNotNull())
            .groupBy(trim_to_null("name").alias("vacancy_name"), F.col("salary.gross").alias("gross"))
            .agg(F.count(F.lit(1)).alias("items"), F.avg("average_salary").alias("avg_salary")))


GROSS_NET_SALARY_BY_TITLE_SQL = "WITH " + RATES_AT_DEFAULT_CTE.lstrip() + "," + ITEMS_CTE + f"""
SELECT nullif(trim(name), '') AS vacancy_name, salary.gross AS gross, count(*) AS items,
       avg(({MIDPOINT_SQL}) * coalesce(r.rate, 1.0)) AS avg_salary
FROM items i LEFT JOIN rates r ON r.currency = i.salary.currency
WHERE ({MIDPOINT_SQL}) IS NOT NULL GROUP BY ALL"""


def salary_by_role_tag(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Mean rouble salary per professional role tag.

    Over distinct items with a usable salary (midpoint as in the cleanse, at
    the rates of ``rate_date``); an item counts once per distinct tag it
    carries.
    """
    priced = salary_in_roubles(distinct_items(spark, data_dir), rates_at(spark, data_dir, rate_date))
    return (priced.where(F.col("average_salary").isNotNull())
            .select(F.explode(F.array_distinct("professional_roles")).alias("role"), "average_salary")
            .groupBy(F.col("role.id").alias("role_id"), F.col("role.name").alias("role_name"))
            .agg(F.count(F.lit(1)).alias("items"), F.avg("average_salary").alias("avg_salary")))


SALARY_BY_ROLE_TAG_SQL = "WITH " + RATES_AT_DEFAULT_CTE.lstrip() + "," + ITEMS_CTE + f""",
p AS (SELECT professional_roles, ({MIDPOINT_SQL}) * coalesce(r.rate, 1.0) AS s
      FROM items i LEFT JOIN rates r ON r.currency = i.salary.currency)
SELECT role.id AS role_id, role.name AS role_name, count(*) AS items, avg(s) AS avg_salary
FROM (SELECT unnest(list_distinct(professional_roles)) AS role, s FROM p WHERE s IS NOT NULL)
GROUP BY ALL"""


def experience_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each region's clean vacancies split by required experience years, with the share."""
    counts = (clean_rows(spark, data_dir)
              .groupBy(trim_to_null("region_name").alias("region_name"), "experience")
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("region_name")))


EXPERIENCE_MIX_BY_REGION_SQL = CLEAN_CTE + """,
c AS (SELECT nullif(trim(region_name), '') AS region_name, experience, count(*) AS rows FROM clean GROUP BY ALL)
SELECT region_name, experience, rows, rows / sum(rows) OVER (PARTITION BY region_name) AS share FROM c"""
