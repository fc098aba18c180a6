"""Where and for which skills vacancies are posted, and how many to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.ids import lenient_id_cast
from jobfeed.operators.cleanse import salary_in_roubles
from jobfeed.operators.joins import checked_broadcast
from jobfeed.operators.state import summarize_rows
from jobfeed.plans.common import DEFAULT_RATE_DATE, ITEMS_CTE, MIDPOINT_SQL, RATES_AT_DEFAULT_CTE, VACANCY_ID_SQL, distinct_items, rates_at
from jobfeed.plans.feed import snippet_terms
from jobfeed.session import ensure_checkpoint_dir
from jobfeed.sources.tables import vacancy_records


def _priced_items(spark: SparkSession, data_dir: str, rate_date: str) -> DataFrame:
    return salary_in_roubles(distinct_items(spark, data_dir), rates_at(spark, data_dir, rate_date))


_PRICED_SQL = "WITH " + RATES_AT_DEFAULT_CTE.lstrip() + "," + ITEMS_CTE + f""",
priced AS (SELECT i.*, ({MIDPOINT_SQL}) * coalesce(r.rate, 1.0) AS s FROM items i LEFT JOIN rates r ON r.currency = i.salary.currency)"""


def skill_demand_and_pay(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Per professional role and term of its requirements: items, lift over all items, and how pay differs.

    ``lift`` is the term's share among the role's items over its share among
    all; ``pay_ratio`` the mean rouble salary with the term over that without.
    """
    ensure_checkpoint_dir(spark)
    roles = F.array_distinct(F.filter(F.col("professional_roles.id"), lambda r: r.isNotNull()))
    # The deduplicated items are read for roles, terms and both together: stored once, with these fields only.
    items = (_priced_items(spark, data_dir, rate_date).where(F.col("snippet.requirement").isNotNull())
             .select(roles.alias("roles"), snippet_terms().alias("terms"), F.col("average_salary").alias("salary"))
             .where(F.size("roles") > 0).checkpoint())
    sums = [F.count(F.lit(1)).alias("items"), F.sum("salary").alias("total"), F.count("salary").alias("priced"),
            F.count(F.when(F.col("salary") != 0, 1)).alias("paid")]
    of_role = items.select(F.explode("roles").alias("role_id"), "salary").groupBy("role_id").agg(*sums)
    of_term = items.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_items"))
    both = (items.select(F.explode("roles").alias("role_id"), "terms", "salary")
            .select("role_id", F.explode("terms").alias("term"), "salary").groupBy("role_id", "term").agg(*sums))
    renamed = of_role.withColumnsRenamed({c: f"role_{c}" for c in ("items", "total", "priced", "paid")})
    mean = F.col("total") / F.col("priced")
    others = (F.col("role_total") - F.coalesce("total", F.lit(0.0))) / F.nullif(F.col("role_priced") - F.col("priced"), F.lit(0))
    # Whether the others' mean is 0 is told by their salaries above 0, as differences of sums are rounded.
    return (both.join(checked_broadcast(renamed), "role_id").join(of_term, "term").crossJoin(F.broadcast(items.agg(F.count(F.lit(1)).alias("all"))))
            .select("role_id", "term", "items",
                    ((F.col("items") / F.col("role_items")) / (F.col("term_items") / F.col("all"))).alias("lift"),
                    F.when(F.col("priced") > 0, mean).alias("avg_salary"),
                    F.when((F.col("priced") > 0) & (F.col("role_paid") > F.col("paid")), mean / others).alias("pay_ratio")))


SKILL_DEMAND_AND_PAY_SQL = _PRICED_SQL + r""",
i AS (SELECT row_number() OVER () AS n, s, list_distinct([r.id FOR r IN professional_roles IF r.id IS NOT NULL]) AS roles,
             list_distinct(regexp_extract_all(lower(replace(replace(snippet.requirement, '<highlighttext>', ''), '</highlighttext>', '')),
                                              '[\p{L}\p{Nd}]+')) AS terms
      FROM priced WHERE snippet.requirement IS NOT NULL),
k AS (SELECT * FROM i WHERE len(roles) > 0),
r AS (SELECT n, s, unnest(roles) AS role_id FROM k),
t AS (SELECT n, unnest(terms) AS term FROM k),
c AS (SELECT role_id, term, count(*) AS items, avg(s) AS avg_salary FROM r JOIN t USING (n) GROUP BY ALL),
o AS (SELECT c.role_id, c.term, avg(r.s) AS others FROM c JOIN r USING (role_id)
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.n = r.n AND t.term = c.term) GROUP BY ALL)
SELECT role_id, term, items,
       (items / (SELECT count(*) FROM r WHERE r.role_id = c.role_id)) / ((SELECT count(*) FROM t WHERE t.term = c.term) / (SELECT count(*) FROM k)) AS lift,
       avg_salary, CASE WHEN others <> 0 THEN avg_salary / others END AS pay_ratio
FROM c LEFT JOIN o USING (role_id, term)"""


DEEPEST_ZOOM = 12


def vacancy_map_tiles(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Vacancies and their mean rouble salary per web map tile, for every zoom from 0 to 12.

    Positions are reduced to tiles of the deepest zoom first; halving a tile's
    numbers gives the tile above it.
    """
    lat, lng, scale = F.col("address.lat"), F.col("address.lng"), 2 ** DEEPEST_ZOOM
    angle = F.radians(lat)
    north = (1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2
    placed = (_priced_items(spark, data_dir, rate_date).withColumn("vacancy_id", lenient_id_cast("id"))
              .where(F.col("vacancy_id").isNotNull() & lat.between(-85, 85) & (lng >= -180) & (lng < 180))
              .groupBy("vacancy_id", F.floor((lng + 180) / 360 * scale).cast("int").alias("x"), F.floor(north * scale).cast("int").alias("y"))
              .agg(F.sum("average_salary").alias("total"), F.count("average_salary").alias("priced")))
    zoomed = placed.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_ZOOM))))
    up = [F.expr(f"shiftright({c}, {DEEPEST_ZOOM} - zoom)").alias(c) for c in ("x", "y")]
    once = zoomed.groupBy("zoom", *up, "vacancy_id").agg(F.sum("total").alias("total"), F.sum("priced").alias("priced"))
    return (once.groupBy("zoom", "x", "y")
            .agg(F.count(F.lit(1)).alias("vacancies"), (F.sum("total") / F.nullif(F.sum("priced"), F.lit(0))).alias("avg_salary")))


VACANCY_MAP_TILES_SQL = _PRICED_SQL + f""",
p AS (SELECT {VACANCY_ID_SQL} AS vacancy_id, s, address.lng AS lng, radians(address.lat) AS p FROM priced
      WHERE address.lat BETWEEN -85 AND 85 AND address.lng >= -180 AND address.lng < 180)
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor((lng + 180) / 360 * 2 ** z) AS INTEGER) AS x,
       CAST(floor((1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 * 2 ** z) AS INTEGER) AS y,
       count(DISTINCT vacancy_id) AS vacancies, avg(s) AS avg_salary
FROM p, range(0, {DEEPEST_ZOOM + 1}) t(z) WHERE vacancy_id IS NOT NULL GROUP BY ALL"""


HORIZON, LEARNED_DATES = 14, 28


def _expected(firsts: DataFrame, past: list[dt.date], days: list[dt.date]) -> DataFrame:
    """``area_id, run_date, predicted`` for ``days``, learned from the last of the ``past`` run dates."""
    spark, learned = firsts.sparkSession, past[-LEARNED_DATES:]
    recent = firsts.where(F.col("run_date").isin(learned)) if learned else firsts.limit(0)
    by_weekday = {r[0]: r[1] for r in recent.groupBy(F.weekday("run_date")).agg(F.sum("actual")).collect()}
    mean = sum(by_weekday.values()) / max(1, len(learned))

    def factor(day: dt.date) -> float:
        same = sum(d.weekday() == day.weekday() for d in learned)
        return by_weekday.get(day.weekday(), 0) / same / mean if same and mean else 1.0

    profile = spark.createDataFrame([(d, factor(d)) for d in days], "run_date date, factor double")
    levels = firsts.groupBy("area_id").agg(
        (F.sum(F.when(F.col("run_date").isin(learned), F.col("actual")).otherwise(0) if learned else F.lit(0)) / max(1, len(learned))).alias("level"))
    return levels.crossJoin(F.broadcast(profile)).select("area_id", "run_date", (F.col("level") * F.col("factor")).alias("predicted"))


def forecast_new_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """New vacancies per region and day: the last 14 run dates beside their forecast, and the next 14 days.

    A region's level is its mean over the latest 28 run dates known at the
    time; the weekday's share is learned over all regions, as most have too few
    vacancies for one of their own.
    """
    records = vacancy_records(spark, data_dir)
    dates = sorted(r[0] for r in records.select("run_date").distinct().collect())  # one row per day of history
    firsts = (summarize_rows(records).where(F.col("area_id").isNotNull())
              .groupBy("area_id", F.col("first_run_date").alias("run_date")).agg(F.count(F.lit(1)).alias("actual"))).cache()
    held = dates[-HORIZON:]
    coming = [dates[-1] + dt.timedelta(days=i + 1) for i in range(HORIZON)] if dates else []
    past = (_expected(firsts, dates[:-HORIZON], held).join(firsts, ["area_id", "run_date"], "left")
            .select("area_id", "run_date", F.coalesce("actual", F.lit(0)).alias("actual"), "predicted"))
    future = _expected(firsts, dates, coming).select("area_id", "run_date", F.lit(None).cast("long").alias("actual"), "predicted")
    return past.unionByName(future)
