"""How vacancies and landings evolve over run dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobfeed.functions.calendar import parse_published, utc_date
from jobfeed.functions.ids import lenient_id_cast
from jobfeed.functions.salary import salary_midpoint
from jobfeed.functions.text import trim_to_null
from jobfeed.operators.state import add_landed_rows, public_state, summarize_rows, version_history
from jobfeed.plans.common import VACANCY_ID_SQL, midpoint_sql
from jobfeed.schemas import ITEM_COLUMNS, LANDING_COLUMNS
from jobfeed.session import ensure_checkpoint_dir, scratch_path
from jobfeed.sources.tables import vacancy_records


def _with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (vacancy_records(spark, data_dir)
            .withColumn("vacancy_id", lenient_id_cast(F.col("id"))))


def lifetimes(records: DataFrame) -> DataFrame:
    """Per valid vacancy id: first and last run date, days seen, span and keywords."""
    return (records.withColumn("vacancy_id", lenient_id_cast(F.col("id")))
            .where(F.col("vacancy_id").isNotNull())
            .groupBy("vacancy_id")
            .agg(F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"),
                 F.count_distinct("run_date").alias("days_seen"),
                 F.count_distinct("keyword").alias("keywords"))
            .select("vacancy_id", "first_run_date", "last_run_date", "days_seen",
                    (F.datediff("last_run_date", "first_run_date") + 1).cast("int").alias("span_days"),
                    "keywords"))


def vacancy_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each vacancy stays findable."""
    return lifetimes(vacancy_records(spark, data_dir))


VACANCY_LIFETIME_SQL = f"""
SELECT vacancy_id, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       count(DISTINCT run_date) AS days_seen,
       CAST(date_diff('day', min(run_date), max(run_date)) + 1 AS INTEGER) AS span_days,
       count(DISTINCT keyword) AS keywords
FROM (SELECT {VACANCY_ID_SQL} AS vacancy_id, run_date, keyword FROM vacancy_records)
WHERE vacancy_id IS NOT NULL GROUP BY vacancy_id"""


def daily_new_and_disappeared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: vacancies seen, seen for the first time and for the last time."""
    seen = (_with_ids(spark, data_dir).where(F.col("vacancy_id").isNotNull())
            .select("vacancy_id", "run_date").distinct())
    w = Window.partitionBy("vacancy_id")
    marked = (seen.withColumn("first", F.min("run_date").over(w))
              .withColumn("last", F.max("run_date").over(w)))
    per_day = (marked.groupBy("run_date")
               .agg(F.count(F.lit(1)).alias("active"),
                    F.count(F.when(F.col("run_date") == F.col("first"), 1)).alias("new_ids"),
                    F.count(F.when(F.col("run_date") == F.col("last"), 1)).alias("last_ids")))
    dates = vacancy_records(spark, data_dir).select("run_date").distinct()
    return (dates.join(per_day, "run_date", "left")
            .select("run_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("active", "new_ids", "last_ids")]))


DAILY_NEW_AND_DISAPPEARED_SQL = f"""
WITH s AS (SELECT DISTINCT {VACANCY_ID_SQL} AS vacancy_id, run_date FROM vacancy_records),
l AS (SELECT vacancy_id, min(run_date) AS f, max(run_date) AS la FROM s WHERE vacancy_id IS NOT NULL GROUP BY 1),
d AS (SELECT s.run_date, count(*) AS active, count(*) FILTER (WHERE s.run_date = l.f) AS new_ids,
             count(*) FILTER (WHERE s.run_date = l.la) AS last_ids
      FROM s JOIN l USING (vacancy_id) GROUP BY s.run_date)
SELECT r.run_date, coalesce(active, 0) AS active, coalesce(new_ids, 0) AS new_ids,
       coalesce(last_ids, 0) AS last_ids
FROM (SELECT DISTINCT run_date FROM vacancy_records) r LEFT JOIN d USING (run_date)"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: rows, rows landed after the run date, and the largest delay in days."""
    delay = F.datediff(utc_date("fetched_at"), F.col("run_date"))
    return (vacancy_records(spark, data_dir).groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay > 0, 1)).alias("late_rows"),
                 F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days")))


LATE_ARRIVALS_SQL = """
SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE d > 0) AS late_rows,
       CAST(coalesce(max(d) FILTER (WHERE d > 0), 0) AS INTEGER) AS max_delay_days
FROM (SELECT run_date, date_diff('day', run_date, CAST(timezone('UTC', fetched_at) AS DATE)) AS d
      FROM vacancy_records) GROUP BY run_date"""


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: rows, exact repeated rows and repeated items.

    Equal rows are counted first, equal items over those counts next, and run
    dates last, so the table is read once.
    """
    records = vacancy_records(spark, data_dir)
    item_cols = [c for c in records.columns if c not in LANDING_COLUMNS]
    rows = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("__rows"))
    items = rows.groupBy("run_date", *item_cols).agg(F.sum("__rows").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
    return (items.groupBy("run_date")
            .agg(F.sum("__rows").alias("rows"), (F.sum("__rows") - F.sum("__distinct")).alias("exact_repeats"),
                 (F.sum("__rows") - F.count(F.lit(1))).alias("item_repeats")))


DUPLICATE_ROW_AUDIT_SQL = f"""
WITH r AS (SELECT run_date, count(*) AS rows FROM vacancy_records GROUP BY 1),
d AS (SELECT run_date, count(*) AS n FROM (SELECT DISTINCT * FROM vacancy_records) GROUP BY 1),
i AS (SELECT run_date, count(*) AS n FROM (SELECT DISTINCT run_date, {", ".join(ITEM_COLUMNS)} FROM vacancy_records) GROUP BY 1)
SELECT run_date, rows, rows - d.n AS exact_repeats, rows - i.n AS item_repeats
FROM r JOIN d USING (run_date) JOIN i USING (run_date)"""


def publish_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies per whole hours between publication and first landing."""
    firsts = (_with_ids(spark, data_dir)
              .withColumn("published", parse_published(F.col("published_at")))
              .where(F.col("vacancy_id").isNotNull() & F.col("published").isNotNull())
              .groupBy("vacancy_id", "published_at")
              .agg(F.min("fetched_at").alias("first_fetch"), F.first("published").alias("published")))
    hour_us = 3_600_000_000
    diff = F.unix_micros("first_fetch") - F.unix_micros("published")
    lag = ((diff - F.pmod(diff, F.lit(hour_us))) / F.lit(hour_us)).cast("bigint")
    return firsts.groupBy(lag.alias("lag_hours")).agg(F.count(F.lit(1)).alias("vacancies"))


PUBLISH_FETCH_LAG_SQL = f"""
WITH f AS (SELECT vacancy_id, published_at, min(fetched_at) AS first_fetch, any_value(p) AS p
           FROM (SELECT {VACANCY_ID_SQL} AS vacancy_id, published_at, fetched_at,
                        try_strptime(published_at, '%Y-%m-%dT%H:%M:%S%z') AS p FROM vacancy_records)
           WHERE vacancy_id IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2)
SELECT CAST(floor((epoch_us(first_fetch) - epoch_us(p)) / 3600000000) AS BIGINT) AS lag_hours,
       count(*) AS vacancies FROM f GROUP BY 1"""


def vacancy_current_state_upsert(spark: SparkSession, data_dir: str,
                                 table_root: str | None = None) -> DataFrame:
    """Upsert the landed rows into a stored current-state table and return it.

    Run it again with the same ``table_root`` for newly landed rows, whatever
    their run dates; rows that were stored before change nothing.
    """
    ensure_checkpoint_dir(spark)
    return add_landed_rows(vacancy_records(spark, data_dir), table_root or scratch_path(spark, "current_state"), "current")


VACANCY_CURRENT_STATE_UPSERT_SQL = f"""
WITH f AS (SELECT {VACANCY_ID_SQL} AS vacancy_id, name, employer.id AS employer_id, area.id AS area_id,
                  salary."from" AS salary_from, salary."to" AS salary_to, salary.currency AS currency,
                  published_at, fetched_at, run_date FROM vacancy_records),
r AS (SELECT *, row_number() OVER (PARTITION BY vacancy_id ORDER BY fetched_at DESC, run_date DESC,
                 published_at DESC NULLS LAST, name DESC NULLS LAST, employer_id DESC NULLS LAST,
                 area_id DESC NULLS LAST, salary_from DESC NULLS LAST, salary_to DESC NULLS LAST,
                 currency DESC NULLS LAST) AS rn,
             min(run_date) OVER (PARTITION BY vacancy_id) AS first_run_date,
             max(run_date) OVER (PARTITION BY vacancy_id) AS last_run_date,
             count(*) OVER (PARTITION BY vacancy_id) AS sightings
      FROM f WHERE vacancy_id IS NOT NULL)
SELECT vacancy_id, name, employer_id, area_id, salary_from, salary_to, currency, published_at,
       fetched_at AS last_fetched_at, first_run_date, last_run_date, sightings FROM r WHERE rn = 1"""


def vacancy_version_history(spark: SparkSession, data_dir: str,
                            table_root: str | None = None) -> DataFrame:
    """Every version of each vacancy, kept in a stored history table.

    A later run over further landed rows continues the table: it closes the
    versions that changed and opens new ones, as one run over all rows would.
    """
    ensure_checkpoint_dir(spark)
    return add_landed_rows(vacancy_records(spark, data_dir), table_root or scratch_path(spark, "version_history"), "versions")


VACANCY_VERSION_HISTORY_SQL = f"""
WITH f AS (SELECT {VACANCY_ID_SQL} AS vacancy_id, name, salary."from" AS salary_from, salary."to" AS salary_to,
                  salary.currency AS currency, published_at, fetched_at FROM vacancy_records),
o AS (SELECT *, lag(struct_pack(name, salary_from, salary_to, currency, published_at)) OVER w AS prev,
             row_number() OVER w AS rn
      FROM f WHERE vacancy_id IS NOT NULL
      WINDOW w AS (PARTITION BY vacancy_id ORDER BY fetched_at, published_at NULLS FIRST, name NULLS FIRST,
                   salary_from NULLS FIRST, salary_to NULLS FIRST, currency NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM struct_pack(name, salary_from, salary_to, currency, published_at)
                    THEN 1 ELSE 0 END) OVER (PARTITION BY vacancy_id ORDER BY rn) AS version FROM o),
v AS (SELECT vacancy_id, CAST(version AS INTEGER) AS version, any_value(name) AS name,
             any_value(salary_from) AS salary_from, any_value(salary_to) AS salary_to,
             any_value(currency) AS currency, any_value(published_at) AS published_at,
             min(fetched_at) AS valid_from, count(*) AS rows
      FROM s GROUP BY vacancy_id, version)
SELECT vacancy_id, version, name, salary_from, salary_to, currency, published_at, valid_from,
       lead(valid_from) OVER (PARTITION BY vacancy_id ORDER BY version) AS valid_to, rows FROM v"""


def archived_share_by_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: landed rows, rows the search returned already archived, and their share."""
    archived = F.coalesce(F.col("archived"), F.lit(False))
    return (vacancy_records(spark, data_dir).groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(archived, 1)).alias("archived_rows"))
            .withColumn("archived_share", F.col("archived_rows") / F.col("rows")))


ARCHIVED_SHARE_BY_RUN_DATE_SQL = """
SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE archived) AS archived_rows,
       count(*) FILTER (WHERE archived) / count(*) AS archived_share
FROM vacancy_records GROUP BY run_date"""


def title_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long vacancies stayed findable before they stopped appearing, per title.

    A vacancy is closed when its last run date is before the latest run date
    in the table; its title is the trimmed name of its current row (latest
    fetch, as in the current-state table) and its days open are last minus
    first run date plus one.  Per title: closed vacancies and the mean, exact
    median and longest days open.
    """
    records = vacancy_records(spark, data_dir)
    latest = records.agg(F.max("run_date")).first()[0]
    state = public_state(summarize_rows(records))
    closed = (state.where(F.col("last_run_date") < F.lit(latest))
              .select(trim_to_null("name").alias("title"),
                      (F.datediff("last_run_date", "first_run_date") + 1).alias("days_open")))
    return (closed.groupBy("title")
            .agg(F.count(F.lit(1)).alias("closed_vacancies"), F.avg("days_open").alias("avg_days_open"),
                 F.percentile("days_open", F.lit(0.5)).alias("median_days_open"),
                 F.max("days_open").cast("int").alias("max_days_open")))


TITLE_TIME_TO_CLOSE_SQL = "WITH s AS (" + VACANCY_CURRENT_STATE_UPSERT_SQL.strip() + """)
SELECT nullif(trim(name), '') AS title, count(*) AS closed_vacancies,
       avg(date_diff('day', first_run_date, last_run_date) + 1) AS avg_days_open,
       quantile_cont(date_diff('day', first_run_date, last_run_date) + 1, 0.5) AS median_days_open,
       CAST(max(date_diff('day', first_run_date, last_run_date) + 1) AS INTEGER) AS max_days_open
FROM s WHERE last_run_date < (SELECT max(run_date) FROM vacancy_records) GROUP BY ALL"""


def employer_hiring_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and ISO week: vacancies first seen, still open after the week, and last seen.

    A vacancy belongs to the employer of its current row.  First and last
    sightings are counted per week; the weeks between two of an employer's
    counted weeks are filled in while vacancies stay open.
    """
    state = summarize_rows(vacancy_records(spark, data_dir)).where(F.col("employer_id").isNotNull())
    sightings = state.select("employer_id", F.explode(F.array(
        F.struct(F.trunc("first_run_date", "week").alias("week"), F.lit(1).alias("first"), F.lit(0).alias("last")),
        F.struct(F.trunc("last_run_date", "week").alias("week"), F.lit(0).alias("first"), F.lit(1).alias("last")))).alias("s"))
    weeks = sightings.groupBy("employer_id", "s.week").agg(F.sum("s.first").alias("first_seen"), F.sum("s.last").alias("last_seen"))
    w = Window.partitionBy("employer_id").orderBy("week")
    counted = weeks.select("employer_id", "week", "first_seen", "last_seen",
                           F.sum(F.col("first_seen") - F.col("last_seen")).over(w).alias("still_open"),
                           F.lead("week").over(w).alias("next_week"))
    until = F.when(F.col("still_open") > 0, F.date_sub("next_week", 7)).otherwise(F.col("week"))
    filled = counted.withColumn("week_start", F.explode(F.sequence("week", until, F.expr("INTERVAL 7 DAYS"))))
    own = F.col("week_start") == F.col("week")
    return filled.select("employer_id", "week_start", F.when(own, F.col("first_seen")).otherwise(0).alias("first_seen"),
                         "still_open", F.when(own, F.col("last_seen")).otherwise(0).alias("last_seen"))


EMPLOYER_HIRING_ACTIVITY_SQL = f"""
WITH s AS (SELECT * FROM ({VACANCY_CURRENT_STATE_UPSERT_SQL}) WHERE employer_id IS NOT NULL),
w AS (SELECT CAST(unnest(generate_series(date_trunc('week', min(first_run_date)), max(last_run_date), INTERVAL 7 DAY)) AS DATE)
      AS week_start FROM s),
c AS (SELECT employer_id, week_start,
             count(*) FILTER (WHERE first_run_date BETWEEN week_start AND week_start + 6) AS first_seen,
             count(*) FILTER (WHERE first_run_date <= week_start + 6 AND last_run_date > week_start + 6) AS still_open,
             count(*) FILTER (WHERE last_run_date BETWEEN week_start AND week_start + 6) AS last_seen
      FROM s, w GROUP BY ALL)
SELECT * FROM c WHERE first_seen + still_open + last_seen > 0"""


def salary_revisions_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raises and cuts of published salaries per title, and their mean relative size.

    A revision is a version whose salary midpoint differs from that of the
    version just before it, in the same currency and both above 0.
    """
    w = Window.partitionBy("vacancy_id").orderBy("version")
    versions = version_history(vacancy_records(spark, data_dir)).select(
        "vacancy_id", "version", trim_to_null("name").alias("vacancy_name"), "currency",
        salary_midpoint("salary_from", "salary_to").alias("midpoint"))
    pairs = versions.withColumns({"before": F.lag("midpoint").over(w), "currency_before": F.lag("currency").over(w)})
    revised = pairs.where((F.col("midpoint") > 0) & (F.col("before") > 0) & (F.col("midpoint") != F.col("before"))
                          & F.col("currency").eqNullSafe(F.col("currency_before")))
    change = F.col("midpoint") / F.col("before") - 1
    return revised.groupBy("vacancy_name").agg(
        F.count_distinct("vacancy_id").alias("vacancies"), F.count(F.when(change > 0, 1)).alias("raises"),
        F.count(F.when(change < 0, 1)).alias("cuts"), F.avg(change).alias("avg_change"))


SALARY_REVISIONS_BY_TITLE_SQL = f"""
WITH v AS (SELECT *, {midpoint_sql(lo="salary_from", hi="salary_to")} AS m FROM ({VACANCY_VERSION_HISTORY_SQL})),
r AS (SELECT b.vacancy_id, nullif(trim(b.name), '') AS vacancy_name, b.m / a.m - 1 AS change
      FROM v a JOIN v b ON a.vacancy_id = b.vacancy_id AND b.version = a.version + 1
      WHERE a.currency IS NOT DISTINCT FROM b.currency AND a.m > 0 AND b.m > 0 AND a.m <> b.m)
SELECT vacancy_name, count(DISTINCT vacancy_id) AS vacancies, count(*) FILTER (WHERE change > 0) AS raises,
       count(*) FILTER (WHERE change < 0) AS cuts, avg(change) AS avg_change FROM r GROUP BY vacancy_name"""
