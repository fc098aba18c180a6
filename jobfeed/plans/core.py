"""The cleanse and its marts, plus the column-level reports behind them.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
upper-case constants beside them are DuckDB SQL stating the same result over
views named like the tables, used as reference checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.calendar import calendar_parts as _calendar_parts
from jobfeed.functions.experience import experience_years as _experience_years
from jobfeed.functions.ids import lenient_id_cast as _lenient_id_cast
from jobfeed.functions.salary import salary_midpoint
from jobfeed.operators import marts
from jobfeed.operators.cleanse import clean_vacancies
from jobfeed.operators.joins import attach_rate
from jobfeed.plans.common import (
    CLEAN_CTE, CLEAN_KEEP_ONE_SIDED_CTE, DEFAULT_RATE_DATE, ITEMS_CTE, MART_KEYS_SQL,
    PUBLISHED_UTC_SQL, RATE_TABLE_CTE, RATES_AT_DEFAULT_CTE, VACANCY_ID_SQL,
    EXPERIENCE_SQL, clean_rows, midpoint_sql, distinct_items, rate_table, rates_at,
)
from jobfeed.schemas import CLEAN_SCHEMA, MART_INPUT_SCHEMA
from jobfeed.session import scratch_path
from jobfeed.sinks.csv import read_csv_by_position, write_dated_csv
from jobfeed.sources.tables import vacancy_records


# ---------------------------------------------------------------- rate table

def load_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roubles per one foreign unit per rate date and currency code."""
    return rate_table(spark, data_dir)


LOAD_RATE_TABLE_SQL = "WITH " + RATE_TABLE_CTE + " SELECT rate_date, currency, rate FROM rate_table"


# ------------------------------------------------------------------ cleanse

def cleanse_vacancies(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE,
                      run_date: str | None = None, output_root: str | None = None,
                      tz: str = "UTC") -> DataFrame:
    """The daily cleanse over all landed rows, published as a dated CSV dataset.

    The clean table is written (replacing an earlier write of the same date)
    and the returned DataFrame reads it back, so downstream actions do not
    recompute the dedup shuffle.
    """
    root = output_root or scratch_path(spark, "clean")
    clean = clean_rows(spark, data_dir, rate_date, tz)
    path = write_dated_csv(clean, root, run_date or rate_date)
    return read_csv_by_position(spark, path, CLEAN_SCHEMA)


CLEANSE_VACANCIES_SQL = CLEAN_CTE + " SELECT * FROM clean"


def clean_keep_one_sided(spark: SparkSession, data_dir: str,
                         rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Clean rows keeping one-sided salary ranges, summarised per region and currency.

    The salary currency rides along through the cleanse, so the summary needs
    no join back to the raw items.
    """
    clean = clean_vacancies(vacancy_records(spark, data_dir), rates_at(spark, data_dir, rate_date),
                            one_sided="keep", extra=(F.col("salary.currency").alias("currency"),))
    return (clean.groupBy("region_name", "currency")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("average_salary").alias("avg_salary")))


CLEAN_KEEP_ONE_SIDED_SQL = CLEAN_KEEP_ONE_SIDED_CTE.replace(
    "SELECT * EXCLUDE (currency) FROM clean_all", "SELECT * FROM clean_all") + """
SELECT region_name, currency, count(*) AS rows, avg(average_salary) AS avg_salary
FROM clean GROUP BY region_name, currency"""


# -------------------------------------------------------------------- marts

def mart_average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rouble salary per trimmed title and region over the clean table."""
    return marts.mart_average_salary(clean_rows(spark, data_dir))


MART_AVERAGE_SALARY_SQL = CLEAN_CTE + f"""
SELECT vacancy_name, region_name, avg(average_salary) AS average_salary
FROM (SELECT {MART_KEYS_SQL}, average_salary FROM clean) GROUP BY ALL"""


def mart_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per trimmed title and region."""
    return marts.mart_demand(clean_rows(spark, data_dir))


MART_DEMAND_SQL = CLEAN_CTE + f"""
SELECT vacancy_name, region_name, count(*) AS demand_count
FROM (SELECT {MART_KEYS_SQL} FROM clean) GROUP BY ALL"""


def mart_weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per ISO weekday of publication in UTC."""
    return marts.mart_weekday_activity(clean_rows(spark, data_dir))


MART_WEEKDAY_ACTIVITY_SQL = CLEAN_CTE + f"""
SELECT CAST(isodow(timezone('UTC', try_strptime(publish_date, '%Y-%m-%dT%H:%M:%S%z'))) AS INTEGER) AS weekday,
       count(*) AS vacancy_count
FROM clean GROUP BY ALL"""


def mart_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first twenty rows of the salary mart ordered by title then region."""
    return marts.mart_preview(mart_average_salary(spark, data_dir), n)


MART_PREVIEW_SQL = (MART_AVERAGE_SALARY_SQL
                    + " ORDER BY vacancy_name ASC NULLS FIRST, region_name ASC NULLS FIRST LIMIT 20")


# ------------------------------------------------------ column-level reports

def dedup_raw_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items per id value: how many differing versions each id has."""
    return (distinct_items(spark, data_dir).groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions")))


DEDUP_RAW_VACANCIES_SQL = "WITH " + ITEMS_CTE + " SELECT id, count(*) AS versions FROM items GROUP BY id"


def lenient_id_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct id text with its 64-bit value, null when malformed."""
    return (vacancy_records(spark, data_dir).select("id").distinct()
            .select("id", _lenient_id_cast(F.col("id")).alias("vacancy_id")))


LENIENT_ID_CAST_SQL = f"SELECT DISTINCT id, {VACANCY_ID_SQL} AS vacancy_id FROM vacancy_records"


def experience_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct experience label with its minimum years."""
    return (vacancy_records(spark, data_dir).select(F.col("experience.name").alias("label")).distinct()
            .select("label", _experience_years(F.col("label")).alias("years")))


EXPERIENCE_YEARS_SQL = (f"SELECT DISTINCT experience.name AS label, "
                        f"CAST({EXPERIENCE_SQL} AS INTEGER) AS years FROM vacancy_records")


def salary_in_roubles(spark: SparkSession, data_dir: str,
                      rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Midpoint, rate and rouble figure for every distinct offered range."""
    ranges = (vacancy_records(spark, data_dir)
              .select(F.col("salary.from").alias("salary_from"), F.col("salary.to").alias("salary_to"),
                      F.col("salary.currency").alias("currency"))
              .distinct())
    priced = attach_rate(ranges, rates_at(spark, data_dir, rate_date), "currency")
    return priced.select(
        "salary_from", "salary_to", "currency",
        salary_midpoint(F.col("salary_from"), F.col("salary_to")).alias("midpoint"),
        "rate",
    ).withColumn("salary_roubles", F.col("midpoint") * F.col("rate"))


_RANGE_MIDPOINT = midpoint_sql(lo="salary_from", hi="salary_to")
SALARY_IN_ROUBLES_SQL = "WITH " + RATES_AT_DEFAULT_CTE.lstrip() + f""",
ranges AS (SELECT DISTINCT salary."from" AS salary_from, salary."to" AS salary_to,
                  salary.currency AS currency FROM vacancy_records)
SELECT salary_from, salary_to, ranges.currency, {_RANGE_MIDPOINT} AS midpoint,
       coalesce(r.rate, 1.0) AS rate, ({_RANGE_MIDPOINT}) * coalesce(r.rate, 1.0) AS salary_roubles
FROM ranges LEFT JOIN rates r ON r.currency = ranges.currency"""


def calendar_parts(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Calendar parts of every distinct publication-time text."""
    texts = vacancy_records(spark, data_dir).select("published_at").distinct()
    parts = _calendar_parts(F.col("published_at"), tz)
    return texts.select("published_at", *[parts[k].alias(k) for k in
                                          ("hour", "day", "month", "year", "day_of_week", "iso_weekday")])


CALENDAR_PARTS_SQL = f"""
SELECT published_at, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST((day(t) - 1) % 7 + 1 AS INTEGER) AS day_of_week, CAST(isodow(t) AS INTEGER) AS iso_weekday
FROM (SELECT DISTINCT published_at, {PUBLISHED_UTC_SQL} AS t FROM vacancy_records)"""


def fx_rate_lookup(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Rows, rate and match flag per distinct salary currency.

    Rows are counted per currency first, so the lookup joins one row per code
    and the counts add up to the table's row count.
    """
    per_code = (vacancy_records(spark, data_dir)
                .groupBy(F.col("salary.currency").alias("currency"))
                .agg(F.count(F.lit(1)).alias("rows")))
    return attach_rate(per_code, rates_at(spark, data_dir, rate_date), "currency",
                       matched_col="matched").select("currency", "rows", "rate", "matched")


FX_RATE_LOOKUP_SQL = "WITH " + RATES_AT_DEFAULT_CTE.lstrip() + """
SELECT v.currency, count(*) AS rows, coalesce(any_value(r.rate), 1.0) AS rate,
       any_value(r.rate) IS NOT NULL AS matched
FROM (SELECT salary.currency AS currency FROM vacancy_records) v
LEFT JOIN rates r ON r.currency = v.currency GROUP BY v.currency"""


def csv_handoff_roundtrip(spark: SparkSession, data_dir: str, output_root: str | None = None,
                          run_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Write the clean table as dated CSV and read its first five columns by position."""
    root = output_root or scratch_path(spark, "handoff")
    path = write_dated_csv(clean_rows(spark, data_dir), root, run_date)
    return read_csv_by_position(spark, path, MART_INPUT_SCHEMA)


CSV_HANDOFF_ROUNDTRIP_SQL = CLEAN_CTE + """
SELECT CAST(vacancy_id AS VARCHAR) AS vacancy_id, vacancy_name, employer_name, region_name, average_salary
FROM clean"""
