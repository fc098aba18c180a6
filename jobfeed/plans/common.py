"""Shared building blocks of the jobs: rate tables, clean rows, write options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobfeed.operators.cleanse import clean_vacancies
from jobfeed.operators.dedup import dedup_items
from jobfeed.operators.joins import sized_broadcast
from jobfeed.sources.rates import load_rate_table, rates_for_date
from jobfeed.sources.tables import rate_documents, vacancy_records

# The rate date the cleanse converts salaries at unless told otherwise.
DEFAULT_RATE_DATE = "2026-10-01"


def rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored rates: ``rate_date, currency, rate``."""
    return load_rate_table(rate_documents(spark, data_dir))


def rates_at(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE,
             require: bool = False) -> DataFrame:
    """``currency, rate`` of the latest stored rate date on or before ``rate_date``.

    The table is materialised once and marked for broadcast after its size is
    checked.  With ``require`` an empty table is an error instead of turning
    every salary into roubles at 1.0.
    """
    rates, n = sized_broadcast(rates_for_date(rate_table(spark, data_dir), rate_date))
    if require and n == 0:
        raise ValueError(f"no exchange rates stored on or before {rate_date}")
    return rates


def clean_rows(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE,
               tz: str = "UTC", one_sided: str = "drop", dedup_method: str = "exact") -> DataFrame:
    """The clean table over every landed row."""
    return clean_vacancies(vacancy_records(spark, data_dir), rates_at(spark, data_dir, rate_date),
                           tz=tz, one_sided=one_sided, dedup_method=dedup_method)


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed items with exact repeats removed (landing columns dropped)."""
    return dedup_items(vacancy_records(spark, data_dir))


# DuckDB SQL, over views named like the tables, for the rate table, the rates
# of the default rate date and the clean table.  The reports' reference SQL
# builds on these common table expressions.
RATE_TABLE_CTE = r"""
rate_docs AS (
  SELECT file_name, arg_min(content::VARCHAR, fetched_at) AS x
  FROM rate_documents GROUP BY file_name
),
rate_elems AS (
  SELECT CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS rate_date,
         unnest(regexp_extract_all(x, '<Valute[^>]*>(.*?)</Valute>', 1)) AS v,
         generate_subscripts(regexp_extract_all(x, '<Valute[^>]*>(.*?)</Valute>', 1), 1) AS pos
  FROM rate_docs WHERE rtrim(x) LIKE '%</ValCurs>'
),
rate_parsed AS (
  SELECT rate_date, pos,
         regexp_extract(v, '<CharCode>(.*?)</CharCode>', 1) AS currency,
         try_cast(replace(trim(regexp_extract(v, '<Value>(.*?)</Value>', 1)), ',', '.') AS DOUBLE) AS val,
         try_cast(trim(regexp_extract(v, '<Nominal>(.*?)</Nominal>', 1)) AS INTEGER) AS nominal
  FROM rate_elems
),
rate_table AS (
  SELECT rate_date, currency,
         (array_agg(CASE WHEN nominal <> 0 THEN val / nominal END ORDER BY pos))[1] AS rate
  FROM rate_parsed WHERE currency <> '' GROUP BY rate_date, currency
)"""

RATES_AT_DEFAULT_CTE = RATE_TABLE_CTE + r""",
rates AS (
  SELECT currency, rate FROM rate_table
  WHERE rate_date = (SELECT max(rate_date) FROM rate_table WHERE rate_date <= DATE '2026-10-01')
)"""

ITEMS_CTE = r"""
items AS (
  SELECT DISTINCT id, name, employer, area, salary, experience, employment, schedule,
         professional_roles, snippet, published_at, created_at, archived, address, alternate_url
  FROM vacancy_records
)"""


def midpoint_sql(keep: bool = False, lo: str = 'salary."from"', hi: str = 'salary."to"') -> str:
    """DuckDB expression of the salary midpoint over the two bound columns."""
    both = (f"CASE WHEN {lo} <> 0 AND {hi} <> 0 THEN ({lo}::DOUBLE + {hi}::DOUBLE) / 2 "
            f"WHEN {lo} <> 0 THEN {lo}::DOUBLE WHEN {hi} <> 0 THEN {hi}::DOUBLE ELSE 0.0 END")
    if keep:
        return (f"CASE WHEN {lo} IS NULL AND {hi} IS NULL THEN NULL "
                f"WHEN {lo} IS NULL THEN {hi}::DOUBLE WHEN {hi} IS NULL THEN {lo}::DOUBLE ELSE {both} END")
    return f"CASE WHEN {lo} IS NULL OR {hi} IS NULL THEN NULL ELSE {both} END"


MIDPOINT_SQL = midpoint_sql()
MIDPOINT_KEEP_SQL = midpoint_sql(keep=True)

VACANCY_ID_SQL = ("CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') "
                  "THEN try_cast(trim(id) AS BIGINT) END")

EXPERIENCE_SQL = """CASE WHEN experience.name = 'Нет опыта' THEN 0
  WHEN contains(experience.name, 'От') AND contains(experience.name, 'до')
    THEN try_cast(regexp_extract(experience.name, '[0-9]+', 0) AS INTEGER)
  WHEN contains(experience.name, 'Более')
    THEN try_cast(regexp_extract(experience.name, '[0-9]+', 0) AS INTEGER) END"""

PUBLISHED_UTC_SQL = "timezone('UTC', try_strptime(published_at, '%Y-%m-%dT%H:%M:%S%z'))"


def _clean_cte(midpoint_sql: str) -> str:
    return RATES_AT_DEFAULT_CTE + "," + ITEMS_CTE + f""",
salaried AS (
  SELECT i.*, ({midpoint_sql}) * coalesce(r.rate, 1.0) AS average_salary,
         {PUBLISHED_UTC_SQL} AS pub_utc
  FROM items i LEFT JOIN rates r ON r.currency = i.salary.currency
),
clean_all AS (
  SELECT {VACANCY_ID_SQL} AS vacancy_id, name AS vacancy_name, employer.name AS employer_name,
         area.name AS region_name, average_salary, {EXPERIENCE_SQL} AS experience,
         employment.name AS employment, published_at AS publish_date,
         CAST((day(pub_utc) - 1) % 7 + 1 AS INTEGER) AS day_of_week,
         CAST(hour(pub_utc) AS INTEGER) AS hour, CAST(day(pub_utc) AS INTEGER) AS day,
         CAST(month(pub_utc) AS INTEGER) AS month, CAST(year(pub_utc) AS INTEGER) AS year,
         salary.currency AS currency
  FROM salaried
),
clean AS (
  SELECT * EXCLUDE (currency) FROM clean_all
  WHERE vacancy_id IS NOT NULL AND vacancy_name IS NOT NULL AND employer_name IS NOT NULL
    AND region_name IS NOT NULL AND average_salary IS NOT NULL AND experience IS NOT NULL
    AND employment IS NOT NULL AND publish_date IS NOT NULL AND day_of_week IS NOT NULL
)"""


# The clean table of the daily cleanse (default rate date, UTC).
CLEAN_CTE = "WITH " + _clean_cte(MIDPOINT_SQL)
# The same with one-sided ranges kept.
CLEAN_KEEP_ONE_SIDED_CTE = "WITH " + _clean_cte(MIDPOINT_KEEP_SQL)

# Mart group keys: trimmed, empty text to null.
MART_KEYS_SQL = ("nullif(trim(vacancy_name), '') AS vacancy_name, "
                 "nullif(trim(region_name), '') AS region_name")
