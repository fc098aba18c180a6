"""Views of the pipeline's building blocks over the landed tables.

Each shows one step on its own — flattening, the null drop, whole-item
dedup, the midpoint rule, rate-text parsing, the JSON scan, binding to the
mart row type — so it can be inspected and checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.rates import fx_unit_rate, parse_comma_decimal
from jobfeed.functions.salary import salary_midpoint
from jobfeed.operators.cleanse import project_clean, salary_in_roubles
from jobfeed.operators.marts import conform_mart, mart_average_salary
from jobfeed.plans.common import (
    CLEAN_CTE, DEFAULT_RATE_DATE, ITEMS_CTE, clean_rows, distinct_items, midpoint_sql, rates_at,
)
from jobfeed.schemas import AVERAGE_SALARY_SCHEMA, ITEM_COLUMNS
from jobfeed.sources.rates import parse_documents
from jobfeed.sources.snapshots import extract_items
from jobfeed.sources.tables import rate_documents, snapshot_lines


def flattened_items(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Distinct items lifted to the 13 clean columns, before incomplete rows are dropped."""
    priced = salary_in_roubles(distinct_items(spark, data_dir), rates_at(spark, data_dir, rate_date))
    return project_clean(priced)


FLATTENED_ITEMS_SQL = CLEAN_CTE + " SELECT * EXCLUDE (currency) FROM clean_all"


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table: flattened items without any null column."""
    return clean_rows(spark, data_dir)


CLEAN_TABLE_SQL = CLEAN_CTE + " SELECT * FROM clean"


def distinct_vacancy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed items with exact repeats removed, every item column kept."""
    return distinct_items(spark, data_dir).select(*ITEM_COLUMNS)


DISTINCT_VACANCY_ITEMS_SQL = "WITH " + ITEMS_CTE + " SELECT * FROM items"


def salary_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct offered range with its midpoint, dropping and keeping one-sided ranges."""
    ranges = (spark.read.parquet(f"{data_dir.rstrip('/')}/vacancy_records.parquet")
              .select(F.col("salary.from").alias("salary_from"), F.col("salary.to").alias("salary_to"))
              .distinct())
    return ranges.select("salary_from", "salary_to",
                         salary_midpoint("salary_from", "salary_to").alias("midpoint"),
                         salary_midpoint("salary_from", "salary_to", "keep").alias("midpoint_one_sided"))


SALARY_MIDPOINTS_SQL = f"""
SELECT salary_from, salary_to, {midpoint_sql(lo="salary_from", hi="salary_to")} AS midpoint,
       {midpoint_sql(keep=True, lo="salary_from", hi="salary_to")} AS midpoint_one_sided
FROM (SELECT DISTINCT salary."from" AS salary_from, salary."to" AS salary_to FROM vacancy_records)"""


def rate_entries_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate entry of the well-formed documents with its texts parsed.

    ``value`` is the decimal-comma text read as a number and ``rate`` the
    roubles per one unit; both are null where the text does not parse.
    """
    parsed = parse_documents(rate_documents(spark, data_dir)).where("well_formed")
    return (parsed.select("file_name", "rate_date", F.posexplode("valute").alias("pos", "v"))
            .select("file_name", "rate_date", F.col("pos").cast("int").alias("position"),
                    F.col("v.CharCode").alias("currency"), F.col("v.Nominal").alias("nominal_text"),
                    F.col("v.Value").alias("value_text"), parse_comma_decimal(F.col("v.Value")).alias("value"),
                    fx_unit_rate(F.col("v.Value"), F.col("v.Nominal")).alias("rate")))


def snapshot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every readable landed line, whatever the file, parsed by the declared schema."""
    return extract_items(snapshot_lines(spark, data_dir), dated_only=False).drop("item_json")


def conformed_salary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average salary mart bound to its row type (names and types checked)."""
    return conform_mart(mart_average_salary(clean_rows(spark, data_dir)), AVERAGE_SALARY_SCHEMA)
