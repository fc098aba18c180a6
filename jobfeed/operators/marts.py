"""Reporting marts over the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.functions.calendar import iso_weekday
from jobfeed.functions.text import trim_to_null

GROUP_KEYS = ["vacancy_name", "region_name"]


def with_mart_keys(clean: DataFrame) -> DataFrame:
    """Title and region trimmed and empty-to-null so that equal groups meet.

    Nothing else is normalised: case, inner white space and Unicode form keep
    groups apart.
    """
    return (clean.withColumn("vacancy_name", trim_to_null("vacancy_name"))
            .withColumn("region_name", trim_to_null("region_name")))


def salary_and_demand(clean: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Mean salary and row count per title and region in one aggregation."""
    keys = (extra_keys or []) + GROUP_KEYS
    return (with_mart_keys(clean).groupBy(*keys)
            .agg(F.avg("average_salary").alias("average_salary"),
                 F.count(F.lit(1)).alias("demand_count")))


def mart_average_salary(clean: DataFrame) -> DataFrame:
    """Unweighted, unrounded mean rouble salary per title and region."""
    return (with_mart_keys(clean).groupBy(*GROUP_KEYS)
            .agg(F.avg("average_salary").alias("average_salary")))


def mart_demand(clean: DataFrame) -> DataFrame:
    """Clean rows per title and region (rows, not distinct vacancies)."""
    return (with_mart_keys(clean).groupBy(*GROUP_KEYS)
            .agg(F.count(F.lit(1)).alias("demand_count")))


def mart_weekday_activity(clean: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clean rows per real ISO weekday of publication (1 = Monday)."""
    return (clean.groupBy(iso_weekday(F.col("publish_date"), tz).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("vacancy_count")))


def conform_mart(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a result to a mart row type by name; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"result lacks mart columns {missing}")
    return df.select(*schema.names).to(schema)


def mart_preview(mart: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a mart in a repeatable order (ascending, nulls first)."""
    keys = order_by or GROUP_KEYS
    return mart.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
