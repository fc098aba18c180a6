"""The daily cleanse for many run dates in one Spark job.

Every run date D is cleaned with the rates of the latest stored rate date on
or before D, and deduplicated only within D's snapshot.  Instead of looping
over dates, the rate choice becomes a (day, currency) -> rate table built
from a calendar of rate dates; it grows with days of history times
currencies and is broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfeed.operators.cleanse import project_clean
from jobfeed.operators.dedup import conform_items, item_digest
from jobfeed.operators.joins import checked_broadcast
from jobfeed.operators.marts import salary_and_demand
from jobfeed.functions.calendar import iso_weekday
from jobfeed.functions.salary import salary_midpoint
from jobfeed.schemas import CLEAN_COLUMNS


def rate_tables_by_day(rate_table: DataFrame, until: dt.date) -> DataFrame:
    """``day, currency, rate``: for each day, the rate table of the latest rate date <= day.

    Only rate dates having any row count.  The last table stays in force
    through ``until``.  Days before the first rate date have no rows.
    """
    dates = rate_table.select("rate_date").distinct()
    w = Window.orderBy("rate_date")  # one row per stored rate date
    spans = dates.select("rate_date", F.lead("rate_date").over(w).alias("next_date"))
    last_day = F.coalesce(F.date_sub("next_date", 1),
                          F.greatest(F.lit(until).cast("date"), F.col("rate_date")))
    calendar = spans.select("rate_date", F.explode(F.sequence("rate_date", last_day)).alias("day"))
    return calendar.join(rate_table, "rate_date").select("day", "currency", "rate")


def clean_by_run_date(snapshots: DataFrame, rate_table: DataFrame, until: dt.date,
                      tz: str = "UTC", one_sided: str = "drop", first_fetch: bool = False) -> DataFrame:
    """Clean rows of every run date's snapshot, with ``run_date`` as the last column.

    ``first_fetch`` adds ``fetched_at`` after it: when the first copy of each
    row's item landed.
    """
    extra = ("run_date", "fetched_at") if first_fetch else ("run_date",)
    items = conform_items(snapshots, keep=extra)
    # A rate never makes a salary null, so items that give no clean row are told before the shuffle.  The others go
    # through it as their clean row and a digest of the whole item.
    midpoint = salary_midpoint(F.col("salary.from"), F.col("salary.to"), one_sided)
    rows = project_clean(items.withColumn("average_salary", midpoint), tz, extra=(
        *extra, F.col("salary.currency").alias("__cur"), item_digest(items.drop(*extra)).alias("__item"),
    )).na.drop("any", subset=CLEAN_COLUMNS)
    if first_fetch:
        deduped = rows.groupBy(*(c for c in rows.columns if c != "fetched_at")).agg(F.min("fetched_at").alias("fetched_at"))
    else:
        deduped = rows.dropDuplicates()
    rates = checked_broadcast(rate_tables_by_day(rate_table, until).select(
        F.col("day").alias("__day"), F.col("currency").alias("__cur"), F.col("rate").alias("__rate")))
    return (deduped.withColumn("__day", F.col("run_date")).join(rates, ["__day", "__cur"], "left")
            .withColumn("average_salary", F.col("average_salary") * F.coalesce("__rate", F.lit(1.0)))
            .select(*CLEAN_COLUMNS, *extra).na.drop("any", subset=CLEAN_COLUMNS))


def daily_marts(clean: DataFrame, tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Per run date: salary-and-demand groups, and rows per ISO weekday."""
    groups = salary_and_demand(clean, extra_keys=["run_date"])
    weekday = (clean.groupBy("run_date", iso_weekday(F.col("publish_date"), tz).alias("weekday"))
               .agg(F.count(F.lit(1)).alias("vacancy_count")))
    return groups, weekday

