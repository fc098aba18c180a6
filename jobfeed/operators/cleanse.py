"""Raw items to the flat 13-column clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.calendar import calendar_parts
from jobfeed.functions.experience import experience_years
from jobfeed.functions.ids import lenient_id_cast
from jobfeed.functions.salary import salary_midpoint
from jobfeed.operators.dedup import dedup_items
from jobfeed.operators.joins import attach_rate
from jobfeed.schemas import CLEAN_COLUMNS


def salary_in_roubles(items: DataFrame, rates: DataFrame, one_sided: str = "drop",
                      default_rate: float = 1.0) -> DataFrame:
    """Adds ``midpoint``, ``rate`` and ``average_salary`` (midpoint times rate)."""
    with_rate = attach_rate(items, rates, "salary.currency", default=default_rate)
    return (with_rate
            .withColumn("midpoint", salary_midpoint(F.col("salary.from"), F.col("salary.to"), one_sided))
            .withColumn("average_salary", F.col("midpoint") * F.col("rate")))


def project_clean(items_with_salary: DataFrame, tz: str = "UTC",
                  extra: tuple = ()) -> DataFrame:
    """The clean columns, in order, from items that carry ``average_salary``.

    ``extra`` columns (expressions over the item) are appended after them.
    """
    parts = calendar_parts(F.col("published_at"), tz)
    return items_with_salary.select(
        lenient_id_cast(F.col("id")).alias("vacancy_id"),
        F.col("name").alias("vacancy_name"),
        F.col("employer.name").alias("employer_name"),
        F.col("area.name").alias("region_name"),
        F.col("average_salary").cast("double").alias("average_salary"),
        experience_years(F.col("experience.name")).alias("experience"),
        F.col("employment.name").alias("employment"),
        F.col("published_at").alias("publish_date"),
        parts["day_of_week"].alias("day_of_week"),
        parts["hour"].alias("hour"),
        parts["day"].alias("day"),
        parts["month"].alias("month"),
        parts["year"].alias("year"),
        *extra,
    )


# Item fields the clean table is computed from.
CLEAN_INPUTS = ["id", "name", "employer", "area", "salary", "experience", "employment", "published_at"]


def clean_vacancies(records: DataFrame, rates: DataFrame, tz: str = "UTC",
                    one_sided: str = "drop", dedup: bool = True, extra: tuple = (),
                    dedup_method: str = "exact") -> DataFrame:
    """The daily cleanse: dedup, rouble salary, experience, calendar parts, null drop.

    ``rates`` is ``currency, rate`` for one rate date; mark it for broadcast
    (see ``checked_broadcast``) to keep the only join map-side.  Rows with a
    null in any clean column are dropped, so vacancies without a usable salary
    are not clean.  ``dedup_method="digest"`` deduplicates on item digests and
    shuffles only the fields the clean table reads (see ``dedup_items``);
    ``extra`` columns must then be computable from those fields.
    """
    if not dedup:
        items = records
    elif dedup_method == "digest":
        items = dedup_items(records, "digest", keep=CLEAN_INPUTS)
    else:
        items = dedup_items(records)
    priced = salary_in_roubles(items, rates, one_sided)
    return project_clean(priced, tz, extra).na.drop("any", subset=CLEAN_COLUMNS)
