"""Column -> Column expressions, all built from Spark's JVM functions."""

from jobfeed.functions.calendar import calendar_parts, iso_weekday, local_date, parse_published
from jobfeed.functions.experience import experience_years
from jobfeed.functions.ids import lenient_id_cast
from jobfeed.functions.rates import fx_unit_rate, parse_comma_decimal
from jobfeed.functions.salary import salary_midpoint
from jobfeed.functions.text import fold_title, trim_to_null

__all__ = [
    "calendar_parts", "iso_weekday", "local_date", "parse_published",
    "experience_years", "lenient_id_cast", "fx_unit_rate",
    "parse_comma_decimal", "salary_midpoint", "fold_title", "trim_to_null",
]
