"""Required-experience labels to minimum years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label texts the search API uses for required experience (Russian).
NO_EXPERIENCE = "Нет опыта"      # "no experience"
RANGE_FROM = "От"                # "from", starts a range label
RANGE_TO = "до"                  # "to", the upper end of a range label
MORE_THAN = "Более"              # "more than"


def experience_years(label: Column | str) -> Column:
    """Minimum years of experience from the label, first matching rule wins.

    Case-sensitive and untrimmed: exactly ``Нет опыта`` gives 0; a label
    containing both ``От`` and ``до``, or containing ``Более``, gives its first
    run of digits; anything else, or a matching label without digits, gives
    null.
    """
    c = F.col(label) if isinstance(label, str) else label
    first_digits = F.regexp_extract(c, r"[0-9]+", 0).try_cast("int")
    return (
        F.when(c == F.lit(NO_EXPERIENCE), F.lit(0))
        .when(c.contains(RANGE_FROM) & c.contains(RANGE_TO), first_digits)
        .when(c.contains(MORE_THAN), first_digits)
        .otherwise(F.lit(None))
        .cast("int")
    )
