"""Salary range arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def salary_midpoint(low: Column | str, high: Column | str, one_sided: str = "drop") -> Column:
    """One figure for an offered range.

    Both bounds non-zero: their mean; one non-zero: that bound; both zero: 0.0.
    With ``one_sided="drop"`` (the daily cleanse) a null bound makes the
    whole figure null.  With ``one_sided="keep"`` a single null bound is
    replaced by the other bound as it is, even 0; two nulls stay null.
    """
    lo = (F.col(low) if isinstance(low, str) else low).cast("double")
    hi = (F.col(high) if isinstance(high, str) else high).cast("double")
    both_present = (
        F.when((lo != 0) & (hi != 0), (lo + hi) / 2.0)
        .when(lo != 0, lo)
        .when(hi != 0, hi)
        .otherwise(F.lit(0.0))
    )
    if one_sided == "drop":
        return F.when(lo.isNull() | hi.isNull(), F.lit(None).cast("double")).otherwise(both_present)
    if one_sided == "keep":
        return (
            F.when(lo.isNull() & hi.isNull(), F.lit(None).cast("double"))
            .when(lo.isNull(), hi)
            .when(hi.isNull(), lo)
            .otherwise(both_present)
        )
    raise ValueError(f"one_sided must be 'drop' or 'keep', not {one_sided!r}")
