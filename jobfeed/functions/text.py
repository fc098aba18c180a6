"""Text normalisation for group keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Leading and trailing spaces removed; empty text becomes null.

    Case, inner white space and Unicode form are kept, so mart groups differ
    exactly where the titles differ.
    """
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def fold_title(text: Column | str) -> Column:
    """Every white-space run (no-break spaces too) to one space, trimmed, lower-cased."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
