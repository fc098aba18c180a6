"""Vacancy id parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits; anything else is malformed.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def lenient_id_cast(id_text: Column | str) -> Column:
    """Vacancy id text to a 64-bit integer, null when malformed.

    Leading and trailing spaces are ignored.  Text that is not an optional sign
    plus digits (``x7``, ``12.5``, empty) or that overflows a long gives null
    instead of failing the job, and nothing is ever rounded.
    """
    c = F.col(id_text) if isinstance(id_text, str) else id_text
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint")).cast("bigint")
