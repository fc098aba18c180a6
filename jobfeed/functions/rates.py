"""Exchange-rate number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_comma_decimal(text: Column | str) -> Column:
    """A number written with a decimal comma (``96,5000``) as a double."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(F.trim(c), ",", ".").try_cast("double")


def fx_unit_rate(value: Column | str, nominal: Column | str) -> Column:
    """Roubles per one foreign unit: ``Value`` divided by the integer ``Nominal``.

    Null when either part does not parse or the nominal is zero.
    """
    n = F.col(nominal) if isinstance(nominal, str) else nominal
    return F.try_divide(parse_comma_decimal(value), F.trim(n).try_cast("int"))
