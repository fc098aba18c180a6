"""Whole-item deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.schemas import ITEM_SCHEMA, LANDING_COLUMNS


def item_columns(df: DataFrame) -> list[str]:
    """All columns of ``df`` except the crawler's landing columns."""
    return [c for c in df.columns if c not in LANDING_COLUMNS]


def conform_items(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Item columns of ``df`` with any declared field it lacks added as null.

    Snapshots read with schema inference omit a field that no item carried; the
    cleanse still needs it.  Extra fields are kept: they take part in dedup.
    Columns named in ``keep`` are carried along after the item columns.
    """
    cols = item_columns(df)
    out = df.select(*cols, *keep)
    for field in ITEM_SCHEMA.fields:
        if field.name not in cols:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out


def item_digest(items: DataFrame) -> F.Column:
    """A 256-bit SHA-256 digest of all item columns; equal items share it.

    The JSON form of the item struct is unambiguous for a fixed schema, so
    distinct items collide only with cryptographically negligible probability.
    As in Spark's own grouping, -0.0 and 0.0 are equal in coordinates.
    """
    fields = []
    for field in items.schema.fields:
        value = F.col(field.name)
        for inner in field.dataType.fields if isinstance(field.dataType, T.StructType) else ():
            if isinstance(inner.dataType, T.DoubleType):
                value = value.withField(inner.name, F.col(field.name)[inner.name] + F.lit(0.0))
        fields.append(value.alias(field.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def dedup_items(records: DataFrame, method: str = "exact", keep: list[str] | None = None) -> DataFrame:
    """Raw items with exact repeats removed.

    Rows are compared on every item column, nested structs and lists
    included, after dropping the landing columns.  Two versions of one id that
    differ anywhere both survive.  Spark aggregates partially before the
    shuffle, so heavily repeated items collapse map-side.

    ``method="digest"`` deduplicates on a SHA-256 digest of the item instead
    and shuffles only the digest and the ``keep`` columns (all item columns
    when not given), which shrinks the largest shuffle of the cleanse to the
    handful of fields it reads.
    """
    items = conform_items(records)
    if method == "exact":
        return items.dropDuplicates() if keep is None else items.dropDuplicates().select(*keep)
    if method == "digest":
        cols = keep or items.columns
        return (items.select(item_digest(items).alias("__digest"), *cols)
                .dropDuplicates(["__digest"]).drop("__digest"))
    raise ValueError(f"method must be 'exact' or 'digest', not {method!r}")
