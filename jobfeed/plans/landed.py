"""Checks on landed snapshot files: changed fields, and agreement with the vacancy table."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.operators.joins import checked_broadcast
from jobfeed.schemas import ITEM_COLUMNS, ITEM_SCHEMA
from jobfeed.session import ensure_checkpoint_dir, scratch_path
from jobfeed.sources.snapshots import DATED_FILE, extract_items, file_date
from jobfeed.sources.tables import snapshot_lines, vacancy_records


class _Object(tuple):
    """The key-value pairs of a JSON object, repeated keys included."""


_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", _Object: "object", list: "array", type(None): "null"}


def fields_of(item_json: str) -> set[tuple[str, str]]:
    """Path and JSON type of every value inside an item; ``[]`` stands for the elements of a list."""
    found: set[tuple[str, str]] = set()
    open_ = [("", json.loads(item_json, object_pairs_hook=_Object))]
    while open_:
        path, value = open_.pop()
        if isinstance(value, _Object):
            inside = [(f"{path}.{key}" if path else key, v) for key, v in value]
        else:
            inside = [(f"{path}[]", v) for v in value]
        found.update((name, _TYPES[type(v)]) for name, v in inside)
        open_ += [(name, v) for name, v in inside if isinstance(v, (_Object, list))]
    return found


def field_counts(items: DataFrame) -> DataFrame:
    """``run_date, field, type, items`` over ``run_date, item_json``; a null field counts all items of the date."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for day, item in zip(*(column.to_pylist() for column in batch.columns)):
                counts[day, None, None] += 1
                counts.update((day, *field) for field in fields_of(item))
            rows = [(*key, n) for key, n in counts.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.date32(), pa.string(), pa.string(), pa.int64()))], ["run_date", "field", "type", "items"])

    return (items.select("run_date", "item_json").mapInArrow(count, "run_date date, field string, type string, items long")
            .groupBy("run_date", "field", "type").agg(F.sum("items").alias("items")))


def snapshot_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types of snapshot items per run date, and which are new or gone since the date before.

    ``change`` is ``new``, ``same`` or ``gone`` (with 0 items), and null on the
    first run date.  All fields count, also those that no job reads.
    """
    ensure_checkpoint_dir(spark)
    items = extract_items(snapshot_lines(spark, data_dir)).withColumn("run_date", file_date("path"))
    # One row per date, field and type: small, and read several times.
    counts = field_counts(items.where(F.col("run_date").isNotNull())).checkpoint()
    order = Window.orderBy("run_date")  # one row per run date
    dates = counts.where(F.col("field").isNull()).select(
        "run_date", F.lead("run_date").over(order).alias("next"), F.lag("run_date").over(order).isNull().alias("first"))
    known = counts.where(F.col("field").isNotNull())
    before = (known.join(dates, "run_date").where(F.col("next").isNotNull())
              .select(F.col("next").alias("run_date"), "field", "type", F.lit(True).alias("before")))
    return (known.join(before, ["run_date", "field", "type"], "full").join(dates.select("run_date", "first"), "run_date")
            .select("run_date", "field", "type", F.coalesce("items", F.lit(0)).alias("items"),
                    F.when(F.col("items").isNull(), "gone").when(F.col("before"), "same").when(~F.col("first"), "new").alias("change")))


# Numbers of snapshot files compare by value, so that 100 and 100.0 are equal.
_SALARY = T.StructType([T.StructField(f.name, T.DecimalType(38, 9) if f.dataType == T.LongType() else f.dataType)
                        for f in ITEM_SCHEMA["salary"].dataType])
_COMPARED = T.StructType([T.StructField(f.name, _SALARY if f.name == "salary" else f.dataType) for f in ITEM_SCHEMA])


def audit_landed_snapshots(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """For each dated snapshot file, how many of its items the vacancy table holds for the same crawl and run date.

    Items match if all item fields are equal; each matches at most one other,
    so repeats count.  ``missing_ids`` are ids of the table that the file
    lacks.  The items without a match are written to ``report_path`` with the
    side that has them and by how many copies more.
    """
    ensure_checkpoint_dir(spark)
    lines = snapshot_lines(spark, data_dir)
    files = lines.where(F.col("path").rlike(DATED_FILE)).select("path").distinct()
    in_files = (extract_items(lines).select("path", F.from_json("item_json", _COMPARED).alias("item"),
                                            F.lit(1).alias("in_file"), F.lit(0).alias("in_table")))
    keyed = files.select("path", file_date("path").alias("run_date"),
                         F.regexp_extract("path", r"crawl=(\d+)", 1).try_cast("long").alias("crawl_id"))
    salary = F.col("salary").cast(_SALARY).alias("salary")
    in_table = (vacancy_records(spark, data_dir).join(checked_broadcast(keyed), ["run_date", "crawl_id"])
                .select("path", F.struct(*(salary if c == "salary" else F.col(c) for c in ITEM_COLUMNS)).alias("item"),
                        F.lit(0).alias("in_file"), F.lit(1).alias("in_table")))
    copies = (in_files.unionByName(in_table)
              .groupBy("path", F.col("item.id").alias("id"), F.to_json("item").alias("item_json"))
              .agg(F.sum("in_file").alias("in_file"), F.sum("in_table").alias("in_table")))
    # The text of matched items is not needed any more.
    unequal = F.col("in_file") != F.col("in_table")
    compared = copies.withColumn("item_json", F.when(unequal, F.col("item_json"))).checkpoint()
    (compared.where(unequal)
     .select("path", F.when(F.col("in_file") > F.col("in_table"), "file").otherwise("table").alias("side"),
             F.abs(F.col("in_file") - F.col("in_table")).alias("copies"), "id", "item_json")
     .write.parquet(report_path or scratch_path(spark, "unmatched_items")))
    by_id = compared.groupBy("path", "id").agg(F.sum("in_file").alias("in_file"), F.sum("in_table").alias("in_table"),
                                               F.sum(F.least("in_file", "in_table")).alias("matched"))
    missing = F.col("id").isNotNull() & (F.col("in_file") == 0)
    totals = by_id.groupBy("path").agg(F.sum("in_file").alias("file_items"), F.sum("in_table").alias("table_items"),
                                       F.sum("matched").alias("matched"), F.count(F.when(missing, 1)).alias("missing_ids"))
    return files.join(totals, "path", "left").select("path", *(F.coalesce(c, F.lit(0)).alias(c) for c in totals.columns[1:]))
