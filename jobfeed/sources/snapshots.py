"""Landed snapshot files: line parsing, item extraction and the merged history.

Snapshot lines hold either one JSON object (JSON Lines) or a JSON array of
objects (the single-line array a daily dump writes).  Every line is parsed on
the JVM with ``from_json``: first into raw item texts (``array<string>`` keeps
each element's JSON, unknown fields included), then each item against the
declared item schema, so no schema-inference pass over the data is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.schemas import ITEM_SCHEMA

# A dated snapshot file name: YYYY-MM-DD_vacancies.json, matched on the last
# path segment as a whole (so copies such as .json.bak are not dated files).
DATED_FILE = r"(^|/)[0-9]{4}-[0-9]{2}-[0-9]{2}_vacancies\.json$"
_DATE_IN_DATED_FILE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})_vacancies\.json$"

# What standard JSON does not allow.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BOM = "﻿"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``status`` ('ok', 'empty', 'malformed') and ``items_json`` to each line.

    A leading byte-order mark is ignored.  A line is ok when it is one JSON
    object or an array whose elements are all objects; ``items_json`` then
    holds the raw text of each object in order.
    """
    text = F.regexp_replace(F.col("line"), "^" + _BOM, "")
    is_empty = text.rlike(r"^\s*$")
    # The line is wrapped as the first of two elements: brackets too many, text
    # after the value or a second value then break the pair.
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT)
    one_value = (F.size(pair) == 2) & (pair[1] == "0")
    elements = F.from_json(text, "array<string>", _STRICT)
    as_objects = F.from_json(text, "array<struct<id: string>>", _STRICT)
    obj_ok = one_value & text.rlike(r"^\s*\{")
    arr_ok = one_value & text.rlike(r"^\s*\[") & F.forall(as_objects, lambda x: x.isNotNull()) & F.forall(
        elements, lambda x: x.startswith("{"))
    items = F.when(obj_ok, F.array(pair[0])).when(arr_ok, elements)
    status = (F.when(is_empty, F.lit("empty"))
              .when(items.isNotNull(), F.lit("ok"))
              .otherwise(F.lit("malformed")))
    return (lines.withColumn("items_json", F.when(~is_empty, items))
            .withColumn("status", status))


def scan_status(lines: DataFrame) -> DataFrame:
    """``path, line_no, status, items`` for every line."""
    return parse_lines(lines).select(
        "path", "line_no", "status",
        F.when(F.col("status") == "ok", F.size("items_json")).otherwise(F.lit(0)).cast("int").alias("items"))


def extract_items(lines: DataFrame, dated_only: bool = True) -> DataFrame:
    """One row per item of the readable lines, with the item parsed by the declared schema.

    Columns: ``path, line_no, item_index, item_json`` followed by the item
    fields.  With ``dated_only`` only dated snapshot files are read.
    """
    src = lines.where(F.col("path").rlike(DATED_FILE)) if dated_only else lines
    parsed = parse_lines(src).where(F.col("status") == "ok")
    exploded = parsed.select("path", "line_no", F.posexplode("items_json").alias("item_index", "item_json"))
    return (exploded.withColumn("item", F.from_json("item_json", ITEM_SCHEMA))
            .select("path", "line_no", F.col("item_index").cast("int").alias("item_index"),
                    "item_json", "item.*"))


def file_date(path_col: str = "path") -> F.Column:
    """The date in a dated snapshot file name; null if there is no such day."""
    return F.regexp_extract(F.col(path_col), _DATE_IN_DATED_FILE, 1).try_cast("date")


def read_landed_lines(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Lines of landed files under ``root`` as ``path, line``.

    Text files split across tasks, so JSON Lines snapshots parse in parallel.
    """
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .text(root).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))


def merge_snapshot_files(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Items of every dated snapshot file under ``root``, repeats kept; saved if asked.

    Only files named ``YYYY-MM-DD_vacancies.json`` count (``.bak`` copies and
    merged files do not).  Lines are read in parallel as text and parsed with
    the declared item schema; ``line_no`` is not known for files read this
    way, so items are keyed by path and position within their line.
    """
    lines = read_landed_lines(spark, root, "*_vacancies.json").withColumn("line_no", F.lit(None).cast("long"))
    items = extract_items(lines)
    if output_path:
        items.write.json(output_path)
    return items
