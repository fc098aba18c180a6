"""Current-state and version-history tables keyed by vacancy id.

Landed rows are kept as counted rows: each distinct row once, with its number
of copies.  A batch is merged by taking the greater count, so rows may come in
any batches and order, and come again, without changing the result.  Rows and
the tables made of them are stored in buckets of vacancies, and a batch
rewrites only the buckets in which it brings something new.

``StateTable`` serves streams, whose batches are numbered: it appends one
summary per batch and merges them when read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobfeed.functions.ids import lenient_id_cast
from jobfeed.sinks.partitioned import read_partitions, replace_partitions
from jobfeed.sinks.versioned import VersionedTable

STATE_COLUMNS = ["vacancy_id", "name", "employer_id", "area_id", "salary_from", "salary_to",
                 "currency", "published_at", "last_fetched_at", "first_run_date", "last_run_date",
                 "sightings"]

# Fields of the current row after the ordering key.
_CURRENT_FIELDS = ["name", "employer_id", "area_id", "salary_from", "salary_to", "currency",
                   "published_at", "fetched_at", "run_date"]


def _flatten(records: DataFrame, *keep: str) -> DataFrame:
    return records.select(
        *keep,
        lenient_id_cast(F.col("id")).alias("vacancy_id"),
        "name",
        F.col("employer.id").alias("employer_id"),
        F.col("area.id").alias("area_id"),
        F.col("salary.from").alias("salary_from"),
        F.col("salary.to").alias("salary_to"),
        F.col("salary.currency").alias("currency"),
        "published_at", "fetched_at", "run_date",
    ).where(F.col("vacancy_id").isNotNull())


def _order_key(prefix: str = "") -> F.Column:
    # Latest fetch first, then later run date, greater published_at text and
    # greater name (nulls lowest); the remaining fields only make the choice
    # deterministic between rows equal on all of those.
    names = ["fetched_at", "run_date", "published_at", "name", "employer_id", "area_id",
             "salary_from", "salary_to", "currency"]
    return F.struct(*[F.col(prefix + n).alias(n) for n in names])


def summarize_rows(records: DataFrame) -> DataFrame:
    """One summary row per vacancy id of raw landed rows (null ids left out)."""
    return summarize_counted(_flatten(records).withColumn("n", F.lit(1)))


def summarize_counted(rows: DataFrame) -> DataFrame:
    """One summary row per vacancy id of flattened rows that stand for ``n`` copies each."""
    return (rows.groupBy("vacancy_id")
            .agg(F.max_by(F.struct(*_CURRENT_FIELDS), _order_key()).alias("cur"),
                 F.min("run_date").alias("first_run_date"),
                 F.max("run_date").alias("last_run_date"),
                 F.sum("n").alias("sightings"))
            .select("vacancy_id", "cur.*", "first_run_date", "last_run_date", "sightings"))


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine summaries; the result is independent of their order and split."""
    union = summaries[0]
    for s in summaries[1:]:
        union = union.unionByName(s)
    return (union.groupBy("vacancy_id")
            .agg(F.max_by(F.struct(*_CURRENT_FIELDS), _order_key()).alias("cur"),
                 F.min("first_run_date").alias("first_run_date"),
                 F.max("last_run_date").alias("last_run_date"),
                 F.sum("sightings").alias("sightings"))
            .select("vacancy_id", "cur.*", "first_run_date", "last_run_date", "sightings"))


def public_state(summary: DataFrame) -> DataFrame:
    """The current-state columns of a summary."""
    return summary.select(*[F.col("fetched_at").alias("last_fetched_at") if c == "last_fetched_at"
                            else F.col(c) for c in STATE_COLUMNS])


class StateTable:
    """A stored current-state table: a base summary plus appended batch deltas.

    An upsert writes only its batch's summary as a new delta (work grows with
    the batch, not the table); readers merge base and deltas with the same
    associative rule, and every ``compact_every`` deltas the merge is written
    as the new base.  Batches carry ascending numbers, as a stream's epochs do.
    Each version is immutable and committed with the number of its batch, so a
    restarted or repeated batch is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 8):
        self.spark = spark
        self.versions = VersionedTable(spark, root)
        self.compact_every = compact_every

    def last_batch(self) -> int | None:
        """Number of the last batch applied, or None before the first."""
        head = self.versions.latest()
        return head["batch"] if head else None

    def read_summary(self) -> DataFrame | None:
        head = self.versions.latest()
        if head is None:
            return None
        parts = ([head["base"]] if head["base"] else []) + head["deltas"]
        frames = [self.spark.read.parquet(p) for p in parts]
        return frames[0] if len(frames) == 1 else merge_summaries(*frames)

    def read(self) -> DataFrame:
        summary = self.read_summary()
        if summary is None:
            raise FileNotFoundError(f"no committed state under {self.versions.root}")
        return public_state(summary)

    def upsert(self, records: DataFrame, batch: int, stream: str | None = None) -> bool:
        """Merge a batch of landed rows; returns False when the batch was applied before.

        ``stream`` identifies what numbers the batches.  Another one's numbers
        say nothing about which rows are in the table, so it is refused.
        """
        head = self.versions.latest()
        if head and stream and (head.get("stream") or stream) != stream:
            raise ValueError(f"{self.versions.root} belongs to another stream; go on with its checkpoint or start a new table")
        if head and batch <= head["batch"]:
            return False
        version = head["version"] + 1 if head else 0
        base = head["base"] if head else None
        deltas = list(head["deltas"]) if head else []
        summary = summarize_rows(records)
        if len(deltas) + 1 >= self.compact_every:
            parts = [self.spark.read.parquet(p) for p in ([base] if base else []) + deltas]
            return self.versions.publish(merge_summaries(*parts, summary), version, batch=batch, stream=stream,
                                         base=None, deltas=[], compacted=True)
        return self.versions.publish(summary, version, batch=batch, stream=stream, base=base, deltas=deltas)


TRACKED = ["name", "salary_from", "salary_to", "currency", "published_at"]


def version_history(records: DataFrame) -> DataFrame:
    """Every version of each vacancy with the span during which it was current.

    Rows are ordered by fetch time then published_at text (remaining tracked
    fields only break exact ties); a version starts wherever the tracked
    fields differ from the previous row's, nulls equal nulls.
    """
    return versions_of(_flatten(records).withColumn("n", F.lit(1)))


def versions_of(rows: DataFrame) -> DataFrame:
    """The version history of flattened rows that stand for ``n`` copies each."""
    # Dealt by vacancy at first, the rows serve all later steps without another shuffle.
    sightings = (rows.select("vacancy_id", "fetched_at", *TRACKED, "n").repartition("vacancy_id")
                 .groupBy("vacancy_id", "fetched_at", *TRACKED).agg(F.sum("n").alias("n")))
    # Equal sightings sit next to each other in the ordering, so counting them
    # first leaves the window one row for each.
    w = Window.partitionBy("vacancy_id").orderBy("fetched_at", "published_at", "name",
                                                "salary_from", "salary_to", "currency")
    tracked = F.struct(*TRACKED)
    prev = F.lag(tracked).over(w)
    starts = F.when(prev.isNull() | ~tracked.eqNullSafe(prev), 1).otherwise(0)
    numbered = (sightings.withColumn("__start", starts)
                .withColumn("version", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    versions = (numbered.groupBy("vacancy_id", "version")
                .agg(F.first(tracked).alias("t"), F.min("fetched_at").alias("valid_from"),
                     F.sum("n").alias("rows")))
    wv = Window.partitionBy("vacancy_id").orderBy("version")
    return versions.select(
        "vacancy_id", F.col("version").cast("int").alias("version"), "t.*", "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"), "rows")


# The tables made of counted rows, by the name they are stored under.
TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "current": lambda rows: public_state(summarize_counted(rows)),
    "versions": versions_of,
}


# Enough for some GB of rows; give larger tables more when they are first written.
BUCKETS = 16
# A bucket's rows are merged by up to so many tasks, each of which writes a file.
BUCKET_PARTS = 4


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("vacancy_id"), F.lit(buckets)).cast("int").alias("bucket")


def landed_rows(records: DataFrame, buckets: int) -> DataFrame:
    """Landed rows with valid ids: their bucket, a digest of all columns, the flattened fields, and 1 as ``n``."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*records.columns)), 256))
    flat = _flatten(records.withColumn("row", digest), "row")
    return flat.select(_bucket(buckets), *flat.columns, F.lit(1).cast("long").alias("n"))


def add_landed_rows(records: DataFrame, root: str, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge landed rows into those stored under ``root`` and return the stored ``table`` ("current" or "versions").

    The rows of a run date may come in any number of batches and may come
    again.  Equal rows in one batch count as copies; equal rows in different
    batches can't be told from a repeated batch, so the greater number counts.
    ``buckets`` must stay the same for the life of the table; choose it so that
    one bucket's rows are a few hundred MB.  A run that stops half-way is
    mended by running its batch again: rows are stored after the table.
    """
    spark, derive = records.sparkSession, TABLES[table]
    batch = landed_rows(records, buckets)
    touched = [r.bucket for r in batch.select("bucket").distinct().collect()]
    stored = read_partitions(spark, f"{root}/rows", batch.schema).where(F.col("bucket").isin(touched))
    keys = [c for c in batch.columns if c != "n"]
    # One shuffle counts the batch, merges it and brings the rows of a vacancy, and of a bucket's part, together.
    part = F.pmod(F.xxhash64("vacancy_id"), F.lit(buckets * BUCKET_PARTS)).alias("part")
    merged = (batch.withColumn("before", F.lit(0).cast("long"))
              .unionByName(stored.withColumn("before", F.col("n")).withColumn("n", F.lit(0).cast("long")))
              .select("*", part).repartition("part").groupBy("part", *keys)
              .agg(F.greatest(F.sum("n"), F.max("before")).alias("n"), F.max("before").alias("before"))
              .drop("part").checkpoint())
    changed = [r.bucket for r in merged.where("n > before").select("bucket").distinct().collect()]
    if changed:
        _store(merged.where(F.col("bucket").isin(changed)).drop("before"), root, table, buckets)
    return read_partitions(spark, f"{root}/{table}", derive(batch).withColumn("bucket", F.lit(0)).schema).drop("bucket")


def _store(rows: DataFrame, root: str, table: str, buckets: int, emptied: Sequence[int] = ()) -> None:
    """Replace the buckets of ``rows`` in the derived table and, after it, among the stored rows.

    ``rows`` lie together by bucket, as merged or as read from storage.
    """
    replace_partitions(TABLES[table](rows).withColumn("bucket", _bucket(buckets)), "bucket", f"{root}/{table}", emptied)
    replace_partitions(rows, "bucket", f"{root}/rows", emptied, clustered=True)


def erase_landed_rows(spark: SparkSession, root: str, table: str, unwanted: F.Column, buckets: int = BUCKETS) -> None:
    """Delete the stored rows that meet a condition on their flattened fields, and what the ``table`` has of them.

    Buckets with such rows are replaced in place, so that no older copy stays.
    """
    stored = spark.read.parquet(f"{root}/rows")
    hit = F.coalesce(unwanted, F.lit(False))
    touched = [r.bucket for r in stored.where(hit).select("bucket").distinct().collect()]
    if touched:
        kept = stored.where(F.col("bucket").isin(touched) & ~hit).checkpoint()
        left = {r.bucket for r in kept.select("bucket").distinct().collect()}
        _store(kept, root, table, buckets, emptied=sorted(set(touched) - left))
