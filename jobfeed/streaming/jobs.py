"""Structured Streaming versions of the cleanse, the counts and the upsert.

Each job reads landed rows as a stream (any source and batch split), keeps
its progress in a checkpoint so a restart resumes without reprocessing
committed batches, and writes through an exactly-once or idempotent sink.
The ``run_*`` helpers drive a stream over a table directory to completion
with ``availableNow`` and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.functions.calendar import iso_weekday
from jobfeed.operators.cleanse import project_clean, salary_in_roubles
from jobfeed.operators.dedup import conform_items, item_digest
from jobfeed.operators.state import StateTable
from jobfeed.plans.common import DEFAULT_RATE_DATE, rate_table, rates_at
from jobfeed.plans.pipeline import PUBLISHED_GROUPS, run_dates_of, run_over
from jobfeed.schemas import CLEAN_COLUMNS
from jobfeed.session import ensure_checkpoint_dir, scratch_path
from jobfeed.sinks.partitioned import read_partitions
from jobfeed.sinks.versioned import VersionedTable
from jobfeed.sources.search_api import recorded_search, search_items
from jobfeed.sources.tables import SEARCH_RESPONSES, VACANCY_RECORDS, table_path


def clean_stream(records: DataFrame, rates: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clean rows of a stream of landed rows, each distinct item processed once.

    Deduplication keeps one digest per distinct item in the state store, so an
    item repeated in a later batch, even days later, adds nothing.  The rate
    table is a static, broadcast side of a stream-static join.
    """
    items = conform_items(records)
    keyed = items.withColumn("__item", item_digest(items)).dropDuplicates(["__item"])
    priced = salary_in_roubles(keyed, rates)
    return project_clean(priced, tz).na.drop("any", subset=CLEAN_COLUMNS)


def landing_counts(records: DataFrame) -> DataFrame:
    """Running rows and late rows per run date and keyword; nothing is dropped for lateness."""
    fetched_day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    return (records.groupBy("run_date", "keyword")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(fetched_day > F.col("run_date"), 1)).alias("late_rows")))


def read_record_stream(spark: SparkSession, data_dir: str, max_files: int = 1000, table: str = VACANCY_RECORDS) -> DataFrame:
    """Landed rows of ``data_dir``, or of another of its tables, as a stream of Parquet files.

    A table stored as a directory streams its part files as they arrive; a
    table stored as one file streams that file from its folder.
    """
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def _publish_each_batch(path: str):
    """foreachBatch sink: the batch's complete result becomes the table's newest version.

    The epoch id is the version, so a batch replayed after a restart finds its
    version committed and publishes nothing.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        VersionedTable(batch.sparkSession, path).publish(batch, epoch)
    return write


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest version a streaming job published under ``path``."""
    table = VersionedTable(spark, path).read()
    if table is None:
        raise FileNotFoundError(f"nothing published under {path}")
    return table


def run_clean_stream(spark: SparkSession, records: DataFrame, out_root: str,
                     rate_date: str = DEFAULT_RATE_DATE, data_dir: str | None = None,
                     rates: DataFrame | None = None) -> DataFrame:
    """Append clean rows to a Parquet table exactly once; returns the stored table."""
    rates = rates if rates is not None else rates_at(spark, data_dir, rate_date)
    root = out_root.rstrip("/")
    query = (clean_stream(records, rates).writeStream.format("parquet")
             .option("checkpointLocation", f"{root}/_checkpoint/clean")
             .option("path", f"{root}/clean").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{root}/clean")


def stream_clean_vacancies(spark: SparkSession, data_dir: str, out_root: str | None = None,
                           rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Clean landed rows continuously into a stored table; here run until caught up."""
    root = out_root or scratch_path(spark, "stream_clean")
    return run_clean_stream(spark, read_record_stream(spark, data_dir), root, rate_date, data_dir)


def stream_weekday_activity(spark: SparkSession, data_dir: str, out_root: str | None = None,
                            rate_date: str = DEFAULT_RATE_DATE, tz: str = "UTC") -> DataFrame:
    """Keep the weekday mart current while items stream in; returns the published counts.

    The deduplicated clean stream feeds a running count per ISO weekday; the
    complete counts are republished after every batch, so a replayed batch
    rewrites the same table.
    """
    root = (out_root or scratch_path(spark, "stream_weekday")).rstrip("/")
    clean = clean_stream(read_record_stream(spark, data_dir), rates_at(spark, data_dir, rate_date), tz)
    counts = (clean.groupBy(iso_weekday(F.col("publish_date"), tz).alias("weekday"))
              .agg(F.count(F.lit(1)).alias("vacancy_count")))
    query = (counts.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{root}/_checkpoint")
             .foreachBatch(_publish_each_batch(f"{root}/weekday_activity"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_published(spark, f"{root}/weekday_activity")


def stream_landing_counts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Running landed and late rows per run date and keyword, restartable from a checkpoint."""
    root = (out_root or scratch_path(spark, "stream_counts")).rstrip("/")
    counts = landing_counts(read_record_stream(spark, data_dir))
    query = (counts.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{root}/_checkpoint")
             .foreachBatch(_publish_each_batch(f"{root}/landing_counts"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_published(spark, f"{root}/landing_counts")


def upsert_stream(records: DataFrame, table: StateTable, checkpoint: str):
    """Start merging each micro-batch into ``table``; a replayed epoch is skipped.

    The stream fails if its checkpoint is not the one that ``table`` was filled with.
    """
    def merge(batch: DataFrame, epoch: int) -> None:
        # A query keeps its id as long as it keeps its checkpoint.
        table.upsert(batch, epoch, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"))
    return (records.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(availableNow=True).start())


def stream_current_state_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Maintain the current-state table by upserting each landed batch as it arrives."""
    root = (out_root or scratch_path(spark, "stream_state")).rstrip("/")
    table = StateTable(spark, f"{root}/current")
    upsert_stream(read_record_stream(spark, data_dir), table, f"{root}/_checkpoint").awaitTermination()
    return table.read()


def add_search_pages(pages: DataFrame, rates: DataFrame, root: str) -> None:
    """Store search responses under ``root`` and bring the outputs of their run dates up to date.

    Pages are added to those stored for a run date, whatever their order.  A
    page that comes again counts once, so a repeated batch changes nothing.
    Outputs of other run dates stay as they are.
    """
    spark = pages.sparkSession
    columns = ["crawl_id", "run_date", "keyword", "page", "status", "body"]
    new = pages.select(columns).persist()
    try:
        dates = run_dates_of(new)
        if not dates:
            return
        new.write.mode("append").partitionBy("run_date").parquet(f"{root}/pages")
        stored = (spark.read.schema(new.schema).parquet(f"{root}/pages").where(F.col("run_date").isin(dates))
                  .dropDuplicates(["crawl_id", "keyword", "page"]))
        found = recorded_search(stored).select("run_date", "keyword", "page", "item_json")
        run_over(spark, search_items(found, "run_date").checkpoint(), rates, root)
    finally:
        new.unpersist()


def run_search_stream(spark: SparkSession, pages: DataFrame, rates: DataFrame, out_root: str) -> DataFrame:
    """Feed a stream of search responses to the daily outputs until it is caught up; returns the salary-and-demand mart."""
    root = out_root.rstrip("/")
    ensure_checkpoint_dir(spark)
    query = (pages.writeStream.option("checkpointLocation", f"{root}/_checkpoint")
             .foreachBatch(lambda batch, _: add_search_pages(batch, rates, root)).trigger(availableNow=True).start())
    query.awaitTermination()
    mart = read_partitions(spark, f"{root}/marts/salary_demand", T.StructType.fromDDL(PUBLISHED_GROUPS))
    return mart.select(*(c.split(" ")[0] for c in PUBLISHED_GROUPS.split(", ")))


def stream_search_to_marts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep snapshots, clean tables and marts current while search pages arrive, in any batches; here run until caught up."""
    return run_search_stream(spark, read_record_stream(spark, data_dir, table=SEARCH_RESPONSES), rate_table(spark, data_dir).cache(),
                             out_root or scratch_path(spark, "stream_search"))


# DuckDB reference SQL: the streamed results equal these one-pass results.
STREAM_LANDING_COUNTS_SQL = """
SELECT run_date, keyword, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', fetched_at) AS DATE) > run_date) AS late_rows
FROM vacancy_records GROUP BY ALL"""
