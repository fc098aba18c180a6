"""The daily pipeline: extract and land snapshots, cleanse, publish marts.

The jobs write to an output root given by the caller; when none is given they
use a fresh folder under the session's shared checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.calendar import utc_date
from jobfeed.operators.daily import clean_by_run_date, daily_marts
from jobfeed.operators.marts import conform_mart, mart_average_salary
from jobfeed.operators.state import erase_landed_rows
from jobfeed.plans.common import (
    EXPERIENCE_SQL, MART_KEYS_SQL, MIDPOINT_SQL, PUBLISHED_UTC_SQL, RATE_TABLE_CTE, VACANCY_ID_SQL,
    clean_rows, rate_table,
)
from jobfeed.plans.core import MART_AVERAGE_SALARY_SQL
from jobfeed.plans.crawl import PAGED_SEARCH_KEPT_ITEMS_SQL, kept_items
from jobfeed.schemas import AVERAGE_SALARY_SCHEMA, CLEAN_COLUMNS, ITEM_COLUMNS, MART_INPUT_SCHEMA
from jobfeed.session import ensure_checkpoint_dir, local_path, scratch_path
from jobfeed.sinks.csv import WRITE_OPTIONS, read_csv_by_position
from jobfeed.sinks.jdbc import apply_changes, publish_table, read_table
from jobfeed.sinks.partitioned import replace_partitions
from jobfeed.sinks.snapshots import SNAPSHOT_SCHEMA, land_daily_snapshots, land_if_absent, read_snapshots
from jobfeed.sources.snapshots import DATED_FILE, extract_items, file_date, parse_lines, scan_status
from jobfeed.sources.search_api import paged_search_source, search_items
from jobfeed.sources.tables import search_requests, snapshot_lines, vacancy_records

SNAPSHOT_COLUMNS = ITEM_COLUMNS + ["keyword", "page", "run_date"]
PUBLISHED_GROUPS = ("run_date date, vacancy_name string, region_name string, average_salary double, "
                    "demand_count bigint")


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_items(vacancy_records(spark, data_dir), search_requests(spark, data_dir))


# ------------------------------------------------------------------ landing

def extract_and_land(kept: DataFrame, snapshot_root: str) -> None:
    """Land kept search items as per-run-date snapshots (item fields, keyword, page)."""
    land_daily_snapshots(kept.select(*SNAPSHOT_COLUMNS), snapshot_root, compression="gzip")


def daily_extract_and_land(spark: SparkSession, data_dir: str,
                           snapshot_root: str | None = None) -> DataFrame:
    """Land every run date's kept items and read the snapshots back."""
    root = snapshot_root or scratch_path(spark, "snapshots")
    extract_and_land(_kept(spark, data_dir), root)
    return read_snapshots(spark, root).select("run_date", "keyword", "page", "id", "name", "published_at")


def land_snapshot_if_absent(spark: SparkSession, data_dir: str, run_date: str | None = None,
                            target_root: str | None = None) -> DataFrame:
    """Publish one run date's snapshot only if its target holds nothing yet.

    Defaults to the latest run date.  The job is offered twice, as a rerun
    would; the second offer finds data and leaves the target unchanged.
    Returns the target's rows per keyword.
    """
    kept = _kept(spark, data_dir)
    day = run_date or kept.agg(F.max("run_date")).first()[0]
    root = target_root or scratch_path(spark, "shared")
    target = f"{root.rstrip('/')}/{day}_vacancies.json"
    todays = kept.where(F.col("run_date") == F.lit(day).cast("date")).select(*SNAPSHOT_COLUMNS)
    land_if_absent(todays, target)
    land_if_absent(todays, target)
    landed = spark.read.schema(SNAPSHOT_SCHEMA).json(target)
    return landed.groupBy("run_date", "keyword").agg(F.count(F.lit(1)).alias("rows"))


def search_and_land(spark: SparkSession, keywords: list[str], transport: str, transport_arg: str | None,
                    run_date: str, snapshot_root: str, **search_options) -> DataFrame:
    """Fetch today's search pages on executors and land them as the run date's snapshot.

    The daily extraction end to end: the paged search source (one partition
    per keyword), items typed by the declared schema, then the run-date
    partition replaced.  An empty result writes nothing.  Returns the landed
    snapshot of ``run_date``.
    """
    pages = paged_search_source(spark, keywords, transport, transport_arg, **search_options)
    items = search_items(pages).drop("item_json").withColumn("run_date", F.lit(run_date).cast("date"))
    extract_and_land(items, snapshot_root)
    return read_snapshots(spark, snapshot_root).where(F.col("run_date") == F.lit(run_date).cast("date"))


# ------------------------------------------------------------- daily run

def run_dates_of(snapshots: DataFrame) -> list[dt.date]:
    """The run dates present in landed snapshots (one row per day of history)."""
    return sorted(r[0] for r in snapshots.select("run_date").distinct().collect())


def require_rates(rates: DataFrame, dates: list[dt.date]) -> None:
    """Fail if some date has no stored rates on or before it."""
    first_rate = rates.agg(F.min("rate_date")).first()[0]
    if first_rate is None or first_rate > min(dates):
        raise ValueError(f"no exchange rates stored on or before {min(dates)}")


def process_run_dates(spark: SparkSession, snapshots: DataFrame, rates: DataFrame,
                      dates: list[dt.date], output_root: str, tz: str = "UTC") -> None:
    """Cleanse the snapshots of ``dates`` and publish the clean table and marts.

    Every output is partitioned by ``run_date`` and written with dynamic
    partition overwrite, so a rerun replaces exactly the dates it processes.
    Where a rerun finds nothing clean any more, the date's outputs are replaced
    by empty ones.
    Fails before writing anything if some date has no stored rates on or
    before it.
    """
    if not dates:
        return
    require_rates(rates, dates)
    selected = snapshots.where(F.col("run_date").isin(dates))
    clean = clean_by_run_date(selected, rates, max(dates), tz).persist()
    try:
        publish_clean_dates(clean, dates, output_root, tz)
    finally:
        clean.unpersist()


def publish_clean_dates(clean: DataFrame, dates: list[dt.date], output_root: str, tz: str) -> None:
    """Replace the clean table and the marts of ``dates`` by those of ``clean``, which is read several times."""
    root = output_root.rstrip("/")
    emptied = sorted(set(dates) - set(run_dates_of(clean)))
    groups, weekday = daily_marts(clean, tz)
    replace_partitions(clean.select(*CLEAN_COLUMNS, "run_date"), "run_date", f"{root}/clean", emptied, "csv", WRITE_OPTIONS)
    replace_partitions(groups, "run_date", f"{root}/marts/salary_demand", emptied)
    replace_partitions(weekday, "run_date", f"{root}/marts/weekday_activity", emptied)


def daily_vacancy_run(spark: SparkSession, data_dir: str, output_root: str | None = None,
                      tz: str = "UTC", run_date: str | None = None) -> DataFrame:
    """Land each run date's kept items, cleanse each date at its own rates, publish marts.

    With ``run_date`` only that date is landed and processed, whether or not
    it was before.  Returns the published salary-and-demand mart of the dates
    processed.
    """
    root = output_root or scratch_path(spark, "daily")
    kept = _kept(spark, data_dir)
    if run_date:
        kept = kept.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return run_over(spark, kept, rate_table(spark, data_dir).cache(), root, tz)


def run_over(spark: SparkSession, kept: DataFrame, rates: DataFrame, output_root: str, tz: str = "UTC") -> DataFrame:
    """The daily run over ``kept`` items: land, cleanse and publish every run date among them.

    Returns the published salary-and-demand mart of these dates.  Without
    items nothing is written.
    """
    root = output_root.rstrip("/")
    dates = run_dates_of(kept)
    if not dates:
        return spark.createDataFrame([], PUBLISHED_GROUPS)
    require_rates(rates, dates)
    extract_and_land(kept, f"{root}/snapshots")
    process_run_dates(spark, read_snapshots(spark, f"{root}/snapshots"), rates, dates, root, tz)
    return published_groups(spark, root).where(F.col("run_date").isin(dates))


def on_time() -> F.Column:
    """Whether a row landed on its run date, by UTC days, and not after it."""
    return utc_date("fetched_at") <= F.col("run_date")


def redo_late_run_dates(spark: SparkSession, data_dir: str, output_root: str, tz: str = "UTC") -> DataFrame:
    """Run the dates again that have rows landed after their run date.

    ``output_root`` is where the daily run publishes.  Snapshot, clean table
    and marts of these dates are replaced; other dates are left alone.  Returns
    for each date redone its late rows and its clean rows without and with them.
    """
    kept = _kept(spark, data_dir)
    late = kept.groupBy("run_date").agg(F.count(F.when(~on_time(), 1)).alias("late_rows")).where(F.col("late_rows") > 0)
    # One row per run date.
    late = spark.createDataFrame(late.collect(), "run_date date, late_rows bigint")
    dates = run_dates_of(late)
    counts = []
    if dates:
        rates = rate_table(spark, data_dir).cache()
        require_rates(rates, dates)
        redone = kept.where(F.col("run_date").isin(dates))
        extract_and_land(redone, f"{output_root.rstrip('/')}/snapshots")
        clean = clean_by_run_date(redone, rates, max(dates), tz, first_fetch=True).persist()
        try:
            publish_clean_dates(clean, dates, output_root, tz)
            counts = clean.groupBy("run_date").agg(F.count(F.when(on_time(), 1)), F.count(F.lit(1))).collect()
        finally:
            clean.unpersist()
    counts = spark.createDataFrame(counts, "run_date date, clean_before long, clean_after long")
    return late.join(counts, "run_date", "left").na.fill(0)


def erase_employer(spark: SparkSession, rates: DataFrame, employer_id: str, output_root: str,
                   tables: dict[str, str]) -> DataFrame:
    """Delete one employer's items from what the daily run and the stored vacancy tables hold.

    ``output_root`` is where the daily run publishes; ``tables`` gives the root
    of each stored vacancy table by its name ("current", "versions").  Clean
    table, marts and snapshot of every date concerned are replaced in place, so
    no older copy stays there; other dates are left alone.  Snapshots come
    last, so a job that stopped half-way finds its dates again.  Spark's own
    checkpoints of earlier runs go with ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    Returns per date what was removed; a second run finds nothing.
    """
    ensure_checkpoint_dir(spark)
    root = output_root.rstrip("/")
    own = F.coalesce(F.col("employer.id") == employer_id, F.lit(False))
    snapshots = read_snapshots(spark, f"{root}/snapshots")
    removed = snapshots.where(own).groupBy("run_date").agg(F.count(F.lit(1)).alias("removed_rows"))
    removed = spark.createDataFrame(removed.collect(), "run_date date, removed_rows bigint")  # one row per run date
    dates = run_dates_of(removed)
    for name, table_root in tables.items():
        erase_landed_rows(spark, table_root, name, F.col("employer_id") == employer_id)
    if not dates:
        none = F.lit(0).cast("long")
        return removed.select("run_date", "removed_rows", none.alias("clean_before"), none.alias("clean_after"), none.alias("groups_removed"))
    counts = published_groups(spark, root).where(F.col("run_date").isin(dates)).drop("average_salary")
    before = counts.withColumnRenamed("demand_count", "before").checkpoint()
    kept = snapshots.where(F.col("run_date").isin(dates) & ~own).checkpoint()
    process_run_dates(spark, kept, rates, dates, root)
    replace_partitions(kept, "run_date", f"{root}/snapshots", sorted(set(dates) - set(run_dates_of(kept))), "json",
                       {"ignoreNullFields": "true", "compression": "gzip"}, clustered=True)
    after = published_groups(spark, root).where(F.col("run_date").isin(dates)).select(
        "run_date", "vacancy_name", "region_name", F.col("demand_count").alias("after"))
    groups = (before.withColumn("after", F.lit(0)).unionByName(after.withColumn("before", F.lit(0)))
              .groupBy("run_date", "vacancy_name", "region_name").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    changed = groups.groupBy("run_date").agg(F.sum("before").alias("clean_before"), F.sum("after").alias("clean_after"),
                                             F.count(F.when(F.col("after") == 0, 1)).alias("groups_removed"))
    return removed.join(changed, "run_date", "left").select(
        "run_date", "removed_rows", *(F.coalesce(c, F.lit(0)).alias(c) for c in changed.columns[1:]))


def published_groups(spark: SparkSession, root: str) -> DataFrame:
    """The salary-and-demand mart as published under ``root``."""
    return (spark.read.schema(PUBLISHED_GROUPS).parquet(f"{root.rstrip('/')}/marts/salary_demand")
            .select("run_date", "vacancy_name", "region_name", "average_salary", "demand_count"))


# --------------------------------------------------------------- backfill

class ProgressLog:
    """Completed run dates recorded as marker files under a shared root."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def completed(self) -> set[dt.date]:
        p = self._path(self.root)
        if not self._fs.exists(p):
            return set()
        return {dt.date.fromisoformat(s.getPath().getName()) for s in self._fs.listStatus(p)
                if not s.getPath().getName().startswith(("_", "."))}

    def mark(self, dates: list[dt.date]) -> None:
        for d in dates:
            self._fs.create(self._path(f"{self.root}/{d.isoformat()}"), True).close()


def backfill_run_dates(spark: SparkSession, data_dir: str, first: str | None = None,
                       last: str | None = None, output_root: str | None = None,
                       chunk_days: int = 31, tz: str = "UTC", redo: bool = False) -> DataFrame:
    """Run the daily job for every run date in [first, last], restartable.

    Dates are processed in chunks of consecutive pending dates; after a
    chunk's outputs are written its dates are recorded as completed, so a
    restart resumes at the first incomplete date and a rerun date replaces
    its outputs.  ``redo`` also processes dates recorded as completed, so that
    rows that landed late reach their outputs.  Returns clean rows and distinct
    groups for each date of the range that has a snapshot, 0 where nothing is
    clean.
    """
    root = (output_root or scratch_path(spark, "backfill")).rstrip("/")
    kept = _kept(spark, data_dir)
    if first:
        kept = kept.where(F.col("run_date") >= F.lit(first).cast("date"))
    if last:
        kept = kept.where(F.col("run_date") <= F.lit(last).cast("date"))
    log = ProgressLog(spark, f"{root}/_progress")
    done = set() if redo else log.completed()
    wanted = run_dates_of(kept)
    dates = [d for d in wanted if d not in done]
    rates = rate_table(spark, data_dir).cache()
    for start in range(0, len(dates), chunk_days):
        chunk = dates[start:start + chunk_days]
        extract_and_land(kept.where(F.col("run_date").isin(chunk)), f"{root}/snapshots")
        snapshots = read_snapshots(spark, f"{root}/snapshots")
        process_run_dates(spark, snapshots, rates, chunk, root, tz)
        log.mark(chunk)
    days = spark.createDataFrame([(d,) for d in wanted], "run_date date")
    if not wanted:
        return days.select("run_date", F.lit(0).cast("long").alias("clean_rows"), F.lit(0).cast("long").alias("groups"))
    return (days.join(published_groups(spark, root), "run_date", "left").groupBy("run_date")
            .agg(F.coalesce(F.sum("demand_count"), F.lit(0)).alias("clean_rows"), F.count("demand_count").alias("groups")))


# ---------------------------------------------------------------- JDBC

def publish_salary_mart_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                             properties: dict[str, str] | None = None,
                             table: str = "average_salary_by_city_profession") -> DataFrame:
    """Replace the database table with the average salary mart; return the table's rows.

    The mart is bound to its row type before writing, so a missing column
    fails the job.  Credentials come in ``properties``.  Without a URL, a
    local-mode session publishes to an embedded Derby database in a fresh
    scratch folder, which only this process can see.
    """
    if url is None:
        path = local_path(scratch_path(spark, "derby"))
        if path is None or not spark.sparkContext.master.startswith("local"):
            raise ValueError("a JDBC url is required outside local mode")
        url = f"jdbc:derby:{path};create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", **(properties or {})}
    mart = conform_mart(mart_average_salary(clean_rows(spark, data_dir)), AVERAGE_SALARY_SCHEMA)
    publish_table(mart, url, table, properties or {})
    return read_table(spark, url, table, properties or {}, split_by="average_salary")


_GROUP = ["vacancy_name", "region_name"]


def _salary_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, action, old_salary, new_salary`` of the groups that differ between two marts."""
    none = F.lit(None).cast("double")
    both = (before.select(*keys, F.col("average_salary").alias("old_salary"), none.alias("new_salary"))
            .unionByName(after.select(*keys, none.alias("old_salary"), F.col("average_salary").alias("new_salary")))
            .groupBy(*keys).agg(F.max("old_salary").alias("old_salary"), F.max("new_salary").alias("new_salary")))
    old, new = F.col("old_salary"), F.col("new_salary")
    action = (F.when(old.isNull(), "insert").when(new.isNull(), "delete")
              .when(F.abs(new - old) > 1e-9 * F.greatest(F.abs(old), F.abs(new)), "update"))
    return both.withColumn("action", action).where(F.col("action").isNotNull()).select(*keys, "action", "old_salary", "new_salary")


def bring_in_salary_mart(spark: SparkSession, mart: DataFrame, url: str, properties: dict[str, str],
                         table: str = "average_salary_by_city_profession") -> int:
    """Turn a published salary table into ``mart`` by writing only the groups that changed; returns how many did.

    The changes are applied completely or not at all, so a job that stopped
    half-way can simply run again.
    """
    published = read_table(spark, url, table, properties, split_by="average_salary")
    changes = _salary_changes(published, mart, _GROUP).select(*_GROUP, F.col("new_salary").alias("average_salary")).checkpoint()
    changed = changes.count()
    if changed:
        apply_changes(changes, _GROUP, url, table, properties)
    return changed


def sync_salary_mart(spark: SparkSession, data_dir: str, output_root: str | None = None, url: str | None = None,
                     properties: dict[str, str] | None = None, table: str = "average_salary_by_city_profession") -> DataFrame:
    """What changes in the published salary table from each run date to the next, starting from an empty table.

    Runs the daily job first.  With a database ``url`` the ``table`` is created
    and brought through all run dates, each in one transaction.
    """
    ensure_checkpoint_dir(spark)
    marts = daily_vacancy_run(spark, data_dir, output_root).select("run_date", *_GROUP, "average_salary")
    dates = run_dates_of(marts)
    if url:
        publish_table(conform_mart(marts.limit(0), AVERAGE_SALARY_SCHEMA), url, table, properties or {})
        for day in dates:
            bring_in_salary_mart(spark, marts.where(F.col("run_date") == F.lit(day)).drop("run_date"), url, properties or {}, table)
    following = spark.createDataFrame(list(zip(dates, dates[1:])), "run_date date, next date")  # one row per run date
    before = marts.join(F.broadcast(following), "run_date").drop("run_date").withColumnRenamed("next", "run_date")
    return _salary_changes(before, marts, ["run_date", *_GROUP])


def publish_mart_from_csv(spark: SparkSession, clean_csv_path: str, url: str, properties: dict[str, str],
                          table: str = "average_salary_by_city_profession") -> DataFrame:
    """The mart job over a dated clean CSV: read by position, average, bind, publish.

    Reads the first five clean columns with the declared mart-input schema,
    averages salary per trimmed title and region, binds the result to the
    mart row type and replaces ``table``.  Returns the published rows.
    """
    clean = read_csv_by_position(spark, clean_csv_path, MART_INPUT_SCHEMA)
    mart = conform_mart(mart_average_salary(clean), AVERAGE_SALARY_SCHEMA)
    publish_table(mart, url, table, properties)
    return read_table(spark, url, table, properties, split_by="average_salary")


# ------------------------------------------------------- snapshot files

def merge_snapshot_history(spark: SparkSession, data_dir: str,
                           output_path: str | None = None) -> DataFrame:
    """Every item of every dated snapshot file saved as one merged dataset, repeats kept."""
    items = extract_items(snapshot_lines(spark, data_dir))
    path = output_path or scratch_path(spark, "merged_history")
    items.write.parquet(path)
    return spark.read.parquet(path).select("path", "line_no", "item_index", "id", "name", "published_at")


def snapshot_json_scan(spark: SparkSession, data_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Status and item count of every landed line; malformed lines go to a quarantine."""
    lines = snapshot_lines(spark, data_dir)
    path = quarantine_path or scratch_path(spark, "bad_lines")
    parse_lines(lines).where(F.col("status") == "malformed").select(lines.columns).write.parquet(path)
    return scan_status(lines)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union by field name of landed records and snapshot-file items, counted per source and date.

    Records count for run dates that have a dated snapshot file; fields one
    side lacks are null on that side.
    """
    lines = snapshot_lines(spark, data_dir)
    files = extract_items(lines).withColumn("run_date", file_date("path"))
    file_dates = lines.where(F.col("path").rlike(DATED_FILE)).select(file_date("path").alias("run_date")).distinct()
    records = vacancy_records(spark, data_dir).join(file_dates, "run_date", "left_semi")
    union = (records.withColumn("source", F.lit("records"))
             .unionByName(files.withColumn("source", F.lit("files")), allowMissingColumns=True))
    return union.groupBy("source", "run_date").agg(F.count(F.lit(1)).alias("rows"))


# DuckDB reference SQL over views named like the tables.

_KEPT_CTE = f"kept AS ({PAGED_SEARCH_KEPT_ITEMS_SQL.replace('WITH f AS', 'WITH ff AS').replace(' f USING', ' ff USING').replace('f.first_fail', 'ff.first_fail')})"

DAILY_EXTRACT_AND_LAND_SQL = f"WITH {_KEPT_CTE} SELECT run_date, keyword, page, id, name, published_at FROM kept"

LAND_SNAPSHOT_IF_ABSENT_SQL = f"""WITH {_KEPT_CTE}
SELECT run_date, keyword, count(*) AS rows FROM kept
WHERE run_date = (SELECT max(run_date) FROM kept) GROUP BY ALL"""

_ON_TIME_SQL = "CAST(timezone('UTC', fetched_at) AS DATE) <= run_date"


def _daily_run_sql(condition: str = "true") -> str:
    """The daily run over the kept rows that meet a condition."""
    return "WITH " + RATE_TABLE_CTE + f""", {_KEPT_CTE},
items AS (SELECT DISTINCT run_date, {", ".join(ITEM_COLUMNS)} FROM kept WHERE {condition}),
rd AS (SELECT DISTINCT rate_date FROM rate_table),
chosen AS (SELECT d.run_date, rd.rate_date FROM (SELECT DISTINCT run_date FROM items) d
           ASOF JOIN rd ON d.run_date >= rd.rate_date),
priced AS (SELECT i.*, ({MIDPOINT_SQL}) * coalesce(r.rate, 1.0) AS average_salary, {PUBLISHED_UTC_SQL} AS pub_utc
           FROM items i JOIN chosen c USING (run_date)
           LEFT JOIN rate_table r ON r.rate_date = c.rate_date AND r.currency = i.salary.currency),
clean AS (SELECT run_date, {VACANCY_ID_SQL} AS vacancy_id, name AS vacancy_name, employer.name AS employer_name,
                 area.name AS region_name, average_salary, {EXPERIENCE_SQL} AS experience,
                 employment.name AS employment, pub_utc FROM priced),
ok AS (SELECT * FROM clean WHERE vacancy_id IS NOT NULL AND vacancy_name IS NOT NULL AND employer_name IS NOT NULL
       AND region_name IS NOT NULL AND average_salary IS NOT NULL AND experience IS NOT NULL
       AND employment IS NOT NULL AND pub_utc IS NOT NULL)
SELECT run_date, {MART_KEYS_SQL}, avg(average_salary) AS average_salary, count(*) AS demand_count
FROM ok GROUP BY ALL"""


DAILY_VACANCY_RUN_SQL = _daily_run_sql()

REDO_LATE_RUN_DATES_SQL = f"""WITH {_KEPT_CTE},
late AS (SELECT run_date, count(*) AS late_rows FROM kept WHERE NOT ({_ON_TIME_SQL}) GROUP BY run_date),
b AS (SELECT run_date, sum(demand_count) AS n FROM ({_daily_run_sql(_ON_TIME_SQL)}) GROUP BY run_date),
a AS (SELECT run_date, sum(demand_count) AS n FROM ({DAILY_VACANCY_RUN_SQL}) GROUP BY run_date)
SELECT run_date, late_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS clean_before, CAST(coalesce(a.n, 0) AS BIGINT) AS clean_after
FROM late LEFT JOIN b USING (run_date) LEFT JOIN a USING (run_date)"""

BACKFILL_RUN_DATES_SQL = f"""SELECT run_date, CAST(coalesce(sum(demand_count), 0) AS BIGINT) AS clean_rows,
       count(demand_count) AS groups
FROM (SELECT DISTINCT run_date FROM ({DAILY_EXTRACT_AND_LAND_SQL})) LEFT JOIN ({DAILY_VACANCY_RUN_SQL}) USING (run_date)
GROUP BY run_date"""

PUBLISH_SALARY_MART_JDBC_SQL = MART_AVERAGE_SALARY_SQL

SYNC_SALARY_MART_SQL = f"""
WITH m AS MATERIALIZED ({DAILY_VACANCY_RUN_SQL}),
d AS (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next FROM (SELECT DISTINCT run_date FROM m)),
b AS (SELECT d.next AS run_date, vacancy_name, region_name, average_salary FROM m JOIN d USING (run_date) WHERE d.next IS NOT NULL),
c AS (SELECT coalesce(b.run_date, m.run_date) AS run_date, coalesce(b.vacancy_name, m.vacancy_name) AS vacancy_name,
             coalesce(b.region_name, m.region_name) AS region_name, b.average_salary AS old_salary, m.average_salary AS new_salary
      FROM b FULL JOIN m ON b.run_date = m.run_date AND b.vacancy_name IS NOT DISTINCT FROM m.vacancy_name
                         AND b.region_name IS NOT DISTINCT FROM m.region_name)
SELECT run_date, vacancy_name, region_name,
       CASE WHEN old_salary IS NULL THEN 'insert' WHEN new_salary IS NULL THEN 'delete' ELSE 'update' END AS action, old_salary, new_salary
FROM c WHERE old_salary IS NULL OR new_salary IS NULL OR abs(new_salary - old_salary) > 1e-9 * greatest(abs(old_salary), abs(new_salary))"""
