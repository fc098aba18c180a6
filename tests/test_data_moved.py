"""How many bytes the daily jobs shuffle, spill and write, by Spark's event log."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from jobfeed.plans import pipeline
from jobfeed.plans.crawl import paged_search_kept_items
from jobfeed.sources.tables import RATE_DOCUMENTS, SEARCH_REQUESTS, VACANCY_RECORDS, read_table, table_path

JOBS = ["sync_salary_mart", "daily_vacancy_run", "backfill_run_dates", "daily_extract_and_land"]

# Each job in a session of its own, and so with an event log of its own.
RUN = """
import sys
from jobfeed.plans import pipeline
from jobfeed.session import build_session

data_dir, folder, *jobs = sys.argv[1:]
for job in jobs:
    spark = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": f"{folder}/checkpoints",
        "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/{job}",
        "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false"})
    getattr(pipeline, job)(spark, data_dir).write.parquet(f"{folder}/results/{job}")
    spark.stop()
"""


def _moved_bytes(log_dir: str) -> int:
    [log] = os.listdir(log_dir)
    moved = 0
    with open(os.path.join(log_dir, log), encoding="utf-8") as events:
        for event in map(json.loads, events):
            if event["Event"] == "SparkListenerTaskEnd" and event.get("Task Metrics"):
                metrics = event["Task Metrics"]
                moved += (metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"] + metrics["Disk Bytes Spilled"]
                          + metrics["Output Metrics"]["Bytes Written"])
    return moved


@pytest.fixture(scope="module")
def five_days(spark, sf001, tmp_path_factory) -> str:
    """The landed tables with the vacancies of five run dates only."""
    folder = str(tmp_path_factory.mktemp("five_days"))
    for name in (SEARCH_REQUESTS, RATE_DOCUMENTS):
        os.symlink(table_path(sf001, name), table_path(folder, name))
    records = read_table(spark, sf001, VACANCY_RECORDS)
    dates = records.select("run_date").distinct().orderBy("run_date").limit(5)
    records.join(dates, "run_date", "left_semi").coalesce(1).write.parquet(table_path(folder, VACANCY_RECORDS))
    return folder


@pytest.fixture(scope="module")
def moved(five_days, tmp_path_factory) -> dict[str, int]:
    folder = str(tmp_path_factory.mktemp("moved"))
    for job in JOBS:
        os.mkdir(os.path.join(folder, job))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", RUN, five_days, folder, *JOBS], cwd=root, check=True, timeout=600)
    return {job: _moved_bytes(os.path.join(folder, job)) for job in JOBS}


@pytest.mark.parametrize("job", JOBS)
def test_daily_jobs_move_less_than_the_text_of_their_items(spark, five_days, moved, job):
    item = F.to_json(F.struct(*pipeline.SNAPSHOT_COLUMNS))
    text = paged_search_kept_items(spark, five_days).agg(F.sum(F.octet_length(item))).first()[0]
    assert 0 < moved[job] < text, (moved[job], text)
