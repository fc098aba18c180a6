"""The paged vacancy-search API as a Spark data source.

Each keyword is one input partition, so the pages of different keywords are
fetched in parallel on executors and items go straight into the DataFrame
without passing through the driver.  For each keyword, pages are requested
from 0 with ``text``, ``period``, ``per_page`` and ``page`` until the reported
page count is reached; a failed or unreadable answer ends that keyword and keeps
the pages already read (``on_error="stop"``) or fails the job (``on_error="fail"``).
Recorded crawls are paged by the same rules, straight from their table.

Usage::

    register(spark)
    df = (spark.read.format("paged_search")
          .option("keywords", json.dumps(["python", "data engineer"]))
          .option("transport", "jobfeed.sources.search_api:http_transport")
          .option("transport_arg", "https://api.example.test/vacancies")
          .load())
"""

from __future__ import annotations

import importlib
import json
import os
import re
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from jobfeed.schemas import ITEM_SCHEMA

Fetch = Callable[[dict], "tuple[int, dict | None]"]

SCHEMA = "keyword string, page int, item_json string"
_HALF_PAIR = re.compile("[\\ud800-\\udfff]")
RECORDED_SCHEMA = ("crawl_id long, run_date date, keyword string, page int, item_index int, id string, name string, "
                   "published_at string, item_json string")


def search_pages(fetch: Fetch, keyword: str, period_days: int = 30, per_page: int = 100,
                 on_error: str = "stop") -> Iterator[tuple[int, int, object]]:
    """Page, position and item of everything a keyword's search returns.

    Pages are requested from 0 until an answer's own page count is no greater
    than the requested page, so a count that grows on the way is followed.
    """
    page = 0
    while True:
        status, body = fetch({"text": keyword, "period": period_days, "per_page": per_page, "page": page})
        readable = (isinstance(body, dict) and isinstance(body.get("items"), list)
                    and isinstance(body.get("pages"), (int, float)) and not isinstance(body["pages"], bool))
        if status != 200 or not readable:
            if on_error == "fail":
                raise RuntimeError(f"search for {keyword!r} page {page} answered {status}")
            return
        for position, item in enumerate(body["items"]):
            yield page, position, item
        if body["pages"] <= page:
            return
        page += 1


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def decode_body(body: str | bytes) -> object:
    """The JSON value of a response body, or None for one that can't be read.

    Texts nested too deeply for the parser count as unreadable too.
    """
    try:
        return json.loads(body, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None


def as_json(value: object) -> str:
    """JSON text with non-ASCII characters as they are; half a surrogate pair becomes U+FFFD."""
    return _HALF_PAIR.sub("\ufffd", json.dumps(value, ensure_ascii=False))


def http_transport(url: str, timeout: float = 30.0) -> Fetch:
    """GET ``url`` with the page parameters; returns the status and the decoded body."""
    def fetch(params: dict) -> tuple[int, dict | None]:
        req = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}",
                                     headers={"User-Agent": "jobfeed"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, decode_body(resp.read())
        except urllib.error.HTTPError as err:
            return err.code, None
    return fetch


def replay_transport(root: str) -> Fetch:
    """Answers from recorded responses: ``<root>/<quoted keyword>/<page>.json``.

    Each file holds ``{"status": int, "body": {...}}``; a missing page answers
    404.  Lets a recorded crawl be reprocessed without the API.
    """
    def fetch(params: dict) -> tuple[int, dict | None]:
        path = os.path.join(root, urllib.parse.quote(params["text"], safe=""), f"{params['page']}.json")
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as fh:
            recorded = json.load(fh)
        return recorded["status"], recorded.get("body")
    return fetch


def recorded_transport(responses: pd.DataFrame) -> Fetch:
    """Answers from one keyword's recorded ``page, status, body`` rows; a page without a row answers 404."""
    recorded = {page: (status, body) for page, status, body in responses[["page", "status", "body"]].itertuples(index=False)}

    def fetch(params: dict) -> tuple[int, dict | None]:
        status, body = recorded.get(params["page"], (404, None))
        return status, decode_body(body or "")
    return fetch


def _field(item: object, name: str) -> str | None:
    value = item.get(name) if isinstance(item, dict) else None
    if isinstance(value, str):
        return _HALF_PAIR.sub("\ufffd", value)
    return None if value is None else as_json(value)


def recorded_search(responses: DataFrame, transport: Callable[[pd.DataFrame], Fetch] = recorded_transport) -> DataFrame:
    """Items of recorded crawls, each keyword paged as it would be against the API.

    ``responses`` holds ``crawl_id, run_date, keyword, page, status, body``.
    One task pages one keyword of one crawl; the API's page limit bounds its rows.
    """
    names = [f.split(" ")[0] for f in RECORDED_SCHEMA.split(", ")]

    def page_through(rows: pd.DataFrame) -> pd.DataFrame:
        crawl, day, keyword = rows[["crawl_id", "run_date", "keyword"]].iloc[0]
        return pd.DataFrame([
            (crawl, day, keyword, page, position, _field(item, "id"), _field(item, "name"), _field(item, "published_at"),
             as_json(item))
            for page, position, item in search_pages(transport(rows), keyword)], columns=names)

    return (responses.select("crawl_id", "run_date", "keyword", "page", "status", "body")
            .groupBy("crawl_id", "keyword").applyInPandas(page_through, RECORDED_SCHEMA))


def _load_transport(spec: str, arg: str | None) -> Fetch:
    module, _, attr = spec.partition(":")
    factory = getattr(importlib.import_module(module), attr)
    return factory(arg) if arg is not None else factory()


class KeywordPartition(InputPartition):
    def __init__(self, keyword: str):
        super().__init__(keyword)
        self.keyword = keyword


class PagedSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.keywords = json.loads(options["keywords"])
        self.transport = options["transport"]
        self.transport_arg = options.get("transport_arg")
        self.period = int(options.get("period_days", 30))
        self.per_page = int(options.get("per_page", 100))
        self.on_error = options.get("on_error", "stop")

    def partitions(self):
        return [KeywordPartition(k) for k in self.keywords]

    def read(self, partition: KeywordPartition) -> Iterator[tuple]:
        fetch = _load_transport(self.transport, self.transport_arg)
        for page, _, item in search_pages(fetch, partition.keyword, self.period, self.per_page, self.on_error):
            yield partition.keyword, page, as_json(item)


class PagedSearchDataSource(DataSource):
    """``spark.read.format("paged_search")``: items of a paged keyword search."""

    @classmethod
    def name(cls) -> str:
        return "paged_search"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedSearchReader:
        return PagedSearchReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedSearchDataSource)


def paged_search_source(spark: SparkSession, keywords: list[str], transport: str,
                        transport_arg: str | None = None, period_days: int = 30, per_page: int = 100,
                        on_error: str = "stop"):
    """Items of each keyword's search pages as ``keyword, page, item_json``."""
    register(spark)
    reader = (spark.read.format("paged_search").option("keywords", json.dumps(keywords))
              .option("transport", transport).option("period_days", period_days)
              .option("per_page", per_page).option("on_error", on_error))
    if transport_arg is not None:
        reader = reader.option("transport_arg", transport_arg)
    return reader.load()


def search_items(pages: DataFrame, *keep: str) -> DataFrame:
    """Search rows (``keyword, page, item_json``) as typed items plus keyword, page and the columns to ``keep``.

    Items are parsed with the declared item schema on the JVM; fields the
    schema does not declare stay available in ``item_json``.
    """
    return (pages.withColumn("item", F.from_json("item_json", ITEM_SCHEMA))
            .select("item.*", "keyword", "page", "item_json", *keep))
