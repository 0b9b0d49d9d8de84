"""Spark data source for the out-of-stock service: one input partition per requested day.

The service lists, per day, the products that were out of stock, in pages of at
most ``page_size`` items.  Each Spark task fetches one day: it asks for page 1, 2,
... until a complete page holds fewer than ``page_size`` items, retrying failed calls
(HTTP 429 and 5xx) and cut-off bodies a few times.  A page that stays cut off is logged
and the next one asked for; a page that keeps failing, or as many cut-off pages in a row
as there are tries, raises an error, so a day is never taken as complete when it is not.  Every call, failed or not, becomes one row in the
same shape as the logged calls (``fetch_id, feed_date, page, fetched_at,
http_status, body``), so ``larder.plans.feed.feed_extract_job`` lands and parses
the result unchanged.

Two transports:

* ``http``: ``GET <url>?date=YYYY-MM-DD&page=N`` with the standard library;
* ``files``: saved responses ``<root>/<YYYY-MM-DD>/page-<N>.json`` below a path or URI
  that every executor can reach (a missing file ends the day).

Register once per session with ``register(spark)``, then::

    spark.read.format("oos_feed").option("start", "2024-01-01").option("end", "2024-01-31")
        .option("transport", "files").option("root", path).load()

Spark may run a task again after a failure, which repeats its calls; land the rows
in bronze before reusing them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request

from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "fetch_id bigint, feed_date date, page int, fetched_at timestamp, http_status int, body string"
RETRY_STATUSES = {429, 500, 502, 503, 504}


class DayPartition(InputPartition):
    def __init__(self, day: str):
        super().__init__(day)
        self.day = day


def _fetch_id(day: str, page: int, attempt: int, at: dt.datetime) -> int:
    digest = hashlib.sha256(f"{day}/{page}/{attempt}/{at.isoformat()}".encode()).digest()
    return int.from_bytes(digest[:8], "big") & ((1 << 63) - 1)


def _items_in(body: str) -> int | None:
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    return len(parsed) if isinstance(parsed, list) else None


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.transport = options.get("transport", "http")
        self.url = options.get("url", "")
        self.root = options.get("root", "")
        self.page_size = int(options.get("page_size", "50"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff_seconds", "1"))

    def partitions(self):
        days = (self.end - self.start).days + 1
        return [DayPartition((self.start + dt.timedelta(days=i)).isoformat()) for i in range(days)]

    def _call(self, day: str, page: int) -> tuple[int, str] | None:
        """(status, body) of one call, or None when the day has no such page."""
        if self.transport == "files":
            store, root = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", self.root))
            path = f"{root.rstrip('/')}/{day}/page-{page}.json"
            if store.get_file_info(path).type != fs.FileType.File:
                return None
            with store.open_input_stream(path) as fh:
                return 200, fh.read().decode("utf-8")
        query = urllib.parse.urlencode({"date": day, "page": page})
        try:
            with urllib.request.urlopen(f"{self.url}?{query}", timeout=30) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    def read(self, partition: DayPartition):
        day = partition.day
        feed_date = dt.date.fromisoformat(day)
        broken = 0
        for page in itertools.count(1):
            status, items = 0, None
            for attempt in range(self.retries + 1):
                result = self._call(day, page)
                if result is None:
                    return
                status, body = result
                now = dt.datetime.now(dt.timezone.utc)
                yield _fetch_id(day, page, attempt, now), feed_date, page, now, status, body
                items = _items_in(body) if status == 200 else None
                if items is not None or status not in RETRY_STATUSES | {200}:
                    break
                time.sleep(self.backoff * (attempt + 1))
            if status != 200:
                raise RuntimeError(f"page {page} of {day} failed with status {status}")
            broken = broken + 1 if items is None else 0
            if broken > self.retries:
                raise RuntimeError(f"{broken} pages in a row up to page {page} of {day} were cut off")
            if items is not None and items < self.page_size:
                return


class FeedDataSource(DataSource):
    """``spark.read.format("oos_feed")``: calls to the out-of-stock service, one task per day."""

    @classmethod
    def name(cls) -> str:
        return "oos_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FeedDataSource)
