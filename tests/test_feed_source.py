"""The out-of-stock service source: one task per day, paging, and parsing of what it returns."""

from __future__ import annotations

import datetime as dt
import os

from larder.plans import common, feed
from larder.sources import feed_api


def _save(root, day, page, body):
    os.makedirs(os.path.join(root, day), exist_ok=True)
    with open(os.path.join(root, day, f"page-{page}.json"), "w", encoding="utf-8") as fh:
        fh.write(body)


def test_file_transport_pages_and_extraction(spark, scratch):
    root = f"{scratch}/responses"
    # Service responses made up for the test.
    _save(root, "2024-01-01", 1, '[{"product_id": 1, "date": "2024-01-01"}, {"product_id": 2, "date": "2024-01-01"}]')
    _save(root, "2024-01-01", 2, '[{"product_id": 2, "date": "2024-01-01"}]')
    _save(root, "2024-01-01", 3, '[{"product_id": 9, "date": "2024-01-01"}]')
    _save(root, "2024-01-02", 1, '[{"product_id": 3, "date": "2024-01-02"}, {"prod')
    _save(root, "2024-01-02", 2, '[{"product_id": 4, "date": "2024-01-02"}]')
    feed_api.register(spark)
    calls = (
        spark.read.format("oos_feed")
        .option("start", "2024-01-01")
        .option("end", "2024-01-03")
        .option("transport", "files")
        .option("root", root)
        .option("page_size", "2")
        .option("backoff_seconds", "0")
        .option("retries", "1")
        .load()
    )
    assert calls.rdd.getNumPartitions() == 3
    rows = sorted((r.feed_date.day, r.page) for r in calls.collect())
    # Day 1 ends with the short page 2; day 2 tries its cut-off page 1 again and goes on; day 3 has none.
    assert rows == [(1, 1), (1, 2), (2, 1), (2, 1), (2, 2)]
    landed, pairs = feed.feed_extract_job(spark, calls, f"{scratch}/lake", "2024-01-03")
    assert landed == 5 and pairs == 3
    assert sorted(tuple(r) for r in common.feed_pairs_of(calls).collect()) == [
        (1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 1)), (4, dt.date(2024, 1, 2))
    ]
