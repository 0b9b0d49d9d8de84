"""Archives keep every payload, also when one page was stored twice with different content."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.llm import warc
from larder.session import run_folder


def test_a_page_stored_twice_keeps_both_payloads(spark):
    rows = [(1, "http://a.org/", "old"), (2, "http://a.org/x", "new"), (2, "http://a.org/x", "old"), (3, "http://b.org/", "new")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    folder = run_folder(spark, "archives")
    index = warc.build_index(warc.write_archives(pages, folder), folder)
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    found = {(r.page_id, r.payload_digest, r.refers_to, r.payload) for r in warc.read_records(warc.find_captures(index, keys)).collect()}
    old, new = warc._digest(b"old"), warc._digest(b"new")
    assert found == {(1, old, None, "old"), (2, new, None, "new"), (2, old, 1, None), (3, new, 2, None)}
