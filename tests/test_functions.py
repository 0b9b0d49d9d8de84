"""Column expressions on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder.functions import dates, feed, text
from larder.plans import common


def test_calendar_expressions(spark):
    days = [dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 4), dt.date(2024, 12, 30), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(
        dates.day_key("d").alias("key"),
        dates.iso_week("d").alias("week"),
        dates.iso_week_year("d").alias("week_year"),
        dates.iso_weekday("d").alias("weekday"),
        dates.month_start("d").alias("month"),
    ).collect()
    assert [tuple(r) for r in out] == [
        (20201231, 53, 2020, 4, dt.date(2020, 12, 1)),
        (20210101, 53, 2020, 5, dt.date(2021, 1, 1)),
        (20210104, 1, 2021, 1, dt.date(2021, 1, 1)),
        (20241230, 1, 2025, 1, dt.date(2024, 12, 1)),
        (None, None, None, None, None),
    ]


def test_months_between_starts_counts_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 31), dt.date(2022, 3, 1))], "a date, b date")
    assert df.select(dates.months_between_starts(F.col("b"), F.col("a"))).first()[0] == 14


def test_utc_day_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        df = spark.createDataFrame(
            [(dt.datetime(2021, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp"
        )
        assert df.select(dates.utc_day("t")).first()[0] == dt.date(2021, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_name_key_and_padding(spark):
    # Names made up for the test.
    names = ["  Ann   LEE ", "ann lee", "Ивaн\tПетров", "", "   ", None, "x\n"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    out = df.select(text.normalized_name("n").alias("key"), text.is_padded("n").alias("pad")).collect()
    assert [tuple(r) for r in out] == [
        ("ann lee", True),
        ("ann lee", False),
        ("ивaн петров", False),
        ("", False),
        ("", True),
        (None, None),
        ("x", True),
    ]


def test_feed_body_checks(spark):
    bodies = [
        ("[]", 200),
        ('[{"product_id": 1, "date": "2021-01-01"}]', 200),
        ('[{"product_id": 1, "date": "2021-01-01"}] trailing', 200),
        ('[{"product_id": 1, "da', 200),
        ('{"error": "busy", "code": "E1"}', 200),
        ("[]", 503),
    ]
    df = spark.createDataFrame(bodies, "body string, status int")
    out = [r[0] for r in df.select(feed.rejection_reason("status", "body")).collect()]
    assert out == [None, None, "malformed_body", "malformed_body", "malformed_body", "http_status"]


def test_feed_bodies_are_whole_arrays_and_days_are_iso(spark):
    # Response bodies made up for the test, some of them deliberately corrupted.
    bodies = {
        '[{"product_id": 1, "date": "2024-01-01"}]': [(1, "2024-01-01")],
        ' [ ]\n': [],
        '\r\n\t[\n{"product_id": 5, "date": "2024-01-01"}\n]\n': [(5, "2024-01-01")],
        '[{"product_id": 2, "date": "2024-01-01"}, 7]': [(2, "2024-01-01")],
        '[]} junk': None,
        '[{"product_id": 3, "date": "2024-01-01"}]} tail': None,
        '[],"x":1': None,
        '[{"product_id": 4, "date": "2024-0': None,
        '{"error": "busy", "code": 5}': None,
        '': None,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", feed.parsed_items("body").alias("items"))
    for r in rows.collect():
        want, got = bodies[r["body"]], r["items"]
        assert (got is None) == (want is None), r["body"]
        assert want is None or [(i.product_id, i.date) for i in got if i and i.product_id] == want
    calls = spark.createDataFrame(
        [(1, None, 200, '[{"product_id": 1, "date": "2021"}, {"product_id": 2, "date": "2021-02-03"}]')],
        "fetch_id long, feed_date date, http_status int, body string",
    )
    assert [r.product_id for r in common.feed_pairs_of(calls).collect()] == [2]
