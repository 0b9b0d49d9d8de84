"""Properties that must hold for any input: round trips, idempotence, partitions of rows."""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.operators.checks import Rule, apply_rules, conform_schema
from larder.operators.relational import dedup_rows
from larder.plans import warehouse
from larder.sources import csv_snapshot

# Text as an order database could export it: any character but NUL.
TEXT = st.one_of(
    st.none(),
    st.text(
        alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
        max_size=12,
    ),
    st.sampled_from(["", " ", '"', '""', ",", "\n", "a,b", ' "x" ', "\\", "Иван", "\t"]),
)
ROWS = st.lists(st.tuples(st.integers(-5, 5), TEXT), max_size=12)
SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x or 0 if not isinstance(x, str) else x) for x in r))


@SETTINGS
@given(rows=ROWS)
def test_csv_round_trip_of_any_text(spark, rows):
    path = f"/tmp/larder-prop-{uuid.uuid4().hex}"
    df = spark.createDataFrame(rows, SCHEMA)
    csv_snapshot.write_csv(df, path)
    back = csv_snapshot.read_csv_typed(spark, path, SCHEMA)
    assert _sorted(tuple(r) for r in back.collect()) == _sorted(rows)


@SETTINGS
@given(rows=ROWS)
def test_dedup_is_idempotent_and_keeps_every_distinct_row(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = dedup_rows(df)
    assert _sorted(tuple(r) for r in once.collect()) == _sorted(set(rows))
    assert once.count() == dedup_rows(once).count()


@SETTINGS
@given(rows=ROWS)
def test_rules_split_every_row_once(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    rules = [Rule("id_positive", F.col("id") > 0), Rule("name_present", F.col("name").isNotNull())]
    ok, bad = apply_rules(df, rules)
    assert ok.count() + bad.count() == len(rows)
    assert ok.unionByName(bad.drop("reasons")).exceptAll(df).count() == 0


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["1", "-2", "3000000000", "x", None, "7"]), TEXT), max_size=12))
def test_conformance_splits_every_row_once(spark, rows):
    df = spark.createDataFrame(
        [(a, b, "1") for a, b in rows], "client_id string, fullname string, location_area_id string"
    )
    ok, bad = conform_schema(df, schemas.DIM_CLIENTS_KEYED)
    assert ok.count() + bad.count() == len(rows)
    assert all(r.fullname is None or len(r.fullname) <= 30 for r in ok.collect())


def test_every_fact_day_is_in_the_calendar(spark, sf_mid):
    calendar = warehouse.dim_dates_query(spark, sf_mid).select("time_id")
    for fact in (warehouse.orders_fact_query(spark, sf_mid), warehouse.out_of_stock_fact_query(spark, sf_mid)):
        keys = fact.select("time_id").filter(F.col("time_id").isNotNull()).distinct()
        assert keys.join(calendar, "time_id", "left_anti").count() == 0
