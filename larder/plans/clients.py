"""Clients: identity clusters, one record per person, and behaviour segments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import normalized_name
from larder.operators.graph import connected_components
from larder.plans import common
from larder.plans.warehouse import orders_fact
from larder.session import shared_root
from larder.sources.tables import read_source


def identity_clusters(shoppers: DataFrame) -> DataFrame:
    """client_id and cluster_id: ids that probably are one person share the smallest of them.

    Two ids are linked when they share a signature: the normalised name (outer
    blanks trimmed, inner runs of blanks made one space, lower-cased) within the same
    location area.  Clusters are the connected groups under those links, so links
    are transitive across an id's versions.  Every distinct client id gets a row;
    an id without links is its own cluster of one.
    """
    signatures = (
        shoppers.filter(F.col("location_area_id").isNotNull())
        .select("client_id", "location_area_id", normalized_name("fullname").alias("name_key"))
        .filter(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    )
    components = connected_components(signatures, "client_id", ["location_area_id", "name_key"])
    ids = shoppers.select("client_id").distinct()
    return ids.join(components, "client_id", "left").select(
        "client_id", F.coalesce("component", "client_id").alias("cluster_id")
    )


def client_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every client id with its identity cluster and the number of ids in it."""
    clustered = identity_clusters(read_source(spark, source_dir, "shoppers"))
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select(
        "client_id", "cluster_id", "cluster_size"
    )


def merge_duplicate_clients(shoppers: DataFrame, lines: DataFrame, warehouse) -> DataFrame:
    """Write one client record per person and the order fact with all orders moved to it.

    ``lines`` are the distinct order lines.  Replaces three warehouse tables:
    ``client_ids`` (old_client_id, client_id) keeps which id became which, ``orders_fact``
    has every fact row with its client's new id, and ``clients``, which is returned, has
    client_id, fullname, location_area_id, merged_ids, orders and lines per person.

    Name and area come unchanged from one record of the person: one that has both, if any,
    then one with a name, then the one with the smallest id.  Fact rows of clients without a
    record keep their id.  Records without a client_id belong to nobody and are left out.
    """
    spark = shoppers.sparkSession
    people = shoppers.filter(F.col("client_id").isNotNull())
    warehouse.overwrite("client_ids", identity_clusters(people).toDF("old_client_id", "client_id"))
    renamed = warehouse.read(spark, "client_ids")
    new_id = renamed.filter("old_client_id <> client_id").select(
        F.col("old_client_id").alias("client_id"), F.col("client_id").alias("new_id")
    )
    fact = orders_fact(lines)
    moved = fact.join(new_id, "client_id", "left").withColumn(
        "client_id", F.coalesce(F.col("new_id").cast("int"), "client_id")
    )
    warehouse.overwrite("orders_fact", moved.select(fact.columns))

    has_name = F.coalesce(normalized_name("fullname") != "", F.lit(False))
    has_area = F.col("location_area_id").isNotNull()
    order = F.struct(has_name & has_area, has_name, -F.col("old_client_id"), "fullname", "location_area_id")
    records = (
        people.withColumnRenamed("client_id", "old_client_id")
        .join(renamed, "old_client_id")
        .groupBy("client_id")
        .agg(
            F.max_by(F.struct("fullname", "location_area_id"), order).alias("record"),
            F.countDistinct("old_client_id").alias("merged_ids"),
        )
    )
    bought = (
        warehouse.read(spark, "orders_fact")
        .groupBy("client_id")
        .agg(F.countDistinct("order_id").alias("orders"), F.count("*").alias("lines"))
    )
    dimension = records.join(bought, "client_id", "left").select(
        "client_id", "record.*", "merged_ids", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "lines")]
    )
    warehouse.overwrite("clients", dimension)
    return warehouse.read(spark, "clients")


def client_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency (days before the last sales day), frequency (orders) and units per client."""
    sales = common.sales_lines(spark, source_dir, buyers_only=True)
    last_day = common.sales_day_bounds(spark, source_dir, buyers_only=True)[1]
    per_client = sales.groupBy("client_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )
    return per_client.select(
        "client_id",
        F.datediff(F.lit(last_day), "last_order_date").alias("recency_days"),
        "orders",
        "quantity",
    )


def client_segments_kmeans(
    spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7
) -> DataFrame:
    """Segment clients by recency, frequency and units with k-means (Spark ML).

    Features are log-scaled and standardised so that no single measure dominates
    the distance; the model is trained and applied on the cluster, one row per
    client in, one row per client out.  The measures are stored first, as scaling,
    training and the result each read them.
    """
    shared_root(spark)
    features = client_features(spark, source_dir).checkpoint().select(
        "*",
        F.log1p("recency_days").alias("f_recency"),
        F.log1p("orders").alias("f_orders"),
        F.log1p("quantity").alias("f_quantity"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_recency", "f_orders", "f_quantity"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=40),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "client_id", F.col("segment").cast("int").alias("segment"), "recency_days", "orders", "quantity"
    )
