"""Products recommended to clients, learned from what all clients buy.

How many clients have bought a product says most about who buys it next.  On top of that,
collaborative filtering (alternating least squares over clients and products) tells how
much more or less a client's purchases point to a product than those of the average client,
and moves the product up or down by that.  Both need only one pass over the distinct pairs
of client and product for each step, never pairs of products or of clients.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.ranking import with_rank
from larder.plans import common
from larder.session import shared_root

FACTORS = 4
TASTE = 0.5  # weight of a client's taste beside a product's popularity
SPARE = 50  # products rated for a client beyond as many as they have bought
HEAD = 1000  # best-known products, sent to all tasks: a few of their numbers each


def purchase_history(lines: DataFrame) -> DataFrame:
    """Distinct client_id and product_id of all orders but each client's latest.

    ``lines`` are sales lines with a client.  Of orders of the same day, the one with the larger
    id is the latest.  Clients with a single order are left out.
    """
    orders = lines.groupBy("client_id", "order_id").agg(F.max("order_date").alias("day"))
    latest = orders.groupBy("client_id").agg(
        F.max(F.struct("day", "order_id"))["order_id"].alias("latest"), F.count("*").alias("orders")
    )
    others = lines.join(latest.filter("orders > 1"), "client_id").filter("order_id <> latest")
    return others.select("client_id", "product_id").distinct()


def recommend(bought: DataFrame, count: int = 10) -> DataFrame:
    """client_id, rank and product_id: the best ``count`` products each client has not bought.

    ``bought`` has distinct client_id and product_id, both in the range of 32-bit integers.
    Products with many buyers are rated for every client, as many more as the client has
    bought, so a client gets fewer than ``count`` only if there are no more products.
    """
    spark = bought.sparkSession
    shared_root(spark)
    bought = bought.checkpoint()
    if bought.isEmpty():
        return spark.createDataFrame([], "client_id long, rank int, product_id long")
    pairs = bought.select(F.col("client_id").cast("int"), F.col("product_id").cast("int"), F.lit(1.0).alias("bought"))
    model = ALS(
        rank=FACTORS, maxIter=8, regParam=0.1, alpha=1.0, implicitPrefs=True, seed=7,
        userCol="client_id", itemCol="product_id", ratingCol="bought",
    ).fit(pairs)
    tastes = model.userFactors.select(F.col("id").cast("long").alias("client_id"), F.col("features").alias("taste"))
    means = tastes.agg(F.array(*[F.avg(F.col("taste")[i]) for i in range(FACTORS)]).alias("mean")).first()["mean"]
    own = F.transform("taste", lambda x, i: x - F.get(F.array(*[F.lit(m) for m in means]), i))
    clients = bought.groupBy("client_id").agg(F.count("*").alias("own")).join(
        tastes.select("client_id", own.alias("taste")), "client_id"
    )
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    kinds = model.itemFactors.select(F.col("id").cast("long").alias("product_id"), F.col("features").alias("kind"))
    products = with_rank(buyers, F.desc("buyers"), F.asc("product_id"), name="place").join(kinds, "product_id")
    wanted = clients.select("client_id", "taste", F.explode(F.sequence(F.lit(1), F.col("own") + SPARE)).alias("place"))
    known, others = F.col("place") <= HEAD, F.col("place") > HEAD
    rated = wanted.filter(known).join(F.broadcast(products.filter(known)), "place").unionByName(
        wanted.filter(others).join(products.filter(others), "place")
    )
    fit = F.aggregate(F.zip_with("taste", "kind", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = rated.join(bought, ["client_id", "product_id"], "left_anti").select(
        "client_id", "product_id", (F.col("buyers") * (1 + TASTE * fit)).alias("score")
    )
    best = Window.partitionBy("client_id").orderBy(F.desc("score"), "product_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    return ranked.select("client_id", "rank", "product_id")


def client_product_recommendations(spark: SparkSession, source_dir) -> DataFrame:
    """Ten products for each client with two orders or more, from all orders but the latest."""
    return recommend(purchase_history(common.sales_lines(spark, source_dir, buyers_only=True)))
