"""Catalogue names that differ by a typing slip, so that products entered twice can be merged.

Of two names at most two edits apart, cut at fitting places, either the first or the second
halves are at most one edit apart.  Such halves are equal after one letter is left out of one
or both.  So every name is entered under its halves, whole and with each letter left out, and
under its digits, which must agree.  Only names that meet in an entry are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import shared_root
from larder.sources.rewrite import spread

MOST_EDITS = 2


def plain_name(name: Column) -> Column:
    """Lower case, without outer blanks, and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " ")))


def _entries(half: Column, side: str) -> Column:
    """Hashes of half a name, whole and with each of its letters left out."""
    return F.transform(
        F.sequence(F.lit(0), F.length(half)),  # the last one leaves out nothing
        lambda i: F.xxhash64(
            F.lit(side),
            F.col("digits"),
            F.concat(F.substring(half, F.lit(1), i), F.substring(half, i + 2, F.length(half))),
        ),
    )


def _keys(names: DataFrame, shifts: range) -> DataFrame:
    """id, size and key of each name, for cuts moved by ``shifts`` letters from the middle."""
    halves = []
    for shift in shifts:
        at = F.least(F.greatest(F.floor(F.length("name") / 2).cast("int") + shift, F.lit(0)), F.length("name"))
        halves.append(_entries(F.substring("name", F.lit(1), at), "left"))
        halves.append(_entries(F.substring("name", at + 1, F.length("name")), "right"))
    keys = F.explode(F.array_distinct(F.concat(*halves)))
    return names.select("id", F.length("name").alias("size"), keys.alias("key"))


def near_names(products: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """name_a, name_b, distance, products_a and products_b of names that nearly agree.

    ``products`` has product_id and product_name.  Null and blank names are left out.  The
    distance is at most ``most_edits``, which is 1 or 2.
    """
    if most_edits not in (1, 2):
        raise ValueError("names can be compared with one or two edits")
    shared_root(products.sparkSession)
    named = products.select("product_id", plain_name(F.col("product_name")).alias("name")).filter("name <> ''")
    names = named.groupBy("name").agg(F.count_distinct("product_id").alias("products"))
    names = spread(names, "name").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    digits = names.withColumn("digits", F.regexp_replace("name", "[^0-9]+", ""))
    # The shorter name is cut in its middle; the longer one has up to two letters more.
    one, other = _keys(digits, range(0, 1)), _keys(digits, range(-2, 2)).toDF("other", "other_size", "key")
    # A name has several entries for each of its letters, far more than the size of the
    # catalogue lets Spark expect, so neither side may be broadcast.
    pairs = (
        one.join(other.hint("merge"), "key")
        .filter((F.col("id") != F.col("other")) & (F.col("other_size") - F.col("size")).between(0, most_edits))
        .select(F.least("id", "other").alias("first"), F.greatest("id", "other").alias("second"))
        .distinct()
    )
    entry = F.struct("name", "products", "digits")
    return (
        pairs.join(digits.select(F.col("id").alias("first"), entry.alias("x")), "first")
        .join(digits.select(F.col("id").alias("second"), entry.alias("y")), "second")
        .filter("x.digits = y.digits")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .withColumn("distance", F.levenshtein("a.name", "b.name", most_edits))
        .filter("distance >= 0")
        .select(
            F.col("a.name").alias("name_a"),
            F.col("b.name").alias("name_b"),
            "distance",
            F.col("a.products").alias("products_a"),
            F.col("b.products").alias("products_b"),
        )
    )
