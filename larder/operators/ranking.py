"""A total order over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import shared_root

POSITION_BITS = 33  # of monotonically_increasing_id: a row's place in its partition


def with_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with the place of every row in ``order``, from 1 and without gaps or ties.

    The rows are sorted in ranges.  Only the number of rows of each range is added up in one
    place, and sent back to the rows.
    """
    shared_root(df.sparkSession)
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ranges.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", POSITION_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    inside = F.col("_place").bitwiseAND((1 << POSITION_BITS) - 1)
    return (
        placed.join(F.broadcast(starts), part == F.col("_part"))  # one row for each range
        .withColumn(name, F.col("_start") + inside + 1)
        .drop("_place", "_part", "_start", "_size")
    )
