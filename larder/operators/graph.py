"""Connected components of large graphs, as grouped minimums and joins.

Each round sends every node's neighbours to the smallest node among them: first the
larger neighbours, then the smaller ones (the alternating star contraction of Kiveris
et al., 2014).  Every component shrinks to a star around its smallest id in a number
of rounds that grows with the logarithm of its size, long chains included, and the
loop ends when a round leaves the links as they were.

Scale: a node's smallest neighbour is a partial plus final aggregate, and is joined
back to the links, so a node with a large share of all links is never gathered into
one task.  Links are checkpointed every round into the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import shared_root


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Relink to each node's smallest neighbour its larger, or its smaller, neighbours."""
    if larger:
        ends = links.union(links.select("b", "a"))
    else:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hubs = ends.groupBy("a").agg(F.min("b").alias("hub"))
    if larger:
        hubs = hubs.select("a", F.least("a", "hub").alias("hub"))
    moved = ends.join(hubs, "a")
    if larger:
        moved = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("hub").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("hub").alias("b")).union(hubs.select("a", "hub"))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns are node ids.

    component is the smallest id that can be reached.  Links with a null end are
    ignored; a node linked only with itself is its own component.
    """
    shared_root(links.sparkSession)
    all_links = links.toDF("a", "b").dropna().checkpoint(eager=True)
    now = all_links.filter(F.col("a") != F.col("b")).distinct()
    seen = None
    while True:
        now = _contract(_contract(now, larger=True), larger=False).checkpoint(eager=True)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = all_links.select(F.col("a").alias("node")).union(all_links.select("b")).distinct()
    return nodes.join(now.toDF("node", "hub"), "node", "left").select(
        "node", F.coalesce("hub", "node").alias("component")
    )


def connected_components(links: DataFrame, entity: str, keys: Sequence[str]) -> DataFrame:
    """(entity, component) for entities linked through shared keys; component = smallest entity id.

    ``links`` holds one row per (entity, key...) membership.  Every entity of a key is
    linked to the key's smallest entity.
    """
    members = links.select(entity, *keys).distinct()
    hubs = members.groupBy(*keys).agg(F.min(entity).alias("hub"))
    same_key = [members[k].eqNullSafe(hubs[k]) for k in keys]
    stars = members.join(hubs, same_key).select(members[entity], "hub")
    return link_components(stars).toDF(entity, "component")
