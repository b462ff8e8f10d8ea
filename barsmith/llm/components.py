"""Connected groups of similar items, without comparing every pair of a group.

Items that could be similar share a key. In each key's list one item is the hub, and all others are
compared with it, so a list of m items costs m comparisons. Items that the hub's links already
connect need no comparison with each other. Only pairs that still lie in different groups after
that are compared directly, so no link between two groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.frames import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest item of the connected group of every linked item, as ``item, root``.

    ``links`` has columns ``a`` and ``b``. Each round ties the neighbours of every item to the
    smallest of them, which at least halves long chains, until each group is a star.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")


def linked_groups(postings: DataFrame, may_link: Callable[[Column, Column], Column], verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Groups of items connected by verified links, as ``item, root``; items without links are left out.

    ``postings`` has ``key, item, info``. The hub of a key is its item with the smallest ``info``.
    ``may_link`` tells from two infos whether a pair can link at all by this key; ``verify`` keeps
    the true links among distinct pairs ``a, b``.
    """
    hubs = postings.groupBy("key").agg(F.min(F.struct("info", "item")).alias("hub"), F.count("*").alias("items")).where("items > 1")
    pairs = postings.join(hubs, "key").where((F.col("item") != F.col("hub.item")) & may_link(F.col("info"), F.col("hub.info")))
    groups = connected(verify(pairs.select(F.least("item", "hub.item").alias("a"), F.greatest("item", "hub.item").alias("b")).distinct()))

    rooted = postings.join(groups, "item", "left").withColumn("root", F.coalesce("root", "item"))
    apart = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
    rooted = stored(rooted.join(apart, "key"), "postings")
    other = rooted.select("key", *(F.col(name).alias(f"other_{name}") for name in ("item", "info", "root")))
    pairs = rooted.join(other, "key").where((F.col("root") < F.col("other_root")) & may_link(F.col("info"), F.col("other_info")))
    rest = stored(verify(pairs.select(F.least("item", "other_item").alias("a"), F.greatest("item", "other_item").alias("b")).distinct()), "links")
    if rest.isEmpty():
        return groups
    return connected(groups.select(F.col("item").alias("a"), F.col("root").alias("b")).unionByName(rest.select("a", "b")))
