"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of the links (a, b).

    Each step gives a node the smallest label among its neighbours and then
    that label's own label, so paths shorten by half. Labels only ever fall;
    the search ends when a hash over all of them stands still.
    """
    pairs = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = pairs.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")).checkpoint()
    total = None
    while True:
        now = labels.agg(F.sum(F.xxhash64("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        heard = pairs.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        lower = heard.unionByName(labels).groupBy("node").agg(F.min("component").alias("component"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = lower.join(target, "component", "left").select("node", F.least("component", "next").alias("component")).checkpoint()
