"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``root``, from links ``a`` and ``b``.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so paths shorten by half or more. Labels are written
    to the shared folder after each round; only a count reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "labels")
    while True:
        seen = labels.select(F.col("node").alias("b"), F.col("root").alias("near"))
        nearest = both.join(seen, "b").groupBy("a").agg(F.min("near").alias("near"))
        closer = labels.join(nearest, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("before"), F.least("root", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("root").alias("far"))
        after = stored(closer.join(jump, "near", "left").select(
            "node", "before", F.least("near", F.coalesce("far", "near")).alias("root")), "labels")
        labels = after.select("node", "root")
        if after.where("root < before").isEmpty():
            return labels
