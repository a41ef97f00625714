"""Mixing sources to target weights by Pareto order sampling.

Sources share a budget of words by weight. A source whose share would exceed
``most_copies`` times its size is held at that size and the excess is shared
again among the others. A source that needs 1.3 times its words takes every
document once, and a sample of documents a second time.

Within the sample each document has its own chance of inclusion, in proportion to
its size, such that the source can expect the words that it still needs. Documents
are ranked by the odds of a random draw divided by the odds of inclusion, and taken
in that order until the source has its words. The draw is a hash of the document's
key, so reruns agree on any cluster.

No source is sorted as a whole. Words are summed by slices of the rank, about
the square root of the source's documents in number, and only the slice in
which the target falls is ordered.

Null and empty texts have size 0 and are taken last. Null is a source of its own, last
in order. Rows that share key and size are taken or left together; of those that share
only the key, ``mix_documents`` takes all as often as the one taken most. Texts count in
full, however long. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gradeline.llm.storage import lookup, stored

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per source: its documents, its words and the words that the mix should take of it.

    With sources in order of size per weight, the common level of words per
    weight is the largest that follows from holding any first few at their limit.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    filled = W.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    held = filled.rowsBetween(W.unboundedPreceding, -1)
    level = ((budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(held), F.lit(0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(held), F.lit(0))))
    return (sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"),
                                         F.sum(F.col("size").cast("double") * F.col("size")).alias("squares"))
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")).cast("double"))
            .withColumn("_limit", (most_copies * F.col("source_size")).cast("double"))
            .withColumn("_level", level)
            .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
            .select("source", "n_docs", "source_size", "squares", "target"))


def _rank() -> Column:
    """Odds of the draw over odds of inclusion, r, as r / (1 + r)."""
    # By this scale the chances, weighted by size, add up to the missing words.
    scale = F.col("chance") * F.col("source_size") / F.greatest("squares", F.lit(1.0))
    u, p = F.col("draw"), F.least(F.lit(1.0), scale * F.col("size"))
    return u * (1 - p) / (u * (1 - p) + p * (1 - u))


def copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0,
           weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per document: source, size and source's size in words, the source's target, and the copies that the mix takes."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    size = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), size.alias("size"),
                               draw.alias("draw")), "sizes")
    per_word = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = stored(source_targets(sizes, weights, budget, most_copies)
                     .withColumn("whole", F.floor(per_word))
                     .withColumn("chance", per_word - F.floor(per_word))
                     .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
                     .withColumn("slices", F.ceil(F.sqrt("n_docs"))), "source-targets")

    def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
        renamed = sources.withColumnRenamed("source", "_source")
        return rows.join(lookup(renamed), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    ranked = with_source(sizes, targets).withColumn("rank", _rank()).withColumn(
        "slice", F.floor(F.col("rank") * F.col("slices")))
    # The slice of each source in which the words taken so far reach what is missing.
    so_far = W.partitionBy("source").orderBy("slice")
    reached = (ranked.where("chance > 0").groupBy("source", "slice", "missing").agg(F.sum("size").alias("words"))
               .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
               .where("before <= missing and before + words > missing")
               .select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), "before"))
    last = F.struct("rank", "doc_id")
    within = W.partitionBy("source").orderBy("rank", "doc_id")
    edge = (ranked.join(lookup(stored(reached, "slices")),
                        F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
            .groupBy("source", "rank", "doc_id", "missing", "before").agg(F.sum("size").alias("words"))
            .withColumn("half", F.col("before") + F.sum("words").over(within) - F.col("words") / 2))
    # A document is taken if that brings the source closer to its target.
    cut = edge.groupBy("source").agg(F.max(F.when(F.col("half") <= F.col("missing"), last)).alias("last"),
                                     F.min(last).alias("next"))
    marked = with_source(ranked, stored(cut, "cuts"))
    again = F.when(F.col("chance") == 0, False).when(F.col("last").isNotNull(), last <= F.col("last")).otherwise(
        F.coalesce(last < F.col("next"), F.lit(True)))
    return marked.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("whole") + again.cast("int")).cast("int").alias("copies"))


def mix_report(docs: DataFrame) -> DataFrame:
    """``copies`` with the words that the mix takes of each document, repeats counted."""
    return copies(docs).select("doc_id", "size", "source_size", "target",
                               (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents that the mix takes, with their own columns and the number of ``copies``."""
    taken = (copies(docs, key, text, source).where("copies > 0")
             .groupBy(F.col("doc_id").alias("_key"), F.col("source").alias("_source")).agg(F.max("copies").alias("copies")))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(source).eqNullSafe(F.col("_source"))
    return docs.drop("copies").join(taken, same).drop("_key", "_source")
