"""From raw documents to a training mix: five stages over one table.

1. quality: documents that the quality classifier rejects go.
2. near_duplicates: one document of each class of near copies stays.
3. decontamination: documents that hold a benchmark item go.
4. secrets: secrets in the text are replaced by a mark; every document stays.
5. mixture: sources are mixed to their target weights; ``copies`` says how
   often the mix takes a document, and documents that it doesn't take go.

``run`` writes each stage's result to the cluster's shared folder and starts the
next stage from those files, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.llm import leaks, mixture, near_duplicates, quality, secret_scan
from gradeline.llm.jobs import held_out, table
from gradeline.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier scores 0.5 or more. It learns from labels outside the held-out fold."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality.quality_score(spark, model) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return leaks.remove_leaks(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and their length in characters brought up to date."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies."""
    return mixture.mix_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
