"""Each operator applied to a folder of tables: ``(spark, root) -> DataFrame``.

Classifiers learn from documents outside one third of the ids, the held-out
fold, so that their results can be measured on texts they never saw.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.llm import byte_pairs, language, leaks, licenses, mixture, passages, quality, rules, secret_scan, warc, whitening
from gradeline.llm import near_duplicates as near
from gradeline.llm.storage import shared_folder, stored


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs = table(spark, root, "documents")
    trees = language.fit_languages(docs.where(~held_out()))
    return language.predict_language(docs.select("doc_id", held_out().alias("held_out"), "text"), trees).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fold."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether base limits and learned rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", rules.text_statistics().alias("s"))
    statistics = stored(docs.select("doc_id", "s.*"), "text-statistics")
    learned = rules.fit_rules(statistics, table(spark, root, "labels"))
    return rules.apply_rules(statistics, learned).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, spans and a digest of the shape-based ones."""
    return secret_scan.secret_report(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in each document."""
    return leaks.leak_report(table(spark, root, "documents"), table(spark, root, "benchmark"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mixture.mix_report(table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in each document."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def unique_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document or place already has."""
    return passages.remove_repeated_passages(table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and list the records read back from them."""
    folder = shared_folder(spark, "warc")
    manifest = warc.write_warc(table(spark, root, "pages"), folder, date="2026-01-01T00:00:00Z")
    return warc.read_warc(spark, folder, manifest, payload=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicate texts that each document belongs to."""
    return near.near_duplicate_classes(table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding projected on the main components of all of them, one row per component."""
    vectors = table(spark, root, "embeddings")
    model = whitening.fit_whitening(vectors)
    error = whitening.identity_error(vectors, model)
    explained = F.array(*[F.lit(float(x)) for x in (model.explained if model else ())]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                       F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def token_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them.

    ``vocabulary`` is a ``tokenizers`` file; ``byte_bpe_50k.json`` of the folder ``TOKENIZER_DIR`` by default.
    """
    words = byte_pairs.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = table(spark, root, "documents").select("doc_id", byte_pairs.encode(spark, F.col("text"), words).alias("ids"))
    decoded = tokens.select("doc_id", "ids", byte_pairs.decode(spark, F.col("ids"), words).alias("decoded"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
