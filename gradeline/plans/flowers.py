"""Jobs over the flower measurement table: cleaning, labels, audits, statistics, scatter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.operators import flowers as fl
from gradeline.operators import newton as nt
from gradeline.sources.tables import read_table


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return fl.valid_flowers(read_table(spark, root, "flower_samples"), read_table(spark, root, "class_names"))


def drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flower rows with no null in any column (NaN measures stay)."""
    return fl.drop_null_rows(read_table(spark, root, "flower_samples").select(*fl.FLOWER_COLUMNS))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Every flower row's four measures packed into one float array."""
    return fl.assemble_features(read_table(spark, root, "flower_samples")).select("sample_id", "features")


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw species to class index by exact name; unknown names give null."""
    classes = fl.class_dictionary(read_table(spark, root, "class_names"), "flowers")
    rows = read_table(spark, root, "flower_samples").select("sample_id", "species")
    return fl.encode_labels(rows, classes).select("sample_id", "species", "label")


def one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    """Binary target of each valid row for every flower class."""
    classes = fl.class_dictionary(read_table(spark, root, "class_names"), "flowers")
    return fl.one_vs_rest(_valid(spark, root), fl.class_labels(classes)).select("sample_id", "target", "y")


def species_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw species texts, their counts, exact and loose class matches."""
    return fl.species_value_audit(read_table(spark, root, "flower_samples"), read_table(spark, root, "class_names"))


def feature_statistics(spark: SparkSession, root: str) -> DataFrame:
    """n, min, max, mean and sd of each measure per class."""
    return fl.feature_statistics(_valid(spark, root))


def feature_class_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each measure with the class index."""
    return fl.feature_class_correlation(_valid(spark, root))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each measure per class."""
    return fl.approx_feature_quantiles(_valid(spark, root))


def duplicate_flower_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Groups of rows repeating the same measures and species under different ids."""
    return fl.duplicate_flower_measurements(read_table(spark, root, "flower_samples"))


def feature_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Scatter points of every measure pair, one per row and pair."""
    return fl.feature_pairs(read_table(spark, root, "flower_samples"))


def class_scatter(spark: SparkSession, root: str, target: int = 0) -> DataFrame:
    """Pair points of valid rows by class, flagging the target class."""
    classes = fl.class_dictionary(read_table(spark, root, "class_names"), "flowers")
    return fl.class_scatter(_valid(spark, root), classes, target).select(
        "sample_id", "class_name", "is_target", "x_name", "y_name", "x", "y")


def ingest_flower_csv(spark: SparkSession, path: str, classes: DataFrame) -> DataFrame:
    """Typed examples with labels from headerless CSV files below ``path``.

    A line that doesn't hold four numbers and a text fails the job. Records
    with an empty field are dropped; an unknown species has a null label.
    """
    from gradeline.sources.flowers import CSV_NAMES, read_labeled_csv
    schema = ", ".join(f"{name} {'string' if name == 'species' else 'double'}" for name in CSV_NAMES)
    rows = fl.drop_null_rows(read_labeled_csv(spark, path, schema=schema))
    return fl.encode_labels(rows, fl.class_dictionary(classes, "flowers")).select(*CSV_NAMES, "label")


def ingest_flower_samples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate raw rows: write clean examples and a quarantine table; return every row's status.

    The input is read with the fixed schema, so a mistyped file fails. Clean
    rows are (sample_id, features, label); quarantined rows keep their values
    and reason. Laws: ok + quarantined = input rows; the clean table holds
    exactly the ok rows.
    """
    from gradeline.session import scratch_path
    from gradeline.sources.flowers import read_flower_parquet
    out = out or scratch_path(spark, "flower-ingest")
    raw = read_flower_parquet(spark, f"{root.rstrip('/')}/flower_samples.parquet")
    status = fl.ingest_flower_status(raw, read_table(spark, root, "class_names"))
    status.write.mode("overwrite").parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    fl.assemble_features(status.filter(F.col("status") == "ok")).select("sample_id", "features", "label") \
        .write.mode("overwrite").parquet(f"{out}/clean")
    status.filter(F.col("status") != "ok").withColumnRenamed("status", "reason").drop("label") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return status


def predict_species(spark: SparkSession, root: str) -> DataFrame:
    """Most likely species of every flower whose four measures are known, labelled or not."""
    samples, names = read_table(spark, root, "flower_samples"), read_table(spark, root, "class_names")
    classes = fl.class_dictionary(names, "flowers")
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    width = len(fl.MEASURES)
    known = fl.valid_flowers(samples, names).filter(finite).select("features", "label").persist()
    units = nt.fit_one_vs_rest(known, fl.class_labels(classes), width)
    known.unpersist()
    rows = fl.encode_labels(fl.assemble_features(samples).filter(finite), classes)
    named = classes.select(F.col("label").alias("prediction"), "class_name")
    return nt.most_likely_class(rows, units, width).join(F.broadcast(named), "prediction").select(
        "sample_id", "species", "label", "prediction", "class_name", "p")
