"""Preparing the labelled measurement table: validation, features, labels, audits.

A *valid* flower row has no null column and a species equal, byte for byte,
to a class name of the ``flowers`` dictionary; its label is that class's
position and its features are the four measures cast to float, in order.
NaN is a value, not a missing one.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four measures of a flower row, in feature order.
MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
FLOWER_COLUMNS = ["sample_id", *MEASURES, "species"]


def class_dictionary(class_names: DataFrame, dataset: str) -> DataFrame:
    """(label, class_name) of one dataset; a few rows, so safe to broadcast."""
    return (class_names.filter(F.col("dataset") == dataset)
            .select("label", "class_name").dropDuplicates(["label"]))


def drop_null_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``cols`` (all columns by default). NaN stays.

    ``na.drop`` would also drop NaN, so the filter is written out.
    """
    cols = cols or df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def assemble_features(df: DataFrame, cols: list[str] = MEASURES, out: str = "features") -> DataFrame:
    """Pack ``cols`` cast to float, in order, into one array column."""
    return df.withColumn(out, F.array(*[F.col(c).cast("float") for c in cols]))


def encode_labels(df: DataFrame, classes: DataFrame, col: str = "species",
                  default: int | None = None) -> DataFrame:
    """Add ``label``: the class whose name equals ``col`` exactly, else ``default`` (null)."""
    lookup = F.broadcast(classes.select(F.col("class_name").alias("_cn"), F.col("label")))
    out = df.join(lookup, df[col] == F.col("_cn"), "left").drop("_cn")
    if default is not None:
        out = out.withColumn("label", F.coalesce(F.col("label"), F.lit(default)))
    return out


def decode_labels(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_name`` from the integer label (never by name)."""
    return df.join(F.broadcast(classes.select("label", "class_name")), "label", "left")


def valid_flowers(samples: DataFrame, class_names: DataFrame) -> DataFrame:
    """(sample_id, features, label) of the valid flower rows."""
    classes = class_dictionary(class_names, "flowers")
    clean = drop_null_rows(samples.select(*FLOWER_COLUMNS))
    labelled = clean.join(F.broadcast(classes), clean["species"] == classes["class_name"], "inner")
    return assemble_features(labelled).select("sample_id", "features", "label")


def one_vs_rest(df: DataFrame, targets: list[int]) -> DataFrame:
    """One row per row and target with ``y = (label == target)``; a narrow explode."""
    out = df.withColumn("target", F.explode(F.array(*[F.lit(int(t)) for t in targets])))
    return out.withColumn("y", (F.col("label") == F.col("target")).cast("int"))


def class_labels(classes: DataFrame) -> list[int]:
    """The labels of a class dictionary, ascending (a handful of values)."""
    return sorted(int(r["label"]) for r in classes.select("label").distinct().collect())


def ingest_flower_status(samples: DataFrame, class_names: DataFrame) -> DataFrame:
    """Every flower row with its label and status: 'ok', 'null_value' or 'unknown_class'."""
    classes = class_dictionary(class_names, "flowers")
    rows = samples.select(*FLOWER_COLUMNS)
    any_null = F.lit(False)
    for c in FLOWER_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    joined = rows.join(F.broadcast(classes), rows["species"] == classes["class_name"], "left")
    status = (F.when(any_null, F.lit("null_value"))
              .when(F.col("label").isNull(), F.lit("unknown_class"))
              .otherwise(F.lit("ok")))
    return joined.select(*FLOWER_COLUMNS, F.when(status == "ok", F.col("label")).alias("label"),
                         status.alias("status"))


def loose_name(c):
    """Lower-cased text with leading and trailing Unicode white space removed."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def species_value_audit(samples: DataFrame, class_names: DataFrame) -> DataFrame:
    """Distinct raw species with row count, exact label and label after trim + lower-case."""
    classes = class_dictionary(class_names, "flowers")
    counts = samples.groupBy("species").agg(F.count(F.lit(1)).alias("rows"))
    exact = F.broadcast(classes.select(F.col("class_name").alias("_e"), F.col("label").alias("exact_label")))
    loose = F.broadcast(classes.select(loose_name(F.col("class_name")).alias("_l"),
                                       F.col("label").alias("loose_label")))
    out = counts.join(exact, counts["species"] == F.col("_e"), "left")
    out = out.join(loose, loose_name(out["species"]) == F.col("_l"), "left")
    return out.select("species", "rows", "exact_label", "loose_label")


def _long_measures(valid: DataFrame) -> DataFrame:
    """(sample_id, label, measure, value) from the feature arrays."""
    return valid.select("sample_id", "label", F.posexplode("features").alias("_i", "_v")).select(
        "sample_id", "label",
        F.element_at(F.array(*[F.lit(m) for m in MEASURES]), F.col("_i") + 1).alias("measure"),
        F.col("_v").cast("double").alias("value"))


def _without_nan_rows(valid: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for i in range(len(MEASURES)):
        cond = cond & ~F.isnan(F.col("features")[i])
    return valid.filter(cond)


def feature_statistics(valid: DataFrame) -> DataFrame:
    """n, min, max, mean, sample sd per class and measure; NaN rows left out."""
    long = _long_measures(_without_nan_rows(valid))
    return long.groupBy("label", "measure").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("sd"))


def feature_class_correlation(valid: DataFrame) -> DataFrame:
    """Pearson correlation of each measure with the class index; NaN rows left out."""
    long = _long_measures(_without_nan_rows(valid))
    x, y = F.col("value"), F.col("label").cast("double")
    g = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"))
    corr = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                  F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return g.select("measure", "n", corr.alias("correlation"))


def approx_feature_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per class and measure; NaN values left out.

    ``approx_percentile`` keeps a mergeable sketch per group, so this is one
    partial + final aggregate whatever the row count.
    """
    long = _long_measures(valid).filter(~F.isnan("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("label", "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "label", "measure", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def duplicate_flower_measurements(samples: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in species and all measures (null = null, NaN = NaN).

    Grouping keys compare nulls and NaNs as equal, so one hash aggregate finds
    the groups; ``collect_list`` only gathers ids of actual duplicates, which
    a hot group could make large, so ids are sorted per group on the executor.
    """
    keys = ["species", *MEASURES]
    g = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("sample_id").alias("first_id"),
                                  F.sort_array(F.collect_list("sample_id")).alias("sample_ids"))
    return g.filter(F.col("n") >= 2).select("first_id", "n", "sample_ids", *keys)


def feature_pairs(df: DataFrame, names: list[str] = MEASURES, keep: list[str] | None = None,
                  skip_null: bool = True) -> DataFrame:
    """One (x_name, y_name, x, y) point per row and pair i < j of ``names``.

    A single ``inline`` of an array of structs: a narrow, shuffle-free expansion.
    """
    keep = keep or ["sample_id"]
    pairs = [F.struct(F.lit(a).alias("x_name"), F.lit(b).alias("y_name"),
                      F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
             for a, b in combinations(names, 2)]
    out = df.select(*keep, F.inline(F.array(*pairs)))
    if skip_null:
        out = out.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return out


def features_to_columns(df: DataFrame, names: list[str] = MEASURES, col: str = "features") -> DataFrame:
    """Unpack a feature array back into one double column per name."""
    return df.select("*", *[F.col(col)[i].cast("double").alias(n) for i, n in enumerate(names)])


def class_scatter(valid: DataFrame, classes: DataFrame, target: int = 0) -> DataFrame:
    """Pair points of valid rows with class name and an ``is_target`` flag."""
    named = decode_labels(features_to_columns(valid), classes)
    named = named.withColumn("is_target", F.col("label") == F.lit(target))
    return feature_pairs(named, keep=["sample_id", "class_name", "is_target"], skip_null=False)
