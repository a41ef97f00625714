"""Reading raw flower measurements with a fixed schema, from Parquet or headerless CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw measurement table: id, four measures in cm, species text.
FLOWER_SCHEMA = ("sample_id bigint, sepal_length double, sepal_width double, petal_length double, "
                 "petal_width double, species string")
# Column names of a headerless CSV, in file order.
CSV_NAMES = ["sepal_length", "sepal_width", "petal_length", "petal_width", "species"]


def read_flower_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The table with its declared schema; a missing column or one of another type is an error."""
    found = dict(spark.read.parquet(path).dtypes)
    wanted = [column.split() for column in FLOWER_SCHEMA.split(", ")]
    wrong = [f"{name} {kind} (found {found.get(name, 'none')})" for name, kind in wanted if found.get(name) != kind]
    if wrong:
        raise ValueError(f"{path} does not hold the declared columns: {', '.join(wrong)}")
    return spark.read.schema(FLOWER_SCHEMA).parquet(path)


def read_labeled_csv(spark: SparkSession, path: str, names: list[str] = CSV_NAMES,
                     schema: str | None = None) -> DataFrame:
    """Headerless CSV with columns named by position.

    With a schema the read is FAILFAST: a malformed number raises instead of
    silently becoming null (and then being dropped as a missing value).
    Blank lines are skipped by the reader. Quoted fields may hold commas,
    doubled quotes and line breaks, and text keeps its outer spaces.
    """
    reader = spark.read.options(header="false", multiLine="true", quote='"', escape='"',
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    if schema:
        return reader.schema(schema).option("mode", "FAILFAST").csv(path)
    return reader.option("inferSchema", "true").csv(path).toDF(*names)
