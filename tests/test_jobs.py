"""Laws of jobs that have no SQL statement, and of broken inputs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeline.plans import flowers, images, runs
from gradeline.session import qualified, scratch_path
from gradeline.sources.flowers import read_flower_parquet
from gradeline.sources.tables import read_table
from gradeline.streaming.events import latest_version, merge_epoch_losses, read_versioned

from .conftest import data_dir


def test_a_broken_version_of_a_table_is_ignored(spark, tmp_path):
    table = str(tmp_path / "losses")
    events = read_table(spark, data_dir("sf0.001"), "run_events")
    merge_epoch_losses(events.filter("seq % 2 = 0"), table, 0)
    os.makedirs(f"{table}/version=1/_temporary")
    assert latest_version(table) == 0
    merge_epoch_losses(events.filter("seq % 2 = 1"), table, 1)
    merge_epoch_losses(events, whole := str(tmp_path / "whole"), 0)
    assert latest_version(table) == 1
    assert sorted(map(repr, read_versioned(spark, table).collect())) == sorted(map(repr, read_versioned(spark, whole).collect()))


def test_a_renamed_or_retyped_column_is_an_error(spark, tmp_path):
    rows = read_table(spark, data_dir("sf0.001"), "flower_samples")
    for name, bad in (("renamed", rows.withColumnRenamed("petal_width", "width")),
                      ("retyped", rows.withColumn("petal_width", F.col("petal_width").cast("string")))):
        bad.write.parquet(str(tmp_path / name))
        with pytest.raises(ValueError, match="petal_width"):
            read_flower_parquet(spark, str(tmp_path / name))


def test_csv_records_keep_their_text_and_bad_lines_fail(spark, tmp_path):
    classes = read_table(spark, data_dir("sf0.001"), "class_names")
    (tmp_path / "good.csv").write_text('1.5,2,3,NaN,Florea-media\n\n1,2,3,4," a, ""b"""\n1,,3,4,x\n1,2,3,4,\n')
    got = flowers.ingest_flower_csv(spark, str(tmp_path / "good.csv"), classes).collect()
    assert sorted((r.sepal_length, r.species, r.label is None) for r in got) == [(1.0, ' a, "b"', True), (1.5, "Florea-media", False)]
    for k, line in enumerate(("1,2,3,x,a", "1,2,3,4", "1,2,3,4,a,b")):
        (tmp_path / f"bad{k}.csv").write_text(f"1,2,3,4,a\n{line}\n")
        with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
            flowers.ingest_flower_csv(spark, str(tmp_path / f"bad{k}.csv"), classes).collect()


def test_approximate_quantiles_and_counts_are_close(spark):
    root = data_dir("sf0.01")
    exact = {r.split: r.n for r in images.kept_images(spark, root).groupBy("split").agg(F.count_distinct("data").alias("n")).collect()}
    found = images.approx_distinct_images(spark, root).collect()
    assert {r[0] for r in found} == set(exact) and all(abs(r[1] - exact[r[0]]) <= 0.05 * exact[r[0]] + 1 for r in found)
    assert runs.batch_loss_quantiles(spark, root).count() == read_table(spark, root, "batch_losses").filter(
        "split = 'train'").select("run_id").distinct().count()


def test_scratch_folders_are_new(spark):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_paths_resolve_as_spark_resolves_them(spark, tmp_path):
    plain = str(tmp_path / "day=1")
    assert qualified(spark, plain) == qualified(spark, f"file:{plain}") == f"file://{plain}"
    assert scratch_path(spark, "x").startswith("file:///")
