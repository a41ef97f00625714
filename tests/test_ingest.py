"""Ingest laws, the fixed-schema read and the metrics rewrite."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gradeline.plans import flowers, runs
from gradeline.sources.flowers import read_labeled_csv

from .conftest import data_dir


def test_ingest_laws(spark):
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="flowers-")
    status = flowers.ingest_flower_samples(spark, root, out=out)
    total = spark.read.parquet(f"{root}/flower_samples.parquet").count()
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    ok = status.filter(F.col("status") == "ok")
    assert ok.count() + quarantine.count() == total == status.count()
    assert sorted(r[0] for r in clean.select("sample_id").collect()) == \
        sorted(r[0] for r in ok.select("sample_id").collect())
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {"null_value", "unknown_class"}


def test_csv_reader_fails_on_malformed_number(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "f.csv")
    with open(path, "w") as fh:
        fh.write("5.1,3.5,1.4,0.2,Florea-pallida\n\n4.9,x3.0,1.4,0.2,Florea-pallida\n")
    schema = "sepal_length double, sepal_width double, petal_length double, petal_width double, species string"
    with pytest.raises(Exception):
        read_labeled_csv(spark, path, schema=schema).collect()
    with open(path, "w") as fh:
        fh.write("5.1,3.5,1.4,0.2,Florea-pallida\n\n4.9,3.0,,0.2,Florea-media\n")
    rows = read_labeled_csv(spark, path, schema=schema).collect()
    assert len(rows) == 2 and rows[1]["petal_length"] is None


def test_metrics_rerun_replaces(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="metrics-")
    a = runs.write_run_metrics(spark, root, out=out).count()
    b = runs.write_run_metrics(spark, root, out=out).count()
    assert a == b == spark.read.parquet(out).count()
