"""Pixel conversion against NumPy, the PNG round trip and the ingest laws."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gradeline.operators import images as im
from gradeline.plans import images as plans
from gradeline.sources.images import png_rgb, read_image_folder

from .conftest import data_dir


def _expected_pixels(data: bytes, h: int, w: int, c: int) -> np.ndarray:
    a = np.frombuffer(data, np.uint8).reshape(h, w, c)
    out = np.zeros((h, w, 3))
    for y in range(h):
        for x in range(w):
            if c == 1:
                out[y, x] = a[y, x, 0]
            else:
                out[y, x] = [a[y, x, 2], a[y, x, 1], a[y, x, 0]]
    return (out.reshape(-1) / 255.0).astype(np.float32)


def test_images_are_decoded_a_few_at_a_time():
    sizes = [(700, 700), (10, 10), (10, 10), (600, 600), (1, 1)]
    height, width = zip(*sizes)
    parts = list(im._few_images(pa.record_batch({"height": pa.array(height), "width": pa.array(width)})))
    assert [p.num_rows for p in parts] == [3, 2]
    assert [(h, w) for p in parts for h, w in zip(p["height"].to_pylist(), p["width"].to_pylist(), strict=True)] == sizes
    assert [p.num_rows for p in im._few_images(parts[0].slice(0, 0))] == [0]


def test_normalize_pixels_matches_numpy(spark):
    root = data_dir("odd")
    raw = {r["origin"]: r for r in spark.read.parquet(f"{root}/image_objects.parquet").collect()}
    got = plans.normalize_pixels(spark, root).collect()
    assert len(got) == sum(1 for r in raw.values() if r["width"] >= 0)
    channels = set()
    for r in got:
        src = raw[r["origin"]]
        channels.add(src["n_channels"])
        want = _expected_pixels(src["data"], src["height"], src["width"], src["n_channels"])
        assert np.allclose(np.array(r["pixels"], np.float32), want)
    assert {1, 3, 4} <= channels


def test_two_pixel_example(spark):
    # a 2x1 BGR image: pixels (10,20,30) and (40,50,60) in RGB
    df = spark.createDataFrame([("a", 1, 2, 3, 16, bytes([30, 20, 10, 60, 50, 40]))],
                               "origin string, height int, width int, n_channels int, mode int, data binary")
    row = im.normalize_pixels(df).first()
    assert np.allclose(row["pixels"], np.array([10, 20, 30, 40, 50, 60]) / 255.0)


def test_ingest_keeps_only_usable_images(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="ingest-")
    ex = plans.ingest_image_folder(spark, root, out=out)
    verdicts = plans.validate_image_objects(spark, root, quarantine=os.path.join(out, "q"))
    ok = verdicts.filter(F.col("reason") == "ok").count()
    assert ex.count() == ok
    assert ex.filter(F.size("pixels") != 3072).count() == 0
    parts = sorted(p for p in os.listdir(os.path.join(out, "examples")) if p.startswith("split="))
    assert parts == ["split=test", "split=train"]
    skipped = spark.read.parquet(os.path.join(out, "skipped")).count()
    assert skipped + ok == verdicts.count()


def test_export_round_trip_and_rerun(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="export-")
    manifest = plans.export_image_folder(spark, root, out=out)
    first = sorted(r["path"] for r in manifest.collect())
    again = sorted(r["path"] for r in plans.export_image_folder(spark, root, out=out).collect())
    assert first == again
    files = sorted(os.path.relpath(os.path.join(d, f), out) for d, _, fs in os.walk(out) for f in fs)
    assert files == first
    back = read_image_folder(spark, out).collect()
    kept = {r["origin"]: r for r in plans.kept_images(spark, root).collect()}
    by_path = {r["path"]: r for r in manifest.collect()}
    src_by_key = {}
    ranked = plans.index_within_class(spark, root).collect()
    for r in ranked:
        src_by_key[(r["split"], r["label"], r["idx"])] = kept[r["origin"]]
    assert len(back) == len(first)
    for b in back:
        rel = os.path.relpath(b["origin"].replace("file://", ""), out)
        m = by_path[rel]
        src = src_by_key[(m["split"], m["label"], m["idx"])]
        want = im.rgb_bytes(src["data"], src["height"], src["width"], src["n_channels"])
        got = im.rgb_bytes(b["data"], b["height"], b["width"], b["n_channels"])
        assert got == want


def test_png_encoder_decodes_in_spark(spark):
    out = tempfile.mkdtemp(prefix="png-")
    rgb = bytes([10, 20, 30, 40, 50, 60])
    with open(os.path.join(out, "x.png"), "wb") as fh:
        fh.write(png_rgb(rgb, 1, 2))
    row = read_image_folder(spark, out).first()
    assert (row["height"], row["width"], row["n_channels"]) == (1, 2, 3)
    assert bytes(row["data"]) == bytes([30, 20, 10, 60, 50, 40])
