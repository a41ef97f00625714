"""Decoded image folders: placement checks, pixel arrays, reports, duplicates, PNG export.

Rows look like Spark's image source: ``origin`` (file URI), ``height``,
``width``, ``n_channels``, ``mode`` and row-major ``data`` with channels in
B, G, R (, alpha) order, or one grey channel; an undecodable file has
width -1. A file is *well placed* when its path below the image root is
exactly ``{split}/{class}/{file}`` with split train or test and a listed class.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType, StructField, StructType

SPLITS = ["train", "test"]
IMAGE_SIZE = 32
# Pixel values that a task decodes at a time, unless one image has more.
VALUES_AT_ONCE = 1 << 20


def with_path(images: DataFrame, image_root: str) -> DataFrame:
    """Add ``path`` (origin below the root), ``split``, ``class_folder`` and ``depth``."""
    path = F.when(F.startswith(F.col("origin"), F.lit(image_root)),
                  F.substring(F.col("origin"), len(image_root) + 1, 1 << 30))
    parts = F.split(F.col("path"), "/")
    return (images.withColumn("path", path)
            .withColumn("depth", (F.length("path") - F.length(F.regexp_replace("path", "/", ""))).cast("int"))
            .withColumn("split", F.element_at(parts, 1))
            .withColumn("class_folder", F.when(F.size(parts) >= 2, F.element_at(parts, 2))))


def placed(images: DataFrame, classes: DataFrame, image_root: str) -> DataFrame:
    """Images with path parts and ``label`` (null unless well placed)."""
    p = with_path(images, image_root)
    lookup = F.broadcast(classes.select(F.col("class_name").alias("_cls"), F.col("label").alias("_lab")))
    p = p.join(lookup, p["class_folder"] == F.col("_cls"), "left")
    well = (F.col("depth") == 2) & F.col("split").isin(SPLITS) & F.col("_lab").isNotNull() & \
        (F.length(F.element_at(F.split("path", "/"), 3)) > 0)
    return p.withColumn("well_placed", F.coalesce(well, F.lit(False))).withColumn(
        "label", F.when(F.col("well_placed"), F.col("_lab"))).drop("_cls", "_lab")


def verdict(p: DataFrame) -> DataFrame:
    """Add ``reason``: the first of misplaced, undecodable, wrong_size, bad_channels, else ok."""
    r = (F.when(~F.col("well_placed"), "misplaced").when(F.col("width") == -1, "undecodable")
         .when((F.col("height") != IMAGE_SIZE) | (F.col("width") != IMAGE_SIZE), "wrong_size")
         .when(~F.col("n_channels").isin(1, 3, 4), "bad_channels").otherwise("ok"))
    return p.withColumn("reason", r)


def _rgb(data: bytes, h: int, w: int, c: int) -> np.ndarray:
    """RGB bytes [h*w*3] from B,G,R / B,G,R,A / grey row-major data."""
    a = np.frombuffer(data, dtype=np.uint8)
    if a.size != h * w * c:
        raise ValueError(f"image data of {a.size} bytes does not fit {h}x{w}x{c}")
    a = a.reshape(h * w, c)
    if c == 1:
        rgb = np.repeat(a, 3, axis=1)
    elif c in (3, 4):
        rgb = a[:, [2, 1, 0]]
    else:
        raise ValueError(f"unsupported channel count {c}")
    return rgb.reshape(-1)


def rgb_bytes(data: bytes, h: int, w: int, c: int) -> bytes:
    """Interleaved RGB bytes of one decoded image."""
    return _rgb(data, h, w, c).tobytes()


def normalize_pixels(images: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``pixels``: RGB floats byte/255 at index (y*W + x)*3 + c, for decodable images.

    Each image is one vectorised NumPy reshuffle. A task decodes a few images
    at a time, so its memory depends neither on their number nor on the batch size.
    """
    keep = keep or ["origin", "height", "width"]
    src = images.filter(F.col("width") >= 0).select(*dict.fromkeys([*keep, "height", "width", "n_channels", "data"]))
    fields = [src.schema[c] for c in keep]
    schema = StructType([*fields, StructField("pixels", ArrayType(FloatType()))])
    arrow_schema = pa.schema([*[pa.field(f.name, _arrow_type(f.dataType)) for f in fields],
                              pa.field("pixels", pa.list_(pa.float32()))])

    def run(batches):
        for b in (part for batch in batches for part in _few_images(batch)):
            d = b.to_pydict()
            pixels = [(_rgb(x, h, w, c).astype(np.float32) / np.float32(255.0))
                      for x, h, w, c in zip(d["data"], d["height"], d["width"], d["n_channels"])]
            lens = np.array([0] + [p.size for p in pixels], dtype=np.int64).cumsum()
            flat = np.concatenate(pixels) if pixels else np.zeros(0, np.float32)
            arr = pa.LargeListArray.from_arrays(pa.array(lens), pa.array(flat, pa.float32())).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([b.column(c) for c in keep] + [arr], schema=arrow_schema)

    return src.mapInArrow(run, schema)


def rgb_rows(images: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``rgb``: the bytes that :func:`normalize_pixels` turns into floats, a quarter of their size."""
    src = images.filter(F.col("width") >= 0).select(*dict.fromkeys([*keep, "height", "width", "n_channels", "data"]))
    schema = src.select(*keep, F.col("data").alias("rgb")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for batch in batches for part in _few_images(batch)):
            shapes = zip(*(b.column(c).to_pylist() for c in ("data", "height", "width", "n_channels")), strict=True)
            yield pa.record_batch([*(b.column(c) for c in keep), pa.array([rgb_bytes(*s) for s in shapes], pa.binary())],
                                  names=[*keep, "rgb"])

    return src.mapInArrow(run, schema)


def _few_images(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of images that have about ``VALUES_AT_ONCE`` pixel values each."""
    height, width = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("height", "width"))
    part = np.cumsum(3 * height * width) // VALUES_AT_ONCE
    ends = np.append(np.flatnonzero(np.diff(part)) + 1, batch.num_rows).tolist()
    for start, end in pairwise([0, *ends]):
        yield batch.slice(start, end - start)


def _arrow_type(t):
    if isinstance(t, StringType):
        return pa.string()
    if isinstance(t, IntegerType):
        return pa.int32()
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(t)


def load_report(p: DataFrame, classes: DataFrame) -> DataFrame:
    """Per split and listed class (all present): files, failed, loaded, empty."""
    well = p.filter(F.col("well_placed"))
    g = well.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_files"),
                                          F.count_if(F.col("width") == -1).alias("n_failed"))
    grid = classes.select("label", "class_name", F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split"))
    out = grid.join(g, ["split", "label"], "left")
    n_files = F.coalesce("n_files", F.lit(0))
    n_failed = F.coalesce("n_failed", F.lit(0))
    return out.select("split", "label", "class_name", n_files.alias("n_files"), (n_files - n_failed).alias("n_loaded"),
                      n_failed.alias("n_failed"), (n_files == 0).alias("empty"))


def class_balance(examples: DataFrame, classes: DataFrame) -> DataFrame:
    """Examples per split and class with the class's share of the split (all cells present)."""
    g = examples.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = g.groupBy("split").agg(F.sum("n").alias("_tot"))
    grid = classes.select("label", "class_name", F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split"))
    out = grid.join(g, ["split", "label"], "left").join(totals, "split", "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select("split", "label", "class_name", n.alias("n"), F.try_divide(n.cast("double"), F.col("_tot")).alias("share"))


def content_key(df: DataFrame) -> F.Column:
    """A fixed-size key for the pixel content: sha-256 of data plus the shape."""
    return F.concat_ws(":", F.sha2(F.col("data"), 256), F.col("height"), F.col("width"), F.col("n_channels"))


def duplicate_content(images: DataFrame, image_root: str) -> DataFrame:
    """Groups of decodable images with identical shape and data, their origins and cross-class flag.

    Rows are shuffled by a 64-byte digest, not their pixels, and partially
    aggregated before the exchange.
    """
    p = with_path(images.filter(F.col("width") >= 0), image_root)
    g = p.groupBy(content_key(p).alias("_k")).agg(
        F.count(F.lit(1)).alias("n"), F.min("origin").alias("first_origin"),
        F.sort_array(F.collect_list("origin")).alias("origins"),
        F.count_distinct(F.coalesce(F.col("class_folder"), F.lit(""))).alias("_classes"))
    return g.filter(F.col("n") >= 2).select("first_origin", "n", "origins", (F.col("_classes") > 1).alias("cross_class"))


def approx_distinct(images: DataFrame, image_root: str, rsd: float = 0.02) -> DataFrame:
    """Files and approximate distinct contents per split folder (HyperLogLog++)."""
    p = with_path(images.filter(F.col("width") >= 0), image_root)
    return p.groupBy("split").agg(F.count(F.lit(1)).alias("files"),
                                  F.approx_count_distinct(content_key(p), rsd).alias("distinct_content"))


def file_manifest(images: DataFrame, image_root: str) -> DataFrame:
    """Every file with relative path, depth, top folder, lower-cased extension and byte size."""
    p = with_path(images, image_root)
    name = F.element_at(F.split("path", "/"), -1)
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    return p.select("path", "depth", F.col("split").alias("top"), ext.alias("extension"),
                    F.length("data").cast("bigint").alias("bytes"))
