"""Jobs over the decoded image folder: verdicts, labelled pixels, reports, duplicates, export.

``image_root`` is the folder the image objects were read from; paths below
it carry the split and class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.operators import images as im
from gradeline.operators.flowers import class_dictionary
from gradeline.operators.sampling import rank_sorted
from gradeline.session import scratch_path
from gradeline.sources.files import list_files
from gradeline.sources.images import write_png_tree
from gradeline.sources.tables import read_table

IMAGE_ROOT = "file:///data/imgset/"


def _placed(spark, root, image_root=IMAGE_ROOT):
    classes = class_dictionary(read_table(spark, root, "class_names"), "images")
    return im.verdict(im.placed(read_table(spark, root, "image_objects"), classes, image_root)), classes


def validate_image_objects(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT,
                           quarantine: str | None = None) -> DataFrame:
    """Every image file with its verdict; the non-ok ones are written to a quarantine list."""
    p, _ = _placed(spark, root, image_root)
    out = p.select("origin", "reason")
    quarantine = quarantine or scratch_path(spark, "image-quarantine")
    out.filter(F.col("reason") != "ok").write.mode("overwrite").parquet(quarantine)
    return out


def kept_images(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Raw rows of the usable images (well placed, decodable, 32x32) with split and label."""
    p, _ = _placed(spark, root, image_root)
    return p.filter(F.col("reason") == "ok")


def labelled_examples(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT,
                      split: str | None = None) -> DataFrame:
    """(origin, split, label, pixels) of every usable image; only those of ``split``, if given, are decoded."""
    kept = kept_images(spark, root, image_root)
    kept = kept if split is None else kept.filter(F.col("split") == split)
    return im.normalize_pixels(kept, keep=["origin", "split", "label"])


def ingest_image_folder(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT,
                        out: str | None = None) -> DataFrame:
    """Write labelled pixel examples partitioned by split plus every skipped file with its reason; return the examples."""
    out = out or scratch_path(spark, "image-examples")
    p, _ = _placed(spark, root, image_root)
    im.normalize_pixels(p.filter(F.col("reason") == "ok"), keep=["origin", "split", "label"]) \
        .write.mode("overwrite").partitionBy("split").parquet(f"{out}/examples")
    p.filter(F.col("reason") != "ok").select("origin", "reason").write.mode("overwrite").parquet(f"{out}/skipped")
    return spark.read.parquet(f"{out}/examples").select("origin", "split", "label", "pixels")


def normalize_pixels(spark: SparkSession, root: str) -> DataFrame:
    """RGB float pixels in [0, 1] of every decodable image, any size."""
    return im.normalize_pixels(read_table(spark, root, "image_objects"))


def image_load_report(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Files, loaded and failed per split and listed class, empty folders included."""
    p, classes = _placed(spark, root, image_root)
    return im.load_report(p, classes)


def image_class_balance(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Usable images per split and class and their share of the split."""
    p, classes = _placed(spark, root, image_root)
    return im.class_balance(p.filter(F.col("reason") == "ok"), classes)


def duplicate_image_content(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Groups of decodable files with identical pixels."""
    return im.duplicate_content(read_table(spark, root, "image_objects"), image_root)


def approx_distinct_images(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Files and approximate distinct pixel contents per split."""
    return im.approx_distinct(read_table(spark, root, "image_objects"), image_root)


def file_manifest(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Every file with its relative path, depth, top folder, extension and size."""
    return im.file_manifest(read_table(spark, root, "image_objects"), image_root)


def index_within_class(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """0-based number of each usable image within its split and class, by origin."""
    kept = kept_images(spark, root, image_root).select("origin", "split", "label")
    return rank_sorted(kept, ["split", "label"], "origin").select("origin", "split", "label", "idx")


def decode_labels(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Class name of each usable image from its integer label."""
    classes = class_dictionary(read_table(spark, root, "class_names"), "images")
    kept = kept_images(spark, root, image_root).select("origin", "label")
    return kept.join(F.broadcast(classes), "label", "left").select("origin", "label", "class_name")


def _export_rows(spark: SparkSession, root: str, image_root: str) -> DataFrame:
    """Usable images with the class name and number that their exported file gets."""
    classes = class_dictionary(read_table(spark, root, "class_names"), "images")
    kept = kept_images(spark, root, image_root).select("origin", "split", "label", "height", "width",
                                                       "n_channels", "data")
    return rank_sorted(kept, ["split", "label"], "origin").join(F.broadcast(classes), "label", "inner")


def export_image_folder(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT,
                        out: str | None = None) -> DataFrame:
    """Write usable images as ``{split}/{class_name}/{idx}.png`` on executors; return the manifest."""
    out = out or scratch_path(spark, "image-export")
    return write_png_tree(_export_rows(spark, root, image_root), out).checkpoint(eager=True)


def finish_image_export(spark: SparkSession, root: str, out: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Write the images that an export to ``out`` lacks, and list all files there.

    Files are ``kept`` if the export has them, ``written`` if they were missing, and ``stray`` if they don't belong.
    Those already there are neither read nor changed, so a second run writes nothing.
    """
    path = F.concat_ws("/", "split", "class_name", F.concat("idx", F.lit(".png")))
    export = _export_rows(spark, root, image_root).withColumn("path", path)
    here = list_files(spark, out).select("path")
    written = write_png_tree(export.join(here, "path", "left_anti"), out).checkpoint(eager=True)
    of_export = export.select("path", "split", "class_name", "idx", F.lit("kept").alias("status"))
    before = here.join(of_export, "path", "left").withColumn("status", F.coalesce("status", F.lit("stray")))
    columns = ["path", "status", "split", "class_name", "idx"]
    return before.select(columns).unionByName(written.withColumn("status", F.lit("written")).select(columns))
