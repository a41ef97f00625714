"""Image folders: reading with Spark's image source and writing PNG trees on executors."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from gradeline.operators.images import rgb_bytes
from gradeline.session import qualified
from gradeline.sources.files import open_filesystem

MANIFEST_SCHEMA = StructType([
    StructField("split", StringType()), StructField("class_name", StringType()),
    StructField("idx", IntegerType()), StructField("path", StringType()), StructField("label", IntegerType())])


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` decoded by Spark's image source (undecodable ones kept, width -1)."""
    df = (spark.read.format("image").option("dropInvalid", "false").option("recursiveFileLookup", "true")
          .load(root))
    return df.select("image.origin", "image.height", "image.width", "image.nChannels", "image.mode", "image.data") \
        .withColumnRenamed("nChannels", "n_channels")


def png_rgb(rgb: bytes, height: int, width: int) -> bytes:
    """An 8-bit RGB PNG (no interlace, filter 0 on every row) of interleaved RGB bytes."""
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)
    rows = np.frombuffer(rgb, dtype=np.uint8).reshape(height, width * 3)
    raw = np.concatenate([np.zeros((height, 1), np.uint8), rows], axis=1).tobytes()
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw, 6)) + chunk(b"IEND", b"")


def write_png_tree(images: DataFrame, root: str) -> DataFrame:
    """Write each row as ``{root}/{split}/{class_name}/{idx}.png`` on the executors.

    Input columns: split, class_name, idx, label, height, width, n_channels,
    data. Names depend only on the row, so a rerun overwrites the same files.
    Returns the manifest of written files (path relative to ``root``).
    """
    cols = ["split", "class_name", "idx", "label", "height", "width", "n_channels", "data"]
    root = qualified(images.sparkSession, root)
    arrow_schema = pa.schema([pa.field("split", pa.string()), pa.field("class_name", pa.string()),
                              pa.field("idx", pa.int32()), pa.field("path", pa.string()),
                              pa.field("label", pa.int32())])

    def run(batches):
        fs, base = open_filesystem(root)
        made = set()
        for b in batches:
            d = b.to_pydict()
            paths = []
            for s, c, i, h, w, ch, data in zip(d["split"], d["class_name"], d["idx"], d["height"], d["width"],
                                               d["n_channels"], d["data"]):
                rel = f"{s}/{c}/{i}.png"
                folder = f"{base.rstrip('/')}/{s}/{c}"
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                with fs.open_output_stream(f"{folder}/{i}.png") as out:
                    out.write(png_rgb(rgb_bytes(data, h, w, ch), h, w))
                paths.append(rel)
            yield pa.RecordBatch.from_arrays(
                [pa.array(d["split"], pa.string()), pa.array(d["class_name"], pa.string()),
                 pa.array(d["idx"], pa.int32()), pa.array(paths, pa.string()), pa.array(d["label"], pa.int32())],
                schema=arrow_schema)

    return images.select(*cols).mapInArrow(run, MANIFEST_SCHEMA)
