"""Deterministic WARC archives: sharded by key, rolled by compressed size, committed by manifest.

Records are dealt to shards by ranges of their key and sorted inside each. The
range bounds come from a hash-chosen sample of the keys, so the same table gives
the same files, byte for byte, on any cluster. Headers and digests are made from
the payload. Of records with equal payloads the one with the smallest key is a
full response and the others are short revisit records that name it.

A task writes each file under a temporary name and reports it. The reports of
the tasks that succeeded are stored as the manifest; then each listed file gets
its final name. What a lost or repeated task leaves behind is in no manifest.

Files are opened through ``pyarrow.fs``, so the folder may be a local or shared
disk, HDFS or an object store. A null payload is an empty one. Null keys are not
allowed, as a record needs an id. An empty table gives an empty manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.llm.storage import lookup, stored
from gradeline.session import qualified

#: Payload bytes of a shard, about, and the most shards; beyond them shards grow.
SHARD_BYTES = 128 << 20
MOST_SHARDS = 20_000
#: Compressed bytes after which a shard goes on in a new file, a fraction of what a shard has.
ROLL_BYTES = 16 << 20
_SAMPLED_PER_SHARD = 50

_FILE = "name string, temporary string, n_records bigint, n_bytes bigint"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(key: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that refers to another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:record:{key}"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:record:{key}>"),
              ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("WARC-Block-Digest", f"sha1:{digest(block)}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:record:{refers_to}>"), ("WARC-Profile", _PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Shard:
    """Writes sorted records to files of limited size and lists them."""

    def __init__(self, folder: str, number: int, roll_bytes: int):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.number, self.roll_bytes, self.files, self.out = number, roll_bytes, [], None

    def write(self, record: bytes) -> None:
        if self.out is None:
            name = f"records-{self.number:05d}-{len(self.files):05d}.warc.gz"
            self.files.append({"name": name, "temporary": f"{name}.{uuid.uuid4().hex}", "n_records": 0, "n_bytes": 0})
            self.out = self.store.open_output_stream(f"{self.path}/{self.files[-1]['temporary']}", compression=None)
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.files[-1]["n_records"] += 1
        self.files[-1]["n_bytes"] += len(member)
        if self.files[-1]["n_bytes"] >= self.roll_bytes:
            self.close()

    def close(self) -> list[dict]:
        if self.out is not None:
            self.out.close()
            self.out = None
        return self.files


def _bounds(sizes: DataFrame, shards: int) -> np.ndarray:
    """Keys at which shards begin, about equal in bytes, from a hash-chosen sample of (key, bytes)."""
    rows = sizes.count()
    every = max(1, rows // (shards * _SAMPLED_PER_SHARD))
    sample = (sizes.where(F.pmod(F.xxhash64(F.lit("shard"), "key"), F.lit(every)) == 0)
              .select("key", "n_bytes").toArrow().sort_by([("key", "ascending"), ("n_bytes", "ascending")]))
    keys, reached = sample["key"].to_numpy(), np.cumsum(sample["n_bytes"].to_numpy())
    if shards == 1 or not len(keys):
        return np.zeros(0, np.int64)
    return np.unique(keys[np.searchsorted(reached, reached[-1] * np.arange(1, shards) / shards)])


def write_warc(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html",
               least_bytes: int = 0, shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Archive every row below ``folder`` and return the manifest: name, records and bytes of each file.

    Equal payloads of at least ``least_bytes`` are stored once. ``date`` is the
    capture time that all records state.
    """
    folder = qualified(pages.sparkSession, folder)
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("payload"),
                        F.sha1(body).alias("digest"))
    sizes = stored(rows.select("key", "digest", F.length("payload").alias("n_bytes")), "payloads")
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    shards = min(max(1, math.ceil(total / shard_bytes)), MOST_SHARDS)
    bounds = _bounds(sizes, shards)
    firsts = (sizes.where(F.col("n_bytes") >= least_bytes).groupBy("digest")
              .agg(F.min("key").alias("original"), F.max("key").alias("last")).where("original < last"))

    @F.arrow_udf("int")
    def shard(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, open_shard = [], None
        for batch in batches:
            for number, k, address, data, original in zip(*(batch.column(c) for c in (
                    "shard", "key", "url", "payload", "original")), strict=True):
                if open_shard is None or open_shard.number != number.as_py():
                    files += open_shard.close() if open_shard else []
                    open_shard = _Shard(folder, number.as_py(), roll_bytes)
                open_shard.write(format_record(k.as_py(), address.as_py(), data.as_py(), original.as_py(), date))
        files += open_shard.close() if open_shard else []
        if files:
            yield pa.RecordBatch.from_pylist(files)

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    original = F.when(F.col("original") < F.col("key"), F.col("original")).alias("original")
    ordered = (rows.join(lookup(stored(firsts.drop("last"), "originals")), "digest", "left")
               .select(shard("key").alias("shard"), "key", "url", "payload", original)
               .repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("shard", "key", "url", "payload"))
    manifest = stored(ordered.mapInArrow(write, _FILE), "manifest")
    manifest.mapInArrow(lambda batches: _rename(batches, folder), _FILE).write.format("noop").mode("overwrite").save()
    return manifest.drop("temporary")


def _rename(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Give each file of the manifest its final name; done again, it changes nothing."""
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            if store.get_file_info(f"{path}/{row['temporary']}").type != fs.FileType.NotFound:
                store.move(f"{path}/{row['temporary']}", f"{path}/{row['name']}")
        yield batch


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record doesn't end where its length says")


def _read_record(fields: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if digest(block) != fields["WARC-Block-Digest"].removeprefix("sha1:") or response and digest(payload) != stated:
        raise ValueError(f"a digest of {fields['WARC-Record-ID']} is wrong")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    return {"key": number("WARC-Record-ID"), "payload": payload if response else None, "payload_digest": stated,
            "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


def read_warc(spark: SparkSession, folder: str, manifest: DataFrame, payload: bool = True) -> DataFrame:
    """Records of the files that ``manifest`` lists, one task a file, with all digests checked."""
    kinds = {"key": pa.int64(), "payload": pa.binary(), "payload_digest": pa.string(), "payload_bytes": pa.int64(),
             "record_type": pa.string(), "refers_to": pa.int64()}
    schema = pa.schema([(k, v) for k, v in kinds.items() if payload or k != "payload"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for record in parse_records(stream):
                        rows.append(_read_record(*record))
                        held += len(record[1])
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    columns = ", ".join(f"{f.name} {({'int64': 'bigint', 'binary': 'binary'}).get(str(f.type), 'string')}" for f in schema)
    return manifest.select("name").repartition(max(1, manifest.count()), "name").mapInArrow(read, columns)
