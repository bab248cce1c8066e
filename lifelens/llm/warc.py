"""Deterministic WARC archives of web pages, written in parallel and read back.

Pages are range-sorted by page_id into shards whose borders depend on the
pages alone, so the same pages give the same files on any cluster.  Each task
writes the archives of its shards under temporary names, closes a file once
its compressed size reaches the limit, and renames it when complete.  The
files count only once the manifest, written last by Spark's job commit, lists
them; a task that runs again writes the same bytes.  A payload that an earlier
page already has becomes a revisit record, which holds headers only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.storage import new_folder
from lifelens.sources.tables import read_table

FILE_BYTES = 32 << 20
# Uncompressed payload in a shard, about; and the page_ids that are compared to find each border.
SHARD_BYTES, SHARD_IDS = 64 << 20, 8
ARCHIVED_AT = datetime(2024, 1, 1, tzinfo=UTC)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, records long, bytes long, sha256 string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with fresh headers, as its own gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Payload-Length: {len(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _Files:
    """The archives of one task: the next file begins with each shard, and when the current one is full."""

    def __init__(self, folder: str, limit: int) -> None:
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.limit, self.out, self.done, self.in_shard = limit, None, [], 0

    def add(self, page_id: int | None, sha: str, content: bytes) -> None:
        if self.out is None:
            # No other shard has this page and payload, so its first record names a file.
            page = "none" if page_id is None else f"{page_id + (1 << 63):020d}"
            self.name = f"pages-{page}-{sha[:12]}-{self.in_shard:05d}.warc.gz"
            self.temporary = f"{self.folder}/_{self.name}.{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary)
            self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()
        self.out.write(content)
        self.records += 1
        self.bytes += len(content)
        self.digest.update(content)
        if self.bytes >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.bytes, self.digest.hexdigest()))
            self.out, self.in_shard = None, self.in_shard + 1

    def next_shard(self) -> None:
        self.close()
        self.in_shard = 0


def shard_borders(pages: DataFrame, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """The page_ids with which shards begin, in order; null ids come before the first.

    A hash of page_id picks SHARD_IDS ids a shard, whatever the partitions, and
    every SHARD_IDS-th of them in order is a border.
    """
    total = pages.agg(F.count("page_id").alias("n"), F.sum(F.octet_length("html")).alias("bytes")).first()
    shards = -(-(total["bytes"] or 0) // shard_bytes)
    every = max(1, total["n"] // (SHARD_IDS * max(1, shards)))
    picked = pages.where(F.expr(f"pmod(xxhash64(page_id), {every}) = 0")).select("page_id").dropna().distinct()
    ids = np.sort(picked.toArrow()["page_id"].to_numpy())
    # Few pages may have fewer ids than that.
    return ids[:: max(1, -(-len(ids) // max(1, shards)))][1:]


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    archived_at: datetime = ARCHIVED_AT,
) -> None:
    """Write one record for each row of `pages` (page_id, url, html) into `folder`.

    `folder` is a URI that all executors reach; it gets archives/*.warc.gz and
    manifest/, a Parquet table of the files with their sizes and digests.  Of
    pages with equal payloads, the one with the smallest page_id is a
    response and the others revisit it.  Null html is an empty payload, a null
    url an empty one; a null page_id sorts first and is never referred to.
    Rows that repeat a page_id and its payload revisit the first of them.
    """
    spark = pages.sparkSession
    date = archived_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder else fs.FileSystem.from_uri(f"file://{folder}")
    store.create_dir(f"{path}/archives")
    target = f"{folder if '://' in folder else f'file://{folder}'}/archives"

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = rows.select("page_id", F.sha1("html").alias("sha"))
    # Only payloads with several pages need a reference; these rows carry no html.
    first = keyed.groupBy("sha").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 AND first_id IS NOT NULL")
    references = keyed.join(first, "sha").select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "sha", "first_id").distinct()
    merged = rows.select("*", F.sha1("html").alias("sha"), F.lit(None).cast("long").alias("first_id")).union(references)

    borders = spark.sparkContext.broadcast(shard_borders(rows.select(F.col("page_id").cast("long"), "html"), shard_bytes))

    @F.pandas_udf("long")
    def shard_of(page_id: pd.Series) -> pd.Series:
        known = page_id.notna()
        found = pd.Series(0, page_id.index, "int64")
        found[known] = np.searchsorted(borders.value, page_id[known].to_numpy("int64"), "right")
        return found

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at, refers_to, written, shard = _Files(target, file_bytes), None, None, False, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard = row["shard"]
                    files.next_shard()
                if (row["page_id"], row["sha"]) != at:
                    at, refers_to, written = (row["page_id"], row["sha"]), None, False
                if row["html"] is None:
                    refers_to = row["first_id"]
                    continue
                again = refers_to is not None and (refers_to != row["page_id"] or written)
                written = True
                content = record(row["page_id"], row["url"], row["html"].encode(), refers_to if again else None, date)
                files.add(row["page_id"], row["sha"], content)
        files.close()
        names = ["file", "records", "bytes", "sha256"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, f, strict=True)) for f in files.done], pa.schema(
            [("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    (
        merged.withColumn("shard", shard_of(F.col("page_id").cast("long")))
        .repartition("shard")
        .sortWithinPartitions("shard", "page_id", "sha", F.col("html").isNotNull(), "url")
        .mapInArrow(write, _MANIFEST)
        .write.parquet(f"{folder}/manifest")
    )


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive; digests and lengths of responses are taken from the payload itself."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        payload = block.partition(b"\r\n\r\n")[2]
        revisit = headers["WARC-Type"] == "revisit"
        number = lambda name: int(headers[name][10:-1]) if headers.get(name, "<urn:page:>") != "<urn:page:>" else None
        yield {
            "page_id": number("WARC-Record-ID"),
            "url": headers["WARC-Target-URI"] if "WARC-Target-URI" in headers else "",
            "payload_bytes": int(headers["WARC-Payload-Length"]) if revisit else len(payload),
            "payload_digest": headers["WARC-Payload-Digest"][5:] if revisit else payload_digest(payload),
            "record_type": headers["WARC-Type"],
            "refers_to": number("WARC-Refers-To"),
            "payload": None if revisit else payload,
        }


def read_archives(spark: SparkSession, folder: str, *, with_payload: bool = True) -> DataFrame:
    """One row per record of the files that the manifest in `folder` lists."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "sha256")
    files = spark.read.format("binaryFile").load(f"{folder}/archives")
    listed = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").join(manifest, "file")
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", payload binary" * with_payload
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, digest in zip(*(batch.column(i) for i in range(3)), strict=True):
                content = content.as_py()
                if hashlib.sha256(content).hexdigest() != digest.as_py():
                    raise OSError(f"{name} differs from its manifest entry")
                rows = []
                for found in parse_archive(content):
                    rows.append({n: found[n] for n in names})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return listed.mapInArrow(read, schema)


def run_archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and report every record as read back from the archives."""
    folder = folder or new_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).drop("url")
