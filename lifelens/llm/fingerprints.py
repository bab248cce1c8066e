"""Document fingerprints from closed syncmers, compared by position.

A k-mer of a text's bytes is a closed syncmer when the least of its inner
s-mers lies at one of its edges.  That depends on the k-mer alone, so an edit
elsewhere never moves the choice, and the chosen k-mers anchor equal passages
in two texts.  The fingerprint keeps the anchors with the smallest hashes and
where each first occurs.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.words import mix
from lifelens.sources.tables import read_table

K, S = 12, 5
ANCHORS = 64
# Rows of one shard are streamed, so shards may grow.
SHARD_ROWS, MAX_SHARDS = 5_000, 4_000
_BLOCK = 1 << 18


def _syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes and positions of the closed syncmers of at least K bytes."""
    count = len(data) - S + 1
    wide = data.astype(np.uint64)
    packed = wide[:count].copy()
    for i in range(1, S):
        packed |= wide[i : i + count] << np.uint64(8 * i)
    inner = mix(packed)
    # Minima of K - S + 1 = 8 neighbours in three doublings.
    least = inner
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    at = np.flatnonzero((least == inner[: len(least)]) | (least == inner[K - S :]))
    whole = mix(inner[at] * np.uint64(3) + inner[at + S] * np.uint64(5) + inner[at + K - S])
    return (whole >> np.uint64(32)).astype(np.uint32), at


def fingerprint(text: bytes) -> np.ndarray:
    """Up to ANCHORS rows of (hash, position), by hash; one row for a text shorter than K bytes, none for an empty one."""
    if len(text) < K:
        value = int.from_bytes(hashlib.sha256(text).digest()[:4], "little")
        return np.array([[value, 0]] if text else np.empty((0, 2)), np.uint32)
    data = np.frombuffer(text, np.uint8)
    hashes, places = np.empty(0, np.uint32), np.empty(0, np.int64)
    for start in range(0, len(data) - K + 1, _BLOCK):
        new, at = _syncmers(data[start : start + _BLOCK + K - 1])
        if len(new) > 4 * ANCHORS:
            # Blocks are cut down to candidates, repeats of a k-mer included.
            border = np.partition(new, 4 * ANCHORS)[4 * ANCHORS]
            smallest = np.unique(new[new <= border])
            if len(smallest) < ANCHORS:
                smallest = np.unique(new)
            few = new <= smallest[min(ANCHORS, len(smallest)) - 1]
            new, at = new[few], at[few]
        hashes, places = np.append(hashes, new), np.append(places, at + start)
    values, first = np.unique(hashes, return_index=True)
    return np.stack([values[:ANCHORS], places[first[:ANCHORS]].astype(np.uint32)], axis=1)


def encoded(anchors: np.ndarray) -> str:
    return base64.b64encode(anchors.astype("<u4").tobytes()).decode()


def decoded(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4").reshape(-1, 2)


def _in_order(values: list[int]) -> int:
    """Length of the longest increasing run of places, gaps allowed."""
    ends: list[int] = []
    for value in values:
        i = bisect_left(ends, value)
        ends[i : i + 1] = [value]
    return len(ends)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smallest anchors of both texts that occur in both, in the same order; 1 for two empty texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    size = min(ANCHORS, max(len(a), len(b)))
    either = np.union1d(a[:, 0], b[:, 0])[:size]
    _, left, right = np.intersect1d(a[:, 0], b[:, 0], assume_unique=True, return_indices=True)
    kept = a[left, 0] <= either[-1]
    pairs = sorted(zip(a[left[kept], 1].tolist(), b[right[kept], 1].tolist(), strict=True))
    return min(1.0, _in_order([p for _, p in pairs]) / len(either))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row; a null text counts as empty, other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [encoded(fingerprint(t.as_py() or b"")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint string")


_COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams rows sorted by (shard, doc_id descending); each shard ends with the row after its last."""
    previous = None
    rows: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[] for _ in _COMPARED]
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COMPARED, strict=True)], schema=_COMPARED)
        rows.clear()
        return batch

    for batch in batches:
        for shard, doc_id, text, borrowed in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist(), strict=True
        ):
            text = text.as_py() or ""
            own = fingerprint(text.encode())
            if previous and previous[0] == shard:
                _, earlier_id, earlier, earlier_print = previous
                cut = len(earlier) // 3
                edited = (earlier[: len(earlier) - cut] + text[:cut]).encode()
                changed = fingerprint(edited)
                rows.append(
                    (
                        earlier_id,
                        len(earlier),
                        hashlib.sha256(edited).hexdigest(),
                        encoded(earlier_print),
                        encoded(changed),
                        likeness(earlier_print, changed),
                        likeness(earlier_print, own),
                    )
                )
            previous = None if borrowed else (shard, doc_id, text, own)
            if len(rows) == 1000:
                yield flush()
    yield flush()


def compare_with_neighbours(docs: DataFrame, *, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Fingerprint every document, an edited copy of it, and compare both and the next document.

    The next document follows in descending doc_id, the first after the last.
    The edited text has the last third of the code points replaced by the
    first as many (or all) of the next one.  Null texts count as empty and
    null ids come last; rows that repeat a doc_id follow each other in the
    order of their texts; a single document is its own next one.
    """
    lowest = -(1 << 63)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("place"),
    )
    shards = min(MAX_SHARDS, -(-docs.count() // shard_rows))
    cuts = []
    if shards > 1:
        cuts = sorted({int(c) for c in rows.approxQuantile("place", [i / shards for i in range(1, shards)], 0.1 / shards)})
    limits = F.lit(cuts).cast("array<bigint>")
    # Shard 0 has the largest ids; rows with equal ids share a shard.
    placed = rows.withColumn("shard", F.size(F.filter(limits, lambda c: F.col("place") < c)))
    # The first document of each shard is also the neighbour of the last one before it: one id for each shard.
    first = placed.groupBy("shard").agg(F.max("place").alias("place")).orderBy("shard").collect()
    before = [0] * (len(cuts) + 1)
    for i, row in enumerate(first):
        before[row.shard] = first[i - 1].shard
    own = F.struct("shard", F.lit(False).alias("borrowed"))
    lent = F.struct(F.get(F.lit(before), F.col("shard")).alias("shard"), F.lit(True).alias("borrowed"))
    is_first = F.col("place").isin([row.place for row in first])
    return (
        placed.withColumn("to", F.explode(F.when(is_first, F.array(own, lent)).otherwise(F.array(own))))
        .select("to.shard", "doc_id", "text", "to.borrowed", "place")
        .repartition("shard")
        .sortWithinPartitions("shard", "borrowed", F.desc("place"), "text")
        .select("shard", "doc_id", "text", "borrowed")
        .mapInArrow(
            _compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double",
        )
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with their likeness."""
    return compare_with_neighbours(read_table(spark, data_dir, "documents"))
