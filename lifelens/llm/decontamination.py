"""Passages of benchmark items in documents.

Every document is searched with windows of each item's own length, placed
where the document shares a shingle with the item; without a shared shingle
the similarity is nil.  A window's SimHash is looked up among those of the
items: 64 bits in eight blocks, of which at least one differs in at most two
bits whenever the whole differs in at most RADIUS.  Exact similarity of the
shingles, weighted by how often each occurs, then decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.memory import returns_memory
from lifelens.llm.words import PUNCTUATION, chunks, combine, word_hashes, word_sequences
from lifelens.sources.tables import read_table

WIDTH, PERCENT = 5, 80
RADIUS = 23
# Items held by each task at a time; a longer list takes further passes.
BLOCK_ITEMS = 50_000
# One mark for about this many places of the table; it has 2**24 places at most.
_MARK_ROOM, _MARK_BITS = 64, 24

_NEAR = [[v for v in range(256) if (v ^ u).bit_count() <= 2] for u in range(256)]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words, in order; fewer words are one run."""
    if len(words) < width:
        return combine(words[None]) if len(words) else words
    return combine(np.lib.stride_tricks.sliding_window_view(words, width))


def simhash(hashes: np.ndarray) -> int:
    """64 bits, each the majority among the shingles; repeated shingles vote each time."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: common occurrences over all."""
    common = (a & b).total()
    return common / (a.total() + b.total() - common)


class Items:
    """Benchmark items by their shingles and by the blocks of their SimHash."""

    def __init__(self, texts: list[str | None], width: int) -> None:
        self.width = width
        self.lengths, self.counts, self.prints = [], [], []
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.blocks: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(8)]
        for item, words in enumerate(word_sequences(pa.array(texts, pa.string()), PUNCTUATION)):
            own = shingles(words, width)
            self.lengths.append(len(words))
            self.counts.append(Counter(own.tolist()))
            self.prints.append(simhash(own) if len(own) else 0)
            for place, value in enumerate(own.tolist()):
                self.places[value].append((item, place))
            for i, block in enumerate(self.prints[-1].to_bytes(8, "big") if len(own) else b""):
                self.blocks[i][block].append(item)
        self.known = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))
        bits = min(_MARK_BITS, (_MARK_ROOM * len(self.known) + 1).bit_length())
        self.beyond = np.uint64(64 - bits)
        self.marked = np.zeros(1 << bits, bool)
        self.marked[self.known >> self.beyond] = True

    def shared(self, values: np.ndarray) -> np.ndarray:
        """Places in `values` that hold a shingle of some item."""
        at = np.flatnonzero(self.marked[values >> self.beyond])
        if not len(at):
            return at
        found = np.minimum(np.searchsorted(self.known, values[at]), len(self.known) - 1)
        return at[self.known[found] == values[at]]

    def near(self, value: int) -> list[int]:
        """All items whose SimHash differs from `value` in at most RADIUS bits."""
        blocks = value.to_bytes(8, "big")
        found = {i for table, block in zip(self.blocks, blocks, strict=True) for b in _NEAR[block] for i in table.get(b, ())}
        return [i for i in found if (self.prints[i] ^ value).bit_count() <= RADIUS]

    def matches(self, own: np.ndarray, words: int, at: np.ndarray, percent: int) -> dict[int, tuple[float, int]]:
        """Best (similarity, first word) of each item in a text with `own` shingles, shared at `at`."""
        windows = {
            (min(max(place - offset, 0), max(words - self.lengths[item], 0)), self.lengths[item])
            for place in at.tolist()
            for item, offset in self.places[int(own[place])]
        }
        best: dict[int, tuple[float, int]] = {}
        for start, length in windows:
            part = own[start : start + max(length - self.width, 0) + 1]
            counts = Counter(part.tolist())
            for item in self.near(simhash(part)):
                score = similarity(counts, self.counts[item])
                if 100 * score >= percent - 1e-9:
                    best[item] = max(best.get(item, (0.0, 0)), (score, -start))
        return best


def find_passages(docs: DataFrame, benchmark: DataFrame, *, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, item_id, similarity and first_word for each item found in each row of `docs`.

    `docs` has doc_id and text, `benchmark` item_id and text; other columns
    are ignored.  Words are runs of letters and digits in either case.  An
    item is found where a window of as many words has a weighted similarity
    of at least `percent` / 100 on shingles of `width` words; the best window
    counts, then the first.  An item with fewer words is only found in a text
    that consists of just these words.  Null and wordless texts and items match
    nothing.  Repeated rows and items each give their own rows, empty tables
    none.
    """
    names = ["doc_id", "item_id", "similarity", "first_word"]
    schema = "doc_id long, item_id long, similarity double, first_word long"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = benchmark.where("text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")
    )
    spark, parts = docs.sparkSession, -(-items.count() // BLOCK_ITEMS)

    def search(part: int) -> DataFrame:
        held = items.where(F.expr(f"pmod(xxhash64(item_id, text), {parts})") == part).toArrow()
        shared = spark.sparkContext.broadcast((held["item_id"].to_pylist(), held["text"].to_pylist()))

        @returns_memory
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, texts = shared.value
            index = Items(texts, width)
            for batch in batches:
                found: list[tuple] = []
                for row, data, offsets in chunks(batch.column(1)):
                    words, bounds, *_ = word_hashes(data, offsets, PUNCTUATION)
                    sizes = np.diff(bounds)
                    every = shingles(words, width) if len(words) >= width else words[:0]
                    hits = index.shared(every)
                    text = np.searchsorted(bounds, hits, side="right") - 1
                    # Runs that reach into the next text are none.
                    inside = hits + width <= bounds[text + 1]
                    for i in np.union1d(text[inside], np.flatnonzero((sizes > 0) & (sizes < width))).tolist():
                        if sizes[i] < width:
                            own = shingles(words[bounds[i] : bounds[i + 1]], width)
                            at = index.shared(own)
                        else:
                            own = every[bounds[i] : bounds[i + 1] - width + 1]
                            at = hits[inside & (text == i)] - bounds[i]
                        doc_id = batch.column(0)[row + i].as_py()
                        for item, (score, start) in sorted(index.matches(own, int(sizes[i]), at, percent).items()):
                            found.append((doc_id, ids[item], score, -start))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(names, f, strict=True)) for f in found],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]),
                )

        return rows.mapInArrow(run, schema)

    result = spark.createDataFrame([], schema)
    for part in range(parts):
        result = search(part) if part == 0 else result.union(search(part))
    return result


def run_find_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents repeat."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
