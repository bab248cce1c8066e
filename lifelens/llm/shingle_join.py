"""Similarity join of documents on word shingles, with one class id per document.

Two documents link when the Jaccard similarity of their sets of distinct word
shingles reaches the threshold, compared in whole numbers.  The join is exact:

1. Documents with equal sets are one entry from the start.
2. Long sets are cut into parts by ranges of the shingles' hashes.  Sets that
   link reach the threshold in at least one part, so parts are compared first,
   and each is small enough for a few bits to tell it from most others.
3. If two parts reach the threshold, they share one of the few rarest shingles
   of each (their *short* inverted lists).  Only these few are shuffled.
   Rarity comes from a fixed-size table of shingle frequencies over all
   documents; any table gives the same links, a good one gives fewer candidates.
4. Candidates are settled by a T-occurrence search over the whole sets: short
   lists are heap-merged, long ones probed by binary search (DivideSkip).
5. Sets already in one component are not compared again, so a group of many
   near copies costs links in proportion to its size, not to its square.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelens.llm.components import connected_components
from lifelens.llm.memory import returns_memory
from lifelens.llm.storage import written
from lifelens.llm.words import shingle_sets
from lifelens.sources.tables import read_table

RARITY_BITS = 22
NEEDED_BITS = 25
# Candidates of one set that a task searches before others share the work.
SPREAD = 2000
# A part has about PART_SHINGLES to twice as many shingles.
PART_SHINGLES = 300
# Each part also has PARITY_WORDS * 64 parity bits.  A shingle in only one of two parts changes one
# bit at most, so parts that differ in more bits than shingles allowed apart miss the threshold.
PARITY_WORDS = 8
PARITIES = [f"p{i}" for i in range(PARITY_WORDS)]


def t_occurrence(query: np.ndarray, sets: list[np.ndarray], needed: np.ndarray) -> np.ndarray:
    """Which of the sorted `sets` hold at least `needed[i]` elements of the sorted `query`.

    DivideSkip: with T the smallest need, the T - 1 longest inverted lists
    can't give a result alone, so only the short ones are merged; their
    survivors are looked up in the long ones.
    """
    count = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    place = np.minimum(np.searchsorted(query, values), len(query) - 1)
    hit = query[place] == values
    postings = np.sort(place[hit] * count + owner[hit])
    ends = np.searchsorted(postings, np.arange(len(query) + 1) * count)
    by_length = np.argsort(np.diff(ends), kind="stable")
    long = max(0, min(int(needed.min()) - 1, len(query) - 1))
    short = [(postings[ends[i] : ends[i + 1]] - i * count).tolist() for i in by_length[: len(query) - long]]
    merged = np.fromiter(heapq.merge(*short), np.int64)
    found, total = np.unique(merged, return_counts=True)
    if not len(found):
        return np.zeros(count, bool)
    probes = by_length[len(query) - long :][:, None] * count + found[None, :]
    at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
    total = total + (postings[at] == probes).sum(axis=0)
    out = np.zeros(count, bool)
    out[found] = total >= needed[found]
    return out


def levels(size: int, percent: int) -> range:
    """How many times a set of this size is halved: as often as each set that it can link with and that is no larger.

    So two sets that can link have the smaller one's level in common.
    """

    def halvings(n: int) -> int:
        return max(1, n // PART_SHINGLES).bit_length() - 1

    return range(halvings(-(-percent * size // 100)), halvings(size) + 1)


def _edges(found: np.ndarray, level: int) -> np.ndarray:
    """Where each of the 2**level parts of a sorted set starts, and the end."""
    inner = np.arange(1, 1 << level, dtype=np.uint64) << np.uint64(64 - level) if level else np.empty(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(found, inner), [len(found)]])


def _parity_bits(found: np.ndarray, level: int) -> np.ndarray:
    """One row of PARITY_WORDS integers for each part."""
    bits = 64 * PARITY_WORDS
    at = (found & np.uint64(bits - 1)).astype(np.int64)
    if level:
        at += (found >> np.uint64(64 - level)).astype(np.int64) * bits
    odd = np.bincount(at, minlength=bits << level) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, PARITY_WORDS)


def _profiles(width: int, percent: int):
    """Per document: set size, set id and parts; per batch: shingles met repeatedly, by rarity bucket."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, seen, kept = [], [], set(), []
            ends, parts, lengths = [0], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            parities = [np.empty((0, PARITY_WORDS), np.int64)]
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                for level in levels(len(found), percent):
                    parts.append(np.arange(1 << level, 2 << level))
                    lengths.append(np.diff(_edges(found, level)))
                    parities.append(_parity_bits(found, level))
                ends.append(ends[-1] + sum(1 << level for level in levels(len(found), percent)))
                key = xxhash.xxh3_64_intdigest(found) if len(found) else None
                ids.append(None if key is None else key - (1 << 63))
                if key is not None and key not in seen:
                    seen.add(key)
                    kept.append(found)
            common = [None] * len(sizes)
            if kept:
                every = np.concatenate(kept)
                kept.clear()
                every.sort()
                # Most shingles come once: only the others are copied.
                again, more = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
                buckets = again >> np.uint64(64 - RARITY_BITS)
                common[0] = [{"bucket": int(b), "count": int(c) + 1} for b, c in zip(buckets, more, strict=True)]
            columns = [np.concatenate(parts), np.concatenate(lengths), *np.concatenate(parities).T]
            described = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["part", "n", *PARITIES])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array(common, pa.list_(pa.struct([("bucket", pa.int32()), ("count", pa.int32())]))),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), described),
                ],
                ["doc_id", "n_shingles", "set_id", "common", "parts"],
            )

    return run


def _rarity(profiles: DataFrame) -> np.ndarray:
    """Frequency classes (powers of two) of 2**RARITY_BITS shingle buckets: always the same size."""
    counted = (
        profiles.select(F.explode("common").alias("c"))
        .groupBy("c.bucket")
        .agg(F.log2(F.sum("c.count")).cast("tinyint").alias("class"))
        .toArrow()
    )
    table = np.zeros(1 << RARITY_BITS, np.uint8)
    table[counted["bucket"].to_numpy()] = counted["class"].to_numpy() + 1
    return table


def _rarest(width: int, percent: int, rarity):
    """The rarest shingles of every part: any part that reaches the threshold with it has one of them among its own rarest.

    A token names the level and the shingle, and so the part too.
    """

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rarity.value
        for batch in batches:
            seen, tokens, ids, sizes = set(), [], [], []
            for found in shingle_sets(batch.column(0), width):
                n = len(found)
                key = xxhash.xxh3_64_intdigest(found) if n else None
                if key is None or key in seen:
                    continue
                seen.add(key)
                rank = table[found >> np.uint64(64 - RARITY_BITS)].astype(np.uint64)
                ranked = (rank << np.uint64(56)) | (found >> np.uint64(8))
                for level in levels(n, percent):
                    edges = _edges(found, level)
                    for start, end in zip(edges[:-1], edges[1:], strict=True):
                        if start == end:
                            continue
                        size = int(end - start)
                        short = size - -(-percent * size // 100) + 1
                        part = ranked[start:end]
                        rarest = np.partition(part, short - 1)[:short] if short < size else part
                        tokens.append((rarest & np.uint64((1 << 56) - 1)) | np.uint64(level << 56))
                        ids.append(key - (1 << 63))
                        sizes.append(size)
            if not tokens:
                continue
            each = [len(t) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(tokens).view(np.int64)),
                    pa.array(np.repeat(np.array(ids, np.int64), each)),
                    pa.array(np.repeat(np.array(sizes, np.int32), each)),
                ],
                ["token", "set_id", "n"],
            )

    return run


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id may be among `ids` (column first_id), and few others.

    The ids are marked in a bitmap of 2**NEEDED_BITS bits, so at most
    2**(NEEDED_BITS - 6) rows are broadcast, however many ids there are.
    """
    bit = f"coalesce(pmod({{}}, {1 << NEEDED_BITS}L), 0L)"
    words = (
        ids.select(F.expr(bit.format("first_id")).alias("bit"))
        .groupBy(F.expr("bit DIV 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits"))
    )
    return (
        docs.withColumn("bit", F.expr(bit.format("doc_id")))
        .join(F.broadcast(words), F.expr("bit DIV 64 = word"))
        .where("shiftright(bits, CAST(bit % 64 AS INT)) & 1 = 1")
        .select("doc_id", "text")
    )


def _search(width: int, percent: int):
    """Streams rows sorted by (query, slice, the query's own row first) and gives the links found."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_id, query, names, sets = None, None, [], []
        a: list[int] = []
        b: list[int] = []

        def settle() -> None:
            if sets:
                both = np.array([len(s) + len(query) for s in sets])
                needed = -(-percent * both // (100 + percent))
                linked = t_occurrence(query, sets, needed)
                b.extend(name for name, ok in zip(names, linked, strict=True) if ok)
                a.extend([query_id] * int(linked.sum()))
            names.clear()
            sets.clear()

        for batch in batches:
            owners, members = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for owner, member, found in zip(owners, members, shingle_sets(batch.column(2), width), strict=True):
                if not len(found) or xxhash.xxh3_64_intdigest(found) - (1 << 63) != member:
                    continue  # Another text under the same doc_id.
                if member == owner:
                    settle()
                    query_id, query = owner, found
                else:
                    names.append(member)
                    sets.append(found)
                    if len(sets) == 256:
                        settle()
            settle()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            a.clear()
            b.clear()

    return run


def _links(pairs: DataFrame, docs: DataFrame, needed: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (query, member) of set ids whose sets link, searched query by query."""
    slices = pairs.groupBy("query").agg((F.count("*") / SPREAD + 1).cast("int").alias("slices"))
    asked = pairs.join(slices, "query").selectExpr("query", "member", "pmod(xxhash64(member), slices) AS slice")
    own = slices.selectExpr("query", "query AS member", "explode(sequence(0L, slices - 1L)) AS slice")
    asked = written(
        asked.union(own).join(needed.selectExpr("set_id AS member", "first_id"), "member"), "asked"
    )
    texts = _with_ids(docs, asked)
    return (
        asked.join(texts, F.col("first_id").eqNullSafe(F.col("doc_id")))
        .select("query", "member", "text", "slice")
        .repartition("query", "slice")
        .sortWithinPartitions("query", "slice", F.expr("member != query"))
        .mapInArrow(_search(width, percent), "a long, b long")
    )


# The part that a token belongs to: 2**level + its number among the parts of that level.
PART = (
    "shiftleft(1L, CAST(shiftright(token, 56) AS INT)) + "
    f"shiftright(token & {(1 << 56) - 1}L, 56 - CAST(shiftright(token, 56) AS INT))"
)


def _near(a: str, b: str, percent: int) -> str:
    """Parts of these sizes can reach the threshold."""
    return f"100L * least({a}, {b}) >= {percent}L * greatest({a}, {b})"


def _bits_apart(a: str, b: str) -> str:
    return "(" + " + ".join(f"bit_count({a}.{p} ^ {b}.{p})" for p in PARITIES) + ")"


def _few_bits_apart(a: str, b: str, percent: int) -> str:
    """The parity bits of the parts don't rule out that they reach the threshold."""
    return f"{100 + percent}L * {_bits_apart(a, b)} <= {100 - percent}L * ({a}.n + {b}.n)"


def join_on_shingles(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, set_id.

    `docs` needs doc_id (long) and text; other columns are ignored.  Words are
    runs of characters other than space and tab to carriage return, A-Z
    lower-cased.  Documents link when their sets of distinct `width`-word
    shingles have a Jaccard similarity of at least `percent` / 100; a text
    shorter than `width` words is one shingle.  component_id is the smallest
    doc_id reachable over links.  Null and wordless texts have no shingles,
    a null set_id and their own doc_id.  Repeated rows stay repeated; a null
    doc_id takes part like any other and gets its group's smallest id.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    profiles = written(
        docs.mapInArrow(
            _profiles(width, percent),
            "doc_id long, n_shingles long, set_id long, common array<struct<bucket: int, count: int>>, "
            f"parts array<struct<part: long, n: long, {', '.join(f'{p}: long' for p in PARITIES)}>>",
        ),
        "profiles",
    )
    by_set = profiles.where("set_id IS NOT NULL").groupBy("set_id")
    sets = by_set.agg(F.min("doc_id").alias("first_id"))
    rarity = spark.sparkContext.broadcast(_rarity(profiles))

    # Sets with parts that share a rare shingle, as a star around the smallest one and a chain of neighbours in size.
    rows = docs.select("text").mapInArrow(_rarest(width, percent, rarity), "token long, set_id long, n int")
    in_order = Window.partitionBy("token").orderBy("n", "set_id")
    hub = F.first(F.struct("set_id", "n")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    shared = written(
        rows.withColumns({"hub": hub, "last": F.lag(F.struct("set_id", "n")).over(in_order)}).where(
            "set_id != hub.set_id AND set_id != last.set_id"
        ),
        "shared",
    )
    # Near copies share many rare shingles, most of them with the same smallest set: one block for each such set and
    # part holds all these groups, so that a pair comes up in a few blocks and not once for each shared shingle.
    members = shared.selectExpr("hub.set_id AS hub", f"{PART} AS part", "set_id", "n", "hub.n AS hub_n")
    blocks = written(
        members.drop("hub_n").union(members.selectExpr("hub", "part", "hub", "hub_n")).distinct(), "blocks"
    )

    described = by_set.agg(F.min("doc_id").alias("first_id"), F.first("parts").alias("parts"))
    needed = written(blocks.select("set_id").distinct().join(described, "set_id"), "needed")
    parts = written(needed.select("set_id", F.inline("parts")), "parts")

    def search(pairs: DataFrame) -> DataFrame:
        return written(_links(pairs, docs, needed, width, percent), "links")

    # First each set against the partner with which it shares most rare shingles.
    near = shared.selectExpr("set_id AS member", f"{PART} AS part", "n", "explode(array(hub, last)) AS other").where(
        _near("n", "other.n", percent)
    )
    best = (
        near.groupBy("member", "part", F.col("other.set_id").alias("query"))
        .agg(F.count("*").alias("common"))
        .groupBy("member")
        .agg(F.max_by(F.struct("query", "part"), F.struct("common", "query", "part")).alias("best"))
        .select("member", "best.*")
    )
    likely = (
        best.alias("best").join(parts.alias("l"), F.expr("query = l.set_id AND best.part = l.part"))
        .join(parts.alias("r"), F.expr("member = r.set_id AND l.part = r.part"))
        .where(_few_bits_apart("l", "r", percent))
    )
    links = search(written(likely.select("query", "member"), "pairs"))

    turn, before = 1, float("inf")
    while True:
        joined = connected_components(links)
        placed = blocks.join(joined, F.col("set_id") == F.col("node"), "left").select(
            "hub", "part", "set_id", "n", F.coalesce("component", "set_id").alias("component")
        )
        groups = placed.groupBy("hub", "part", "component").agg(F.count("*").alias("m"))
        open_blocks = written(
            groups.groupBy("hub", "part")
            .agg(
                F.sum("m").alias("members"),
                ((F.sum("m") * F.sum("m") - F.sum(F.col("m") * F.col("m"))) / 2).alias("pairs"),
            )
            .where("pairs > 0"),
            "open_blocks",
        )
        total = open_blocks.agg(F.sum("members"), F.sum("pairs")).first()
        if total[0] is None:
            break
        rest = written(
            placed.join(open_blocks.select("hub", "part"), ["hub", "part"])
            .join(parts.drop("n"), ["set_id", "part"]),
            "open",
        )
        if total[1] <= total[0] or total[1] > 0.8 * float(before):
            # Few enough, or no longer falling: settle every pair of different components.
            left, right = rest.alias("l"), rest.alias("r")
            pairs = written(
                left.join(right, F.expr("l.hub = r.hub AND l.part = r.part AND l.component < r.component"))
                .where(_near("l.n", "r.n", percent))
                .where(_few_bits_apart("l", "r", percent))
                .selectExpr(
                    "l.set_id AS query", "r.set_id AS member", "l.component AS low", "r.component AS high",
                    f"{_bits_apart('l', 'r')} AS apart",
                )
                .groupBy("query", "member", "low", "high")
                .agg(F.min("apart").alias("apart")),
                "pairs",
            )
            # The closest pair of every component comes first: it joins most of them, which settles the other pairs.
            closest = written(
                pairs.withColumn("component", F.explode(F.array("low", "high")))
                .groupBy("component")
                .agg(F.min_by(F.struct("query", "member"), F.struct("apart", "query", "member")).alias("pair"))
                .select("pair.*")
                .distinct(),
                "closest",
            )
            links = links.union(search(closest))
            joined = connected_components(links)
            pairs = written(
                pairs.join(closest, ["query", "member"], "left_anti")
                .join(joined.selectExpr("node AS query", "component AS a"), "query", "left")
                .join(joined.selectExpr("node AS member", "component AS b"), "member", "left")
                .selectExpr("query", "member", "coalesce(a, query) AS low", "coalesce(b, member) AS high", "apart")
                .where("low != high"),
                "pairs",
            )
            links = links.union(search(pairs.select("query", "member")))
            joined = connected_components(links)
            break
        # Another star in every open block, around another set each time.
        stars = rest.groupBy("hub", "part").agg(
            F.min_by(F.struct("set_id", "n", "component", *PARITIES), F.xxhash64("component", F.lit(turn), "set_id")).alias("star")
        )
        pairs = (
            rest.alias("rest").join(stars, ["hub", "part"])
            .where("component != star.component")
            .where(_near("n", "star.n", percent))
            .where(_few_bits_apart("rest", "star", percent))
            .select(F.col("star.set_id").alias("query"), F.col("set_id").alias("member"))
            .distinct()
        )
        links = links.union(search(written(pairs, "pairs")))
        turn, before = turn + 1, total[1]

    smallest = (
        sets.join(joined, F.col("set_id") == F.col("node"), "left")
        .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    )
    lowest = smallest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = smallest.join(lowest, "component").select("set_id", "component_id")
    return profiles.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_id"
    )


def run_shingle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 90 percent."""
    return join_on_shingles(read_table(spark, data_dir, "documents"), width=3, percent=90)
