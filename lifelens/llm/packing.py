"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces only where they exceed a sequence.  Pieces are
dealt to groups of a few thousand, and each group is packed best-fit
decreasing: longest piece first, each into the fullest sequence with room.  A
group wastes at most its last, partly filled sequences, so the total stays
within a fraction of a percent of packing everything in one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.memory import returns_memory
from lifelens.llm.storage import written
from lifelens.llm.words import WHITE_SPACE, chunks, word_hashes
from lifelens.sources.tables import read_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CAPACITY = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 10_000
# Bounds of what a task remembers about words.
_TABLE_BITS, _TABLE_IDS = 20, 4_000_000
_KNOWN_PARTS, _KNOWN_BYTES = 150_000, 64


class OpenSequences:
    """Open sequences by remaining room, under a segment tree of the rooms in use.

    Finding the least sufficient room takes a number of steps logarithmic in
    the capacity, however many sequences are open.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, step: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += step
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        if not self.bins[room]:
            self._add(room, 1)
        self.bins[room].append(sequence)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the tightest open sequence with room for `length`."""
        node = length + self.leaves
        if not self.used[node]:
            # Up to the first ancestor with used rooms on its right, then down along the left.
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.bins[room].pop()
        if not self.bins[room]:
            self._add(room, -1)
        return room, sequence


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first into the tightest sequence with room."""
    open_sequences, opened = OpenSequences(capacity), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_sequences.take(length)
        if found is None:
            found = capacity, opened
            opened += 1
        room, sequence[i] = found
        offset[i] = capacity - room
        if room > length:
            open_sequences.put(room - length, found[1])
    return sequence, offset


def pack_pieces(pieces: DataFrame, *, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to `capacity` tokens (column length).

    Pieces fill a sequence without gaps or overlaps.  Equal lengths are packed
    in no particular order; repeated rows are packed each; an empty table
    stays empty.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        group = rows["pack_group"][0].as_py()
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        out = rows.drop(["pack_group"])
        out = out.append_column("sequence_id", pa.array(sequence + (group << 32)))
        yield from out.append_column("offset", pa.array(offset)).to_batches()

    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "pack_group")]
    schema = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    # Every group takes its share of the whole range of lengths.
    dealt = pieces.select(*kept, F.expr(f"pmod(xxhash64(doc_id, piece), {groups})").alias("pack_group"))
    return dealt.groupBy("pack_group").applyInArrow(pack, schema)


@lru_cache(1)
def word_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer for all tasks that a worker process runs, and which of its ids end a word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    return tokenizer, ends_word


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    The tokenizer lower-cases, drops white space and never merges across it,
    nor between a letter and a full stop or comma, so a text's ids are those
    of its words and their final punctuation in order.  What it remembers about
    words goes with it: workers outlive their tasks, and later jobs need the room.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer, self.ends_word = word_tokenizer(path)
        self.parts: dict[bytes, bytes] = {}
        # A word's hash names its slot; the slot has its ids' place in the pool.
        self.keys = np.zeros(1 << _TABLE_BITS, np.uint64)
        self.first = np.zeros(1 << _TABLE_BITS, np.int64)
        self.count = np.zeros(1 << _TABLE_BITS, np.int64)
        self.pool, self.used = np.empty(1 << 16, "<u4"), 0

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word.  Words of letters alone share one call, each ending with the next end-of-word token."""
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = [i for i, t in enumerate(texts) if t.isalpha()]
        out = {}
        if plain:
            joined = self.tokenizer.encode_batch_fast([" ".join(texts[i] for i in plain)], add_special_tokens=False)[0]
            ids = np.array(joined.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(plain):
                whole = ids.tobytes()
                bounds = [0, *(4 * ends).tolist()]
                out = {words[i]: whole[a:b] for i, a, b in zip(plain, bounds[:-1], bounds[1:], strict=True)}
        others = [i for i, w in enumerate(words) if w not in out]
        found = self.tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)
        return out | {words[i]: np.array(e.ids, "<u4").tobytes() for i, e in zip(others, found, strict=True)}

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Ids of words not in the table, from their parts: a word and its final punctuation."""
        if len(self.parts) > _KNOWN_PARTS:
            self.parts.clear()
        split = []
        for word in words:
            core = word.rstrip(b".,;:!?")
            split.append((core, word[len(core) :]) if core != word and core[-1:].isalnum() else (word,))
        new = self._encode(list(set(chain.from_iterable(split)).difference(self.parts)))
        known = self.parts
        known.update(new)
        out = [b"".join([known[p] for p in own]) for own in split]
        for part in new:
            if len(part) > _KNOWN_BYTES:
                del known[part]
        return out

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts data[offsets[i]:offsets[i+1]] in one array, and where each text's begin."""
        hashes, bounds, starts, lengths = word_hashes(data, offsets, WHITE_SPACE)
        if self.used > _TABLE_IDS:
            self.used = 0
            self.keys[:] = 0
        slot = hashes >> np.uint64(64 - _TABLE_BITS)
        first, count = self.first[slot], self.count[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            new, at, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[at]
            folded = data.tobytes().lower()
            words = [folded[a : a + n] for a, n in zip(starts[at].tolist(), lengths[at].tolist(), strict=True)]
            found = self._learn(words)
            sizes = np.array([len(f) // 4 for f in found])
            places = self.used + np.cumsum(sizes) - sizes
            end = self.used + int(sizes.sum())
            if end > len(self.pool):
                self.pool = np.concatenate([self.pool, np.empty(max(end, len(self.pool)), "<u4")])
            self.pool[self.used : end] = np.frombuffer(b"".join(found), "<u4")
            self.used = end
            first[missing], count[missing] = places[which], sizes[which]
            slot = new >> np.uint64(64 - _TABLE_BITS)
            self.keys[slot], self.first[slot], self.count[slot] = new, places, sizes
            # Of several new words in one slot, the last stays.
            kept = self.keys[slot] == new
            self.first[slot[kept]], self.count[slot[kept]] = places[kept], sizes[kept]
        before = np.append(0, np.cumsum(count))
        ids = self.pool[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        return ids, before[bounds]


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32 and, if wanted, ids (binary).

    A document is its token ids followed by `end_id`, so a null or empty text
    is one piece of length 1.  Only documents longer than `capacity` are cut.
    The ids are little-endian unsigned 32-bit numbers.  Other columns are
    ignored and repeated rows stay repeated.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    end = np.array([end_id], "<u4").tobytes()

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(tokenizer_path)
        for batch in batches:
            for row, data, offsets in chunks(batch.column(1)):
                columns: list[list] = [[] for _ in names]
                ids, bounds = words.ids(data, offsets)
                whole = ids.tobytes()
                bounds = (4 * bounds).tolist()
                for doc_id, a, b in zip(batch.column(0).slice(row, len(offsets) - 1).to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    own = whole[a:b] + end
                    for piece, start in enumerate(range(0, len(own), 4 * capacity)):
                        part = own[start : start + 4 * capacity]
                        values = (doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), part)
                        for column, value in zip(columns, values, strict=False):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and ids (binary), from pieces that carry ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.expr("aggregate(parts, X'', (a, p) -> concat(a, p.ids))").alias("ids")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, *, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, without the ids themselves."""
    pieces = written(tokenize(docs, tokenizer_path, capacity=capacity, with_ids=False), "pieces")
    return pack_pieces(pieces, capacity=capacity)


def default_tokenizer() -> str:
    """The word-level tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_pack_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of at most 4096 tokens as best-fit decreasing finds."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())
