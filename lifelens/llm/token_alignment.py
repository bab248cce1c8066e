"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Interval coalescing: all tokens of both tokenizers are sorted by where they
start, and a group ends where the next start reaches the greatest end so far.
Tokens of a group that overlap are linked.  How often each pair of ids is
linked in the whole corpus tells which counterparts are typical.

Neither tokenizer merges across a single space between two other characters,
so a text's alignment is that of its words in a row.  Each chunk of texts
encodes every distinct word once and keeps its texts as word numbers.  A chunk
then counts its pairs, Spark adds the counts up over all chunks, and each
chunk gets back the totals of its own pairs only.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.storage import written
from lifelens.sources.tables import read_table

# Code points of text in one chunk; a longer text is a chunk of its own.
CHUNK_CHARS = 8_000_000
# Words encoded in one call, and words aligned at a time.
_JOINED_WORDS, _ALIGNED_WORDS = 1000, 20_000
# Bytes of alignment text that a task hands to Spark at once, beyond the last document.
OUTPUT_BYTES = 8_000_000

# How sentence pieces write a space.
_SPACE_SIGN = "▁"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def align(
    starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group number of every A and B token, and the positions (in A, in B) of every overlapping pair.

    Intervals are half-open and not empty; each side is in order and doesn't
    overlap itself.  Groups are numbered from 0 in order.
    """
    starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((ends, starts))
    begins = np.ones(len(order), bool)
    begins[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order])[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(begins) - 1
    del starts, ends, order, begins
    # The B tokens that overlap an A token are a series: from the first to end after its start to the last to start before its end.
    first = np.searchsorted(ends_b, starts_a, "right")
    overlaps = np.maximum(np.searchsorted(starts_b, ends_a, "left") - first, 0)
    link_a = np.repeat(np.arange(len(starts_a)), overlaps)
    within = np.arange(len(link_a)) - np.repeat(np.cumsum(overlaps) - overlaps, overlaps)
    return group[: len(starts_a)], group[len(starts_a) :], link_a, first[link_a] + within


class TokenizerPair:
    """Both tokenizers, with the bytes that each id stands for."""

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, as U+0100 and on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = (b for b in range(256) if b not in printable)
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(byte_of[c] for c in token)
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE_SIGN, " ").encode())
        self.length_a = np.array([len(t) for t in self.bytes_a])
        self.length_b = np.array([len(t) for t in self.bytes_b])

    def encode(self, words: list[str]) -> tuple[list[int], list[np.ndarray]]:
        """Encode distinct words, each after a space, all in a row.

        Returns the places of the words in that row, and (A ids, A lengths, B
        ids, B lengths, word lengths), lengths in bytes.  A word whose bytes a
        tokenizer changes, such as B's own sign for a space, isn't in the row.
        """
        # Words that begin or end with white space, or hold that sign, don't mix with others.
        alone = [i for i, w in enumerate(words) if w[0].isspace() or w[-1].isspace() or _SPACE_SIGN in w]
        apart = set(alone)
        rest = [i for i in range(len(words)) if i not in apart]
        groups = [rest[i : i + _JOINED_WORDS] for i in range(0, len(rest), _JOINED_WORDS)] + [[i] for i in alone]
        row, ids_a, ids_b = [], [], []
        while groups:
            group = groups.pop()
            text = " ".join([words[i] for i in group])
            a = self.a.encode(" " + text, add_special_tokens=False).ids
            b, want = self.b.encode(text), b" " + text.encode("utf-8", "surrogatepass")
            if b"".join([self.bytes_a[t] for t in a]) == want == b"".join([self.bytes_b[t] for t in b]):
                row += group
                ids_a.append(np.array(a, np.int64))
                ids_b.append(np.array(b, np.int64))
            elif len(group) > 1:
                groups += [[i] for i in group]
        a, b = (np.concatenate([np.empty(0, np.int64), *ids]) for ids in (ids_a, ids_b))
        lengths = np.array([1 + len(words[i].encode()) for i in row], np.int64)
        return row, [a, self.length_a[a], b, self.length_b[b], lengths]


@lru_cache(1)
def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    """One pair for all tasks that a worker process runs."""
    return TokenizerPair(path_a, path_b)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, all their lowest bytes first and the highest, mostly zero, last: that compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


class AlignedWords:
    """The alignment of encoded words: their counts, and every link's pair of ids."""

    def __init__(self, a: np.ndarray, length_a: np.ndarray, b: np.ndarray, length_b: np.ndarray, lengths: np.ndarray) -> None:
        ends_a, ends_b, ends = np.cumsum(length_a), np.cumsum(length_b), np.cumsum(lengths)
        group_a, group_b, link_a, link_b = align(ends_a - length_a, ends_a, ends_b - length_b, ends_b)
        word_a, word_b, n = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b), len(lengths)
        last = np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
        counts = [word_a, word_b, word_a[last], word_a[link_a]]
        self.sizes = np.stack([np.bincount(words, minlength=n) for words in counts], 1)
        self.pairs, self.link_pair = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True)
        self.ids, self.groups = (a, b), (group_a, group_b)

    def texts(self) -> list[str]:
        """`a1,a2|b1;a3|b2,b3` of each word."""
        side, group = np.repeat([0, 1], [len(ids) for ids in self.ids]), np.concatenate(self.groups)
        order = np.lexsort((side, group))
        ids, side, group = np.concatenate(self.ids)[order], side[order], group[order]
        after = np.full(len(ids), 2)
        after[:-1] = np.where(group[1:] != group[:-1], 2, np.where(side[1:] != side[:-1], 1, 0))
        signs = [",", "|", ";"]
        groups = "".join([f"{i}{signs[s]}" for i, s in zip(ids.tolist(), after.tolist(), strict=True)]).split(";")
        ends = np.cumsum(self.sizes[:, 2]).tolist()
        return [";".join(groups[start:end]) for start, end in zip([0, *ends], ends, strict=False)]


def aligned_in_parts(a: np.ndarray, length_a: np.ndarray, b: np.ndarray, length_b: np.ndarray, lengths: np.ndarray) -> Iterator[AlignedWords]:
    """Align encoded words some thousands at a time, so that the arrays in use stay small."""
    ends_a, ends_b, ends = np.cumsum(length_a), np.cumsum(length_b), np.append(0, np.cumsum(lengths))
    for first in range(0, len(lengths), _ALIGNED_WORDS):
        last = min(first + _ALIGNED_WORDS, len(lengths))
        own_a, own_b = (slice(*np.searchsorted(side, ends[[first, last]], "right")) for side in (ends_a, ends_b))
        yield AlignedWords(a[own_a], length_a[own_a], b[own_b], length_b[own_b], lengths[first:last])


# A chunk has a row for each text (its words, by number) and one for the encoded words themselves.
_ENCODED = ["a", "length_a", "b", "length_b", "lengths"]
_CHUNK_SCHEMA = pa.schema(
    [("chunk", pa.int64()), ("doc_id", pa.int64()), ("words", pa.binary())]
    + [(name, pa.binary()) for name in _ENCODED]
    + [("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]
)
_CHUNK_TYPES = (
    "chunk long, doc_id long, words binary, "
    + "".join(f"{name} binary, " for name in _ENCODED)
    + "pairs array<long>, counts array<long>"
)


def _chunk(chunk: int, doc_ids: list, texts: list[str | None], tokenizers: TokenizerPair) -> pa.RecordBatch:
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    own = [np.array([numbers[word] for word in _BETWEEN_WORDS.split(text)] if text else [], np.int64) for text in texts]
    row, encoded = tokenizers.encode(list(numbers))
    place = np.full(len(numbers), -1)
    place[row] = np.arange(len(row))
    del numbers
    own = [place[words] for words in own]
    own = [words if (words >= 0).all() else words[:0] for words in own]
    uses = np.bincount(np.concatenate(own), minlength=len(row))
    pairs, counts, first = [np.empty(0, np.int64)], [np.empty(0)], 0
    for part in aligned_in_parts(*encoded):
        links = np.repeat(uses[first : first + len(part.sizes)], part.sizes[:, 3])
        first += len(part.sizes)
        pairs.append(part.pairs)
        counts.append(np.bincount(part.link_pair, links, len(part.pairs)))
    pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
    # Doubles hold these counts exactly.
    counts = np.bincount(place, np.concatenate(counts), len(pairs)).astype(np.int64)
    rows = len(texts)
    columns = [[chunk] * (rows + 1), [*doc_ids, None], [*map(_packed, own), None]]
    columns += [[None] * rows + [_packed(values)] for values in encoded]
    columns += [[None] * rows + [values] for values in (pairs, counts)]
    arrays = [pa.array(c, kind) for c, kind in zip(columns, _CHUNK_SCHEMA.types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=_CHUNK_SCHEMA)


def _chunks(docs: DataFrame, path_a: str, path_b: str, chunk_chars: int) -> DataFrame:
    """Texts as word numbers, and the encoded words with their pairs, chunk by chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(path_a, path_b)
        chunk = TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                if texts and size + len(text or "") > chunk_chars:
                    yield _chunk(chunk, doc_ids, texts, tokenizers)
                    chunk, doc_ids, texts, size = chunk + 1, [], [], 0
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
        if texts:
            yield _chunk(chunk, doc_ids, texts, tokenizers)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _CHUNK_TYPES)


_ALIGNED_TYPES = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _documents(chunk: pa.Table, counted: pa.Table) -> Iterator[pa.RecordBatch]:
    """The alignment of every text of a chunk, from its words and the corpus counts of its pairs."""
    # This worker may have encoded chunks before; it needs no tokenizers any more.
    tokenizer_pair.cache_clear()
    is_text = chunk["words"].is_valid()
    shared = chunk.filter(pa.compute.invert(is_text)).select(_ENCODED).to_pylist()[0]
    order = np.argsort(counted["pair"].to_numpy())
    pairs = counted["pair"].to_numpy()[order]
    judged = np.stack([counted["best"].to_numpy()[order], counted["total"].to_numpy()[order]], 1)
    texts, of_word = [], [np.empty((0, 6), np.int64)]
    for part in aligned_in_parts(*(_unpacked(shared[name]) for name in _ENCODED)):
        sums = np.zeros((len(part.link_pair) + 1, 2), np.int64)
        np.cumsum(judged[np.searchsorted(pairs, part.pairs)][part.link_pair], axis=0, out=sums[1:])
        ends = np.append(0, np.cumsum(part.sizes[:, 3]))
        of_word.append(np.hstack([part.sizes, np.diff(sums[ends], axis=0)]))
        texts += part.texts()
    of_word = np.concatenate(of_word)
    names = [field.split()[0] for field in _ALIGNED_TYPES.split(", ")]
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        arrays = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.string())]
        return pa.RecordBatch.from_arrays(arrays, names)

    for doc_id, words in zip(*(chunk.filter(is_text)[c].to_pylist() for c in ("doc_id", "words")), strict=True):
        own = _unpacked(words)
        groups = ";".join([texts[w] for w in own.tolist()])
        rows.append((doc_id, *of_word[own].sum(axis=0).tolist(), groups))
        size += len(groups)
        if size > OUTPUT_BYTES:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, *, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Per document: how tokenizer A (byte-level BPE) and B (sentence pieces) cut a space and the text.

    groups reads `a1,a2|b1;a3|b2,b3`: the ids of A and of B in each shortest
    stretch of bytes that both cut alike.  n_links counts overlapping pairs of
    tokens.  The count of a pair of ids is its number of links in the whole
    corpus: count_sum adds it up over the document's links, and n_best is how
    many of them have the highest count that their B id has with any A id.

    A text that is null, empty, or whose bytes a tokenizer doesn't keep has
    zeros and no groups.  Special tokens in a text are plain text.  Repeated
    rows count each, and other columns are ignored.
    """
    chunks = written(_chunks(docs, path_a, path_b, chunk_chars), "alignment")
    pairs = chunks.where("pairs IS NOT NULL").select(
        F.col("chunk").alias("of_chunk"), F.inline(F.arrays_zip("pairs", "counts")).alias("pair", "n")
    )
    totals = written(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts")
    of_b = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    # At most one row for each entry of B's vocabulary.
    highest = F.broadcast(totals.groupBy(of_b).agg(F.max("total").alias("highest")))
    judged = totals.withColumn("b", of_b).join(highest, "b").select(
        "pair", "total", ((F.col("total") == F.col("highest")) & (F.col("total") > 0)).cast("long").alias("best")
    )
    counted = pairs.select("of_chunk", "pair").join(judged, "pair").select("of_chunk", "pair", "total", "best")

    def run(chunk: pa.Table, own: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_documents(chunk, own)))

    texts = chunks.drop("pairs", "counts")
    return texts.groupBy("chunk").cogroup(counted.groupBy("of_chunk")).applyInArrow(run, _ALIGNED_TYPES)


def run_align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer over all documents; groups are given by their digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(
        read_table(spark, data_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")
