"""Vectorised hashing of words and word shingles over batches of whole texts.

All hashes are 64-bit and depend on the words alone, so they agree between
tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 1 << 18
_GOLDEN = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LONG = 256
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Alphabet:
    """Which bytes separate words; A-Z counts as a-z, every other byte as itself."""

    def __init__(self, separators: bytes) -> None:
        codes = np.arange(256)
        folded = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
        self.folded = np.where(np.isin(codes, list(separators)), 32, folded).astype(np.uint8).tobytes()


WHITE_SPACE = Alphabet(b" \t\n\x0b\x0c\r")
PUNCTUATION = Alphabet(bytes(c for c in range(128) if not chr(c).isalnum()))


class Words(NamedTuple):
    """All words of several texts: text i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def word_hashes(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """The words of the texts data[offsets[i]:offsets[i+1]]."""
    folded = np.frombuffer(data.tobytes().translate(alphabet.folded) + b" " * 8, np.uint8)
    word = folded != 32
    start = word.copy()
    start[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    edges = offsets[:-1]
    start[edges] = word[edges]
    last[edges[edges > 0] - 1] = word[edges[edges > 0] - 1]
    starts = np.flatnonzero(start)
    bounds = np.searchsorted(starts, offsets)
    lengths = np.flatnonzero(last) - starts + 1
    # Eight bytes of every word at a time; few words need a third round.
    eight = np.ndarray((len(folded) - 7,), np.uint64, folded, strides=(1,))
    hashes = lengths.astype(np.uint64) * np.uint64(_GOLDEN) + (eight[starts] & _KEEP[np.minimum(lengths, 8)])
    at, done = np.flatnonzero(lengths > 8), 8
    while len(at := at[lengths[at] <= _LONG]):
        block = eight[starts[at] + done] & _KEEP[np.minimum(lengths[at] - done, 8)]
        hashes[at] = mix(hashes[at]) + block
        done += 8
        at = at[lengths[at] > done]
    hashes = mix(hashes)
    for i in np.flatnonzero(lengths > _LONG):
        hashes[i] = xxhash.xxh3_64_intdigest(folded[starts[i] : starts[i] + lengths[i]])
    return Words(hashes, bounds, starts, lengths)


def combine(words: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    out = np.zeros(words.shape[0], np.uint64)
    for k in range(words.shape[1]):
        out = out * np.uint64(_GOLDEN) + words[:, k]
    return mix(out)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of about `limit` bytes: first row, bytes and text offsets.  Nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_sequences(column: pa.Array, alphabet: Alphabet) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for _, data, offsets in chunks(column):
        words, bounds, *_ = word_hashes(data, offsets, alphabet)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield words[a:b]


def shingle_sets(column: pa.Array, width: int, alphabet: Alphabet = WHITE_SPACE) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of `width` words of each text; a shorter text is one shingle, an empty one none."""
    for _, data, offsets in chunks(column):
        words, bounds, *_ = word_hashes(data, offsets, alphabet)
        windows = np.lib.stride_tricks.sliding_window_view(words, width) if len(words) >= width else None
        shingles = combine(windows) if windows is not None else words
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                found = np.sort(shingles[a : b - width + 1])
                fresh = np.empty(len(found), bool)
                fresh[0] = True
                np.not_equal(found[1:], found[:-1], out=fresh[1:])
                yield found[fresh]
            elif b > a:
                yield combine(words[None, a:b])
            else:
                yield words[:0]
