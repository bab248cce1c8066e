import gc
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lifelens.llm.packing import (
    OpenSequences,
    WordEncoder,
    best_fit,
    default_tokenizer,
    pack_documents,
    pack_pieces,
    sequences,
    tokenize,
)

TEXTS = [
    None, "", "   ", "Hello, World's END", "ünï cödé ΑΣΑΣ  Σ tail", "á ẹ́ x y", "日本語テキスト" * 40,
    "<|endoftext|> is ordinary text", "tab\tand\x1fcontrol", "word " * 9000, "x" * 3000, "it's we're 123 a1b2 --- ...",
]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    t = Tokenizer.from_file(default_tokenizer())
    t.encode_special_tokens = True
    return t


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    pieces = tokenize(docs, default_tokenizer())
    packed = pack_pieces(pieces).collect()
    ids, places = defaultdict(bytes), defaultdict(list)
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert row.start * 4 == len(ids[row.doc_id]) and row.ids_crc32 == zlib.crc32(row.ids)
        ids[row.doc_id] += bytes(row.ids)
        places[row.sequence_id].append((row.offset, row.length, bytes(row.ids)))
    for i, text in enumerate(TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids[i], "<u4").tolist() == want, text
    whole = {r.sequence_id: (r.length, bytes(r.ids)) for r in sequences(pack_pieces(pieces)).collect()}
    for sequence, parts in places.items():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
        assert whole[sequence] == (end, b"".join(p[2] for p in sorted(parts)))
    assert pack_documents(docs, default_tokenizer()).count() == len(packed)
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


class TaskOf:
    """Stands for a table and gives the function that its tasks would run."""

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        return run


def test_a_finished_task_keeps_no_words(spark, tokenizer):
    run = tokenize(TaskOf(), default_tokenizer())
    batch = pa.record_batch({"doc_id": pa.array(range(len(TEXTS))), "text": pa.array(TEXTS)})
    assert sum(found.num_rows for found in run(iter([batch]))) >= len(TEXTS)
    gc.collect()
    assert not [kept for kept in gc.get_objects() if type(kept) is WordEncoder]


def test_best_fit_equals_a_search_of_all_open_sequences():
    rng = np.random.default_rng(1)
    for capacity in (1, 7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 300)
        rooms, count = [], 0
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
                rooms.append(min(fits) - length)
            else:
                count += 1
                rooms.append(capacity - length)
        sequence, offset = best_fit(lengths, capacity)
        assert sequence.max() + 1 == count
        assert (offset + lengths).max() <= capacity


def test_tightest_room_is_found():
    tree = OpenSequences(10)
    for room in (3, 9, 5):
        tree.put(room, room)
    assert [tree.take(4), tree.take(4), tree.take(4), tree.take(1), tree.take(1)] == [(5, 5), (9, 9), None, (3, 3), None]
