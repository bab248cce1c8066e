import hashlib
import random

import numpy as np

from lifelens.llm.fingerprints import K, S, _syncmers, compare_with_neighbours, decoded, fingerprint, fingerprint_documents, likeness
from lifelens.llm.words import mix


def made_up_texts(count):
    rng = random.Random(4)
    words = [f"w{i}é" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30, 400))) for _ in range(count)]
    return [None, "", "a", "ab", "éé", "x" * 400_000, *texts, texts[0]]


def test_edited_texts_and_likeness_for_any_number_of_shards(spark):
    texts = made_up_texts(60)
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4)
    ordered = [(i, t or "") for i, t, _ in reversed(rows)]
    results = []
    for shard_rows in (1000, 7, 1):
        got = {r.doc_id: r for r in compare_with_neighbours(docs, shard_rows=shard_rows).collect()}
        assert len(got) == len(rows)
        for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
            cut = len(text) // 3
            edited = text[: len(text) - cut] + following[:cut]
            row = got[doc_id]
            assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
            if 300 < len(text) < 100_000 and len(following) > 300 and text != following:
                assert row.near_edited > 0.25 and row.near_next < 0.1
        results.append(sorted(map(tuple, got.values())))
    assert results[0] == results[1] == results[2]
    assert len({r[3] for r in results[0] if r[1] > 30}) == len(set(texts)) - 5


def test_repeated_ids_single_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(None, "n"), (None, None), (2, "b" * 50), (2, "b" * 50), (1, "a")]
    assert compare_with_neighbours(spark.createDataFrame(rows, schema), shard_rows=1).count() == 5
    one = compare_with_neighbours(spark.createDataFrame([(1, "abcdef")], schema)).first()
    assert one.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and one.near_next == 1
    assert compare_with_neighbours(spark.createDataFrame([], schema)).count() == 0
    prints = fingerprint_documents(spark.createDataFrame(rows, schema)).collect()
    assert len(prints) == 5 and len(decoded(prints[2].fingerprint)) == 1


def test_syncmers_have_their_least_part_at_an_edge():
    data = np.random.default_rng(1).integers(97, 101, 500).astype(np.uint8)
    value = lambda i: int(mix(np.array([int.from_bytes(data[i : i + S].tobytes(), "little")], np.uint64))[0])
    inner = [value(i) for i in range(len(data) - S + 1)]
    want = [i for i in range(len(data) - K + 1) if min(inner[i : i + K - S + 1]) in (inner[i], inner[i + K - S])]
    assert _syncmers(data)[1].tolist() == want


def test_moved_passages_keep_their_anchors():
    rng = random.Random(9)
    text = "".join(rng.choices("abcdefgh ", k=600_000)).encode()
    whole = fingerprint(text)
    assert likeness(whole, fingerprint(b"put before it " + text)) > 0.95
    assert likeness(whole, fingerprint(text[300_000:] + text[:300_000])) < 0.8
    assert likeness(whole, fingerprint(b"")) == 0
