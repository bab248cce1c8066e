import os
from collections import Counter

import numpy as np
import pytest

from lifelens.llm.token_alignment import align, align_tokenizers, run_align_tokenizers, tokenizer_pair

TEXTS = [
    None, "", " ", "a", "Hello, World's END", "two  spaces and a tail ", "  lead", "tab\tx\n\n y z 　w", "日本語 テキスト" * 30,
    "<|endoftext|> and </s> are ordinary <0x41>", "its own sign ▁ for a space", "ünï cödé é ẹ́ 😀 x", "word " * 3000, "x" * 2000,
    "Hello, World's END", "it's we're 123 a1b2 --- ...", "\x00\x1f \x1c x",
]


@pytest.fixture(scope="module")
def paths():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts, paths):
    """Whole texts, byte by byte and link by link."""
    pair = tokenizer_pair(*paths)
    parsed = []
    for text in texts:
        groups, links = [], []
        if text:
            a = pair.a.encode(" " + text, add_special_tokens=False).ids
            b = pair.b.encode(text)
            joined = [b"".join(table[i] for i in ids) for table, ids in ((pair.bytes_a, a), (pair.bytes_b, b))]
            if joined == [(" " + text).encode()] * 2:
                spans = []
                for table, ids in ((pair.bytes_a, a), (pair.bytes_b, b)):
                    ends = np.cumsum([len(table[i]) for i in ids]).tolist()
                    spans.append(list(zip(ids, [0, *ends[:-1]], ends)))
                cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
                for lo, hi in zip([0, *cuts[:-1]], cuts):
                    own = [[t for t in side if lo <= t[1] < hi] for side in spans]
                    groups.append("|".join(",".join(str(t[0]) for t in side) for side in own))
                    links += [(x[0], y[0]) for x in own[0] for y in own[1] if x[1] < y[2] and y[1] < x[2]]
                parsed.append((len(a), len(b), groups, links))
                continue
        parsed.append((0, 0, groups, links))
    counts = Counter(link for *_, links in parsed for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for n_a, n_b, groups, links in parsed
    ]


@pytest.mark.parametrize("chunk_chars", [1, 100, 10_000_000])
def test_words_align_like_whole_texts_in_chunks_of_any_size(spark, paths, chunk_chars):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "a", 1)], "doc_id long, text string, chunk int")
    want = dict(zip([*range(len(TEXTS)), None], _plain([*TEXTS, "a"], paths)))
    got = align_tokenizers(docs, *paths, chunk_chars=chunk_chars).collect()
    assert len(got) == len(want)
    for doc_id, *row in got:
        assert tuple(row) == want[doc_id], TEXTS[doc_id or 3]


def test_no_documents(spark, paths):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_groups_end_where_both_sides_do():
    # Gaps on one side and between groups.
    group_a, group_b, link_a, link_b = align(
        np.array([0, 2, 7]), np.array([2, 5, 8]), np.array([1, 3, 5, 9]), np.array([3, 5, 6, 10])
    )
    assert group_a.tolist() == [0, 0, 2] and group_b.tolist() == [0, 0, 1, 3]
    assert list(zip(link_a.tolist(), link_b.tolist())) == [(0, 0), (1, 0), (1, 1)]


def test_digest_of_the_documents_table(spark, paths, tmp_path):
    import hashlib

    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.groups_sha256 for r in run_align_tokenizers(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(_plain(["some text"], paths)[0][-1].encode()).hexdigest(), 2: ""}
