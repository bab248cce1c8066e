import random
import re

import numpy as np
import pytest

from lifelens.llm import shingle_join
from lifelens.llm.shingle_join import join_on_shingles, levels, t_occurrence


def sets_of(texts, width):
    out = []
    for text in texts:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        count = max(len(words) - width + 1, 1 if words else 0)
        out.append({tuple(words[i : i + width]) for i in range(count)})
    return out


def expected(rows, width, percent):
    """All pairs, then labels spread until nothing changes."""
    sets = sets_of([text for _, text in rows], width)
    label = {i: i for i, _ in rows}
    pairs = [
        (rows[x][0], rows[y][0])
        for x in range(len(rows))
        for y in range(x)
        if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(s), label[i]) for (i, _), s in zip(rows, sets, strict=True)}


def edited_copies():
    """Made-up texts: bases, copies with a few changed words, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One  two", "ünï cödé", "x" * 5000, "x" * 4999 + "y"]
    for size in (4, 9, 12, 25, 60, 200, 700):
        base = rng.choices(vocabulary, k=size)
        for copy in range(12):
            words = list(base)
            for _ in range(copy * size // 150 + copy % 2):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        texts.append(passage + " " + " ".join(rng.choices(vocabulary, k=size // 2)))
    # Long texts, cut into several parts: copies around the threshold, and others that only share half their words.
    for size in (640, 760, 1500, 3100):
        base = rng.choices(range(10**6), k=size)
        for changes in (0, 1, size // 100, size // 45, size // 28, size // 20):
            words = list(base)
            for at in rng.sample(range(size), changes):
                words[at] = "new"
            texts.append(" ".join(map(str, words[: size - changes])))
        texts.append(" ".join(map(str, base[: size // 2] + rng.choices(range(10**6), k=size // 2))))
    rng.shuffle(texts)
    return [(i * 7 + 3, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, width, percent):
    rows = edited_copies()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, token string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_on_shingles(docs, width=width, percent=percent).collect()}
    assert got == expected(rows, width, percent)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert join_on_shingles(docs).count() == 0
    docs = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (9, "A b c")], "doc_id long, text string")
    assert [(r.doc_id, r.component_id) for r in join_on_shingles(docs).orderBy("doc_id").collect()] == [(4, 4), (4, 4), (9, 4)]


def test_search_finds_exactly_the_sets_with_enough_in_common():
    rng = np.random.default_rng(3)
    for _ in range(200):
        query = np.unique(rng.integers(0, 60, rng.integers(1, 40))).astype(np.uint64)
        sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))).astype(np.uint64) for _ in range(rng.integers(1, 9))]
        needed = rng.integers(1, 12, len(sets))
        common = [len(np.intersect1d(query, s)) for s in sets]
        assert t_occurrence(query, sets, needed).tolist() == [c >= n for c, n in zip(common, needed, strict=True)]


def test_near_copies_under_a_shared_or_missing_id(spark):
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    rows = [(5, "quite another text " * 4), (5, text), (7, near), (None, " ".join(["first", *words[1:]]))]
    found = join_on_shingles(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=90).collect()
    classes = sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in found)
    assert classes == [(False, 5, 5), (False, 5, 5), (False, 7, 5), (True, 0, 5)]


@pytest.mark.parametrize("percent", [80, 90, 100])
def test_sets_that_can_link_are_cut_alike(percent):
    for large in range(1, 6000):
        for small in range(-(-percent * large // 100), large + 1, 50):
            assert levels(small, percent)[-1] in levels(large, percent)


def test_near_copies_meet_in_few_blocks_however_many_shingles_they_share(spark, monkeypatch):
    rng, rows = random.Random(8), {}
    # Made-up texts: copies of one text with so many changed words that most of them just miss the threshold.
    base = [f"w{i}" for i in range(250)]
    texts = []
    for copy in range(40):
        words = list(base)
        for at in rng.sample(range(250), 4 + copy % 5):
            words[at] = f"new{copy}"
        texts.append((copy, " ".join(words)))

    def counted(df, name, write=shingle_join.written):
        out = write(df, name)
        rows[name] = max(rows.get(name, 0), out.count())
        return out

    monkeypatch.setattr(shingle_join, "written", counted)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_on_shingles(docs, width=3, percent=90).collect()}
    assert got == expected(texts, 3, 90)
    assert rows["blocks"] <= 5 * len(texts)
