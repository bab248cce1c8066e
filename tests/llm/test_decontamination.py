import random
import re
from collections import Counter

import numpy as np

from lifelens.llm.decontamination import RADIUS, Items, find_passages


def counts(words, width=5):
    return Counter(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1))))


def brute(docs, items, percent=80):
    """Every window of the item's length in every document."""
    best = {}
    for doc, text in docs:
        words = re.findall(r"\w+", (text or "").lower())
        for item, passage in items:
            wanted = re.findall(r"\w+", (passage or "").lower())
            if not words or not wanted or (len(wanted) < 5 and len(words) != len(wanted)):
                continue
            b = counts(wanted)
            for start in range(max(len(words) - len(wanted), 0) + 1):
                a = counts(words[start : start + len(wanted)])
                common = (a & b).total()
                score = common / (a.total() + b.total() - common)
                if 100 * score >= percent - 1e-9:
                    best[doc, item] = max(best.get((doc, item), 0), score)
    return best


def test_passages_equal_a_search_of_all_windows(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(200)] + ["é", "Über", "日本"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.randrange(15, 60))) for i in range(30)] + [(30, None), (31, ""), (32, "One two"), (33, text(12)), (34, "same " * 30)]
    items.append((35, items[0][1]))
    docs = [(0, None), (1, ""), (2, "one, TWO!"), (3, "one two three"), (4, "same " * 500), (5, text(9000))]
    for i, (_, passage) in enumerate(items[:30]):
        words = passage.split()
        for _ in range(i % 4):
            words[rng.choice([0, 1, -1, -2, len(words) // 2])] = "changed"
        docs.append((10 + i, f"{text(rng.randrange(0, 80))} {', '.join(words).upper()}. {text(rng.randrange(0, 80))}"))
        docs.append((50 + i, text(100)))
    schema = "{} long, text string, similarity int"
    left = spark.createDataFrame([(*d, 1) for d in docs], schema.format("doc_id")).repartition(3)
    right = spark.createDataFrame([(*i, 1) for i in items], schema.format("item_id"))
    got = {(r.doc_id, r.item_id): r.similarity for r in find_passages(left, right).collect()}
    want = brute(docs, items)
    assert {k: round(v, 9) for k, v in got.items()} == {k: round(v, 9) for k, v in want.items()}
    assert len(want) > 15 and not any(50 <= d < 80 for d, _ in want)
    assert find_passages(left.limit(0), right).count() == 0 and find_passages(left, right.limit(0)).count() == 0


def test_blocks_find_every_fingerprint_within_the_radius():
    rng = np.random.default_rng(2)
    index = Items([" ".join(map(str, rng.integers(0, 999, 30))) for _ in range(300)], 5)
    for _ in range(300):
        value = index.prints[int(rng.integers(300))]
        for bit in rng.choice(64, RADIUS, replace=False).tolist():
            value ^= 1 << bit
        assert sorted(index.near(value)) == [i for i, p in enumerate(index.prints) if (p ^ value).bit_count() <= RADIUS]
