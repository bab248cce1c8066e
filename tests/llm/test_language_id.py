import random
import zlib

import numpy as np

from lifelens.llm.language_id import Predictor, _responses, fit, held_out, predict, train

# Made-up languages: words from syllables of their own.
SYLLABLES = {"aa": ["ba", "do", "ki", "lu"], "bb": ["šte", "rov", "nej", "ký"], "cc": ["ing", "tion", "the", "ba"]}


def made_up(count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        word = lambda lang=lang: "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
        rows.append((i, " ".join(word() for _ in range(rng.randrange(5, 300))), lang))
    return rows


def test_unseen_texts_are_recognised(spark):
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !?", "bb"), (1003, "ba do ki", None), (1004, "日本語", None)]
    docs = spark.createDataFrame([(*r, "x") for r in made_up(600, 1) + odd], "doc_id long, text string, lang string, score string")
    model = fit(docs.where(~held_out()))
    truth = {i: lang for i, _, lang in made_up(600, 1)}
    got = {r.doc_id: r for r in predict(docs, model).collect()}
    assert len(got) == 605 and all(0 <= r.score <= 1 for r in got.values())
    unseen = [i for i in truth if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(got[i].lang_pred == truth[i] for i in unseen) >= 0.97 * len(unseen)
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003].lang_pred == "aa" and got[1004].lang_pred in SYLLABLES


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert fit(docs) is None and predict(docs, None).first().lang_pred == "und"
    rows = made_up(60, 2)
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert predict(docs.limit(0), model).count() == 0


def test_prediction_tables_equal_the_network():
    data = np.random.default_rng(0).integers(97, 123, (40, 9)).astype(np.uint8)
    model = train(data, np.arange(9) % 2, ["x", "y"], epochs=2)
    pooled = np.concatenate([_responses(model, data, w).max(axis=0) for w in model.tables], axis=1)
    scores = np.maximum(pooled + model.bias, 0) @ model.weights + model.offsets
    want = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    assert np.allclose(Predictor(model).window_scores(data), want, atol=1e-5)
