import os
import random

import pytest

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "te") for b in ("ra", "mi", "no", "sa", "vu", "pe")]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    # Made-up documents: 0-19 clean, then one for each stage to act on.
    rows = [(i, text(120), "aa", "s", 0) for i in range(20)]
    passage = text(30)
    rows += [
        (20, "123 456", "aa", "s", 0),
        (21, None, None, "s", 0),
        (22, rows[3][1] + " end", "aa", "s", 0),
        (23, f"{text(40)} {passage} {text(40)}", "aa", "s", 0),
        (24, f"{text(60)} write to some.one@example.com now", None, None, None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    gone = {"language_id": {20, 21}, "near_duplicates": {22}, "benchmark_decontamination": {23}, "personal_data": set()}
    left = {r[0] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        left -= gone[name]
        assert sorted(docs.columns) == sorted(schema.replace(",", "").split()[::2])
        assert {r.doc_id for r in docs.select("doc_id").collect()} == left, name
    masked = docs.where("doc_id = 24").first()
    assert masked.text.endswith("write to <EMAIL> now") and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == left


def test_unlabelled_documents_stay(spark, tmp_path):
    rows = [(1, "plain words", None), (2, "123 456", None), (3, None, None), (4, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4}


def test_only_missing_labels_are_predicted(spark, tmp_path):
    # Made-up texts in two alphabets.
    rows = [(i, ("слово " if i % 2 else "word ") * 20, None if i > 90 else ("ru", "en")[i % 2 == 0], i) for i in range(100)]
    docs = spark.createDataFrame([*rows, (None, "word word word", "xx", 0)], "doc_id long, text string, lang string, doc int")
    got = corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {
        **{i: (text, ("ru", "en")[i % 2 == 0], i) for i, text, _, _ in rows}, None: ("word word word", "xx", 0)
    }
