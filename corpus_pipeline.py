"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on everything its
predecessor kept.  `run` writes every stage's result to the shared folder of
`spark.checkpoint.dir` before the next one starts, so a lost executor never
sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifelens.llm import decontamination, language_id, packing, personal_data, shingle_join
from lifelens.llm.storage import written
from lifelens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that can't have a language, those with no text or no letter, and label the unlabelled ones.

    Which language is predicted, and how surely, rejects nothing.  Without any
    labelled text there is no prediction, and the same documents go.
    """
    return language_id.with_language(docs, language_id.fit(docs))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rejected ids.

    The ids are written first: Spark then knows their size, and a short list
    goes to the documents instead of all texts being shuffled to it.  Rows
    without an id stay.
    """
    return docs.join(written(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, shingle_join.join_on_shingles(docs).where("doc_id != component_id"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return _without(docs, decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; n_chars follows the new text."""
    return personal_data.mask_personal_data(docs).selectExpr(
        *("CAST(length(text) AS BIGINT) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, over the documents of the data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
