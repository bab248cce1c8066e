"""Language identification with a small convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows of a
text; the greatest response of each filter feeds a softmax over the languages.
Because inputs are single bytes, a filter's response is a sum of table
entries, which makes prediction a few look-ups per byte.  The network is
trained in NumPy on a bounded sample of labelled texts and predicts every
window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.memory import returns_memory
from lifelens.llm.words import chunks
from lifelens.sources.tables import read_table

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
# Training texts per language, windows of each, and passes over them.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT, EPOCHS = 400, 3, 12
UNDETERMINED = "und"

# A-Z count as a-z; digits, punctuation and control characters carry no language and become spaces.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint8)


@dataclass
class Model:
    languages: list[str]
    # For each width, one (256, FILTERS) table for each byte of a filter.
    tables: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts as columns of folded bytes, padded with spaces, and the text of each."""
    lengths = np.diff(offsets)
    counts = -(-lengths // size)
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[text] + number * size
    at = start[None, :] + np.arange(size)[:, None]
    inside = at < offsets[text + 1]
    return np.where(inside, _FOLD[data[np.minimum(at, max(len(data) - 1, 0))]], np.uint8(32)), text


def _responses(model: Model, data: np.ndarray, width: int) -> np.ndarray:
    """(places, windows, filters) responses of the filters of one width."""
    places = len(data) - width + 1
    return sum(model.tables[width][k][data[k : k + places]] for k in range(width))


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(data: np.ndarray, labels: np.ndarray, languages: list[str], *, epochs: int = EPOCHS, seed: int = 0) -> Model:
    """Fit the network to windows (bytes down the columns) by Adam on the cross-entropy."""
    rng = np.random.default_rng(seed)
    model = Model(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(FILTERS * len(WIDTHS), np.float32),
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    params = [*model.tables.values(), model.bias, model.weights, model.offsets]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(data.shape[1])
        for batch in np.array_split(order, max(1, len(order) // 64)):
            part, count = data[:, batch], len(batch)
            pooled, places = [], []
            for width in WIDTHS:
                responses = _responses(model, part, width)
                places.append(responses.argmax(axis=0))
                pooled.append(np.take_along_axis(responses, places[-1][None], axis=0)[0])
            raw = np.concatenate(pooled, axis=1) + model.bias
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ model.weights + model.offsets)
            error[np.arange(count), labels[batch]] -= 1
            error /= count
            back = (error @ model.weights.T) * (raw > 0)
            gradients = []
            for i, width in enumerate(WIDTHS):
                # Only the place of the greatest response moves a filter.
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                gradient = np.zeros_like(model.tables[width])
                for k in range(width):
                    byte = part[places[i] + k, np.arange(count)[:, None]]
                    np.add.at(gradient[k], (byte, np.arange(FILTERS)[None, :]), own)
                gradients.append(gradient)
            gradients += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            rate = 0.02 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for param, gradient, (first, second) in zip(params, gradients, moments, strict=True):
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient**2 - second)
                param -= rate * first / (np.sqrt(second) + 1e-7)
    return model


class Predictor:
    """The network with its filters laid out as two tables over byte pairs."""

    def __init__(self, model: Model) -> None:
        two, three, four = (model.tables[w] for w in WIDTHS)
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(1 << 16, FILTERS)
        self.front = np.concatenate([pair(t[0], t[1]) for t in (two, three, four)], axis=1)
        self.back = np.concatenate([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])], axis=1)
        self.model = model

    def window_scores(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        pairs = (data[:-1].astype(np.int32) << 8) | data[1:]
        # The last places have no room for the wider filters.
        best = np.full((data.shape[1], 3 * FILTERS), -np.inf, np.float32)
        for place in range(len(pairs) - 2):
            found = self.front.take(pairs[place], axis=0)
            found[:, FILTERS:] += self.back.take(pairs[place + 2], axis=0)
            np.maximum(best, found, out=best)
        end = len(pairs) - 2
        for place in (end, end + 1):
            found = self.front.take(pairs[place], axis=0)[:, : 2 * FILTERS if place == end else FILTERS]
            if place == end:
                found[:, FILTERS:] += self.back.take(data[-1].astype(np.int32) << 8, axis=0)[:, :FILTERS]
            np.maximum(best[:, : found.shape[1]], found, out=best[:, : found.shape[1]])
        hidden = np.maximum(best + self.model.bias, 0)
        return _softmax(hidden @ self.model.weights + self.model.offsets)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Language probabilities of each text: the mean over its windows, weighed by their letters."""
        total = np.zeros((len(offsets) - 1, len(self.model.languages)))
        cut, text = windows(data, offsets)
        for i in range(0, len(text), 2048):
            part = cut[:, i : i + 2048]
            letters = (part != 32).sum(axis=0)[:, None]
            np.add.at(total, text[i : i + 2048], self.window_scores(part) * letters)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, chosen by the checksum of doc_id, is kept from training."""
    return F.coalesce(F.expr(f"crc32(CAST(CAST({doc_id} AS STRING) AS BINARY)) % 3 = 1"), F.lit(False))


def fit(docs: DataFrame, *, texts: int = TEXTS_PER_LANGUAGE, seed: int = 0) -> Model | None:
    """Train on at most about `texts` labelled texts of each language (columns doc_id, text, lang).

    The texts are drawn by a hash of doc_id, and WINDOWS_PER_TEXT windows of
    each by place, from its whole length.  Rows without a label, text or
    letter don't count.  Without any labelled text there is no model.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    below = F.lit(0)
    for language, count in counts.items():
        below = F.when(F.col("lang") == language, int(min(1.0, texts / count) * 1_000_000)).otherwise(below)
    drawn = labelled.where(F.expr("pmod(xxhash64(doc_id, 7), 1000000)") < below)
    step = F.expr(f"greatest(length(text) - {WINDOW}, 0)")
    parts = [F.expr(f"substring(text, CAST({i} * greatest(length(text) - {WINDOW}, 0) / {WINDOWS_PER_TEXT - 1} AS INT) + 1, {WINDOW})") for i in range(WINDOWS_PER_TEXT)]
    rows = drawn.select("lang", F.explode(F.array_distinct(F.when(step > 0, F.array(*parts)).otherwise(F.array("text")))).alias("part"))
    sample = rows.where(r"part RLIKE '[\\p{L}]'").toArrow()
    if not len(sample):
        return None
    columns, labels = [], []
    for row, data, offsets in chunks(sample["part"].combine_chunks() if sample["part"].num_chunks > 1 else sample["part"].chunk(0)):
        first = np.arange(len(offsets) - 1)
        cut, text = windows(data, offsets)
        keep = np.searchsorted(text, first)
        columns.append(cut[:, keep])
        labels += [languages.index(x) for x in sample["lang"].slice(row, len(first)).to_pylist()]
    return train(np.concatenate(columns, axis=1), np.array(labels), languages, seed=seed)


def has_letter(text: str = "text") -> F.Column:
    """False for a null text too."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of `docs` (doc_id, text).

    A null text, or one without any letter, is "und" with score 0, and so is
    every text without a model.  Other columns are ignored; repeated rows stay
    repeated.
    """
    return _predicted(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", model)


def with_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """`docs` without the texts that can't have a language, and with the predicted one where lang is null.

    A text without a letter, or null, has no language.  Whole rows pass
    through the prediction, so no text is shuffled.  Without a model, lang
    stays as it is.
    """
    lettered = docs.where(has_letter())
    if model is None:
        return lettered
    found = _predicted(lettered.select(F.struct("*").alias("doc")), "doc", model)
    return found.select(
        *(F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns)
    )


def _predicted(rows: DataFrame, kept: str, model: Model | None) -> DataFrame:
    """The column `kept` of rows (kept, text) with lang_pred and score.

    Without a text column, the text is a field of `kept`, so that it passes to Python once only.
    """
    inside = "text" not in rows.columns
    rows = rows.withColumn("has_letter", has_letter(f"{kept}.text" if inside else "text"))
    if model is None:
        return rows.select(kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(shared.value)
        names = np.array(shared.value.languages, object)
        for batch in batches:
            best, score = [], []
            for _, data, offsets in chunks(batch.column(0).field("text") if inside else batch.column(1)):
                found = predictor.scores(data, offsets)
                best.append(found.argmax(axis=1))
                score.append(found.max(axis=1))
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            best, score = (np.concatenate(x) if x else np.empty(0, int) for x in (best, score))
            languages = np.where(known, names[best.astype(int)], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(np.clip(np.where(known, score, 0.0), 0, 1), pa.float64())],
                [kept, "lang_pred", "score"],
            )

    return rows.mapInArrow(run, rows.select(kept).schema.add("lang_pred", "string").add("score", "double"))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with a third of them held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()))
    found = predict(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
