"""Language identification by sparse multinomial logistic regression on character n-grams.

Character runs of one to three letters are counted in a fixed number of hashed features and weighted
by how few documents have them (TF-IDF). The weights of each language are learned with the
follow-the-regularised-leader rule, whose elastic-net penalty leaves most of them at zero, and a
temperature set on rows kept aside turns the scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.hashing import mix
from cantera.llm.tables import match_keys, stored

FEATURES = 1 << 15
LONGEST_RUN = 3
PIECE_CHARS = 1 << 20
UNKNOWN = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of the text and how often each occurs. Long texts are counted piece by piece."""
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start:start + PIECE_CHARS + LONGEST_RUN - 1].lower().encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(piece, "<u4").astype(np.uint64)
        joined = np.zeros(len(chars), np.uint64)
        for n in range(min(LONGEST_RUN, len(chars))):
            joined = joined[:len(chars) - n] * np.uint64(1_000_003) + chars[n:] + np.uint64(1)
            counts += np.bincount((mix(joined) % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = ngram_counts(text)
    values = (1 + np.log(counts)) * idf[found]
    return found, values / max(np.linalg.norm(values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found, values = _vector(text, self.idf)
        chances = _softmax(values @ self.weights[found] / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """For each feature, the number of documents that have it; each task sends one sum per feature."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for frame in frames:
            for text in frame["text"]:
                seen[ngram_counts(text)[0]] += 1
                seen[FEATURES] += 1
        yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "docs": seen})

    rows = docs.select("text").mapInPandas(run, "feature int, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))
    out = np.zeros(FEATURES + 1)
    for row in rows.collect():
        out[row.feature] = row.docs
    return out


def _follow_leader(rows: list, n_classes: int, alpha: float, l1: float, l2: float, epochs: int, seed: int) -> np.ndarray:
    """Per-coordinate follow-the-regularised-leader steps over the rows ``(features, values, class)``."""
    lead, squares = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            found, values, label = rows[i]
            z, n = lead[found], squares[found]
            weights = solved(z, n)
            slope = values[:, None] * (_softmax(values @ weights) - np.eye(n_classes)[label])
            lead[found] = z + slope - (np.sqrt(n + slope ** 2) - np.sqrt(n)) / alpha * weights
            squares[found] = n + slope ** 2
    return solved(lead, squares)


def fit_language_model(docs: DataFrame, rows_per_language: int = 500, alpha: float = 1.0, l1: float = 0.02,
                       l2: float = 0.01, epochs: int = 4, seed: int = 1) -> LanguageModel:
    """Learns from ``docs(doc_id, text, lang)``; rows without text or language are left out.

    Document frequencies are counted over all rows. The weights are fitted on the driver to a sample
    of at most ``rows_per_language`` documents of each language, chosen by a hash of ``doc_id``; a fifth
    of it is kept aside to set the temperature. Without any row the model answers ``und``."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    frequency = _document_frequencies(known)
    idf = np.log((1 + frequency[FEATURES]) / (1 + frequency[:FEATURES])) + 1
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash)).where(
        F.col("place") <= rows_per_language).select("doc_id").distinct()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = [_vector(text, idf) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang": frame["lang"],
                                "found": [v[0].astype(np.int32).tobytes() for v in vectors],
                                "weight": [v[1].astype(np.float32).tobytes() for v in vectors]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = match_keys(known, stored(chosen), "doc_id", "left_semi").mapInPandas(
        run, f"doc_id {kind}, lang string, found binary, weight binary").toPandas()
    sample = sample.sort_values(["doc_id", "lang"], ignore_index=True)
    languages = sorted(sample["lang"].unique())
    rows = [(np.frombuffer(found, np.int32), np.frombuffer(values, np.float32).astype(np.float64), languages.index(lang))
            for found, values, lang in zip(sample["found"], sample["weight"], sample["lang"])]
    aside = np.random.default_rng(seed).random(len(rows)) < 0.2
    weights = _follow_leader([r for r, out in zip(rows, aside) if not out], len(languages), alpha, l1, l2, epochs, seed)
    return LanguageModel(languages, idf, weights, _temperature([r for r, out in zip(rows, aside) if out], weights))


def _temperature(rows: list, weights: np.ndarray) -> float:
    """The divisor of the scores under which the true languages of ``rows`` are likeliest."""
    if not rows:
        return 1.0
    scores = np.array([values @ weights[found] for found, values, _ in rows])
    labels = np.array([label for _, _, label in rows])
    tried = np.geomspace(0.2, 10, 60)
    loss = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(rows)), labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shared.value.predict(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInPandas(
        run, f"doc_id {kind}, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in one of the model's languages with
    at least ``least_score``. A model without languages keeps every text that has a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def stays(text: str | None) -> bool:
        if not shared.value.languages:
            return any(map(str.isalpha, text or ""))
        return shared.value.predict(text)[1] >= least_score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([stays(text.as_py()) for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(folds: int, fold: int):
    """Whether the row's ``doc_id`` falls in the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside one fold in three."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out(3, 1)))
    return predict_languages(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
