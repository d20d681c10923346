"""Toxicity by multiple-instance learning: sentences are judged, though only documents are labelled.

A document is toxic if at least one of its sentences is. Each sentence gets a chance from its words, and the
document's chance is their noisy-or: one minus the chance that no sentence is toxic. Fitting this to the
labels of documents teaches the model which sentences are to blame, so it can also point at them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.hashing import word_hashes
from cantera.llm.language import held_out
from cantera.llm.tables import match_keys, stored

FEATURES = 1 << 18
STEADY_DOCUMENTS = 10
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*|[.!?\n]+")
NOT_LETTERS = re.compile(r"[^\w]+|_+")


def sentence_words(text: str) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """The hashed words of a text, the number of the sentence of each, and the sentences' spans."""
    spans = [m.span() for m in SENTENCE.finditer(text)] or [(0, 0)]
    lines = [NOT_LETTERS.sub(" ", text[a:b].lower()) for a, b in spans]
    words = (word_hashes(" ".join(lines)) % np.uint64(FEATURES)).astype(np.int64)
    return words, np.repeat(np.arange(len(lines)), [len(line.split()) for line in lines]), spans


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's chance of being toxic, and the span and chance of each likely toxic sentence."""
        words, sentence, spans = sentence_words(text or "")
        scores = np.bincount(sentence, self.weights[words], len(spans)) + self.bias
        chances = _chance(scores)
        toxic = 1 - np.exp(-np.logaddexp(0, scores).sum())
        return float(toxic), [(*spans[i], float(chances[i])) for i in np.flatnonzero(chances >= 0.5)]


def _fitted(words: np.ndarray, sentence: np.ndarray, document: np.ndarray, label: np.ndarray, share: np.ndarray,
            steps: int, rate: float, l1: float) -> ToxicityModel:
    """Proximal gradient steps with a step size for each weight. ``sentence`` is the sentence of each word,
    ``document`` the document of each sentence, ``share`` how much each document counts (1 in all). Step sizes begin as if each word had been seen in
    ``STEADY_DOCUMENTS`` documents, so words that are rarer than that move slowly."""
    used, word = np.unique(words, return_inverse=True)
    start = (STEADY_DOCUMENTS / len(label)) ** 2
    weights, squares, bias, bias_squares = np.zeros(len(used)), np.full(len(used), start), -4.0, start
    for _ in range(steps):
        scores = np.bincount(sentence, weights[word], len(document)) + bias
        clean = np.exp(-np.bincount(document, np.logaddexp(0, scores), len(label)))
        pull = np.where(label == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = (pull * share)[document] * _chance(scores)
        change = np.bincount(word, slope[sentence], len(used))
        squares += change ** 2
        step = rate / np.sqrt(squares)
        moved = weights - step * change
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * l1, 0)
        bias_squares += slope.sum() ** 2
        bias -= rate * slope.sum() / np.sqrt(bias_squares)
    out = np.zeros(FEATURES)
    out[used] = weights
    return ToxicityModel(out, bias)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000, steps: int = 200,
                       rate: float = 1.0, l1: float = 1e-4) -> ToxicityModel:
    """Learns from the texts of ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``; rows without a label of 0 or 1
    are left out. The model is fitted on the driver to a sample of at most ``rows_per_label`` documents of
    each label, chosen by a hash of ``doc_id``. Sampled documents stand for all those of their label, so scores
    follow the real share of toxic documents. Without any row it finds everything clean."""
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    marked = stored(marked.join(docs.select("doc_id"), "doc_id", "left_semi"))
    stands_for = {row["toxic"]: max(row["count"] / rows_per_label, 1.0) for row in marked.groupBy("toxic").count().collect()}
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [marked.where(F.col("toxic") == label).orderBy(*by_hash).limit(rows_per_label) for label in (0, 1)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [sentence_words(text or "") for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "sentences": [len(f[2]) for f in found],
                                "words": [f[0].astype(np.int32).tobytes() for f in found],
                                "sentence": [f[1].astype(np.int32).tobytes() for f in found]})

    sample = match_keys(docs.select("doc_id", "text"), stored(chosen[0].union(chosen[1])), "doc_id", "inner").select("doc_id", "text", "toxic")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInPandas(run, f"doc_id {kind}, toxic int, sentences int, words binary, sentence binary").toPandas()
    if rows.empty:
        return ToxicityModel(np.zeros(FEATURES), -30.0)
    rows = rows.sort_values("doc_id", ignore_index=True)
    before = np.cumsum(rows["sentences"]) - rows["sentences"]
    words = np.concatenate([np.frombuffer(w, np.int32) for w in rows["words"]])
    sentence = np.concatenate([np.frombuffer(s, np.int32) + b for s, b in zip(rows["sentence"], before)])
    document = np.repeat(np.arange(len(rows)), rows["sentences"])
    weight = rows["toxic"].map(stands_for).to_numpy()
    return _fitted(words, sentence, document, rows["toxic"].to_numpy(), weight / weight.sum(), steps, rate, l1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, sentences)`` for every row of ``docs``, from its whole text alone. ``sentences`` holds the
    ``start``, ``end`` (characters) and ``chance`` of the sentences to blame; null texts are empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shared.value.judge(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": [f[0] for f in found],
                                "sentences": [[dict(zip(("start", "end", "chance"), s)) for s in f[1]] for f in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInPandas(
        run, f"doc_id {kind}, score double, sentences array<struct<start:int,end:int,chance:double>>")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document and the sentences to blame, learned outside one fold in five."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_toxicity_model(docs.where(~held_out(5, 0)), labels.where(~held_out(5, 0)))
    return score_toxicity(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
