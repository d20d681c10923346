"""Removal of long byte strings that occur more than once in the corpus.

A string of ``LENGTH`` bytes is removed wherever it starts if it also starts anywhere else. Listing all
of these strings would take many times the corpus, so they are settled in bundles:

* Each string is tied to its anchor, the ``ANCHOR`` bytes in it with the smallest hash. Equal strings have
  equal anchors at equal places, and neighbouring strings mostly share one: they form a bundle.
* All strings of a bundle contain its core. If the core occurs once, none of them repeats. If the
  bytes that the bundle spans occur again as a whole, all of them repeat.
* The few bundles in between, at the borders of repeated passages, are split into bundles of
  16 neighbours and then into single strings, and judged again.

Only counts of hashes are ever gathered, so a passage that a third of all documents share costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.hashing import prefix_hash, span_hash
from cantera.llm.tables import match_keys, stored, text_of

LENGTH = 400
ANCHOR = 64
SEGMENT = 1 << 23
SPLITS = (16, 1)
PLACE_BITS = np.uint64((1 << 24) - 1)
BUNDLES = "text_id long, anchor long, first long, last long, core long, whole long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima of fixed blocks."""
    count = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def bundles(data: bytes) -> pd.DataFrame | None:
    """The strings of a text by anchor: the first and last start, and the hashes to compare."""
    found = []
    for start in range(0, len(data) - LENGTH + 1, SEGMENT):
        part = data[start:start + SEGMENT + LENGTH - 1]
        prefix = prefix_hash(part)
        place = np.arange(len(part) - ANCHOR + 1)
        cores = span_hash(prefix, place, place + ANCHOR)
        # The place in the low bits settles ties: the leftmost of equal hashes is the anchor.
        lowest = _sliding_minimum((cores & ~PLACE_BITS) | place.astype(np.uint64), LENGTH - ANCHOR + 1)
        first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
        last = np.r_[first[1:], len(lowest)] - 1
        anchor = (lowest[first] & PLACE_BITS).astype(np.int64)
        whole = span_hash(prefix, first, last + LENGTH)
        found.append(pd.DataFrame({"anchor": anchor + start, "first": first + start, "last": last + start,
                                   "core": cores[anchor].view(np.int64), "whole": whole.view(np.int64)}))
    return pd.concat(found) if found else None


def split_bundles(data: bytes, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> pd.DataFrame:
    """Splits bundles where the distance to the anchor is a multiple of ``width``."""
    prefix = prefix_hash(data)
    near, far = (anchor - last) // width, (anchor - first) // width
    count = far - near + 1
    row = np.repeat(np.arange(len(anchor)), count)
    distance = (near[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * width
    anchor = anchor[row]
    inner = anchor - distance
    start, end = np.maximum(first[row], inner - width + 1), np.minimum(last[row], inner)
    return pd.DataFrame({"anchor": anchor, "first": start, "last": end,
                         "core": span_hash(prefix, inner, inner - width + 1 + LENGTH).view(np.int64),
                         "whole": span_hash(prefix, start, end + LENGTH).view(np.int64)})


def _judged(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The bundles that repeat as a whole, and those to split: bundles of which only a part may
    repeat, and one of each kind of repeated bundle in which that part may lie."""
    cores = stored(rows.groupBy("core").count().where("count > 1").select("core"))
    likely = stored(rows.join(cores, "core", "left_semi"))
    place = F.struct("text_id", "anchor", "first", "last")
    kinds = stored(likely.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("one")))
    whole = likely.join(stored(kinds.where("times > 1").select("whole")), "whole", "left_semi")
    borders = stored(kinds.where("times = 1").select("core").distinct())
    return whole, kinds.join(borders, "core", "left_semi").select("one.*")


def _merged(starts: list, ends: list) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined into one each, in order."""
    order = np.argsort(starts, kind="stable")
    start, end = np.asarray(starts)[order], np.maximum.accumulate(np.asarray(ends)[order])
    new = np.r_[True, start[1:] > end[:-1]]
    return start[new], end[np.r_[new[1:], True]]


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``texts(text_id, text)`` to ``(text_id, starts, ends)``: the byte ranges to remove from each text
    that has any. Rows with the same ``text_id`` must have the same text and count as repeats."""

    def first_bundles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(i, bundles(text.encode("utf-8", "surrogatepass"))) for i, text in zip(frame["text_id"], frame["text"])]
            if found := [f.assign(text_id=i) for i, f in found if f is not None]:
                yield pd.concat(found)

    def smaller_bundles(width: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for i, text, held in zip(frame["text_id"], frame["text"], frame["held"]):
                    places = np.array([[h["anchor"], h["first"], h["last"]] for h in held], np.int64)
                    yield split_bundles(text.encode("utf-8", "surrogatepass"), *places.T, width).assign(text_id=i)
        return run

    rows = stored(texts.mapInPandas(first_bundles, BUNDLES))
    spans, open_rows = _judged(rows)
    for width in SPLITS:
        held = stored(open_rows.groupBy("text_id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("held")))
        full = match_keys(texts, held, "text_id", "inner", "size(held)").select("text_id", "text", "held")
        whole, open_rows = _judged(stored(full.mapInPandas(smaller_bundles(width), BUNDLES)))
        spans = spans.unionByName(whole)

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            both = [_merged(a, b) for a, b in zip(frame["starts"], frame["ends"])]
            yield pd.DataFrame({"text_id": frame["text_id"], "starts": [b[0] for b in both], "ends": [b[1] for b in both]})

    gathered = spans.groupBy("text_id").agg(F.collect_list(F.struct("first", (F.col("last") + LENGTH).alias("end"))).alias("all"))
    return stored(gathered.select("text_id", F.col("all.first").alias("starts"), F.col("all.end").alias("ends")).mapInPandas(
        merge, "text_id long, starts array<long>, ends array<long>"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of its repeated strings.

    One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8, before), ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the bytes that remain; a run may begin or end within a character. A null
    text is empty, texts shorter than a repeated string keep all, repeated rows remove each other
    and other columns are ignored."""
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_id"), text_of(docs).alias("text"))
    spans = repeated_spans(texts.select("text_id", "text"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, starts, ends in zip(frame["text"], frame["starts"], frame["ends"]):
                data = text.encode("utf-8", "surrogatepass")
                starts, ends = ([], []) if starts is None else (starts, ends)
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
                rows.append((len(data), len(data) - len(kept), len(starts), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield out.assign(doc_id=frame["doc_id"].to_numpy())

    kind = docs.schema["doc_id"].dataType.simpleString()
    full = match_keys(texts, spans, "text_id", "left", "size(starts)").select("doc_id", "text", "starts", "ends")
    return full.mapInPandas(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a checksum of what remains."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
