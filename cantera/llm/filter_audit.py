"""How quality filters work together: what each removes, depending on which ran before it.

Each document fails some of the filters; documents with the same failures are one cell of a small table.
For every part of the corpus, all subsets of the filters are then walked in Gray-code order, so that one
filter is switched on or off at a time. Each cell counts how many of its failed filters are switched on; when that
counter leaves or reaches zero, the cell's documents leave or join the survivors. The survivors of
each subset are kept, and any step of any order is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.tables import text_of

# A letter for each filter, in the order of their bits.
FILTERS = "ABCDE"
SPACE_RUN = r"[\x20\x09-\x0D]+"
COUNTS = ("docs", "good", "toxic")


def text_failures(docs: DataFrame, text: str) -> DataFrame:
    """Replaces the column ``text`` by ``cell``, the filters that a text fails by itself, as bits: 1 for too few words
    (under 200), 2 for repetitive words (under half of them distinct), 4 for capitals (over 3% of all
    characters), 8 for special characters."""
    counted = docs.withColumn("words", F.array_remove(F.split(text, SPACE_RUN), "")).withColumn(
        "all_words", F.size("words")).withColumn("distinct_words", F.size(F.array_distinct("words")))
    checks = [F.col("all_words") < 200, 100 * F.col("distinct_words") < 50 * F.col("all_words"),
              100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text), F.col(text).rlike("[#$%&*|]")]
    cell = sum((F.when(check, F.lit(1 << i)).otherwise(0) for i, check in enumerate(checks)), F.lit(0))
    return counted.withColumn("cell", cell).drop(text, "words", "all_words", "distinct_words")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, cell, docs, good, toxic)``: how many documents of each part fail exactly the filters in ``cell``.

    Copies are found by the SHA-256 of their text. They fail the same text filters, so groups of copies are
    added up before they meet, and only the smallest ``doc_id`` of each is told apart."""
    facts = docs.select("doc_id", F.coalesce(docs["lang"].cast("string"), F.lit("")).alias("part"), text_of(docs).alias("text"))
    facts = text_failures(facts.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256))), "text")
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    one = [F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
           F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")]
    single = facts.join(marked, "doc_id", "left").groupBy("doc_id", "digest", "part", "cell").agg(*one)
    copies = single.groupBy("digest", "part", "cell").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *COUNTS)).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    here = F.coalesce(F.col("first.doc_id") == F.col("smallest"), F.lit(True))
    kept = [F.when(here, F.col(f"first.{c}")).otherwise(0) for c in COUNTS]
    both = F.array(F.struct("cell", *[k.alias(c) for k, c in zip(kept, COUNTS)]),
                   F.struct((F.col("cell") + 16).alias("cell"), *[(F.col(c) - k).alias(c) for k, c in zip(kept, COUNTS)]))
    return (copies.withColumn("smallest", smallest).select("part", F.explode(both).alias("of"))
            .groupBy("part", "of.cell").agg(*[F.sum(f"of.{c}").alias(c) for c in COUNTS]))


def survivors(cells: np.ndarray, filters: int) -> np.ndarray:
    """The documents left under each subset of the filters, from their numbers by failed filters (``cells``)."""
    failing = np.zeros(len(cells), int)
    masks = np.arange(len(cells))
    running = cells.sum(0)
    states = np.zeros((1 << filters, cells.shape[1]), cells.dtype)
    states[0] = running
    subset = 0
    for step in range(1, 1 << filters):
        bit = step & -step  # the one filter in which this Gray code differs from the one before
        subset ^= bit
        hit = masks & bit > 0
        if subset & bit:
            running = running - cells[hit & (failing == 0)].sum(0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + cells[hit & (failing == 0)].sum(0)
        states[subset] = running
    return states


def _steps(part: str, cells: np.ndarray) -> pd.DataFrame:
    """Every step of every order of the filters, for one part."""
    count = len(FILTERS)
    states = survivors(cells, count)
    masks = np.arange(len(cells))
    fails = [int(cells[masks & (1 << f) > 0, 0].sum()) for f in range(count)]
    rows, removed_by = [], np.zeros(count, np.int64)
    for order in permutations(range(count)):
        before = 0
        for step, f in enumerate(order, 1):
            gone = states[before] - states[before | 1 << f]
            before |= 1 << f
            removed_by[f] += gone[0]
            rows.append(("".join(FILTERS[i] for i in order), step, f, states[before][0], gone[0], fails[f] - gone[0],
                         cells[1 << f, 0], gone[1], gone[2]))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                                      "good_lost", "toxic_lost"])
    out["shapley"] = removed_by[out.pop("filter")]
    out.insert(0, "part", part)
    return out


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each place of each order of the filters, per language.

    The filters, by letter: A removes texts of under 200 words, B those with under half of their words
    distinct, C those with over 3% capitals, D those with a special character, E copies of the text
    of a document with a smaller ``doc_id``. Returns per ``part`` (language; null counts as ''), ``filter_order`` and
    ``step``: documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but gone before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed documents that
    ``labels(doc_id, quality, toxic)`` marks so) and ``shapley`` (removed by the filter in all orders together).

    A null text is empty. Of rows that repeat the smallest ``doc_id`` of a text none counts as a copy; a null
    ``doc_id`` is larger than all others and has no labels. If a document has several labels, one mark is
    enough. Other columns are ignored; an empty table gives an empty result."""
    cells = failure_cells(docs, labels)
    tables = cells.groupBy("part").agg(F.collect_list(F.struct("cell", *COUNTS)).alias("cells"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, found in zip(frame["part"], frame["cells"]):
                table = np.zeros((1 << len(FILTERS), len(COUNTS)), np.int64)
                for cell in found:
                    table[cell["cell"]] = [cell[c] for c in COUNTS]
                yield _steps(part, table)

    return tables.mapInPandas(run, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                   "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How five quality filters act on all documents, in every order."""
    return audit_filters(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
