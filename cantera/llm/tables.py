"""Steps that several text operators share: stored intermediate tables, joins with key lists, components."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.storage import shared_root

# Characters that count as white space between words.
SPACES = " \t\n\x0b\f\r"


def text_of(docs: DataFrame) -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def unused_names(taken: list[str], *wanted: str) -> list[str]:
    """The ``wanted`` column names, lengthened where ``taken`` has them already."""
    known = {name.lower() for name in taken}
    return [next(n for n in (name + "_" * i for i in range(len(known) + 1)) if n.lower() not in known) for name in wanted]


def few_rows(frames: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``most``, for steps whose results need much more memory than their input."""
    for frame in frames:
        for start in range(0, len(frame), most):
            yield frame[start:start + most].reset_index(drop=True)


# Bytes of rows that a Python worker gets at a time. Workers keep much of the memory that their largest batch took.
BATCH_BYTES = 4 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """From now on the session sends rows to Python in batches of about ``BATCH_BYTES``, however long its texts
    are. A limit that the session has already stays."""
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


# Folders of the tables that the open steps of this thread have stored, innermost step last.
_steps = threading.local()


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back: later steps neither recompute it
    nor depend on the executors that made it."""
    limit_batches(df.sparkSession)
    path = f"{shared_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    if getattr(_steps, "open", None):
        _steps.open[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Stores the result of ``step``, then removes the tables that it stored on its way there. If it fails,
    they stay."""
    _steps.open = [*getattr(_steps, "open", []), []]
    try:
        result = stored(step())
        *passing, last = _steps.open[-1]
    finally:
        _steps.open = _steps.open[:-1]
    if _steps.open:
        _steps.open[-1].append(last)
    for path in passing:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    free_shuffles(spark)
    return result


def free_shuffles(spark: SparkSession) -> None:
    """Has Spark delete the shuffle files of finished queries now. It does so once their plans are collected as
    garbage, which can take longer than the disks last."""
    spark._jvm.System.gc()


def match_keys(df: DataFrame, keys: DataFrame, on: str, how: str, weight: str = "1", most: int = 500_000) -> DataFrame:
    """Joins wide rows with a stored table of short keys. Keys of up to ``most`` by the sum of
    ``weight`` are sent to every executor, so the wide rows stay where they are; more are shuffled."""
    few = (keys.agg(F.sum(F.expr(weight))).first()[0] or 0) <= most
    return df.join(F.broadcast(keys) if few else keys, on, how)


def components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` to ``(id, component)``: every linked id with the smallest id it reaches.

    Each round an id takes the smallest label among its neighbours, then the label of that label,
    so long chains shorten quickly. Neighbours are aggregated before they are shuffled, and labels
    are stored each round, so an id with very many links doesn't burden one task."""
    both = links.select("a", "b").union(links.select("b", "a")).toDF("id", "near").where("id <> near")
    both = stored(both.distinct())
    label = stored(both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("component")))
    while True:
        seen = both.join(label.toDF("near", "reached"), "near").select("id", "reached")
        seen = seen.union(label).groupBy("id").agg(F.min("reached").alias("component"))
        seen = stored(seen)
        jump = seen.toDF("component", "next")
        shorter = stored(seen.join(jump, "component").select("id", F.col("next").alias("component")))
        changed = shorter.join(label.toDF("id", "before"), "id").where("component <> before")
        label = shorter
        if changed.isEmpty():
            return label
