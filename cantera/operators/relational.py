"""Relational building blocks: newest row per key, conditional left joins, star joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps each key's first row under ``order`` (put the newest first).

    Planned as a window with a rank filter, which Spark turns into a partial ``WindowGroupLimit``
    before the shuffle and a final one after it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def left_join_where(df: DataFrame, other: DataFrame, on: Column, pred: Column) -> DataFrame:
    """Left join whose ON clause carries an extra predicate on ``other``. Unlike a filter after
    the join, rows of ``df`` without a qualifying match are kept once (it is not an anti-join)."""
    return df.join(other, on & pred, "left")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]], keep: Sequence[str]) -> DataFrame:
    """Left-joins each dimension on its key and embeds it as a struct named ``name``.

    ``dims`` holds (dimension, key column shared by fact and dimension, struct name), best with the
    widest last: each struct travels through the joins after its own. The struct is built after the
    join, so an unmatched dimension gives a struct of NULL fields.

    Rows are matched by key and by the key's hash. A NULL key matches nothing, so its row takes a hash
    of its ``keep`` columns instead: rows without a key are dealt over all tasks, not to a single one.
    """
    out = fact
    for dim, key, name in dims:
        d = dim.alias(name)
        own = out[key].cast(dim.schema[key].dataType)
        dealt = F.when(own.isNull(), F.xxhash64(*[out[c] for c in keep])).otherwise(F.xxhash64(own))
        j = out.join(d, (own == F.col(f"{name}.{key}")) & (dealt == F.xxhash64(F.col(f"{name}.{key}"))), "left")
        out = j.select(*[out[c] for c in out.columns], F.struct(*[F.col(f"{name}.{c}") for c in dim.columns]).alias(name))
    return out.select(*keep, *[name for _, _, name in dims])
