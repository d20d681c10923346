"""Audits: key counts, repeated rows, NULLs in required columns, dangling references."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_audit(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """One row: table_name, rows, distinct_keys (distinct key values with no NULL part)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys")).select(
        F.lit(name).alias("table_name"), "rows", "distinct_keys")


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, nulls. All counted in one pass."""
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)
    ]))
    return agg.select(F.lit(table).alias("table_name"), stacked.alias("_s")).select("table_name", "_s.*")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """One row: relation, orphan_rows, orphan_keys. Non-NULL child values with no parent key.

    Child values are pre-aggregated to (value, rows) before the anti-join, so a hot value costs
    one row in the shuffle.
    """
    values = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(F.col(parent_key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    missing = values.join(keys, "_v", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")
