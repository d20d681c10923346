"""Ranks over a whole table, without one task that sorts all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cantera import storage


def rows_before(df: DataFrame, by: Column, name: str) -> DataFrame:
    """Adds ``name``: how many rows have a strictly smaller value of ``by``. NULL comes first.

    Rows are counted per value, so ties cost nothing. The values are dealt into ranges; each range sums up its own
    counts and adds those of the ranges before it, of which there are as many as tasks."""
    valued = df.withColumn("_value", by)
    counted = valued.groupBy("_value").agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(F.col("_value"))
    counted = storage.cut_lineage(counted.withColumn("_range", F.spark_partition_id()))
    ranges = counted.groupBy("_range").agg(F.sum("_n").alias("_all"))
    earlier = ranges.select("_range", F.coalesce(F.sum("_all").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(F.broadcast(earlier), "_range").select(
        F.col("_value").alias("_of"), (F.col("_within") + F.col("_earlier")).alias(name))
    return valued.join(before, F.col("_value").eqNullSafe(F.col("_of"))).drop("_value", "_of")
