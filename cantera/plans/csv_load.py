"""Loading raw tables from ordinary CSV files on shared storage.

Each table is a folder of CSV files. It is checked as a whole before anything is written: one missing
REQUIRED value or one value that doesn't convert rejects the table, which then keeps its previous version. Its bad
records go to a quarantine table with their reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cantera.schemas import descriptor
from cantera.sources.csv_drops import load_csv
from cantera.storage import TableStore


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: table_name, column_name, rows, nulls, chars (code points of a text column) and total (exact
    sum of an integer or decimal column). All columns are counted in one pass."""
    none = F.lit(None)

    def facts(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        text, number = isinstance(field.dataType, T.StringType), isinstance(field.dataType, (T.LongType, T.DecimalType))
        return F.struct(
            F.lit(field.name).alias("column_name"), F.count_if(value.isNull()).alias("nulls"),
            (F.coalesce(F.sum(F.length(value)), F.lit(0)) if text else none).cast("bigint").alias("chars"),
            (F.coalesce(F.sum(value.cast("decimal(38,9)")), F.lit(0)) if number else none).cast("decimal(38,9)").alias("total"))

    counted = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[facts(field) for field in df.schema]).alias("columns"))
    return counted.select(F.lit(name).alias("table_name"), "rows", F.explode("columns").alias("c")).select(
        "table_name", "c.column_name", "rows", "c.nulls", "c.chars", "c.total")


def load_csv_tables(store: TableStore, folders: dict[str, tuple[str, str]]) -> DataFrame:
    """Loads ``folders``, from the name of each raw table to its declared schema and its folder of CSV files.

    Valid tables replace their previous version. Returns the profile of every table as it is stored afterwards; a
    rejected table that was never loaded has none."""
    store.ensure_zones(["raw_zone"])
    profiles = []
    for name, (schema, folder) in folders.items():
        records = load_csv(store.spark, folder, schema)
        bad = records.where(F.col("_violation").isNotNull()).select("record", F.col("_violation").alias("reason"))
        if bad.isEmpty():
            store.replace(records.select(*[f"`{c.name}`" for c in descriptor(schema)]), "raw_zone", name)
        else:
            store.replace(bad, "raw_zone", f"quarantine_{name}")
        if store.exists("raw_zone", name):
            profiles.append(column_profile(store.read("raw_zone", name), name))
    if not profiles:
        return store.spark.createDataFrame([], "table_name string, column_name string, rows bigint, nulls bigint, chars bigint, "
                                               "total decimal(38,9)")
    return reduce(DataFrame.unionByName, profiles)
