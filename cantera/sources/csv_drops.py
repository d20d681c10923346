"""CSV files landed as rows of ``csv_drops(file_id, table_name, path, landed_at, content)``.

A file is split into records with the standard ``csv`` module inside ``mapInPandas`` (quoted
commas, doubled quotes and newlines inside quotes are all legal, so a record is not a line). The
records are then typed by the declared schema on the JVM side, one guarded cast per column.
Files that land as ordinary files on shared storage are read with :func:`load_csv` instead.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cantera.schemas import descriptor, struct_type

RECORD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("record", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def _split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)  # the module's own limit is 131,072 characters
    for batch in batches:
        out = {k: [] for k in ("file_id", "table_name", "landed_at", "record", "fields")}
        for file_id, table_name, landed_at, content in zip(
            batch["file_id"], batch["table_name"], batch["landed_at"], batch["content"]
        ):
            if content is None:
                continue
            reader = csv.reader(io.StringIO(content, newline=""), delimiter=",", quotechar='"', doublequote=True)
            for i, rec in enumerate(reader):
                if i == 0 or rec == []:
                    continue  # header row / blank line
                out["file_id"].append(file_id)
                out["table_name"].append(table_name)
                out["landed_at"].append(landed_at)
                out["record"].append(i)
                out["fields"].append([None if f == "" else f for f in rec])
        yield pd.DataFrame(out)


def csv_records(drops: DataFrame) -> DataFrame:
    """One row per CSV record (header excluded): file_id, table_name, landed_at, record, fields."""
    return drops.select("file_id", "table_name", "landed_at", "content").mapInPandas(_split_records, RECORD_SCHEMA)


def newest_drops(drops: DataFrame) -> DataFrame:
    """Per table_name, the file with the latest landed_at (ties: higher file_id)."""
    w = Window.partitionBy("table_name").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return drops.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def typed_value(text: Column, kind: str) -> Column:
    """Converts CSV text to a declared type; NULL when it does not convert."""
    if kind == "string":
        return text
    if kind == "int":
        return text.try_cast("bigint")
    if kind == "num":
        return text.try_cast("decimal(38,9)")
    if kind == "bool":
        return F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))
    if kind == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if kind == "datetime":
        return text.try_cast("timestamp_ntz")
    if kind == "bytes":
        return F.try_to_binary(text, F.lit("base64"))
    if kind == "float":
        return text.try_cast("double")
    raise ValueError(kind)


def typed_records(records: DataFrame, table: str) -> DataFrame:
    """Types positional CSV fields by ``table``'s declared schema.

    Adds ``_violation``: the first problem of the record, as ``'<column>: required'``,
    ``'<column>: type'`` or ``'width'``; NULL for a valid record.
    """
    cols = descriptor(table)
    fields = F.col("fields")
    typed, checks = [], []
    for i, c in enumerate(cols):
        text = F.get(fields, i)
        value = typed_value(text, c.kind)
        typed.append(value.alias(c.name))
        if c.required:
            checks.append(F.when(text.isNull(), F.lit(f"{c.name}: required")))
        if c.kind != "string":
            checks.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{c.name}: type")))
    width = F.when(F.size(fields) != len(cols), F.lit("width"))
    return records.select(
        "file_id", "table_name", "record", *typed, F.coalesce(width, *checks).alias("_violation")
    )


def enforce_schema(df: DataFrame, table: str, strict: bool = False) -> DataFrame:
    """Types the columns of ``df`` by ``table``'s declared schema and adds ``_violation``.

    Text columns are converted with guarded casts, typed columns are cast. ``_violation`` names
    the first NULL in a REQUIRED column or value that does not convert. With ``strict`` a
    violating row fails the job (``raise_error``), so a bad load is never written.
    """
    cols = descriptor(table)
    typed, checks = [], []
    for c in cols:
        src = F.col(f"`{c.name}`")
        is_text = isinstance(df.schema[c.name].dataType, T.StringType)
        value = typed_value(src, c.kind) if is_text else src.cast(c.spark_type)
        typed.append((c.name, value))
        if c.required:
            checks.append(F.when(src.isNull(), F.lit(f"{c.name}: required")))
        checks.append(F.when(src.isNotNull() & value.isNull(), F.lit(f"{c.name}: type")))
    violation = F.coalesce(*checks)
    out = [v.alias(n) for n, v in typed]
    if strict:
        guard = F.when(violation.isNull(), typed[0][1]).otherwise(
            F.raise_error(F.concat(F.lit(f"{table}: "), violation)).cast(cols[0].spark_type))
        out[0] = guard.alias(cols[0].name)
    return df.select(*out, violation.alias("_violation"))


def lookup_table(drops: DataFrame, table: str) -> DataFrame:
    """The newest landed file of ``table``, typed by its declared schema (bad values read NULL)."""
    newest = newest_drops(drops.where(F.col("table_name") == table))
    return typed_records(csv_records(newest), table).select(*[c.name for c in descriptor(table)])


# What the CSV reader puts in place of an empty field, so that it differs from quoted empty text. No text holds it.
NO_VALUE = "\x00\x00"


def load_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Reads CSV files at ``path`` by position under ``table``'s declared schema.

    Every column is read as text (so booleans written True/False and money keep their exact
    value) and then typed with guarded casts; ``_violation`` flags bad records, as for drops.
    An empty field is NULL, a quoted empty field is empty text. ``multi_line`` allows newlines inside
    quotes; it makes each file one task, so land large tables as many files, or switch it off
    for files that are known to have none.
    """
    cols = descriptor(table)
    text_schema = T.StructType([T.StructField(c.name, T.StringType()) for c in cols])
    raw = (spark.read.schema(text_schema)
           .option("header", True).option("multiLine", multi_line)
           .option("escape", '"').option("mode", "PERMISSIVE")
           .option("nullValue", NO_VALUE).option("emptyValue", "")
           .csv(path))
    records = raw.select(F.array(*[F.col(c.name) for c in cols]).alias("fields"),
                         F.lit(None).cast("long").alias("file_id"), F.lit(table).alias("table_name"),
                         F.monotonically_increasing_id().alias("record"))
    return typed_records(records, table)


__all__ = ["csv_records", "newest_drops", "typed_records", "enforce_schema", "lookup_table", "load_csv", "struct_type"]


# Python workers receive the parsing code by value, whatever their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
