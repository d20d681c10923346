"""CSV exports of the daily observations, one folder per station and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cantera.functions.text import parse_day
from cantera.plans.stations import DAILY_COLUMNS

EXPORT_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()), T.StructField("temperature_max", T.DoubleType()),
    T.StructField("temperature_min", T.DoubleType()), T.StructField("humidity", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()), T.StructField("station_id", T.StringType()),
    T.StructField("month", T.StringType()),
])


def export_daily_csv(daily: DataFrame, path: str) -> DataFrame:
    """Writes ``station_id=<id>/month=<yyyyMM>/`` folders of CSV files with a header row and
    RFC 4180 quoting; returns per station and month the number of rows read back."""
    month = F.date_format(parse_day(F.col("date")), "yyyyMM")
    out = daily.select(*DAILY_COLUMNS).withColumn("month", month)
    (out.repartition("station_id", "month").write.mode("overwrite")
        .option("header", True).option("quote", '"').option("escape", '"')
        .partitionBy("station_id", "month").csv(path))
    back = read_daily_csv(daily.sparkSession, path)
    return back.groupBy("station_id", "month").agg(F.count(F.lit(1)).alias("rows"))


def read_daily_csv(spark, path: str) -> DataFrame:
    return (spark.read.schema(EXPORT_SCHEMA).option("header", True).option("quote", '"').option("escape", '"')
            .csv(path))
