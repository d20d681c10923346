"""Continuous ingestion with Structured Streaming.

Landed files are read with the file stream source; each micro-batch is merged into its target
with the keyed, newest-wins upsert of :mod:`cantera.plans.merge`. The merge is idempotent, so the
stream's checkpoint (offsets committed after each batch) plus a replay of an uncommitted batch
gives exactly-once results: a restart neither loses nor duplicates pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cantera import storage
from cantera.functions.text import BACKFILL_CODES
from cantera.plans import stations as ST
from cantera.plans.merge import upsert_newest
from cantera.plans.orders import current_lines


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (a file or a folder), as the file source needs one."""
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def _run(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, handle, max_files: int = 100,
         once: bool = True) -> None:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()


def stream_daily_ingest(spark: SparkSession, source: str, schema: T.StructType, store: storage.TableStore,
                        name: str = "stream_daily_observations") -> DataFrame:
    """Daily rows of 'CP' pages as they land, one row per (station_id, date), newest fetch winning;
    unusable pages and rows go to a quarantine table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.where(F.col("cate_esta") == "CP")
        parsed = storage.cut_lineage(ST.parsed_pages(pages, "CP"))
        v = ST.daily_values(ST.data_rows(parsed, "CP"), BACKFILL_CODES)
        rows = v.where(F.col("_problem").isNull()).select(*ST.DAILY_COLUMNS, "fetched_at", "page_id")
        upsert_newest(store, "raw_zone", name, rows, ["station_id", "date"],
                      [F.col("fetched_at").desc(), F.col("page_id").desc()],
                      F.coalesce(F.substring("date", 1, 7), F.lit("")))
        bad_rows = v.where(F.col("_problem").isNotNull()).select("page_id", "row_idx", F.col("_problem").alias("reason"))
        bad_pages = (parsed.where(F.col("table_idx").isNull() | ((F.col("table_idx") == 0) & (F.col("row_idx") == 0)))
                     .where(F.col("n_tables").isNull() | (F.col("n_tables") < 2))
                     .select("page_id", F.lit(None).cast("bigint").alias("row_idx"),
                             F.when(F.col("n_tables").isNull(), "null").otherwise("no_table").alias("reason")))
        q = bad_pages.unionByName(bad_rows).withColumn("batch_id", F.lit(batch_id))
        # Keyed by batch id: a replayed batch replaces its own quarantine rows.
        store.overwrite_partitions(q, "raw_zone", f"{name}_quarantine", ["batch_id"])

    _run(spark, source, schema, f"{store.root}/_streams/{name}", handle)
    return store.read("raw_zone", name).select(*ST.DAILY_COLUMNS)


def stream_hourly_ingest(spark: SparkSession, source: str, schema: T.StructType, store: storage.TableStore,
                         name: str = "stream_hourly_observations") -> DataFrame:
    """Hourly rows of 'EMA' pages as they land, one row per (station_id, date, hour)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.where(F.col("cate_esta") == "EMA")
        v = ST.hourly_values(ST.data_rows(ST.parsed_pages(pages, "EMA"), "EMA"))
        rows = v.where(F.col("_problem").isNull()).select(*ST.HOURLY_COLUMNS, "fetched_at", "page_id")
        upsert_newest(store, "raw_zone", name, rows, ["station_id", "date", "hour"],
                      [F.col("fetched_at").desc(), F.col("page_id").desc()],
                      F.coalesce(F.substring("date", 1, 7), F.lit("")))

    _run(spark, source, schema, f"{store.root}/_streams/{name}", handle)
    return store.read("raw_zone", name).select(*ST.HOURLY_COLUMNS)


def _day_totals(store: storage.TableStore, months: DataFrame) -> DataFrame:
    """sales_by_day rows for every day of the given months, from the stored current tables."""
    zero = F.lit(0).cast("decimal(38,9)")
    headers = store.read("analytics_zone", "stream_current_headers").withColumn("day", F.to_date("OrderDate"))
    headers = headers.join(months, F.trunc(headers.day, "month") == months.month_start, "left_semi")
    lines = store.read("analytics_zone", "stream_current_lines")
    totals = lines.groupBy("SalesOrderID").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("LineTotal").alias("revenue"))
    o = headers.join(totals, "SalesOrderID", "left")
    return o.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("OnlineOrderFlag")).alias("online_orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("revenue"), zero).alias("revenue"))


def stream_order_revisions(spark: SparkSession, headers_source: str, headers_schema: T.StructType,
                           lines_source: str, lines_schema: T.StructType, store: storage.TableStore) -> DataFrame:
    """Daily revenue maintained while header and line deliveries stream in.

    Both deliveries are read as one stream (a union of the two file sources, one checkpoint).
    Per micro-batch, lines are merged into the current lines (one row per SalesOrderDetailID)
    and headers into the current headers (highest revision wins). The days the batch can change
    (old and new day of every order it touches) are recomputed, month by month, from the current
    tables, and only those month partitions of the daily table are overwritten, so a late
    revision retracts its order's earlier contribution, even from another day. A month left
    without orders keeps one zero row, which readers skip.
    """
    daily = "stream_sales_by_day"
    heads_t, lines_t = "stream_current_headers", "stream_current_lines"
    zero = F.lit(0).cast("decimal(38,9)")

    def days_of(orders: DataFrame, ids: DataFrame) -> DataFrame:
        return orders.join(ids, "SalesOrderID", "left_semi").select(F.to_date("OrderDate").alias("day"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = storage.cut_lineage(batch)
        heads = batch.where(F.col("_kind") == "h").select(*headers_schema.names)
        lines = batch.where(F.col("_kind") == "l").select(*lines_schema.names)
        touched = heads.select("SalesOrderID").unionByName(lines.select("SalesOrderID")).distinct()
        parts = [heads.select(F.to_date("OrderDate").alias("day"))]
        if store.exists("analytics_zone", heads_t):
            parts.append(days_of(store.read("analytics_zone", heads_t), touched))
        old_days = storage.cut_lineage(reduce(DataFrame.unionByName, parts).distinct())
        upsert_newest(store, "analytics_zone", lines_t, current_lines(lines), ["SalesOrderDetailID"],
                      [F.col("SalesOrderID").asc()], F.pmod(F.xxhash64("SalesOrderDetailID"), F.lit(64)))
        upsert_newest(store, "analytics_zone", heads_t, heads, ["SalesOrderID"],
                      [F.col("RevisionNumber").desc()], F.pmod(F.xxhash64("SalesOrderID"), F.lit(64)))
        days = old_days.unionByName(days_of(store.read("analytics_zone", heads_t), touched)).where(F.col("day").isNotNull())
        months = storage.cut_lineage(days.select(F.trunc("day", "month").alias("month_start")).distinct())
        fresh = _day_totals(store, months)
        emptied = months.join(fresh.select(F.trunc("day", "month").alias("month_start")).distinct(),
                              "month_start", "left_anti").select(
            F.col("month_start").alias("day"), F.lit(0).cast("bigint").alias("orders"),
            F.lit(0).cast("bigint").alias("online_orders"), F.lit(0).cast("bigint").alias("lines"), zero.alias("revenue"))
        out = fresh.unionByName(emptied).withColumn("month", F.date_format("day", "yyyy-MM"))
        store.overwrite_partitions(storage.cut_lineage(out), "analytics_zone", daily, ["month"])

    h = spark.readStream.schema(headers_schema).parquet(headers_source).withColumn("_kind", F.lit("h"))
    ln = spark.readStream.schema(lines_schema).parquet(lines_source).withColumn("_kind", F.lit("l"))
    stream = h.unionByName(ln, allowMissingColumns=True)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{store.root}/_streams/{daily}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return (store.read("analytics_zone", daily).where(F.col("orders") > 0)
            .select("day", "orders", "online_orders", "lines", "revenue"))
