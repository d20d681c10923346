"""Current orders and lines: the shared first step of every sales query.

The order export is dirty: an order can be delivered again with a higher ``RevisionNumber``,
rows can repeat exactly, and lines can point to orders that do not exist. Every sales query works
on the *current* orders (per SalesOrderID the highest revision) and the *current* lines (one row
per SalesOrderDetailID).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera.operators.relational import latest_per_key


def current_orders(headers: DataFrame) -> DataFrame:
    """Per SalesOrderID the row with the highest RevisionNumber (repeats are identical)."""
    return latest_per_key(headers, ["SalesOrderID"], [F.col("RevisionNumber").desc()])


def current_lines(details: DataFrame) -> DataFrame:
    """One row per SalesOrderDetailID (rows sharing it are copies, so they share the order).

    Lines are hash-partitioned by SalesOrderID once; the de-duplication, the per-order
    aggregates and the joins with the (equally partitioned) current orders then need no
    further shuffle of the largest table.
    """
    return details.repartition("SalesOrderID").dropDuplicates(["SalesOrderID", "SalesOrderDetailID"])


def order_lines_totals(details: DataFrame) -> DataFrame:
    """Per SalesOrderID of the current lines: n_lines, revenue (exact) and units.

    Aggregated before any join, so lines never travel through a join with the headers.
    """
    return (current_lines(details)
            .groupBy("SalesOrderID")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("LineTotal").alias("revenue"),
                 F.sum("OrderQty").alias("units")))


def orders_with_revenue(headers: DataFrame, details: DataFrame, cols: list[str]) -> DataFrame:
    """Current orders (``cols`` of them) with n_lines and revenue of their current lines
    (0 lines and NULL revenue when they have none). Lines of missing orders drop out."""
    orders = current_orders(headers).select("SalesOrderID", *[c for c in cols if c != "SalesOrderID"])
    return orders.join(order_lines_totals(details), "SalesOrderID", "left")


ORDERS_CTE = """
current_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY RevisionNumber DESC) AS rn
    FROM order_headers) WHERE rn = 1),
current_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderDetailID ORDER BY SalesOrderID) AS rn
    FROM order_details) WHERE rn = 1),
order_totals AS (
  SELECT SalesOrderID, count(*) AS n_lines, sum(LineTotal) AS revenue, sum(OrderQty) AS units
  FROM current_lines GROUP BY SalesOrderID)
"""
