"""Sales analytics over the current orders and lines.

Revenue is always the exact ``decimal(38,9)`` sum of ``LineTotal``. Lines are aggregated per
order before they meet the headers, so the large table is reduced by map-side partial aggregation
before any join. Each query has a reference SQL text (DuckDB dialect) beside it, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantera import storage
from cantera.operators.ranking import rows_before
from cantera.plans.orders import ORDERS_CTE, current_lines, current_orders, orders_with_revenue

def _zero():
    return F.lit(0).cast("decimal(38,9)")


def sales_by_day(headers: DataFrame, details: DataFrame) -> DataFrame:
    o = orders_with_revenue(headers, details, ["OrderDate", "OnlineOrderFlag"])
    return (o.groupBy(F.to_date("OrderDate").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("OnlineOrderFlag")).alias("online_orders"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
                 F.coalesce(F.sum("revenue"), _zero()).alias("revenue")))


SALES_BY_DAY_SQL = "WITH " + ORDERS_CTE + """
SELECT CAST(o.OrderDate AS DATE) AS day, count(*) AS orders,
       CAST(count(*) FILTER (WHERE o.OnlineOrderFlag) AS BIGINT) AS online_orders,
       CAST(coalesce(sum(t.n_lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(38,9)) AS revenue
FROM current_orders o LEFT JOIN order_totals t USING (SalesOrderID)
GROUP BY 1
"""


def customer_lifetime_value(headers: DataFrame, details: DataFrame) -> DataFrame:
    o = orders_with_revenue(headers, details, ["CustomerID", "OrderDate"])
    return (o.groupBy("CustomerID")
            .agg(F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order"),
                 F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), _zero()).alias("revenue")))


CUSTOMER_LIFETIME_VALUE_SQL = "WITH " + ORDERS_CTE + """
SELECT o.CustomerID, min(o.OrderDate) AS first_order, max(o.OrderDate) AS last_order,
       count(*) AS orders, CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(38,9)) AS revenue
FROM current_orders o LEFT JOIN order_totals t USING (SalesOrderID)
GROUP BY o.CustomerID
"""


def online_share_by_month(headers: DataFrame, details: DataFrame) -> DataFrame:
    o = orders_with_revenue(headers, details, ["OrderDate", "OnlineOrderFlag"])
    online = F.col("OnlineOrderFlag")
    agg = (o.groupBy(F.date_format("OrderDate", "yyyy-MM").alias("month"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count_if(online).alias("online_orders"),
                F.coalesce(F.sum("revenue"), _zero()).alias("revenue"),
                F.coalesce(F.sum(F.when(online, F.col("revenue"))), _zero()).alias("online_revenue")))
    share = F.when(F.col("revenue") != 0, F.col("online_revenue").cast("double") / F.col("revenue").cast("double"))
    return agg.withColumn("share", share)


ONLINE_SHARE_BY_MONTH_SQL = "WITH " + ORDERS_CTE + """
, m AS (
  SELECT strftime(o.OrderDate, '%Y-%m') AS month, count(*) AS orders,
         CAST(count(*) FILTER (WHERE o.OnlineOrderFlag) AS BIGINT) AS online_orders,
         CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(38,9)) AS revenue,
         CAST(coalesce(sum(t.revenue) FILTER (WHERE o.OnlineOrderFlag), 0) AS DECIMAL(38,9)) AS online_revenue
  FROM current_orders o LEFT JOIN order_totals t USING (SalesOrderID) GROUP BY 1)
SELECT *, CASE WHEN revenue <> 0 THEN CAST(online_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END AS share FROM m
"""


def open_orders(headers: DataFrame) -> DataFrame:
    o = current_orders(headers).where((F.col("Status") != 5) | F.col("ShipDate").isNull())
    return (o.groupBy("TerritoryID")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalDue").alias("value"),
                 F.min("OrderDate").alias("oldest")))


OPEN_ORDERS_SQL = "WITH " + ORDERS_CTE + """
SELECT TerritoryID, count(*) AS orders, CAST(sum(TotalDue) AS DECIMAL(38,9)) AS value, min(OrderDate) AS oldest
FROM current_orders WHERE Status <> 5 OR ShipDate IS NULL GROUP BY TerritoryID
"""


def inactive_customers(headers: DataFrame, buyers: DataFrame) -> DataFrame:
    o = current_orders(headers).select("CustomerID", "OrderDate")
    last = o.groupBy("CustomerID").agg(F.max("OrderDate").alias("last_order"))
    end = o.agg(F.max("OrderDate")).scalar()  # scalar subquery: computed once, no join
    accounts = buyers.select("CustomerID").join(last, "CustomerID", "left")
    cutoff = end - F.expr("INTERVAL 180 DAYS")
    return accounts.where(F.col("last_order").isNull() | (F.col("last_order") <= cutoff)).select("CustomerID", "last_order")


INACTIVE_CUSTOMERS_SQL = "WITH " + ORDERS_CTE + """
, last AS (SELECT CustomerID, max(OrderDate) AS last_order FROM current_orders GROUP BY CustomerID),
  e AS (SELECT max(OrderDate) AS end_ts FROM current_orders)
SELECT b.CustomerID, l.last_order
FROM buyers b LEFT JOIN last l USING (CustomerID), e
WHERE l.last_order IS NULL OR l.last_order <= e.end_ts - INTERVAL 180 DAY
"""


def subtotal_mismatch(headers: DataFrame, details: DataFrame) -> DataFrame:
    o = orders_with_revenue(headers, details, ["SubTotal"])
    out = o.select("SalesOrderID", "SubTotal",
                   F.coalesce("revenue", _zero()).alias("lines_total"),
                   F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))
    return out.where(F.col("SubTotal") != F.col("lines_total"))


SUBTOTAL_MISMATCH_SQL = "WITH " + ORDERS_CTE + """
SELECT o.SalesOrderID, o.SubTotal, CAST(coalesce(t.revenue, 0) AS DECIMAL(38,9)) AS lines_total,
       CAST(coalesce(t.n_lines, 0) AS BIGINT) AS n_lines
FROM current_orders o LEFT JOIN order_totals t USING (SalesOrderID)
WHERE o.SubTotal <> coalesce(t.revenue, 0)
"""


def exact_line_amount(price, discount, qty):
    """UnitPrice x (1 - UnitPriceDiscount) x OrderQty with no rounding.

    Operands are narrowed first so that no intermediate product exceeds 38 digits (Spark would
    otherwise cut the scale): price x qty is exact in decimal(38,9) and, narrowed to 27 digits,
    times the 10-digit factor is exact in decimal(38,18).
    """
    price_qty = price.cast("decimal(27,9)") * qty.cast("decimal(10,0)")
    factor = (F.lit(1).cast("decimal(1,0)") - discount).cast("decimal(10,9)")
    return price_qty.cast("decimal(27,9)") * factor


def line_total_mismatch(details: DataFrame) -> DataFrame:
    expected = exact_line_amount(F.col("UnitPrice"), F.col("UnitPriceDiscount"), F.col("OrderQty"))
    # Copies of a line are identical, so only the few lines that differ need to be told apart.
    lines = current_lines(details.where(expected != F.col("LineTotal")))
    return lines.select("SalesOrderDetailID", "SalesOrderID", expected.cast("decimal(38,9)").alias("expected"), "LineTotal")


LINE_TOTAL_MISMATCH_SQL = "WITH " + ORDERS_CTE + """
SELECT SalesOrderDetailID, SalesOrderID,
       CAST(CAST(UnitPrice AS DECIMAL(38,18)) * (1 - UnitPriceDiscount) * OrderQty AS DECIMAL(38,9)) AS expected,
       LineTotal
FROM current_lines
WHERE CAST(UnitPrice AS DECIMAL(38,18)) * (1 - UnitPriceDiscount) * OrderQty <> LineTotal
"""


def top_products_by_revenue(headers: DataFrame, details: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest revenue, ties by lower ProductID.

    ``orderBy().limit()`` is planned as a top-k (each task keeps its best k), not a full sort.
    """
    known_orders = headers.select("SalesOrderID")
    lines = current_lines(details).join(known_orders, "SalesOrderID", "left_semi")
    per_product = lines.groupBy("ProductID").agg(F.sum("LineTotal").alias("revenue"), F.sum("OrderQty").alias("units"))
    top = per_product.orderBy(F.col("revenue").desc(), F.col("ProductID").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("ProductID").asc())))
    names = products.select("ProductID", F.col("Name").alias("name"))
    return ranked.join(names, "ProductID", "left").select(
        F.col("rank").cast("bigint"), "ProductID", "name", "units", "revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = "WITH " + ORDERS_CTE + """
, p AS (
  SELECT l.ProductID, sum(l.LineTotal) AS revenue, sum(l.OrderQty) AS units
  FROM current_lines l WHERE l.SalesOrderID IN (SELECT SalesOrderID FROM order_headers)
  GROUP BY l.ProductID),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, ProductID ASC) AS rank FROM p)
SELECT CAST(r.rank AS BIGINT) AS rank, r.ProductID, pr.Name AS name, CAST(r.units AS BIGINT) AS units,
       CAST(r.revenue AS DECIMAL(38,9)) AS revenue
FROM r LEFT JOIN products pr USING (ProductID) WHERE r.rank <= 20
"""


def product_margins(headers: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and gross margin (revenue less standard cost) of every product per year.

    Products missing from the catalogue keep their sales, with no name, cost or margin."""
    orders = current_orders(headers).select("SalesOrderID", F.year("OrderDate").alias("year"))
    sold = (current_lines(details).join(orders, "SalesOrderID").groupBy("ProductID", "year")
            .agg(F.sum("OrderQty").cast("bigint").alias("units"), F.sum("LineTotal").cast("decimal(38,9)").alias("revenue")))
    # Narrowed so that the exact product fits into 38 digits.
    cost = (F.col("units").cast("decimal(18,0)") * F.col("StandardCost").cast("decimal(19,9)")).cast("decimal(38,9)")
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(38,9)")
    known = products.select("ProductID", F.col("Name").alias("name"), "StandardCost")
    return (sold.join(known, "ProductID", "left").select("ProductID", "year", "name", "units", "revenue", cost.alias("cost"))
            .withColumn("margin", margin)
            .withColumn("margin_share", F.when(F.col("revenue") != 0, F.col("margin").cast("double") / F.col("revenue").cast("double"))))


PRODUCT_MARGINS_SQL = "WITH " + ORDERS_CTE + """
, sold AS (
  SELECT l.ProductID, year(o.OrderDate) AS year, sum(l.OrderQty) AS units, sum(l.LineTotal) AS revenue
  FROM current_lines l JOIN current_orders o USING (SalesOrderID) GROUP BY ALL)
SELECT s.ProductID, CAST(s.year AS INT) AS year, p.Name AS name, CAST(s.units AS BIGINT) AS units,
       CAST(s.revenue AS DECIMAL(38,9)) AS revenue, CAST(s.units * p.StandardCost AS DECIMAL(38,9)) AS cost,
       CAST(s.revenue - s.units * p.StandardCost AS DECIMAL(38,9)) AS margin,
       CASE WHEN s.revenue <> 0 THEN CAST(s.revenue - s.units * p.StandardCost AS DOUBLE) / CAST(s.revenue AS DOUBLE) END AS margin_share
FROM sold s LEFT JOIN products p USING (ProductID)
"""


def reseller_revenue(headers: DataFrame, details: DataFrame, buyers: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores ranked by revenue of the orders placed through their accounts.

    A store's rank is one more than the number of stores with a higher revenue.
    """
    o = orders_with_revenue(headers, details, ["CustomerID"])
    store_of = buyers.where(F.col("StoreID").isNotNull()).select("CustomerID", "StoreID")
    per_store = (o.join(store_of, "CustomerID", "inner").groupBy("StoreID")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")))
    s = stores.select(F.col("BusinessEntityID").alias("StoreID"), F.col("Name").alias("name"))
    out = s.join(per_store, "StoreID", "left").select(
        "StoreID", "name", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", _zero()).alias("revenue"))
    return rows_before(storage.cut_lineage(out), -F.col("revenue"), "rank").withColumn("rank", F.col("rank") + 1)


RESELLER_REVENUE_SQL = "WITH " + ORDERS_CTE + """
, per_store AS (
  SELECT b.StoreID, count(*) AS orders, sum(t.revenue) AS revenue
  FROM current_orders o JOIN buyers b USING (CustomerID) LEFT JOIN order_totals t USING (SalesOrderID)
  WHERE b.StoreID IS NOT NULL GROUP BY b.StoreID),
s AS (
  SELECT st.BusinessEntityID AS StoreID, st.Name AS name, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
         CAST(coalesce(p.revenue, 0) AS DECIMAL(38,9)) AS revenue
  FROM stores st LEFT JOIN per_store p ON p.StoreID = st.BusinessEntityID)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS rank FROM s
"""


def repeat_purchase_cohorts(headers: DataFrame) -> DataFrame:
    """Customers per (first-order month, months since then).

    One shuffle by customer gathers each customer's distinct order months (partial aggregation
    keeps at most one entry per month and task); a second, small one counts per cohort cell.
    """
    o = current_orders(headers).select("CustomerID", F.trunc("OrderDate", "month").alias("m"))
    per_customer = o.groupBy("CustomerID").agg(F.collect_set("m").alias("months"))
    cells = per_customer.select(F.array_min("months").alias("c"), F.explode("months").alias("m"))
    offset = (F.year("m") - F.year("c")) * 12 + (F.month("m") - F.month("c"))
    counted = (cells.groupBy(F.date_format("c", "yyyy-MM").alias("cohort"), offset.cast("bigint").alias("offset"))
               .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size)


REPEAT_PURCHASE_COHORTS_SQL = "WITH " + ORDERS_CTE + """
, cm AS (SELECT DISTINCT CustomerID, date_trunc('month', OrderDate) AS m FROM current_orders),
  c AS (SELECT CustomerID, min(m) AS c FROM cm GROUP BY CustomerID),
  cells AS (
    SELECT strftime(c.c, '%Y-%m') AS cohort,
           CAST((year(cm.m) - year(c.c)) * 12 + month(cm.m) - month(c.c) AS BIGINT) AS "offset",
           count(*) AS customers
    FROM cm JOIN c USING (CustomerID) GROUP BY 1, 2)
SELECT cohort, "offset", customers,
       max(CASE WHEN "offset" = 0 THEN customers END) OVER (PARTITION BY cohort) AS cohort_size
FROM cells
"""


def basket_pairs(headers: DataFrame, details: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    Each order becomes its set of distinct products. Products in fewer than ``min_orders``
    orders cannot be in a qualifying pair, so they are removed before the self-join; an
    order then yields at most (distinct frequent products)^2 / 2 pairs, bounded by the product
    catalogue rather than by the data size.
    """
    lines = current_lines(details).join(headers.select("SalesOrderID"), "SalesOrderID", "left_semi")
    baskets = lines.select("SalesOrderID", "ProductID").distinct()
    frequent = (baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_orders).select("ProductID"))
    kept = baskets.join(frequent, "ProductID", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col("a.SalesOrderID") == F.col("b.SalesOrderID")) & (F.col("a.ProductID") < F.col("b.ProductID")))
    return (pairs.groupBy(F.col("a.ProductID").alias("product_a"), F.col("b.ProductID").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


BASKET_PAIRS_SQL = "WITH " + ORDERS_CTE + """
, baskets AS (
  SELECT DISTINCT SalesOrderID, ProductID FROM current_lines
  WHERE SalesOrderID IN (SELECT SalesOrderID FROM order_headers))
SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID
GROUP BY 1, 2 HAVING count(*) >= 20
"""


def approx_distinct_buyers_by_month(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct CustomerIDs per month (standard error ``rsd``; 5% at 95% needs <= 2.5%)."""
    o = current_orders(headers)
    return (o.groupBy(F.date_format("OrderDate", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("CustomerID", rsd).alias("buyers")))


def approx_order_total_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles, median and 99th percentile of TotalDue per territory (rank error <= n/accuracy)."""
    o = current_orders(headers)
    q = F.percentile_approx(F.col("TotalDue").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = o.groupBy("TerritoryID").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("TerritoryID", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def approx_top_products(details: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all delivered order lines, repeats counted.

    Counts are exact: a grouped count with map-side partial aggregation costs one small shuffle
    (one row per product and task), which is cheaper than a sketch merged on the driver, and it
    meets any error bound. The total N is a scalar subquery.
    """
    counts = details.groupBy("ProductID").agg(F.count(F.lit(1)).alias("lines"))
    total = details.agg(F.count(F.lit(1))).scalar()  # scalar subquery, computed once
    return counts.where(F.col("lines") >= total * F.lit(share)).select("ProductID", "lines")


APPROX_TOP_PRODUCTS_SQL = """
SELECT ProductID, count(*) AS lines FROM order_details GROUP BY ProductID
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_details)
"""


def stratified_order_sample(headers: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Bernoulli sample of current orders, decided per order by a seeded hash of its id.

    Each order is kept with probability ``fraction`` independently of its values and of how
    the data is partitioned, so the same seed always gives the same sample, and every
    (territory, month) stratum is sampled at the same rate. No shuffle beyond the revision pick.
    """
    o = current_orders(headers)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("SalesOrderID")), F.lit(2 ** 53)).cast("double") / F.lit(2.0 ** 53)
    return o.where(u < fraction).select("SalesOrderID", "TerritoryID", "OrderDate", "TotalDue")


CURRENT_ORDER_HEADERS_SQL = "WITH " + ORDERS_CTE + " SELECT * EXCLUDE (rn) FROM current_orders"


def sales_by_territory_month(headers: DataFrame, details: DataFrame, sales_territory: DataFrame) -> DataFrame:
    o = orders_with_revenue(headers, details, ["TerritoryID", "OrderDate"])
    agg = (o.groupBy("TerritoryID", F.date_format("OrderDate", "yyyy-MM").alias("month"))
           .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), _zero()).alias("revenue")))
    names = sales_territory.select(F.col("TerritoryID").alias("_tid"), F.col("Name").alias("territory"))
    return agg.join(names, agg.TerritoryID == names._tid, "left").select(
        "TerritoryID", "month", "territory", "orders", "revenue")


def seller_performance(headers: DataFrame, details: DataFrame, sales_person: DataFrame) -> DataFrame:
    o = orders_with_revenue(headers, details, ["SalesPersonID", "OrderDate"]).where(F.col("SalesPersonID").isNotNull())
    agg = (o.groupBy("SalesPersonID", F.year("OrderDate").alias("year"))
           .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), _zero()).alias("revenue")))
    quota = sales_person.select(F.col("BusinessEntityID").alias("_sp"), F.col("SalesQuota").alias("quota"))
    j = agg.join(quota, agg.SalesPersonID == quota._sp, "left")
    attainment = F.when(F.col("quota") != 0, F.col("revenue").cast("double") / F.col("quota").cast("double"))
    return j.select("SalesPersonID", F.col("year").cast("int"), "orders", "revenue", "quota", attainment.alias("attainment"))


def category_revenue_rollup(headers: DataFrame, details: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue and units by category and subcategory, with category subtotals and a grand total
    (a ROLLUP over the totals per product, so only as many rows as there are products meet their names)."""
    lines = current_lines(details).join(headers.select("SalesOrderID"), "SalesOrderID", "left_semi")
    names = product.select(F.col("ProductoID").alias("ProductID"), F.col("Categoria").alias("category"),
                           F.col("SubCategoria").alias("subcategory"))
    sold = lines.groupBy("ProductID").agg(F.sum("OrderQty").alias("units"), F.sum("LineTotal").cast("decimal(38,9)").alias("revenue"))
    agg = sold.join(names, "ProductID", "left").rollup("category", "subcategory").agg(
        F.sum("units").cast("bigint").alias("units"), F.coalesce(F.sum("revenue"), _zero()).alias("revenue"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, F.lit("subcategory")).when(F.col("_g") == 1, F.lit("category")).otherwise(F.lit("total"))
    return agg.select(level.alias("level"), "category", "subcategory", "units", "revenue")


def demographic_revenue(headers: DataFrame, details: DataFrame, buyers: DataFrame, persons: DataFrame) -> DataFrame:
    """Customers, orders and revenue by the survey's yearly income band and education.

    Only the two survey fields are parsed, before the join, so documents never travel. Orders are summed up per
    customer first.
    """
    from cantera.functions import xml as X

    shape = X.Shape(X.PERSON_SURVEY.root, tuple(f for f in X.PERSON_SURVEY.fields if f[0] in ("YearlyIncome", "Education")))
    doc = F.col("Demographics")
    p = persons.select(F.col("BusinessEntityID").alias("PersonID"), X.parse_strings(doc, shape.elements).alias("_x"),
                       X.root_name("Demographics").alias("_root"))
    p = p.select("PersonID", *X.shred(F.col("_x"), F.col("_root"), shape))
    o = orders_with_revenue(headers, details, ["CustomerID"]).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(38,9)").alias("revenue"))
    j = (o.join(buyers.select("CustomerID", "PersonID"), "CustomerID", "left")
         .join(p, "PersonID", "left"))
    return (j.groupBy(F.col("IngresoAnual").alias("income"), F.col("Educacion").alias("education"))
            .agg(F.count("CustomerID").alias("customers"), F.sum("orders").alias("orders"),
                 F.coalesce(F.sum("revenue"), _zero()).alias("revenue")))


def order_status_by_month(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Current orders per month of OrderDate and Status, with their value (exact TotalDue sum),
    revenue of their lines and how many are not yet shipped (NULL ShipDate)."""
    o = orders_with_revenue(headers, details, ["OrderDate", "Status", "TotalDue", "ShipDate"])
    return (o.groupBy(F.date_format("OrderDate", "yyyy-MM").alias("month"), "Status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalDue").alias("value"),
                 F.coalesce(F.sum("revenue"), _zero()).alias("revenue"),
                 F.count_if(F.col("ShipDate").isNull()).alias("unshipped")))


ORDER_STATUS_BY_MONTH_SQL = "WITH " + ORDERS_CTE + """
SELECT strftime(o.OrderDate, '%Y-%m') AS month, o.Status, count(*) AS orders,
       CAST(sum(o.TotalDue) AS DECIMAL(38,9)) AS value,
       CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(38,9)) AS revenue,
       CAST(count(*) FILTER (WHERE o.ShipDate IS NULL) AS BIGINT) AS unshipped
FROM current_orders o LEFT JOIN order_totals t USING (SalesOrderID)
GROUP BY 1, 2
"""
