"""What customers buy, how they compare, and what to offer them next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantera import storage
from cantera.operators.ranking import rows_before
from cantera.plans.orders import ORDERS_CTE, current_lines, current_orders, orders_with_revenue


def customer_rfm(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Every buying customer with scores from 1 (worst) to 5 for recency, frequency and revenue.

    A score is 1 + floor(5 * w / n), where w of all n customers are strictly worse, so equal values get equal scores."""
    orders = orders_with_revenue(headers, details, ["CustomerID", "OrderDate"])
    each = storage.cut_lineage(orders.groupBy("CustomerID").agg(
        F.to_date(F.max("OrderDate")).alias("last"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("revenue")))
    whole = each.agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("n")).first()
    each = each.select("CustomerID", F.datediff(F.lit(whole["last"]), "last").cast("bigint").alias("days_since"), "orders", "revenue")
    for score, better in (("recency", -F.col("days_since")), ("frequency", F.col("orders")), ("monetary", F.col("revenue"))):
        each = rows_before(each, better, score).withColumn(score, F.expr(f"int(1 + (5 * {score}) div {max(whole['n'], 1)})"))
    return each


CUSTOMER_RFM_SQL = "WITH " + ORDERS_CTE + """
, each_customer AS (
  SELECT CustomerID, max(CAST(OrderDate AS DATE)) AS last, count(*) AS orders,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,9)) AS revenue
  FROM current_orders LEFT JOIN order_totals USING (SalesOrderID) GROUP BY CustomerID)
SELECT CustomerID, CAST((SELECT max(last) FROM each_customer) - last AS BIGINT) AS days_since, orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER () AS INT) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS monetary
FROM each_customer
"""


def product_recommendations(headers: DataFrame, details: DataFrame, products: DataFrame, related: int = 20, offers: int = 5) -> DataFrame:
    """The products that each customer has not bought and that most often sell together with what they have.

    Each product keeps the ``related`` products found in the most orders with it (ties: lower id). A product's score
    for a customer is the sum of those numbers over all products they have bought. An order gives at most the pairs
    of its own products, and the related products are a table of the catalogue's size."""
    finished = products.where("FinishedGoodsFlag").select("ProductID")
    orders = current_orders(headers).select("SalesOrderID", "CustomerID")
    lines = current_lines(details).select("SalesOrderID", "ProductID").distinct().join(finished, "ProductID", "left_semi")
    baskets = orders.join(lines, "SalesOrderID")
    held = baskets.groupBy("SalesOrderID").agg(F.collect_set("ProductID").alias("held"))
    pairs = held.select(F.explode("held").alias("a"), "held").select("a", F.explode("held").alias("b")).where("a <> b")
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    best = Window.partitionBy("a").orderBy(F.desc("together"), "b")
    near = together.withColumn("place", F.row_number().over(best)).where(F.col("place") <= related)
    near = near.groupBy(F.col("a").alias("ProductID")).agg(F.collect_list(F.struct("b", "together")).alias("near"))

    bought = baskets.select("CustomerID", "ProductID").distinct()
    # What they have bought travels along with the scores, so that it needs no join of its own.
    own = F.array(F.struct(F.col("ProductID").alias("b"), F.lit(None).cast("bigint").alias("together")))
    scored = bought.join(near, "ProductID", "left").select("CustomerID", F.explode(F.concat(own, F.coalesce("near", F.array().cast(
        "array<struct<b: bigint, together: bigint>>")))).alias("of"))
    scores = scored.groupBy("CustomerID", F.col("of.b").alias("ProductID")).agg(
        F.sum("of.together").alias("score"), F.count_if(F.col("of.together").isNull()).alias("has")).where("has = 0")
    first = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "ProductID")
    return scores.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= offers).select(
        "CustomerID", F.col("rank").cast("bigint").alias("rank"), "ProductID", "score")


PRODUCT_RECOMMENDATIONS_SQL = "WITH " + ORDERS_CTE + """
, baskets AS (
  SELECT DISTINCT o.SalesOrderID, o.CustomerID, l.ProductID
  FROM current_orders o JOIN current_lines l USING (SalesOrderID) JOIN products p USING (ProductID) WHERE p.FinishedGoodsFlag),
together AS (
  SELECT a.ProductID AS a, b.ProductID AS b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID <> b.ProductID GROUP BY ALL),
related AS (SELECT * FROM together QUALIFY row_number() OVER (PARTITION BY a ORDER BY n DESC, b) <= 20),
bought AS (SELECT DISTINCT CustomerID, ProductID FROM baskets),
scores AS (
  SELECT c.CustomerID, r.b AS ProductID, sum(r.n) AS score FROM bought c JOIN related r ON r.a = c.ProductID
  WHERE NOT EXISTS (SELECT 1 FROM bought h WHERE h.CustomerID = c.CustomerID AND h.ProductID = r.b) GROUP BY ALL)
SELECT CustomerID, row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, ProductID) AS rank, ProductID,
       CAST(score AS BIGINT) AS score
FROM scores QUALIFY rank <= 5
"""


def address_spans(links: DataFrame, addresses: DataFrame) -> DataFrame:
    """The StateProvinceID of each person or store from one address link to the next: ``since`` up to, but without,
    ``until`` (NULL for the newest). Of links made at one time, the highest AddressID, then AddressTypeID counts."""
    since = F.col("ModifiedDate").try_cast("timestamp_ntz")
    linked = links.select(F.col("BusinessEntityID").alias("owner"), "AddressID", "AddressTypeID", since.alias("since")).distinct()
    order = Window.partitionBy("owner").orderBy("since", "AddressID", "AddressTypeID")
    spans = linked.where(F.col("since").isNotNull()).withColumn("until", F.lead("since").over(order))
    spans = spans.where("until is null or since < until")
    return spans.join(addresses.select("AddressID", "StateProvinceID"), "AddressID", "left").select("owner", "since", "until", "StateProvinceID")


def sales_by_province_at_sale(headers: DataFrame, details: DataFrame, buyers: DataFrame, links: DataFrame, addresses: DataFrame,
                              provinces: DataFrame, countries: DataFrame) -> DataFrame:
    """Orders, customers and revenue per month and province in which the customer lived when they ordered.

    Spans of one owner do not overlap, so an order meets one address at most. Orders of unknown customers, and those
    placed before the owner had an address, count under a NULL province."""
    orders = orders_with_revenue(headers, details, ["CustomerID", "OrderDate"])
    owners = buyers.select("CustomerID", F.coalesce("PersonID", "StoreID").alias("owner"))
    # One row per customer and moment, before addresses are looked up.
    sold = orders.groupBy("CustomerID", "OrderDate").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(38,9)").alias("revenue"))
    sold, spans = sold.join(owners, "CustomerID", "left").alias("o"), address_spans(links, addresses).alias("a")
    then = (F.col("o.owner") == F.col("a.owner")) & (F.col("since") <= F.col("OrderDate")) & (
        F.col("until").isNull() | (F.col("OrderDate") < F.col("until")))
    total = sold.join(spans, then, "left").groupBy("StateProvinceID", F.date_format("OrderDate", "yyyy-MM").alias("month")).agg(
        F.sum("orders").alias("orders"), F.count_distinct("CustomerID").alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("revenue"))
    named = provinces.select("StateProvinceID", F.col("Name").alias("province"), "CountryRegionCode").join(
        countries.select("CountryRegionCode", F.col("Name").alias("country")), "CountryRegionCode", "left")
    return total.join(named, "StateProvinceID", "left").select("StateProvinceID", "month", "province", "country", "orders", "customers", "revenue")
