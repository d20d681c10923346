"""Each query against its reference SQL in DuckDB, over the sf0.01 tables."""

import pytest

from cantera import jobs
from cantera.plans import audits, customers, sales, warehouse
from compare import assert_same

CASES = {
    "fact_sales": (jobs.fact_sales, warehouse.FACT_SALES_SQL),
    "fact_lines": (jobs.fact_lines, warehouse.FACT_LINES_SQL),
    "latest_address": (jobs.latest_address, warehouse.LATEST_ADDRESS_SQL),
    "person_full_names": (jobs.person_full_names, warehouse.PERSON_FULL_NAMES_SQL),
    "required_violations": (jobs.required_violations, audits.REQUIRED_VIOLATIONS_SQL),
    "raw_key_audit": (jobs.raw_key_audit, audits.RAW_KEY_AUDIT_SQL),
    "current_order_headers": (jobs.current_order_headers, sales.CURRENT_ORDER_HEADERS_SQL),
    "sales_by_day": (jobs.sales_by_day, sales.SALES_BY_DAY_SQL),
    "order_status_by_month": (jobs.order_status_by_month, sales.ORDER_STATUS_BY_MONTH_SQL),
    "stream_order_revisions": (jobs.stream_order_revisions, sales.SALES_BY_DAY_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL),
    "online_share_by_month": (jobs.online_share_by_month, sales.ONLINE_SHARE_BY_MONTH_SQL),
    "open_orders": (jobs.open_orders, sales.OPEN_ORDERS_SQL),
    "inactive_customers": (jobs.inactive_customers, sales.INACTIVE_CUSTOMERS_SQL),
    "subtotal_mismatch": (jobs.subtotal_mismatch, sales.SUBTOTAL_MISMATCH_SQL),
    "line_total_mismatch": (jobs.line_total_mismatch, sales.LINE_TOTAL_MISMATCH_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    "product_margins": (jobs.product_margins, sales.PRODUCT_MARGINS_SQL),
    "reseller_revenue": (jobs.reseller_revenue, sales.RESELLER_REVENUE_SQL),
    "repeat_purchase_cohorts": (jobs.repeat_purchase_cohorts, sales.REPEAT_PURCHASE_COHORTS_SQL),
    "basket_pairs": (jobs.basket_pairs, sales.BASKET_PAIRS_SQL),
    "customer_rfm": (jobs.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "product_recommendations": (jobs.product_recommendations, customers.PRODUCT_RECOMMENDATIONS_SQL),
    "approx_top_products": (jobs.approx_top_products, sales.APPROX_TOP_PRODUCTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", ["sales_by_day", "fact_sales", "basket_pairs", "raw_key_audit", "latest_address",
                                  "customer_rfm", "product_recommendations", "product_margins", "reseller_revenue"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd), sql, odd)
