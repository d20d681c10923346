"""Data-quality audits of the raw tables: required columns, natural keys, dangling references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera.operators.quality import null_counts, orphans
from cantera.schemas import EXPORT_TABLES, required_columns
from cantera.sources.csv_drops import lookup_table


class RequiredViolation(Exception):
    pass


def required_violations(tables: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """NULL counts of every REQUIRED column (as the source schema declares) of each table.

    With ``strict``, a table with any NULL in a required column fails the job.
    """
    parts = [null_counts(df, name, required_columns(EXPORT_TABLES[name])) for name, df in tables.items()]
    out = reduce(DataFrame.unionByName, parts)
    if strict:
        bad = out.where(F.col("nulls") > 0).select("table_name").distinct().collect()
        if bad:
            raise RequiredViolation(f"NULL in REQUIRED columns of: {sorted(r[0] for r in bad)}")
    return out


# Natural key of each raw table.
NATURAL_KEYS = {
    "order_headers": ["SalesOrderID"],
    "order_details": ["SalesOrderDetailID"],
    "buyers": ["CustomerID"],
    "persons": ["BusinessEntityID"],
    "stores": ["BusinessEntityID"],
    "entity_addresses": ["BusinessEntityID", "AddressID", "AddressTypeID"],
    "addresses": ["AddressID"],
    "emails": ["EmailAddressID"],
    "phones": ["BusinessEntityID", "PhoneNumber", "PhoneNumberTypeID"],
    "products": ["ProductID"],
    "station_pages": ["station_id", "month"],
}


def raw_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """rows, distinct_keys and repeated_rows per table, from one aggregation each.

    Whole rows are grouped first (identical rows collapse, with their count); the key's
    distinct count is unchanged by that collapse, so all three figures come from the grouped
    rows without a second pass or a join.
    """
    parts = []
    for name, df in tables.items():
        keys = NATURAL_KEYS[name]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_keys", "repeated_rows"))
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(t: dict[str, DataFrame], drops: DataFrame) -> DataFrame:
    """Counts of child rows (and distinct values) referencing no parent row, per relation."""
    relations = [
        (t["order_details"], "SalesOrderID", t["order_headers"], "SalesOrderID", "order_details.SalesOrderID->order_headers"),
        (t["order_details"], "ProductID", t["products"], "ProductID", "order_details.ProductID->products"),
        (t["order_headers"], "CustomerID", t["buyers"], "CustomerID", "order_headers.CustomerID->buyers"),
        (t["buyers"], "PersonID", t["persons"], "BusinessEntityID", "buyers.PersonID->persons"),
        (t["buyers"], "StoreID", t["stores"], "BusinessEntityID", "buyers.StoreID->stores"),
        (t["entity_addresses"], "AddressID", t["addresses"], "AddressID", "entity_addresses.AddressID->addresses"),
        (t["order_headers"], "TerritoryID", lookup_table(drops, "SalesTerritory"), "TerritoryID", "order_headers.TerritoryID->SalesTerritory"),
        (t["addresses"], "StateProvinceID", lookup_table(drops, "StateProvince"), "StateProvinceID", "addresses.StateProvinceID->StateProvince"),
        (t["order_headers"], "SalesPersonID", lookup_table(drops, "SalesPerson"), "BusinessEntityID", "order_headers.SalesPersonID->SalesPerson"),
    ]
    return reduce(DataFrame.unionByName, [orphans(c, col, p, pk, rel) for c, col, p, pk, rel in relations])


def required_violations_sql() -> str:
    """Reference SQL (DuckDB) of :func:`required_violations` over the export tables."""
    parts = []
    for table, source in EXPORT_TABLES.items():
        for c in required_columns(source):
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls FROM {table}")
    return "\nUNION ALL\n".join(parts)


def raw_key_audit_sql() -> str:
    """Reference SQL (DuckDB) of :func:`raw_key_audit`."""
    parts = []
    for table, keys in NATURAL_KEYS.items():
        cols = ", ".join(keys)
        complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(
            f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} WHERE {complete})) AS distinct_keys, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows")
    return "\nUNION ALL\n".join(parts)


REQUIRED_VIOLATIONS_SQL = required_violations_sql()
RAW_KEY_AUDIT_SQL = raw_key_audit_sql()
