"""The sales warehouse: six dimensions, the nested fact and the wide reporting table.

Each builder is a pure function from DataFrames to a DataFrame; :func:`build_warehouse` stores
them in dependency order and audits them. Joins are left outer equi-joins, as the source model
demands, and the fan-outs it implies (a person per email x phone, a store per store-only account)
are kept on purpose: the audits expose them. Small lookups are left to adaptive execution, which
broadcasts them only once their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera.functions import xml as X
from cantera.functions.text import full_name
from cantera.operators.nested import nest_rows
from cantera.operators.quality import key_audit
from cantera.operators.relational import latest_per_key, left_join_where, star_join
from cantera.plans.orders import current_lines, current_orders
from cantera import storage
from cantera.schemas import descriptor
from cantera.sources.csv_drops import csv_records, newest_drops, typed_records


class Lookups:
    """The small reference tables, each the newest landed CSV file of its name.

    The newest drops are parsed once (one Python stage for all of them) and their records
    checkpointed to the shared folder; each lookup is then a typed projection of those records.
    """

    def __init__(self, drops: DataFrame):
        self.drops = drops
        self._records: DataFrame | None = None

    def records(self) -> DataFrame:
        if self._records is None:
            self._records = storage.cut_lineage(csv_records(newest_drops(self.drops)))
        return self._records

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table in ("drops", "records"):
            raise AttributeError(table)
        rows = self.records().where(F.col("table_name") == table)
        return typed_records(rows, table).select(*[c.name for c in descriptor(table)])


# --- persons -----------------------------------------------------------------------------

def latest_address(entity_addresses: DataFrame) -> DataFrame:
    """Each entity's newest address link: greatest ModifiedDate as text, then AddressID, then
    AddressTypeID (all descending). Exact repeats are identical, so they need no extra pass."""
    return latest_per_key(
        entity_addresses, ["BusinessEntityID"],
        [F.col("ModifiedDate").desc(), F.col("AddressID").desc(), F.col("AddressTypeID").desc()],
    ).select("BusinessEntityID", "AddressID", "AddressTypeID", "ModifiedDate")


LATEST_ADDRESS_SQL = """
SELECT BusinessEntityID, AddressID, AddressTypeID, ModifiedDate FROM (
  SELECT *, row_number() OVER (PARTITION BY BusinessEntityID
                               ORDER BY ModifiedDate DESC, AddressID DESC, AddressTypeID DESC) AS rn
  FROM entity_addresses) WHERE rn = 1
"""


def person_full_names(persons: DataFrame) -> DataFrame:
    name = full_name(F.col("Title"), F.col("FirstName"), F.col("MiddleName"), F.col("LastName"))
    return persons.select("BusinessEntityID", name.alias("NombreCompleto"))


PERSON_FULL_NAMES_SQL = """
SELECT BusinessEntityID,
       coalesce(Title, '') || ' ' || coalesce(FirstName, '') || ' ' || coalesce(MiddleName, '') || ' ' || coalesce(LastName, '') AS NombreCompleto
FROM persons
"""


def shred_survey(df: DataFrame, key: str, shape: X.Shape) -> DataFrame:
    """``key`` then the typed fields of the ``Demographics`` document (one parse per row)."""
    parsed = df.select(key, X.parse_strings(F.col("Demographics"), shape.elements).alias("_x"),
                       X.root_name("Demographics").alias("_root"))
    return parsed.select(key, *X.shred(F.col("_x"), F.col("_root"), shape))


def survey_failures(df: DataFrame, key: str, shape: X.Shape, source: str) -> DataFrame:
    """Documents that are malformed, wrongly rooted or hold a value that does not convert."""
    doc = F.col("Demographics")
    # The parse sits inside a one-element generator: a filter on its fields cannot be pushed
    # below it, so the document is parsed once instead of once per field the filter reads.
    parsed = df.where(doc.isNotNull()).select(
        key, doc, F.explode(F.array(X.parse_strings(doc, shape.elements))).alias("_x"), X.root_name("Demographics").alias("_root"))
    reason, field = X.failure(F.col("Demographics"), F.col("_x"), F.col("_root"), shape)
    return (parsed.select(F.lit(source).alias("source"), F.col(key).alias("BusinessEntityID"),
                          reason.alias("reason"), field.alias("field"))
            .where(F.col("reason").isNotNull()))


def survey_quarantine(persons: DataFrame, stores: DataFrame) -> DataFrame:
    return survey_failures(persons, "BusinessEntityID", X.PERSON_SURVEY, "persons").unionByName(
        survey_failures(stores, "BusinessEntityID", X.STORE_SURVEY, "stores"))


def xml_to_json(persons: DataFrame) -> DataFrame:
    """``{ROOT: {FIELD: {"_text": TEXT}}}`` per document, for every direct child of the root with some text."""
    rooted = persons.select("BusinessEntityID", "Demographics", X.root_name("Demographics").alias("_root"))
    # In a one-element generator, so that the document is parsed once for all that reads its fields.
    parsed = rooted.select("BusinessEntityID", "_root", F.explode(F.array(X.parse_children("Demographics", "_root"))).alias("_fields"))
    return parsed.select("BusinessEntityID", X.to_json_text(F.col("_fields"), F.col("_root")).alias("json"))


PERSON_COLUMNS = [
    "PersonaID", "NombreCompleto", "Abreviatura", "PrimerNombre", "SegundoNombre", "ApellidoPaterno",
    "Sufijo", "Telefono", "TipoTelefono", "Correo", "CorreoMarketing", "TipoDireccion", "Direcccion1",
    "Direccion2", "Ciudad", "Provincia", "CodigoPostal", "Pais",
] + [f[1] for f in X.PERSON_SURVEY.fields]


def dim_person(persons: DataFrame, emails: DataFrame, phones: DataFrame, entity_addresses: DataFrame,
               addresses: DataFrame, lk: Lookups) -> DataFrame:
    """DimPersona: one row per person x email x phone, with the newest address and the survey.

    The survey XML is shredded in the first projection, so documents never enter a shuffle.
    """
    addr = (latest_address(entity_addresses).alias("ea")
            .join(addresses.alias("a"), "AddressID", "left")
            .join(lk.StateProvince.alias("sp"), F.col("a.StateProvinceID") == F.col("sp.StateProvinceID"), "left")
            .join(lk.CountryRegion.alias("cr"), F.col("sp.CountryRegionCode") == F.col("cr.CountryRegionCode"), "left")
            .join(lk.AddressType.alias("at"), F.col("ea.AddressTypeID") == F.col("at.AddressTypeID"), "left")
            .select(F.col("ea.BusinessEntityID").alias("_eid"), F.col("at.Name").alias("TipoDireccion"),
                    F.col("a.AddressLine1").alias("Direcccion1"), F.col("a.AddressLine2").alias("Direccion2"),
                    F.col("a.City").alias("Ciudad"), F.col("sp.Name").alias("Provincia"),
                    F.col("a.PostalCode").alias("CodigoPostal"), F.col("cr.Name").alias("Pais")))
    survey_cols = [f[1] for f in X.PERSON_SURVEY.fields]
    p = persons.select(
        "BusinessEntityID", "Title", "FirstName", "MiddleName", "LastName", "Suffix", "EmailPromotion",
        X.parse_strings(F.col("Demographics"), X.PERSON_SURVEY.elements).alias("_x"),
        X.root_name("Demographics").alias("_root"),
    ).select("*", *X.shred(F.col("_x"), F.col("_root"), X.PERSON_SURVEY)).drop("_x", "_root")
    e = emails.select(F.col("BusinessEntityID").alias("_be"), "EmailAddress")
    ph = (phones.alias("ph").join(lk.PhoneNumberType.alias("pt"), "PhoneNumberTypeID", "left")
          .select(F.col("ph.BusinessEntityID").alias("_bp"), F.col("ph.PhoneNumber"), F.col("pt.Name").alias("TipoTelefono")))
    out = (p.join(e, p.BusinessEntityID == e._be, "left")
           .join(ph, p.BusinessEntityID == ph._bp, "left")
           .join(addr, p.BusinessEntityID == addr._eid, "left"))
    return out.select(
        F.col("BusinessEntityID").alias("PersonaID"),
        full_name(F.col("Title"), F.col("FirstName"), F.col("MiddleName"), F.col("LastName")).alias("NombreCompleto"),
        F.col("Title").alias("Abreviatura"), F.col("FirstName").alias("PrimerNombre"),
        F.col("MiddleName").alias("SegundoNombre"), F.col("LastName").alias("ApellidoPaterno"),
        F.col("Suffix").alias("Sufijo"), F.col("PhoneNumber").alias("Telefono"), "TipoTelefono",
        F.col("EmailAddress").alias("Correo"), F.col("EmailPromotion").alias("CorreoMarketing"),
        "TipoDireccion", "Direcccion1", "Direccion2", "Ciudad", "Provincia", "CodigoPostal", "Pais",
        *survey_cols,
    )


def dim_customer(buyers: DataFrame, person: DataFrame) -> DataFrame:
    """DimCliente: accounts with a PersonID, each followed by its DimPersona rows."""
    b = buyers.where(F.col("PersonID").isNotNull()).select("CustomerID", "PersonID")
    out = b.join(person, b.PersonID == person.PersonaID, "left")
    return out.select(F.col("CustomerID").alias("ClienteID"), *[person[c] for c in PERSON_COLUMNS])


def dim_seller(sales_person: DataFrame, person: DataFrame) -> DataFrame:
    """DimVendedor: every sales person followed by their DimPersona rows."""
    s = sales_person.select(F.col("BusinessEntityID").alias("VendedorID"))
    out = s.join(person, s.VendedorID == person.PersonaID, "left")
    return out.select("VendedorID", *[person[c] for c in PERSON_COLUMNS])


def dim_reseller(stores: DataFrame, buyers: DataFrame) -> DataFrame:
    """DimDistribuidor: each store, repeated once per store-only account (kept once if none)."""
    shredded = shred_survey(stores.select("BusinessEntityID", "Name", "Demographics"), "BusinessEntityID", X.STORE_SURVEY)
    s = stores.select("BusinessEntityID", "Name").join(shredded, "BusinessEntityID", "left")
    acct = buyers.select(F.col("StoreID").alias("_sid"), F.col("PersonID").alias("_pid"))
    out = left_join_where(s, acct, s.BusinessEntityID == acct._sid, acct._pid.isNull())
    return out.select(F.col("BusinessEntityID").alias("DistribuidorID"), F.col("Name").alias("Distribuidor"),
                      *[f[1] for f in X.STORE_SURVEY.fields])


# Output names of the territory dimension, by source column.
TERRITORY_NAMES = [
    ("TerritoryID", "TerritorioID"), ("Name", "Territorio"), ("CountryRegionCode", "CodigoPais"),
    ("Group", "Grupo"), ("SalesYTD", "VentasYTD"), ("SalesLastYear", "VentasUltimoAno"),
    ("CostYTD", "CostoYTD"), ("CostLastYear", "CostoUltimoAno"),
]


def dim_territory(sales_territory: DataFrame) -> DataFrame:
    return sales_territory.select(*[F.col(f"`{a}`").alias(b) for a, b in TERRITORY_NAMES])


def dim_product(products: DataFrame, lk: Lookups) -> DataFrame:
    """DimProducto: finished goods with subcategory, category and model names."""
    p = products.where(F.col("FinishedGoodsFlag") == F.lit(True)).alias("p")
    out = (p.join(lk.ProductSubcategory.alias("sc"), F.col("p.ProductSubcategoryID") == F.col("sc.ProductSubcategoryID"), "left")
           .join(lk.ProductCategory.alias("c"), F.col("sc.ProductCategoryID") == F.col("c.ProductCategoryID"), "left")
           .join(lk.ProductModel.alias("m"), F.col("p.ProductModelID") == F.col("m.ProductModelID"), "left"))
    return out.select(
        F.col("p.ProductID").alias("ProductoID"), F.col("p.Name").alias("Producto"),
        F.col("p.ProductNumber").alias("CodigoProducto"), F.col("p.FinishedGoodsFlag").alias("FlagProductoTerminado"),
        F.col("p.Color").alias("Color"), F.col("p.StandardCost").alias("CostoEstandar"),
        F.col("p.ListPrice").alias("PrecioLista"), F.col("sc.Name").alias("SubCategoria"),
        F.col("c.Name").alias("Categoria"), F.col("m.Name").alias("Modelo"))


# --- sales -------------------------------------------------------------------------------

FACT_KEYS = ["VentaID", "FechaVenta", "FlagVentaOnline", "Estado", "ClienteID", "DistribuidorID",
             "VendedorID", "TerritorioID"]


def fact_sales(headers: DataFrame, details: DataFrame, buyers: DataFrame) -> DataFrame:
    """FactVentas: one row per current order with line count, exact total and nested lines.

    Orders and lines are both hash-partitioned by SalesOrderID, so the join and the per-order
    aggregate run in the same stage; the count, sum and array are one aggregate. An order
    without lines keeps ``Items = 1``, a NULL total and one all-NULL line, as a left join then
    ``count(1)`` gives. The buyer's StoreID is looked up after aggregation, on one row per order.
    """
    o = current_orders(headers).select("SalesOrderID", "OrderDate", "OnlineOrderFlag", "Status", "CustomerID",
                                       "SalesPersonID", "TerritoryID")
    lines = current_lines(details).select("SalesOrderID", "ProductID", "OrderQty", "LineTotal")
    per_order = (o.join(lines, "SalesOrderID", "left")
                 .groupBy("SalesOrderID", "OrderDate", "OnlineOrderFlag", "Status", "CustomerID", "SalesPersonID", "TerritoryID")
                 .agg(F.count(F.lit(1)).alias("Items"), F.sum("LineTotal").alias("MontoTotal"),
                      nest_rows([F.col("ProductID").alias("ProductoID"), F.col("OrderQty").alias("Cantidad"),
                                 F.col("LineTotal").alias("Monto")], "Detalle")))
    store_of = buyers.select(F.col("CustomerID").alias("_cid"), F.col("StoreID"))
    out = per_order.join(store_of, per_order.CustomerID == store_of._cid, "left")
    return out.select(
        F.col("SalesOrderID").alias("VentaID"), F.col("OrderDate").alias("FechaVenta"),
        F.col("OnlineOrderFlag").alias("FlagVentaOnline"), F.col("Status").alias("Estado"),
        F.col("CustomerID").alias("ClienteID"), F.col("StoreID").alias("DistribuidorID"),
        F.col("SalesPersonID").alias("VendedorID"), F.col("TerritoryID").alias("TerritorioID"),
        "Items", "MontoTotal", "Detalle")


FACT_SALES_SQL = """
WITH current_orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY RevisionNumber DESC) AS rn
                 FROM order_headers) WHERE rn = 1),
current_lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderDetailID ORDER BY SalesOrderID) AS rn
                 FROM order_details) WHERE rn = 1)
SELECT o.SalesOrderID AS VentaID, o.OrderDate AS FechaVenta, o.OnlineOrderFlag AS FlagVentaOnline,
       o.Status AS Estado, o.CustomerID AS ClienteID, b.StoreID AS DistribuidorID,
       o.SalesPersonID AS VendedorID, o.TerritoryID AS TerritorioID,
       count(*) AS Items, CAST(sum(l.LineTotal) AS DECIMAL(38,9)) AS MontoTotal,
       list({'ProductoID': l.ProductID, 'Cantidad': l.OrderQty, 'Monto': l.LineTotal}
            ORDER BY l.ProductID NULLS FIRST, l.OrderQty NULLS FIRST, l.LineTotal NULLS FIRST) AS Detalle
FROM current_orders o
LEFT JOIN current_lines l ON l.SalesOrderID = o.SalesOrderID
LEFT JOIN buyers b ON b.CustomerID = o.CustomerID
GROUP BY ALL
"""


def fact_lines(fact: DataFrame) -> DataFrame:
    """One row per element of Detalle with its 0-based position; VentaID and FechaVenta repeated."""
    return fact.select("VentaID", "FechaVenta", F.posexplode("Detalle").alias("pos", "_d")).select(
        "VentaID", "FechaVenta", F.col("pos").cast("bigint").alias("pos"),
        F.col("_d.ProductoID").alias("ProductoID"), F.col("_d.Cantidad").alias("Cantidad"),
        F.col("_d.Monto").alias("Monto"))


FACT_LINES_SQL = "WITH fact AS (" + FACT_SALES_SQL + """)
SELECT VentaID, FechaVenta, CAST(g.pos - 1 AS BIGINT) AS pos, g.d.ProductoID AS ProductoID,
       g.d.Cantidad AS Cantidad, g.d.Monto AS Monto
FROM fact, LATERAL (SELECT unnest(Detalle) AS d, generate_subscripts(Detalle, 1) AS pos) g
"""


def wide_sales(fact: DataFrame, customer: DataFrame, reseller: DataFrame, territory: DataFrame,
               seller: DataFrame, product: DataFrame) -> DataFrame:
    """TablonVentas: the fact with each line's product and each dimension embedded as a struct.

    Lines are unnested, enriched with the product and nested again per order, with the lines
    hash-partitioned by VentaID so the regrouping needs no further shuffle. The four order-level
    dimensions are joined to a narrow frame of order keys (no line arrays travel through those
    joins) and attached to the regrouped orders by VentaID. Structs are built after the joins,
    so an unmatched dimension gives a struct of NULL fields, not a NULL struct; dimension
    fan-out is kept.
    """
    scalar = ["VentaID", "FechaVenta", "FlagVentaOnline", "Estado", "Items", "MontoTotal"]
    exploded = fact.select(*scalar, F.explode("Detalle").alias("_d"))
    prod = product.alias("dp")
    enriched = exploded.join(prod, F.col("_d.ProductoID") == F.col("dp.ProductoID"), "left")
    line = F.struct(F.struct(*[F.col(f"dp.{c}") for c in product.columns]).alias("Producto"),
                    F.col("_d.Cantidad").alias("Cantidad"), F.col("_d.Monto").alias("Monto"))
    regrouped = (enriched.select(*scalar, line.alias("_line")).repartition("VentaID")
                 .groupBy(*scalar).agg(F.sort_array(F.collect_list("_line")).alias("Detalle")))

    keys = fact.select("VentaID", "ClienteID", "DistribuidorID", "TerritorioID", "VendedorID")
    dims = star_join(keys, [(territory, "TerritorioID", "Territorio"), (seller, "VendedorID", "Vendedor"),
                            (reseller, "DistribuidorID", "Distribuidor"), (customer, "ClienteID", "Cliente")],
                     keep=["VentaID"])
    w = regrouped.join(dims, "VentaID", "inner")
    return w.select("VentaID", "FechaVenta", "FlagVentaOnline", "Estado", "Items", "MontoTotal", "Detalle",
                    "Cliente", "Distribuidor", "Territorio", "Vendedor")


# Stored tables of the warehouse: (zone, name, key column, partitioned by sale day).
TABLES = [
    ("staging_zone", "DimPersona", "PersonaID", False),
    ("staging_zone", "DimCliente", "ClienteID", False),
    ("staging_zone", "DimVendedor", "VendedorID", False),
    ("staging_zone", "DimDistribuidor", "DistribuidorID", False),
    ("staging_zone", "DimTerritorio", "TerritorioID", False),
    ("staging_zone", "DimProducto", "ProductoID", False),
    ("staging_zone", "FactVentas", "VentaID", True),
    ("analytics_zone", "TablonVentas", "VentaID", True),
]

DAY = "FechaVentaDia"


def with_sale_day(df: DataFrame) -> DataFrame:
    """The stored form of a sales table: a sale-day column, rebalanced by it for the write."""
    return df.withColumn(DAY, F.to_date("FechaVenta")).hint("rebalance", DAY)


def audit(df: DataFrame, name: str, key: str) -> DataFrame:
    return key_audit(df, name, [key])
