"""Declared schemas of the source system's raw tables.

Each table is written as ``name type[!]`` in column order; ``!`` marks a REQUIRED column.
Types are the source system's: ``int`` is a 64-bit integer, ``num`` an exact decimal,
``bool`` is written True/False, ``date`` is yyyy-MM-dd, ``datetime`` has no time zone,
``bytes`` is base64 text. ``ModifiedDate`` is declared as text everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Source-system column declarations, per raw table, in file order ("!" = REQUIRED).
DECLARED = {
    "Address": "AddressID int!, AddressLine1 string!, AddressLine2 string, City string!, StateProvinceID int!, PostalCode string!, rowguid string!, ModifiedDate string!",
    "AddressType": "AddressTypeID int!, Name string!, rowguid string!, ModifiedDate string!",
    "BusinessEntityAddress": "BusinessEntityID int!, AddressID int!, AddressTypeID int!, rowguid string!, ModifiedDate string!",
    "CountryRegion": "CountryRegionCode string, Name string!, ModifiedDate string!",
    "Customer": "CustomerID int!, PersonID int, StoreID int, TerritoryID int, AccountNumber string!, rowguid string!, ModifiedDate string!",
    "EmailAddress": "BusinessEntityID int!, EmailAddressID int!, EmailAddress string, rowguid string!, ModifiedDate string!",
    "Employee": "BusinessEntityID int!, NationalIDNumber string!, LoginID string!, OrganizationNode bytes, OrganizationLevel int, JobTitle string!, BirthDate date!, MaritalStatus string!, Gender string!, HireDate date!, SalariedFlag bool!, VacationHours int!, SickLeaveHours int!, CurrentFlag bool!, rowguid string!, ModifiedDate string!",
    "Person": "BusinessEntityID int!, PersonType string!, NameStyle bool!, Title string, FirstName string!, MiddleName string, LastName string!, Suffix string, EmailPromotion int!, AdditionalContactInfo string, Demographics string, rowguid string!, ModifiedDate string!",
    "PersonPhone": "BusinessEntityID int!, PhoneNumber string!, PhoneNumberTypeID int!, ModifiedDate string!",
    "PhoneNumberType": "PhoneNumberTypeID int!, Name string!, ModifiedDate string!",
    "Product": "ProductID int!, Name string!, ProductNumber string!, MakeFlag bool!, FinishedGoodsFlag bool!, Color string, SafetyStockLevel int!, ReorderPoint int!, StandardCost num!, ListPrice num!, Size string, SizeUnitMeasureCode string, WeightUnitMeasureCode string, Weight num, DaysToManufacture int!, ProductLine string, Class string, Style string, ProductSubcategoryID int, ProductModelID int, SellStartDate datetime!, SellEndDate datetime, DiscontinuedDate datetime, rowguid string!, ModifiedDate string!",
    "ProductCategory": "ProductCategoryID int!, Name string!, rowguid string!, ModifiedDate string!",
    "ProductModel": "ProductModelID int!, Name string!, CatalogDescription string, Instructions string, rowguid string!, ModifiedDate string!",
    "ProductSubcategory": "ProductSubcategoryID int!, ProductCategoryID int!, Name string!, rowguid string!, ModifiedDate string!",
    "SalesOrderDetail": "SalesOrderID int!, SalesOrderDetailID int!, CarrierTrackingNumber string, OrderQty int!, ProductID int!, SpecialOfferID int!, UnitPrice num!, UnitPriceDiscount num!, LineTotal num!, rowguid string!, ModifiedDate string!",
    "SalesOrderHeader": "SalesOrderID int!, RevisionNumber int!, OrderDate datetime!, DueDate datetime!, ShipDate datetime, Status int!, OnlineOrderFlag bool!, SalesOrderNumber string!, PurchaseOrderNumber string, AccountNumber string, CustomerID int!, SalesPersonID int, TerritoryID int, BillToAddressID int!, ShipToAddressID int!, ShipMethodID int!, CreditCardID int, CreditCardApprovalCode string, CurrencyRateID int, SubTotal num!, TaxAmt num!, Freight num!, TotalDue num!, Comment string, rowguid string!, ModifiedDate string!",
    "SalesPerson": "BusinessEntityID int!, TerritoryID int, SalesQuota num, Bonus num!, CommissionPct num!, SalesYTD num!, SalesLastYear num!, rowguid string!, ModifiedDate string!",
    "SalesTerritory": "TerritoryID int!, Name string!, CountryRegionCode string!, Group string!, SalesYTD num!, SalesLastYear num!, CostYTD num!, CostLastYear num!, rowguid string!, ModifiedDate string!",
    "StateProvince": "StateProvinceID int!, StateProvinceCode string!, CountryRegionCode string!, IsOnlyStateProvinceFlag bool!, Name string!, TerritoryID int!, rowguid string!, ModifiedDate string!",
    "Store": "BusinessEntityID int!, Name string!, SalesPersonID int, Demographics string, rowguid string!, ModifiedDate string!",
    # Station list used by the weather backfill.
    "stations": "station_id string!, alt string!, cate_esta string!",
    # Raw observation tables written by the station ingests.
    "estacion_convencional": "station_id string, date string, temperature_max float, temperature_min float, humidity float, precipitation float",
    "estacion_automatica": "station_id string, date string, hour string, temperature num, precipitation num, humidity num, wind_direction num, wind_velocity num",
}

# Which landed Parquet table holds the export of each source-system table.
EXPORT_TABLES = {
    "order_headers": "SalesOrderHeader",
    "order_details": "SalesOrderDetail",
    "buyers": "Customer",
    "persons": "Person",
    "stores": "Store",
    "entity_addresses": "BusinessEntityAddress",
    "addresses": "Address",
    "emails": "EmailAddress",
    "phones": "PersonPhone",
    "products": "Product",
}

MONEY = T.DecimalType(38, 9)

SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.LongType(),
    "num": MONEY,
    "bool": T.BooleanType(),
    "date": T.DateType(),
    "datetime": T.TimestampNTZType(),
    "bytes": T.BinaryType(),
    "float": T.DoubleType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    required: bool

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.kind]


def descriptor(table: str) -> list[Column]:
    """The declared columns of a raw table, in order."""
    cols = []
    for item in DECLARED[table].split(","):
        name, kind = item.strip().split(" ")
        cols.append(Column(name, kind.rstrip("!"), kind.endswith("!")))
    return cols


def struct_type(table: str) -> T.StructType:
    """The Spark schema of a raw table (nullability is enforced by the loader, not the type)."""
    return T.StructType([T.StructField(c.name, c.spark_type, True) for c in descriptor(table)])


def required_columns(table: str) -> list[str]:
    return [c.name for c in descriptor(table) if c.required]
