"""The dimensions and the wide table on small made-up tables with NULL keys, repeated links and fan-out."""

import datetime as dt
from decimal import Decimal
from functools import partial

import pytest

from cantera.plans import warehouse as W
from cantera.schemas import struct_type


def _table(spark, name: str, *rows: dict):
    schema = struct_type(name)
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)


class _Lookups:
    """Stands in for the landed lookup files."""

    def __init__(self, **tables):
        self.__dict__.update(tables)


@pytest.fixture(scope="module")
def world(spark):
    survey = "<IndividualSurvey><TotalChildren>2</TotalChildren><BirthDate>1970-02-03Z</BirthDate><Gender> F </Gender></IndividualSurvey>"
    t = partial(_table, spark)
    lookups = _Lookups(
        StateProvince=t("StateProvince", {"StateProvinceID": 7, "Name": "Lima", "CountryRegionCode": "PE"}),
        CountryRegion=t("CountryRegion", {"CountryRegionCode": "PE", "Name": "Peru"}),
        AddressType=t("AddressType", {"AddressTypeID": 1, "Name": "Home"}),
        PhoneNumberType=t("PhoneNumberType", {"PhoneNumberTypeID": 1, "Name": "Cell"}),
        ProductSubcategory=t("ProductSubcategory", {"ProductSubcategoryID": 5, "ProductCategoryID": 6, "Name": "Road"}),
        ProductCategory=t("ProductCategory", {"ProductCategoryID": 6, "Name": "Bikes"}),
        ProductModel=t("ProductModel", {"ProductModelID": 8, "Name": "R-1"}))
    persons = t("Person", {"BusinessEntityID": 1, "FirstName": "Ana", "LastName": "Paz", "EmailPromotion": 1, "Demographics": survey},
                {"BusinessEntityID": 2, "Title": "Dr", "FirstName": "Leo", "LastName": "Rey", "EmailPromotion": 0})
    emails = t("EmailAddress", {"BusinessEntityID": 1, "EmailAddress": "a@x"}, {"BusinessEntityID": 1, "EmailAddress": "b@x"})
    phones = t("PersonPhone", {"BusinessEntityID": 1, "PhoneNumber": "1", "PhoneNumberTypeID": 1}, {"BusinessEntityID": 1, "PhoneNumber": "2", "PhoneNumberTypeID": 9})
    links = t("BusinessEntityAddress", {"BusinessEntityID": 1, "AddressID": 10, "AddressTypeID": 1, "ModifiedDate": "2011"},
              {"BusinessEntityID": 1, "AddressID": 11, "AddressTypeID": 1, "ModifiedDate": "2012"}, {"BusinessEntityID": 2, "AddressID": 99, "AddressTypeID": 3, "ModifiedDate": "2012"})
    addresses = t("Address", {"AddressID": 10, "City": "Old"}, {"AddressID": 11, "City": "New", "StateProvinceID": 7, "PostalCode": "007 "})
    person = W.dim_person(persons, emails, phones, links, addresses, lookups).cache()
    return lookups, person


def test_dim_person_keeps_every_email_with_every_phone(world):
    rows = world[1].collect()
    first = [r for r in rows if r.PersonaID == 1]
    assert {(r.Correo, r.Telefono, r.TipoTelefono) for r in first} == {(e, p, k) for e in ("a@x", "b@x") for p, k in (("1", "Cell"), ("2", None))}
    assert len(first) == 4 and {(r.Ciudad, r.Provincia, r.Pais, r.CodigoPostal, r.TipoDireccion) for r in first} == {("New", "Lima", "Peru", "007 ", "Home")}
    assert {(r.NombreCompleto, r.TotalHijos, r.FechaNacimiento, r.Genero) for r in first} == {(" Ana  Paz", 2, dt.date(1970, 2, 3), "F")}
    (second,) = [r for r in rows if r.PersonaID == 2]
    assert (second.NombreCompleto, second.Correo, second.Telefono, second.Ciudad, second.TipoDireccion, second.TotalHijos) == ("Dr Leo  Rey", None, None, None, None, None)


def test_customers_and_sellers_repeat_their_person_rows(spark, world):
    buyers = _table(spark, "Customer", {"CustomerID": 1, "PersonID": 1}, {"CustomerID": 2, "PersonID": 77}, {"CustomerID": 3, "StoreID": 5})
    found = sorted((r.ClienteID, r.PersonaID, r.Correo or "") for r in W.dim_customer(buyers, world[1]).collect())
    assert found == [(1, 1, "a@x"), (1, 1, "a@x"), (1, 1, "b@x"), (1, 1, "b@x"), (2, None, "")]
    people = _table(spark, "SalesPerson", {"BusinessEntityID": 2}, {"BusinessEntityID": 50})
    assert sorted((r.VendedorID, r.NombreCompleto) for r in W.dim_seller(people, world[1]).collect()) == [(2, "Dr Leo  Rey"), (50, None)]


def test_products_and_territories(spark, world):
    products = _table(spark, "Product", {"ProductID": 1, "Name": "A", "FinishedGoodsFlag": True, "ProductSubcategoryID": 5, "ProductModelID": 8},
                      {"ProductID": 2, "Name": "B", "FinishedGoodsFlag": True}, {"ProductID": 3, "Name": "C", "FinishedGoodsFlag": False})
    found = sorted((r.ProductoID, r.SubCategoria, r.Categoria, r.Modelo) for r in W.dim_product(products, world[0]).collect())
    assert found == [(1, "Road", "Bikes", "R-1"), (2, None, None, None)]
    (territory,) = W.dim_territory(_table(spark, "SalesTerritory", {"TerritoryID": 4, "Name": "South", "Group": "G", "CostYTD": Decimal(3)})).collect()
    assert (territory.TerritorioID, territory.Territorio, territory.Grupo, territory.CostoYTD) == (4, "South", "G", 3)


def test_wide_table_embeds_products_and_keeps_fan_out(spark, world):
    at = dt.datetime(2013, 1, 2)
    headers = _table(spark, "SalesOrderHeader", {"SalesOrderID": 1, "RevisionNumber": 1, "OrderDate": at, "CustomerID": 1, "TerritoryID": 4},
                     {"SalesOrderID": 2, "RevisionNumber": 1, "OrderDate": at, "CustomerID": 9})
    details = _table(spark, "SalesOrderDetail", {"SalesOrderID": 1, "SalesOrderDetailID": 1, "ProductID": 1, "OrderQty": 2, "LineTotal": Decimal("1.5")},
                     {"SalesOrderID": 1, "SalesOrderDetailID": 2, "ProductID": 66, "OrderQty": 1, "LineTotal": Decimal("2")})
    buyers = _table(spark, "Customer", {"CustomerID": 1, "PersonID": 1})
    products = _table(spark, "Product", {"ProductID": 1, "Name": "A", "FinishedGoodsFlag": True})
    wide = W.wide_sales(W.fact_sales(headers, details, buyers), W.dim_customer(buyers, world[1]),
                        W.dim_reseller(_table(spark, "Store"), buyers), W.dim_territory(_table(spark, "SalesTerritory", {"TerritoryID": 4, "Name": "South"})),
                        W.dim_seller(_table(spark, "SalesPerson"), world[1]), W.dim_product(products, world[0])).collect()
    first, (second,) = [r for r in wide if r.VentaID == 1], [r for r in wide if r.VentaID == 2]
    assert len(first) == 4  # one for each row of the customer's person
    for r in first:
        assert (r.Items, r.MontoTotal, r.Territorio.Territorio, r.Cliente.ClienteID, r.Vendedor.VendedorID) == (2, Decimal("3.5"), "South", 1, None)
        assert sorted((line.Producto.Producto or "", line.Cantidad) for line in r.Detalle) == [("", 1), ("A", 2)]
    assert (second.Items, second.MontoTotal, second.Cliente.ClienteID, second.Territorio.Territorio) == (1, None, None, None)
