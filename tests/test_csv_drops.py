"""CSV drops: record splitting, typing under the declared schema, newest drop per table."""

import datetime
import tempfile

from cantera import storage
from cantera.plans.raw_load import load_raw_zone
from cantera.sources.csv_drops import csv_records, lookup_table, newest_drops, typed_records

# Made-up CSV content for the test.
TERRITORY = ('TerritoryID,Name,CountryRegionCode,Group,SalesYTD,SalesLastYear,CostYTD,CostLastYear,rowguid,ModifiedDate\n'
             '1,"Islas Vela, Las",NA,"Sur ""A""",12.75,1,2,3,g1,2010-01-01 00:00:00\n'
             '2,"Línea\nDos",07 ,Norte,0,0,0,0,g2,2010-01-01 00:00:00.000\n'
             '3,,US,Norte,abc,0,0,0,g3,2010-01-01\n')


def _drops(spark, rows):
    return spark.createDataFrame(rows, "file_id long, table_name string, path string, landed_at timestamp_ntz, content string")


def test_records_and_types(spark):
    d = datetime.datetime(2014, 7, 1)
    drops = _drops(spark, [(1, "SalesTerritory", "p", d, TERRITORY)])
    typed = {r.TerritoryID: r for r in typed_records(csv_records(drops), "SalesTerritory").collect()}
    assert typed[1].Name == "Islas Vela, Las" and typed[1].Group == 'Sur "A"' and typed[1].CountryRegionCode == "NA"
    assert str(typed[1].SalesYTD) == "12.750000000" and typed[1]._violation is None
    assert typed[2].Name == "Línea\nDos" and typed[2].CountryRegionCode == "07 "
    assert typed[3].Name is None and typed[3]._violation == "Name: required"


def test_type_violation_and_newest(spark):
    old, new = datetime.datetime(2014, 5, 1), datetime.datetime(2014, 7, 1)
    body = "PhoneNumberTypeID,Name,ModifiedDate\n"
    drops = _drops(spark, [(1, "PhoneNumberType", "a", old, body + "1,Movil,x\n"),
                           (2, "PhoneNumberType", "b", new, body + "1,Celular,x\nabc,Casa,x\n")])
    assert [r.file_id for r in newest_drops(drops).collect()] == [2]
    typed = typed_records(csv_records(newest_drops(drops)), "PhoneNumberType").collect()
    assert sorted(str(r._violation) for r in typed) == ["None", "PhoneNumberTypeID: type"]
    assert [r.Name for r in lookup_table(drops, "PhoneNumberType").collect()] == ["Celular", "Casa"]


def test_field_of_any_length(spark):
    body = f'PhoneNumberTypeID,Name,ModifiedDate\n1,"{"x" * 200_000}",y\n'
    drops = _drops(spark, [(1, "PhoneNumberType", "a", datetime.datetime(2014, 5, 1), body)])
    assert len(lookup_table(drops, "PhoneNumberType").first().Name) == 200_000


def test_every_landed_table_is_reported(spark):
    day = datetime.datetime(2014, 5, 1)
    drops = _drops(spark, [(1, "PhoneNumberType", "a", day, "PhoneNumberTypeID,Name,ModifiedDate\n"),
                           (2, "Mystery", "b", day, "a,b\n1,2\n3,4\n"),
                           (3, "AddressType", "c", day, "AddressTypeID,Name,rowguid,ModifiedDate\n1,Home,g,x\n")])
    store = storage.TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=storage.shared_root(spark)))
    audit = {r.table_name: (r.file_id, r.rows, r.violations, r.loaded) for r in load_raw_zone(store, drops).collect()}
    assert audit == {"PhoneNumberType": (1, 0, 0, True), "Mystery": (2, 2, 2, False), "AddressType": (3, 1, 0, True)}
    assert store.read("raw_zone", "PhoneNumberType").count() == 0
    assert {r.reason for r in store.read("raw_zone", "quarantine_undeclared").collect()} == {"undeclared table"}


def test_csv_tables_load_whole_or_not_at_all(spark, tmp_path):
    """Rows are made up: quoted empty text, NULLs, line breaks, long fields, missing and unconvertible values."""
    from cantera import storage
    from cantera.plans.csv_load import load_csv_tables
    store = storage.TableStore(spark, str(tmp_path / "store"))
    header = "BusinessEntityID,EmailAddressID,EmailAddress,rowguid,ModifiedDate\n"
    long_text = "x" * 300_000

    def load(case: str, *files: str):
        (tmp_path / case).mkdir()
        for i, text in enumerate(files):
            (tmp_path / case / f"{i}.csv").write_text(header + text, newline="")
        found = load_csv_tables(store, {"emails": ("EmailAddress", str(tmp_path / case))}).collect()
        return {r.column_name: (r.rows, r.nulls, r.chars, r.total) for r in found}

    first = load("good", f'1,1,,"",{long_text}\n1,1,,"",{long_text}\n', '2,3,"a ""b"", \\ \r\nc ",g,d\n')
    assert first["EmailAddress"] == (3, 2, 13, None) and first["rowguid"] == (3, 0, 1, None)
    assert first["ModifiedDate"] == (3, 0, 600_001, None) and first["BusinessEntityID"] == (3, 0, None, 4)
    assert {r.EmailAddress for r in store.read("raw_zone", "emails").collect()} == {None, 'a "b", \\ \r\nc '}
    assert load("missing", "1,,a,b,c\n") == first and load("wrong", "1,2,a,b,c\nx,2,a,b,c\n") == first
    assert [r.reason for r in store.read("raw_zone", "quarantine_emails").collect()] == ["BusinessEntityID: type"]
    assert load("headers", "", "")["EmailAddress"] == (0, 0, 0, None)
