"""Survey XML: hand-written cases and a brute-force check against the standard library parser."""

import xml.etree.ElementTree as ET
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from cantera.functions import xml as X
from cantera.plans import warehouse as W

# Made-up survey documents for the test.
DOCS = [
    (1, '<IndividualSurvey xmlns="http://x"><TotalChildren> 007 </TotalChildren><Gender/><Education></Education>'
        '<Occupation>T&#233;cnico &amp; Dise&#241;o</Occupation><DateFirstPurchase>2003-09-01Z</DateFirstPurchase>'
        '<TotalPurchaseYTD>12.75</TotalPurchaseYTD></IndividualSurvey>'),
    (2, '<IndividualSurvey xmlns="http://x"><TotalChildren>1</TotalChildren><Gender>M'),
    (3, None),
    (4, '<StoreSurvey><TotalChildren>5</TotalChildren></StoreSurvey>'),
    (5, '<IndividualSurvey><TotalChildren>abc</TotalChildren><NumberCarsOwned>2</NumberCarsOwned></IndividualSurvey>'),
    (6, '<?xml version="1.0"?><!-- c --><p:IndividualSurvey xmlns:p="http://x"><p:Gender>F</p:Gender></p:IndividualSurvey>'),
]


def _people(spark):
    return spark.createDataFrame(DOCS, "BusinessEntityID long, Demographics string")


def test_shred_cases(spark):
    rows = {r.BusinessEntityID: r for r in W.shred_survey(_people(spark), "BusinessEntityID", X.PERSON_SURVEY).collect()}
    r1 = rows[1]
    assert r1.TotalHijos == 7 and r1.Genero is None and r1.Educacion is None
    assert r1.Profesion == "Técnico & Diseño"
    assert str(r1.PrimeraFechaCompra) == "2003-09-01"
    assert r1.TotalComprasYTD == Decimal("12.750000000")
    assert all(v is None for k, v in rows[2].asDict().items() if k != "BusinessEntityID")  # malformed
    assert all(v is None for k, v in rows[3].asDict().items() if k != "BusinessEntityID")  # NULL
    assert all(v is None for k, v in rows[4].asDict().items() if k != "BusinessEntityID")  # wrong root
    assert rows[5].TotalHijos is None and rows[5].NumeroCarros == 2  # bad cast only hits its field
    assert rows[6].Genero == "F"  # prefix and prolog


def test_quarantine_reasons(spark):
    people = _people(spark)
    stores = spark.createDataFrame([(9, "<StoreSurvey><AnnualSales>x</AnnualSales></StoreSurvey>")],
                                   "BusinessEntityID long, Demographics string")
    got = {(r.source, r.BusinessEntityID): (r.reason, r.field) for r in W.survey_quarantine(people, stores).collect()}
    assert got == {("persons", 2): ("malformed", None), ("persons", 4): ("root", None),
                   ("persons", 5): ("cast", "TotalChildren"), ("stores", 9): ("cast", "AnnualSales")}


def test_json_text(spark):
    import json
    rows = {r.BusinessEntityID: r.json for r in W.xml_to_json(_people(spark)).collect()}
    doc = json.loads(rows[1])
    assert doc["IndividualSurvey"]["TotalChildren"] == {"_text": "007"}
    assert "Gender" not in doc["IndividualSurvey"]
    assert rows[2] is None and rows[3] is None
    assert json.loads(rows[4]) == {"StoreSurvey": {"TotalChildren": {"_text": "5"}}}


def test_json_keeps_undeclared_children(spark):
    import json
    # Made-up document with a child outside the declared survey fields.
    df = spark.createDataFrame([(1, "<IndividualSurvey><Hobby> chess </Hobby><Gender>F</Gender></IndividualSurvey>")],
                               "BusinessEntityID long, Demographics string")
    doc = json.loads(W.xml_to_json(df).collect()[0].json)
    assert doc == {"IndividualSurvey": {"Hobby": {"_text": "chess"}, "Gender": {"_text": "F"}}}


def test_json_matches_standard_parser(spark, sf001):
    import json
    persons = spark.read.parquet(f"{sf001}/persons.parquet")
    got = {r.BusinessEntityID: r.json for r in W.xml_to_json(persons).collect()}
    for pid, doc in duckdb.sql(f"SELECT BusinessEntityID, Demographics FROM '{sf001}/persons.parquet'").fetchall():
        try:
            root = ET.fromstring(doc) if doc is not None else None
        except ET.ParseError:
            root = None
        if root is None:
            assert got[pid] is None, pid
            continue
        fields = {}
        for ch in root:
            text = (ch.text or "").strip(" \t\n\r")
            if text:
                fields[ch.tag.split("}")[-1]] = {"_text": text}
        assert json.loads(got[pid]) == {root.tag.split("}")[-1]: fields}, pid


def _expected(doc, shape):
    if doc is None:
        return None
    try:
        root = ET.fromstring(doc)
    except ET.ParseError:
        return None
    if root.tag.split("}")[-1] != shape.root:
        return None
    out = {}
    for ch in root:
        out[ch.tag.split("}")[-1]] = (ch.text or "").strip(" \t\n\r") or None
    return out


def test_shred_matches_standard_parser(spark, sf001):
    persons = spark.read.parquet(f"{sf001}/persons.parquet")
    got = {r.BusinessEntityID: r for r in W.shred_survey(persons, "BusinessEntityID", X.PERSON_SURVEY).collect()}
    docs = duckdb.sql(f"SELECT BusinessEntityID, Demographics FROM '{sf001}/persons.parquet'").fetchall()
    checked = 0
    for pid, doc in docs:
        exp = _expected(doc, X.PERSON_SURVEY)
        row = got[pid]
        for element, name, kind in X.PERSON_SURVEY.fields:
            text = None if exp is None else exp.get(element)
            value = getattr(row, name)
            if text is None:
                assert value is None, (pid, name)
            elif kind == "string":
                assert value == text, (pid, name)
            elif kind == "bigint":
                assert value == int(text), (pid, name)
            elif kind == "decimal":
                assert value == Decimal(text), (pid, name)
            else:
                assert str(value) == text.rstrip("Z"), (pid, name)
            checked += 1
    assert checked == 13 * len(docs)


def test_sql_functions(spark):
    from cantera.sql_functions import register_functions
    spark.sql("CREATE DATABASE IF NOT EXISTS staging_zone")
    register_functions(spark, "staging_zone")
    _people(spark).createOrReplaceTempView("survey_docs")
    rows = {r[0]: r[1] for r in spark.sql(
        "SELECT BusinessEntityID, staging_zone.shred_person_survey(Demographics) FROM survey_docs").collect()}
    assert rows[1].TotalHijos == 7 and rows[1].Profesion == "Técnico & Diseño"
    assert rows[2] is None and rows[4] is None


def test_shred_equals_json_then_path(spark, sf001):
    persons = spark.read.parquet(f"{sf001}/persons.parquet")
    shredded = W.shred_survey(persons, "BusinessEntityID", X.PERSON_SURVEY)
    js = W.xml_to_json(persons)
    texts = js.select("BusinessEntityID", *[
        X.cast_field(F.nullif(X.json_path(F.col("json"), f"$.IndividualSurvey.{e}._text"), F.lit("")), kind).alias(name)
        for e, name, kind in X.PERSON_SURVEY.fields])
    assert shredded.exceptAll(texts).count() == 0 and texts.exceptAll(shredded).count() == 0


# Made up: documents that end properly, and documents with something after the root element.
ENDS = {
    "<R><a>1</a></R><!-- c --> <?pi x?>\n": '{"R":{"a":{"_text":"1"}}}',
    "<?xml version='1.0'?><p:R xmlns:p='u' b='2'><p:a>007</p:a></p:R>": '{"R":{"a":{"_text":"007"}}}',
    "<R><A> x &amp; y </A><a>2</a><B/><C></C><A>last</A></R>": '{"R":{"A":{"_text":"last"},"a":{"_text":"2"}}}',
    "<R><R>in</R><b><![CDATA[</R>]]></b></R>": '{"R":{"R":{"_text":"in"},"b":{"_text":"</R>"}}}',
    "<R/>": '{"R":{}}', "<R>text</R>": '{"R":{}}', "<R><a>1</a></R>tail": None, "<R><a>1</a></R><R><a>2</a></R>": None,
    "<R><a>1</a></R><B/>": None, "<R><a>1</R>": None, "<R><a>1</a>": None, "text": None, "": None,
}


def test_nothing_may_follow_the_root(spark):
    import json

    from cantera.plans.warehouse import survey_failures, xml_to_json
    docs = spark.createDataFrame(list(enumerate(ENDS)) + [(99, None)], "BusinessEntityID long, Demographics string")
    found = {r.BusinessEntityID: r.json and json.loads(r.json) for r in xml_to_json(docs).collect()}
    assert found == {i: e and json.loads(e) for i, e in enumerate(ENDS.values())} | {99: None}
    from cantera.functions.xml import Shape
    failed = survey_failures(docs, "BusinessEntityID", Shape("R", (("a", "a", "string"),)), "made_up").collect()
    assert {r.BusinessEntityID for r in failed if r.reason == "malformed"} == {i for i, e in enumerate(ENDS.values()) if e is None}
