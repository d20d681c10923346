"""Typed columns from XML documents held in a string column.

Each document is parsed once with ``from_xml`` into all-string fields (namespace prefixes
removed, text trimmed, entities decoded, malformed text routed to a corrupt-record field), and
the fields are then cast with guarded casts. The root element's name is read with a regular
expression, because ``from_xml`` does not check it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cantera.functions.text import zulu_date

CORRUPT = "_corrupt_record"


@dataclass(frozen=True)
class Shape:
    """One document type: root element and (element, output column, type) per field."""

    root: str
    fields: tuple[tuple[str, str, str], ...]

    @property
    def elements(self) -> list[str]:
        return [f[0] for f in self.fields]


# Fields of the IndividualSurvey document of a person, in output order.
PERSON_SURVEY = Shape("IndividualSurvey", (
    ("TotalPurchaseYTD", "TotalComprasYTD", "decimal"),
    ("DateFirstPurchase", "PrimeraFechaCompra", "date"),
    ("BirthDate", "FechaNacimiento", "date"),
    ("MaritalStatus", "EstadoCivil", "string"),
    ("YearlyIncome", "IngresoAnual", "string"),
    ("Gender", "Genero", "string"),
    ("TotalChildren", "TotalHijos", "bigint"),
    ("NumberChildrenAtHome", "NumeroNinosEnCasa", "bigint"),
    ("Education", "Educacion", "string"),
    ("Occupation", "Profesion", "string"),
    ("HomeOwnerFlag", "DuenoCasa", "bigint"),
    ("NumberCarsOwned", "NumeroCarros", "bigint"),
    ("CommuteDistance", "DistanciaTrabajo", "string"),
))

# Fields of the StoreSurvey document of a store, in output order.
STORE_SURVEY = Shape("StoreSurvey", (
    ("AnnualSales", "VentasAnuales", "bigint"),
    ("AnnualRevenue", "IngresosAnuales", "bigint"),
    ("BankName", "Banco", "string"),
    ("BusinessType", "TipoNegocio", "string"),
    ("YearOpened", "AnoApertura", "bigint"),
    ("Specialty", "Especialidad", "string"),
    ("SquareFeet", "MetrosCuadrados", "bigint"),
    ("Brands", "Marcas", "string"),
    ("Internet", "Internet", "string"),
    ("NumberEmployees", "NumeroEmpleados", "bigint"),
))

# SQL over a document ``{doc}``: tag names without namespace prefix; then without comments, processing
# instructions and doctype, and with a letter for each CDATA section, so that every ``<`` left begins a tag.
_UNPREFIXED = r"regexp_replace({doc}, r'(</?)[A-Za-z_][\w.\-]*:', '$1')"
_TAGS_ONLY = (r"regexp_replace(regexp_replace(" + _UNPREFIXED + r", r'(?s)<!--.*?-->|<\?.*?\?>|^\s*<!DOCTYPE[^>]*>', ''), "
              r"r'(?s)<!\[CDATA\[.*?\]\]>', 'x')")
# The root element's name, and from it every tag that opens or closes an element of that name.
_ROOT_NAME = r"nullif(regexp_extract(t, r'^\s*<([^\s/>!?]+)', 1), '')"
_ROOT_TAGS = r"regexp_extract_all(r.t, concat(r'</?\Q', r.name, r'\E(?:[\s/][^<>]*)?>'), 0)"
# How many elements of that name are open after each tag: -1 once the root is closed, -2 if another tag follows.
_OPEN = (r"aggregate(r.tags, 0, (n, tag) -> CASE WHEN n < 0 THEN -2 WHEN tag LIKE '%/>' THEN if(n = 0, -1, n) "
         r"WHEN tag LIKE '</%' THEN if(n = 1, -1, n - 1) ELSE n + 1 END)")


def root_sql(doc: str) -> str:
    """SQL for the local name of the root element of the column ``doc``. NULL if there is none, it isn't closed, or
    anything but comments, processing instructions and white space follows it."""
    steps = f"transform(array({_TAGS_ONLY.format(doc=doc)}), t -> struct(regexp_replace(t, r'\\s+$', '') AS t, {_ROOT_NAME} AS name))"
    steps = f"transform({steps}, r -> struct(r.t AS t, r.name AS name, {_ROOT_TAGS} AS tags))"
    return f"transform({steps}, r -> if({_OPEN} = -1 AND endswith(r.t, element_at(r.tags, -1)), r.name, NULL))[0]"


def root_name(doc: str) -> Column:
    """See :func:`root_sql`."""
    return F.expr(root_sql(doc))


def _unprefixed(doc: Column) -> Column:
    """Drops namespace prefixes from tag names, so prefixed and default namespaces read alike."""
    return F.regexp_replace(doc, r"(</?)[A-Za-z_][\w.\-]*:", "$1")


def parse_strings(doc: Column, elements: list[str]) -> Column:
    """``from_xml`` into a struct of string fields plus the corrupt-record field."""
    schema = T.StructType([T.StructField(e, T.StringType()) for e in elements]
                          + [T.StructField(CORRUPT, T.StringType())])
    return F.from_xml(_unprefixed(doc), schema,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def cast_field(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "decimal":
        return text.try_cast("decimal(38,9)")
    if kind == "bigint":
        return text.try_cast("bigint")
    if kind == "date":
        return zulu_date(text)
    raise ValueError(kind)


def shred(parsed: Column, root: Column, shape: Shape) -> list[Column]:
    """Typed output columns from a parsed struct. NULL for a NULL, malformed or wrongly rooted
    document, and per field for a missing or empty element or a value that does not convert."""
    ok = parsed.getField(CORRUPT).isNull() & (root == F.lit(shape.root))
    cols = []
    for element, name, kind in shape.fields:
        text = F.nullif(parsed.getField(element), F.lit(""))
        cols.append(F.when(ok, cast_field(text, kind)).alias(name))
    return cols


def failure(doc: Column, parsed: Column, root: Column, shape: Shape) -> tuple[Column, Column]:
    """(reason, field) of a document that fails: 'malformed', 'root' or 'cast'; NULLs if fine."""
    malformed = doc.isNotNull() & (root.isNull() | parsed.isNull() | parsed.getField(CORRUPT).isNotNull())
    wrong_root = ~malformed & doc.isNotNull() & (root != F.lit(shape.root))
    bad = []
    for element, _, kind in shape.fields:
        if kind == "string":
            continue
        text = F.nullif(parsed.getField(element), F.lit(""))
        bad.append(F.when(text.isNotNull() & cast_field(text, kind).isNull(), F.lit(element)))
    first_bad = F.coalesce(*bad) if bad else F.lit(None).cast("string")
    reason = (F.when(malformed, F.lit("malformed"))
              .when(wrong_root, F.lit("root"))
              .when(doc.isNotNull() & first_bad.isNotNull(), F.lit("cast")))
    field = F.when(reason == F.lit("cast"), first_bad)
    return reason, field


def parse_children(doc: str, root: str) -> Column:
    """The text of every direct child of the root element, by its name; the last one wins where names repeat.

    The root, whose name ``root`` holds, is renamed, so that one schema reads documents of any type. NULL for
    a malformed document."""
    renamed = (r"regexp_replace(regexp_replace({plain}, concat(r'(?s)^.*?<\Q', {root}, r'\E(?=[\s/>])'), '<root'), "
               r"concat(r'(?s)</\Q', {root}, r'\E\s*>(?!.*</\Q', {root}, r'\E).*$'), '</root>')").format(plain=_UNPREFIXED.format(doc=doc), root=root)
    parsed = F.from_xml(F.concat(F.lit("<doc>"), F.expr(renamed), F.lit("</doc>")), f"root map<string,string>, {CORRUPT} string",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "attributePrefix": "@"})
    # A root without child elements has no map to read.
    childless = F.expr(renamed).rlike(r"^<root(\s[^<>]*)?(/>|>[^<]*</root>)$")
    fields = F.when(childless, F.create_map().cast("map<string,string>")).when(parsed.getField(CORRUPT).isNull(), parsed.getField("root"))
    return F.map_filter(fields, lambda name, text: ~name.startswith("@"))


def to_json_text(children: Column, root: Column) -> Column:
    """``{ROOT: {FIELD: {"_text": TEXT}}}``; empty fields are left out."""
    filled = F.map_filter(children, lambda name, text: F.coalesce(text, F.lit("")) != "")
    body = F.transform_values(filled, lambda name, text: F.struct(text.alias("_text")))
    return F.when(root.isNotNull() & children.isNotNull(), F.to_json(F.create_map(root, body)))


def json_path(col: Column, path: str) -> Column:
    """A scalar at ``path`` of JSON text, unquoted; NULL when the path is missing."""
    return F.get_json_object(col, path)
