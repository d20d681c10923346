"""SQL functions for analysts: the survey shredders, callable from Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cantera.functions import xml as X

_SQL_TYPES = {"decimal": "DECIMAL(38,9)", "bigint": "BIGINT", "date": "DATE", "string": "STRING"}


def _field_sql(element: str, kind: str) -> str:
    text = f"nullif(x.{element}, '')"
    if kind == "string":
        return text
    if kind == "date":
        return f"CAST(try_to_timestamp(regexp_replace({text}, 'Z$', ''), 'yyyy-MM-dd') AS DATE)"
    return f"try_cast({text} AS {_SQL_TYPES[kind]})"


def shredder_sql(shape: X.Shape) -> str:
    """SQL body of a function ``f(doc STRING)`` returning the typed fields of ``shape``."""
    schema = ", ".join(f"{e} STRING" for e in shape.elements) + f", {X.CORRUPT} STRING"
    root = X.root_sql("doc")
    unprefixed = r"regexp_replace(doc, '(</?)[A-Za-z_][\\w.\\-]*:', '$1')"
    parsed = (f"from_xml({unprefixed}, '{schema}', "
              f"map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', '{X.CORRUPT}'))")
    fields = ", ".join(f"'{name}', {_field_sql(e, kind)}" for e, name, kind in shape.fields)
    return (f"SELECT CASE WHEN x.{X.CORRUPT} IS NULL AND {root} = '{shape.root}' THEN named_struct({fields}) END "
            f"FROM (SELECT {parsed} AS x)")


def register_functions(spark: SparkSession, zone: str = "staging_zone") -> list[str]:
    """Creates (or replaces) ``zone.shred_person_survey`` and ``zone.shred_store_survey``."""
    names = []
    for fname, shape in (("shred_person_survey", X.PERSON_SURVEY), ("shred_store_survey", X.STORE_SURVEY)):
        ret = ", ".join(f"{name}: {_SQL_TYPES[kind]}" for _, name, kind in shape.fields)
        body = shredder_sql(shape)
        spark.sql(f"DROP FUNCTION IF EXISTS {zone}.{fname}")
        spark.sql(f"CREATE FUNCTION {zone}.{fname}(doc STRING) RETURNS STRUCT<{ret}> RETURN ({body})")
        names.append(f"{zone}.{fname}")
    return names
