"""String, date and code helpers used across the warehouse and the station ingest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(title: Column, first: Column, middle: Column, last: Column) -> Column:
    """Title, first, middle and last name joined by single spaces; NULL parts become ''.

    Nothing is trimmed, so a missing title and middle name give ``' A  B'``.
    """
    parts = [F.coalesce(p, F.lit("")) for p in (title, first, middle, last)]
    return F.concat_ws(" ", *parts)


def strip_literal(col: Column, *tokens: str) -> Column:
    """Removes every occurrence of each literal token."""
    for t in tokens:
        col = F.replace(col, F.lit(t), F.lit(""))
    return col


def zulu_date(col: Column) -> Column:
    """Parses ``yyyy-MM-dd`` with an optional trailing ``Z``; NULL when it does not parse."""
    text = F.regexp_replace(col, "Z$", "")
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")


def parse_day(col: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when it does not parse."""
    return F.try_to_timestamp(col, F.lit("yyyy-MM-dd")).cast("date")


def sentinel_to_number(cell: Column, codes: dict[str, float | None]) -> Column:
    """Maps whole-cell codes to numbers (or NULL), then reads the rest as a decimal number.

    Returns a double; text that is neither a code nor a number gives NULL here and is caught
    by :func:`is_unreadable`.
    """
    out = None
    for code, value in codes.items():
        lit = F.lit(value).cast("double")
        out = F.when(cell == code, lit) if out is None else out.when(cell == code, lit)
    number = F.when(cell.try_cast("decimal(38,9)").isNotNull(), cell.cast("double"))
    return number if out is None else out.otherwise(number)


def is_unreadable(cell: Column, codes: dict[str, float | None]) -> Column:
    """True for a non-NULL cell that is neither one of ``codes`` nor a decimal number."""
    known = cell.isin(list(codes)) if codes else F.lit(False)
    return cell.isNotNull() & ~known & cell.try_cast("decimal(38,9)").isNull()


# Measure codes of the daily station tables: S/D = no data, T = trace of precipitation.
BACKFILL_CODES = {"S/D": 0.0, "T": 0.1}
CODES_AS_NULL = {"S/D": None, "T": None}
ANALYSIS_CODES = {"S/D": None, "T": 0.1}
