"""Nesting of child rows as arrays of structs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nest_rows(fields: Sequence[Column], name: str) -> Column:
    """Aggregate: the group's child rows as an array of structs, duplicates kept.

    Sorted by the whole struct, NULLs first, so the array does not depend on input order or
    partitioning.
    """
    return F.sort_array(F.collect_list(F.struct(*fields)), asc=True).alias(name)
