"""HTML pages to table rows.

Spark has no HTML reader, so each page is parsed inside ``mapInPandas`` with the standard
library's ``html.parser``: tables are numbered in document order from 0, ``rowspan`` and
``colspan`` cells are repeated into every covered position, unclosed cells and rows are closed,
entities are decoded (``&nbsp;`` becomes U+00A0), cell text is trimmed of ASCII white space and an
empty cell is NULL. Header cells are ordinary cells. Everything after the parse is Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASCII_SPACE = " \t\n\r\f\v"


class _Table:
    def __init__(self):
        self.rows: list[list[tuple[str, int, int]]] = []  # (text, rowspan, colspan)
        self.row: list[tuple[str, int, int]] | None = None
        self.cell: list[str] | None = None
        self.span = (1, 1)


def _span(value) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return n if n > 0 else 1


class TableExtractor(HTMLParser):
    """Collects every table of a document as a list of rows of (text, rowspan, colspan)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.stack: list[_Table] = []

    def _close_cell(self, t: _Table) -> None:
        if t.cell is not None:
            if t.row is None:
                t.row = []
            t.row.append(("".join(t.cell), *t.span))
            t.cell = None

    def _close_row(self, t: _Table) -> None:
        self._close_cell(t)
        if t.row is not None:
            t.rows.append(t.row)
            t.row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            t = _Table()
            self.tables.append(t)
            self.stack.append(t)
            return
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "tr":
            self._close_row(t)
            t.row = []
        elif tag in ("td", "th"):
            self._close_cell(t)
            if t.row is None:
                t.row = []
            a = dict(attrs)
            t.cell = []
            t.span = (_span(a.get("rowspan")), _span(a.get("colspan")))
        elif tag == "br" and t.cell is not None:
            t.cell.append(" ")

    def handle_endtag(self, tag):
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            self._close_row(t)
            self.stack.pop()
        elif tag == "tr":
            self._close_row(t)
        elif tag in ("td", "th"):
            self._close_cell(t)
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row(t)

    def handle_data(self, data):
        for t in reversed(self.stack):
            if t.cell is not None:
                t.cell.append(data)
                break


def grid(rows: list[list[tuple[str, int, int]]]) -> list[list[str | None]]:
    """Places cells on a grid, repeating spanned cells into every position they cover."""
    out: list[list[str | None]] = []
    pending: dict[int, tuple[int, str | None]] = {}  # column -> (rows still covered, text)
    for row in rows:
        line: dict[int, str | None] = {}
        for col, (left, text) in list(pending.items()):
            line[col] = text
            if left <= 1:
                del pending[col]
            else:
                pending[col] = (left - 1, text)
        col = 0
        for raw, rowspan, colspan in row:
            text = raw.strip(ASCII_SPACE) or None
            while col in line:
                col += 1
            for c in range(col, col + colspan):
                line[c] = text
                if rowspan > 1:
                    pending[c] = (rowspan - 1, text)
            col += colspan
        width = max(line) + 1 if line else 0
        out.append([line.get(c) for c in range(width)])
    return out


def parse_tables(html: str) -> list[list[list[str | None]]]:
    """All tables of one document, each as a list of rows of cell texts."""
    parser = TableExtractor()
    parser.feed(html)
    parser.close()
    for t in parser.tables:  # close whatever the document left open
        if t.cell is not None or t.row is not None:
            parser._close_row(t)
    return [grid(t.rows) for t in parser.tables]


PAGE_ROWS_FIELDS = [
    T.StructField("page_id", T.LongType()),
    T.StructField("n_tables", T.LongType()),
    T.StructField("table_idx", T.LongType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
]


# Parsed rows held in a Python worker before they are passed on.
ROWS_PER_FRAME = 2000


def _page_rows_fn(keep: list[str]):
    names = [f.name for f in PAGE_ROWS_FIELDS] + keep

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {k: [] for k in names}
            extra = [batch[k].tolist() for k in keep]
            for i, (page_id, html) in enumerate(zip(batch["page_id"], batch["html"])):
                rows = []
                if html is None:
                    rows.append((None, None, None, None, None))
                else:
                    tables = parse_tables(html)
                    for ti, grid_rows in enumerate(tables):
                        for ri, cells in enumerate(grid_rows):
                            rows.append((len(tables), ti, ri, len(grid_rows), cells))
                    if not rows:
                        rows.append((len(tables), None, None, None, None))
                for nt, ti, ri, nr, cells in rows:
                    out["page_id"].append(page_id)
                    out["n_tables"].append(nt)
                    out["table_idx"].append(ti)
                    out["row_idx"].append(ri)
                    out["n_rows"].append(nr)
                    out["cells"].append(cells)
                    for k, col in zip(keep, extra):
                        out[k].append(col[i])
                if len(out["page_id"]) >= ROWS_PER_FRAME:
                    yield pd.DataFrame(out, columns=names)
                    out = {k: [] for k in names}
            if out["page_id"]:  # an empty frame has no list type for its cells
                yield pd.DataFrame(out, columns=names)

    return run


def page_rows(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parses ``pages(page_id, html, *keep)``: one row per table row, plus one marker row per page.

    ``n_tables`` is the page's table count (NULL when html is NULL). Table rows carry
    ``table_idx``, ``row_idx``, ``n_rows`` and ``cells``; a page without any table row gets one
    marker row whose ``table_idx`` is NULL, so page-level checks need no second parse. The
    ``keep`` columns are passed through, so no join back to the pages is needed.
    """
    keep = list(keep)
    schema = T.StructType(PAGE_ROWS_FIELDS + [pages.schema[k] for k in keep])
    # Parsing costs far more CPU than moving the text, and a landed page table is often a few
    # large files: spread the pages over as many tasks as the session's shuffles have, and at least
    # one for each core (an explicit count, so adaptive execution does not merge them back into one
    # task), hashed by page_id so a retry sees the same rows.
    spark = pages.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = pages.select("page_id", "html", *keep).repartition(tasks, "page_id")
    return spread.mapInPandas(_page_rows_fn(keep), schema)


def html_tables(pages: DataFrame) -> DataFrame:
    """One row per row of each table of each page: page_id, table_idx, row_idx, n_rows, cells."""
    return (page_rows(pages).where(F.col("table_idx").isNotNull())
            .select("page_id", "table_idx", "row_idx", "n_rows", "cells"))


# Python workers receive the parsing code by value, whatever their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
