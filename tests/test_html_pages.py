"""HTML table parsing: spans, unclosed cells, entities, and a render-and-parse round trip."""

import html as htmllib

from hypothesis import given, settings
from hypothesis import strategies as st

from cantera.sources.html_pages import ROWS_PER_FRAME, html_tables, parse_tables


def test_spans_and_unclosed_cells():
    page = ('<table><tr><td colspan="3">Title</td></tr><tr><td>k&nbsp;:<td> v <td></td></tr></table>'
            '<table><tr><td rowspan="2">D</td><td colspan="2">T</td></tr><tr><td>a</td><td>b</td></tr>'
            '<tr><td>1<td>2<td>3</table>')
    t0, t1 = parse_tables(page)
    assert t0 == [["Title"] * 3, ["k\xa0:", "v", None]]
    assert t1 == [["D", "T", "T"], ["D", "a", "b"], ["1", "2", "3"]]


def test_headers_only_and_no_table():
    assert parse_tables("<p>nothing</p>") == []
    assert parse_tables("<table><tr><th>A</th><th>B</th></tr></table>") == [[["A", "B"]]]


def test_null_and_tableless_pages_give_no_rows(spark):
    pages = spark.createDataFrame([(1, None), (2, "<html>error</html>"), (3, "<table><tr><td>x</td></tr></table>")],
                                  "page_id long, html string")
    rows = html_tables(pages).collect()
    assert [(r.page_id, r.table_idx, r.row_idx, r.n_rows, r.cells) for r in rows] == [(3, 0, 0, 1, ["x"])]


cell = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=8)
                 .map(lambda s: s.strip(" \t\n\r\f\v") or None))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.lists(cell, min_size=1, max_size=4), min_size=1, max_size=4), max_size=3))
def test_round_trip(tables):
    page = "".join(
        "<table>" + "".join("<tr>" + "".join(f"<td>{htmllib.escape(c or '')}</td>" for c in row) + "</tr>" for row in t)
        + "</table>" for t in tables)
    assert parse_tables(page) == tables


def test_pages_around_the_size_of_a_frame(spark):
    for rows in (ROWS_PER_FRAME - 1, ROWS_PER_FRAME, ROWS_PER_FRAME + 1):
        pages = spark.createDataFrame([(1, "<table>" + "<tr><td>x</td></tr>" * rows + "</table>")], "page_id long, html string")
        assert html_tables(pages).count() == rows
