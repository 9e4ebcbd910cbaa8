import io
import tracemalloc
import zipfile

import pytest

from keelson.plans import articles as A
from keelson.sources.workbooks import parse_workbook
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_then_fetch_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(A.search_then_fetch(spark, d), d, A.SEARCH_THEN_FETCH_SQL)


def _book(sheet_rows: str, shared: str | None = None) -> bytes:
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   '2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{shared}</sst>")
    return buf.getvalue()


def test_workbook_reads_every_data_row_and_nulls_empty_cells():
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>12</v></c></row>'
            '<row r="3"><c r="B3" t="inlineStr"><is><t>last</t></is></c></row>')
    got = list(parse_workbook(_book(rows, "<si><t>id</t></si><si><t>a1</t></si>"), 3))
    assert got == [["a1", None, "12"], [None, "last", None]]


def test_a_long_sheet_is_read_row_by_row():
    """A sheet of 300,000 rows (about 20 MB of text) is read within a few MB, all rows whole."""
    book = _book("".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="B{i}"><v>text</v></c></row>' for i in range(1, 300_001)))
    tracemalloc.start()
    count = total = 0
    for number, text in parse_workbook(book, 2):
        count, total = count + (text == "text"), total + int(number)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (count, total) == (299_999, sum(range(2, 300_001))) and peak < len(book) + 4_000_000
