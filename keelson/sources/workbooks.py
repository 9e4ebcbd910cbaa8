"""Spreadsheet workbooks (``.xlsx``) as rows, parsed on the executors.

``binaryFile`` lists the workbooks and ``mapInPandas`` parses each one with the standard
library (``zipfile`` + ``xml.etree``), so workbooks are read in parallel, one task per batch of
files, and no file passes through the driver.  Only the first sheet is read; its first row is a
header and is skipped; every following row is a record; cell text is returned as strings and an
empty or missing cell is NULL.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import batched
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
ROWS_AT_ONCE = 10_000
_REF = re.compile(r"([A-Z]+)")


def _col_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _finished(file, tag: str) -> Iterator[ET.Element]:
    """Each element ``tag`` as soon as the file has been read up to its end; what was read before it is let go."""
    name = f"{{{_NS['m']}}}{tag}"
    parents: list[ET.Element] = []
    for event, node in ET.iterparse(file, events=("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == name:
            yield node
            if parents:
                parents[-1].remove(node)


def parse_workbook(data: bytes, width: int) -> Iterator[list[str | None]]:
    """Data rows (header skipped) of the first sheet, ``width`` cells each, while the sheet is being read.

    Only the shared texts of the workbook and one row are held at a time.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as texts:
                shared = [_text(si) for si in _finished(texts, "si")]
        with z.open(_first_sheet_path(z)) as sheet:
            for i, row in enumerate(_finished(sheet, "row")):
                if i:
                    yield _cells(row, shared, width)


def _cells(row: ET.Element, shared: list[str], width: int) -> list[str | None]:
    cells: list[str | None] = [None] * width
    for pos, c in enumerate(row.findall("m:c", _NS)):
        ref = c.get("r")
        j = _col_index(ref) if ref else pos
        if j >= width:
            continue
        t = c.get("t")
        if t == "inlineStr":
            val = _text(c.find("m:is", _NS)) if c.find("m:is", _NS) is not None else None
        else:
            v = c.find("m:v", _NS)
            val = None if v is None else (shared[int(v.text)] if t == "s" else (v.text or ""))
        cells[j] = val if val != "" else None
    return cells


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str], glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook below ``path``; all columns are strings."""
    names = list(columns)
    width = len(names)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                for rows in batched(parse_workbook(bytes(data), width), ROWS_AT_ONCE):
                    yield pd.DataFrame(rows, columns=names, dtype="object")

    schema = ", ".join(f"`{n}` string" for n in names)
    return files.mapInPandas(parse, schema)
