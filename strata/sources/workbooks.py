"""Read a folder of order workbooks (.xlsx) into bronze workbook rows.

Workbooks are listed and loaded by Spark's ``binaryFile`` source and decoded on
the executors inside ``mapInPandas`` with the standard library (``zipfile`` and
``xml.etree``): nothing is read on the driver.  A workbook is a zip archive and
cannot be split, so parallelism is per file; a folder of many workbooks spreads
over the cluster, and each sheet is streamed with ``iterparse`` so a large
sheet never sits in memory as a tree.

Per workbook the first sheet is read; row 1 holds the headers and columns are
found by header name (case and surrounding spaces ignored).  A sheet whose
headers stand elsewhere, or nowhere, is an error.  Supported cell
kinds: shared strings, inline strings, formula strings, booleans, numbers and
empty (skipped) cells; Office ``_xHHHH_`` escapes are decoded.  Text columns
keep the cell text exactly; a number in a text column is written without a
trailing ``.0``; a number in ``order_date`` is read as a 1900-system date
serial.  ``amount`` is a double, and an empty or non-numeric cell gives NULL,
never NaN.
"""

from __future__ import annotations

import datetime as _dt
import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import chain, islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import runtime, schemas

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Header names of the workbook columns, in bronze order.
SHEET_COLUMNS = ("order_id", "customer_name", "category", "amount", "order_date", "city")

DECODED_SCHEMA = (
    "file_name string, sheet_row bigint, order_id string, customer_name string, category string, "
    "amount double, order_date string, city string"
)

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_EXCEL_EPOCH = _dt.date(1899, 12, 30)


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def decode_escapes(text: str) -> str:
    """Decode Office ``_xHHHH_`` character escapes."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of a string item (plain or rich runs), phonetic runs excluded."""
    parts = []
    for child in node:
        if child.tag != _q("rPh"):
            parts += [t.text for t in child.iter(_q("t")) if t.text]
    return decode_escapes("".join(parts))


def _shared_strings(zf: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in zf.namelist():
        return []
    out = []
    with zf.open(path) as fh:
        for event, node in ET.iterparse(fh, events=("end",)):
            if node.tag == _q("si"):
                out.append(_text_of(node))
                node.clear()
    return out


def _first_sheet_paths(zf: zipfile.ZipFile) -> tuple[str, str | None]:
    """Archive paths of the first worksheet and of the shared-string table."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.find(_q("sheets"))
    first = sheets[0]
    rid = first.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target, strings = None, None
    for rel in rels:
        t = rel.get("Target")
        full = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        if rel.get("Id") == rid:
            target = full
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings = full
    if target is None:
        raise ValueError("workbook has no first sheet")
    if strings is None and "xl/sharedStrings.xml" in zf.namelist():
        strings = "xl/sharedStrings.xml"
    return target, strings


def _cell_value(cell, strings: list[str]):
    """A cell's value: ``str`` for text kinds, ``float`` for numbers, None when empty."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(_q("is"))
        return None if node is None else _text_of(node)
    v = cell.find(_q("v"))
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return decode_escapes(v.text)
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    try:
        return float(v.text)
    except ValueError:
        return decode_escapes(v.text)


def _as_text(value, column: str):
    if value is None or isinstance(value, str):
        return value
    if math.isnan(value):
        return None
    if column == "order_date":
        return (_EXCEL_EPOCH + _dt.timedelta(days=int(value))).isoformat()
    return str(int(value)) if float(value).is_integer() else repr(value)


def _as_number(value):
    if value is None:
        return None
    if isinstance(value, str):
        try:
            value = float(value.strip())
        except ValueError:
            raise ValueError(f"the amount {value!r} is not a number") from None
    return None if math.isnan(value) else float(value)


def read_sheet_rows(content: bytes, file_name: str) -> Iterator[tuple]:
    """Decode one workbook's first sheet into ``(file_name, sheet_row, six columns)`` tuples."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        sheet, strings_path = _first_sheet_paths(zf)
        strings = _shared_strings(zf, strings_path)
        header: dict[int, str] = {}
        last = 0
        no_headers = ValueError(f"{file_name}: no headers in row 1 of the first sheet")
        with zf.open(sheet) as fh:
            for event, row in ET.iterparse(fh, events=("end",)):
                if row.tag != _q("row"):
                    continue
                number = int(row.get("r")) if row.get("r") else None
                values: dict[int, object] = {}
                col = -1
                for cell in row.findall(_q("c")):
                    ref = cell.get("r")
                    if ref:
                        m = _CELL_REF.match(ref)
                        col = column_index(m.group(1))
                        number = number or int(m.group(2))
                    else:
                        col += 1
                    value = _cell_value(cell, strings)
                    if value is not None:
                        values[col] = value
                row.clear()
                number = last = number or last + 1
                if number == 1:
                    header = {i: str(v).strip().lower() for i, v in values.items()}
                    if missing := [c for c in SHEET_COLUMNS if c not in header.values()]:
                        raise ValueError(f"{file_name}: no column {', '.join(missing)} among {list(header.values())}")
                    continue
                if not values:
                    continue
                if not header:
                    raise no_headers
                named = {header.get(i): v for i, v in values.items() if header.get(i) in SHEET_COLUMNS}
                if not named:
                    continue
                yield (
                    file_name,
                    number,
                    _as_text(named.get("order_id"), "order_id"),
                    _as_text(named.get("customer_name"), "customer_name"),
                    _as_text(named.get("category"), "category"),
                    _as_number(named.get("amount")),
                    _as_text(named.get("order_date"), "order_date"),
                    _as_text(named.get("city"), "city"),
                )
        if not header:
            raise no_headers


def _relative(path: str, root: str) -> str:
    def strip_scheme(p: str) -> str:
        if p.startswith("file:"):
            p = "/" + p[len("file:"):].lstrip("/")
        return p.rstrip("/")

    p, r = strip_scheme(path), strip_scheme(root)
    return p[len(r) + 1:] if p.startswith(r + "/") else p


#: Rows of workbooks that a task holds at once.
CHUNK_ROWS = 10_000


def _decoder(root: str):
    columns = [c.split()[0] for c in DECODED_SCHEMA.split(", ")]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = chain.from_iterable(
                read_sheet_rows(bytes(content), _relative(path, root)) for path, content in zip(pdf["path"], pdf["content"]))
            while rows := list(islice(found, CHUNK_ROWS)):
                out = pd.DataFrame(rows, columns=columns)
                out["sheet_row"] = out["sheet_row"].astype("int64")
                out["amount"] = out["amount"].astype("float64")
                yield out

    return decode


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every first-sheet row of every ``.xlsx`` under ``folder`` (recursively).

    ``file_name`` is the workbook path relative to ``folder``.
    """
    runtime.ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_decoder(folder), DECODED_SCHEMA)


def ingest_workbooks(spark: SparkSession, folder: str, now: _dt.datetime) -> DataFrame:
    """Bronze workbook rows of a folder load, stamped with the run time."""
    rows = read_workbooks(spark, folder)
    names = schemas.BRONZE_EXCEL_ORDERS.fieldNames()
    return rows.withColumn("ingested_at", F.lit(now).cast("timestamp")).select(*names)
