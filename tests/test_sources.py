"""Sources: workbook decoding, users payload flattening and order batch reads.

Workbooks, payloads and batches below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import zipfile

import pytest

from pyspark.sql import functions as F

from strata import schemas
from strata.functions.stamps import parse_order_date
from strata.sources import json_users, order_batch, tables, workbooks
from tests.conftest import data_dir

NOW = dt.datetime(2026, 9, 10, 12, 0, tzinfo=dt.timezone.utc)
NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def xlsx(sheet_rows_xml: str, shared: list[str], sheet_target: str = "worksheets/sheet1.xml") -> bytes:
    """A minimal workbook whose first sheet holds ``sheet_rows_xml``."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
                    'relationships"><sheets><sheet name="S" sheetId="1" r:id="rId7"/>'
                    '<sheet name="Other" sheetId="2" r:id="rId8"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId8" Type="x/worksheet" Target="worksheets/other.xml"/>'
                    f'<Relationship Id="rId7" Type="x/worksheet" Target="{sheet_target}"/>'
                    '<Relationship Id="rId9" Type="x/sharedStrings" Target="sharedStrings.xml"/>'
                    "</Relationships>")
        zf.writestr("xl/" + sheet_target, f'<worksheet xmlns="{NS}"><sheetData>{sheet_rows_xml}</sheetData></worksheet>')
        zf.writestr("xl/worksheets/other.xml", f'<worksheet xmlns="{NS}"><sheetData/></worksheet>')
        zf.writestr("xl/sharedStrings.xml",
                    f'<sst xmlns="{NS}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) +
                    '<si><r><t>Rich </t></r><r><t>Text</t></r></si></sst>')
    return buf.getvalue()


# Columns in a shuffled header order: city, amount, order_id, category, order_date, customer_name.
HEADER = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
          '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c><c r="F1" t="s"><v>5</v></c></row>')
SHARED = ["city", "Amount", "order_id", " Category ", "order_date", "customer_name",
          " Bursa_x000D_\n", "_x005F_x0041_ literal"]


def test_decode_sheet_kinds():
    rows = (
        HEADER
        + '<row r="2"><c r="A2" t="s"><v>6</v></c><c r="B2"><v>12.5</v></c>'
          '<c r="C2" t="inlineStr"><is><t xml:space="preserve"> X-1\t</t></is></c>'
          '<c r="D2" t="s"><v>8</v></c><c r="E2" t="str"><v>2026-09-10 00:00:00</v></c>'
          '<c r="F2" t="s"><v>7</v></c></row>'
        + '<row r="4"><c r="B4"/><c r="C4"><v>1001</v></c><c r="E4"><v>46275</v></c></row>'
        + '<row r="5"></row>'
        + '<row r="6"><c r="D6" t="b"><v>1</v></c></row>'
    )
    got = list(workbooks.read_sheet_rows(xlsx(rows, SHARED), "a/b.xlsx"))
    assert got == [
        ("a/b.xlsx", 2, " X-1\t", "_x0041_ literal", "Rich Text", 12.5, "2026-09-10 00:00:00", " Bursa\r\n"),
        ("a/b.xlsx", 4, "1001", None, None, None, "2026-09-10", None),
        ("a/b.xlsx", 6, None, None, "TRUE", None, None, None),
    ]


def test_read_folder_on_executors(spark, tmp_path):
    root = tmp_path / "landing"
    for name, n in (("w1/a.xlsx", 3), ("w2/deep/b.xlsx", 1)):
        body = HEADER + "".join(
            f'<row r="{i}"><c r="B{i}"><v>{i}.25</v></c><c r="C{i}" t="inlineStr"><is><t>ID{i}</t></is></c></row>'
            for i in range(2, n + 2)
        )
        path = root / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(xlsx(body, SHARED))
    (root / "notes.txt").write_text("not a workbook")
    df = workbooks.ingest_workbooks(spark, str(root), NOW)
    assert df.columns == schemas.BRONZE_EXCEL_ORDERS.fieldNames()
    got = sorted((r["file_name"], r["sheet_row"], r["order_id"], r["amount"]) for r in df.collect())
    assert got == [("w1/a.xlsx", 2, "ID2", 2.25), ("w1/a.xlsx", 3, "ID3", 3.25), ("w1/a.xlsx", 4, "ID4", 4.25),
                   ("w2/deep/b.xlsx", 2, "ID2", 2.25)]
    assert {r["ingested_at"] for r in df.collect()} == {NOW.replace(tzinfo=None)}


# ------------------------------------------------------------------ payloads
def _expected_rows(payload_id: int, body: str):
    out = []
    for i, u in enumerate(json.loads(body)):
        def text(v):
            return "" if v is None else v
        uid = u.get("id")
        addr = u.get("address") or {}
        comp = u.get("company") or {}
        out.append((payload_id, i, 0 if uid is None else int(uid), text(u.get("name")), text(u.get("username")),
                    text(u.get("email")), text(addr.get("city")), text(comp.get("name"))))
    return out


def _flat(df):
    return sorted(tuple(r[c] for c in ("payload_id", "item_index", "id", "name", "username", "email", "city",
                                       "company_name")) for r in df.collect())


def test_flatten_made_up_payloads(spark):
    bodies = [
        (1, 200, json.dumps([
            {"id": 7, "name": " Ann ", "username": "ann", "email": "a@x.example",
             "address": {"city": "Oslo", "geo": {"lat": "1"}}, "company": {"name": "Acme"}, "tags": ["x"]},
            {"id": "8", "name": "Béa \\u00e9", "address": None, "company": {"catchPhrase": "c"}},
            {"name": None, "email": None},
            {"id": None, "username": "dup"},
            {"id": None, "username": "dup"},
        ])),
        (2, 404, "Not Found"),
        (3, 200, "[]"),
    ]
    payloads = spark.createDataFrame(
        [(pid, NOW, "https://api.example.invalid/users", code, body) for pid, code, body in bodies],
        schemas.USER_PAYLOADS,
    )
    got = json_users.ingest_json_users(payloads, NOW)
    assert _flat(got) == sorted(_expected_rows(1, bodies[0][2]))
    assert {r["ingested_at"] for r in got.collect()} == {"2026-09-10T12:00:00.000000"}
    assert [r["payload_id"] for r in json_users.rejected_payloads(payloads).collect()] == [2]


def test_malformed_accepted_body_fails(spark):
    # A deliberately truncated body, made up for the test.
    payloads = spark.createDataFrame([(1, NOW, "u", 200, "[{\"id\": 1,")], schemas.USER_PAYLOADS)
    with pytest.raises(Exception):
        json_users.ingest_json_users(payloads, NOW).collect()


def test_flatten_landed_payloads_equals_json_module(spark):
    payloads = tables.user_payloads(spark, data_dir("sf0.01"))
    want = []
    for r in payloads.filter("status_code = 200").collect():
        want.extend(_expected_rows(r["payload_id"], r["body"]))
    assert _flat(json_users.ingest_json_users(payloads, NOW)) == sorted(want)


# --------------------------------------------------------------- order batch
def test_order_batch_keeps_every_record(spark, tmp_path):
    lines = [
        {"order_id": "A", "customer_name": " x ", "customer_email": None, "category": "Toys", "amount": 1.5,
         "payment_method": "Card", "status": "PLACED", "order_timestamp": "2026-09-10T10:00:00.000001+02:00"},
        {"order_id": "A", "customer_name": " x ", "customer_email": None, "category": "Toys", "amount": 1.5,
         "payment_method": "Card", "status": "PLACED", "order_timestamp": "2026-09-10T10:00:00.000001+02:00"},
        {"order_id": None, "customer_name": None, "customer_email": None, "category": None, "amount": None,
         "payment_method": None, "status": None, "order_timestamp": None},
    ]
    path = tmp_path / "batch"
    path.mkdir()
    (path / "part-0.json").write_text("\n".join(json.dumps(x) for x in lines))
    df = order_batch.stamp_batch(order_batch.read_order_batch(spark, str(path)), NOW)
    rows = df.collect()
    assert len(rows) == 3
    assert rows[0]["order_timestamp"] == dt.datetime(2026, 9, 10, 8, 0, 0, 1)
    assert rows[0]["customer_name"] == " x " and rows[2]["amount"] is None
    # A deliberately truncated record, made up for the test.
    (path / "part-1.json").write_text('{"order_id": "B", "amount": ')
    with pytest.raises(Exception):
        order_batch.read_order_batch(spark, str(path)).collect()


def test_sheet_errors_are_not_dropped():
    text_amount = HEADER + '<row r="2"><c r="B2" t="str"><v>abc</v></c></row>'
    with pytest.raises(ValueError, match="abc"):
        list(workbooks.read_sheet_rows(xlsx(text_amount, SHARED), "a.xlsx"))
    unknown = '<row r="1"><c r="A1" t="str"><v>colour</v></c></row><row r="2"><c r="A2"><v>1</v></c></row>'
    with pytest.raises(ValueError, match="a.xlsx.*colour"):
        list(workbooks.read_sheet_rows(xlsx(unknown, SHARED), "a.xlsx"))


@pytest.mark.parametrize("body", ["", "  ", '[{"id":1}] trailing', '{"id":1}', None])
def test_bodies_that_are_no_array_fail(spark, body):
    row = spark.createDataFrame([(1, 200, body)], "payload_id long, status_code int, body string")
    with pytest.raises(Exception, match="not a JSON array"):
        json_users.flatten_payloads(row, "2026-01-01T00:00:00").collect()


@pytest.mark.parametrize("body", ['[{"id":1}] [{"id":2}]', '[{"id":1}], [{"id":2}]', '[{"id":1}]]', '[[{"id":1}]]', '[1]'])
def test_bodies_of_more_than_one_array_fail(spark, body):
    row = spark.createDataFrame([(1, 200, body)], "payload_id long, status_code int, body string")
    with pytest.raises(Exception, match="not a JSON array|MALFORMED_RECORD|CANNOT_PARSE"):
        json_users.flatten_payloads(row, "2026-01-01").collect()


def test_sheets_without_headers_in_the_first_row_fail():
    cell = lambda ref, text: f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'
    names = ("order_id", "customer_name", "category", "amount", "order_date", "city")
    headers = "".join(cell(f"{chr(65 + i)}3", name) for i, name in enumerate(names))
    for rows in (f'<row r="3">{headers}</row><row r="4">{cell("A4", "O1")}</row>', ""):
        with pytest.raises(ValueError, match="no headers in row 1"):
            list(workbooks.read_sheet_rows(xlsx(rows, []), "late.xlsx"))


def test_whole_number_ids_with_a_fraction(spark):
    row = spark.createDataFrame([(1, 200, '[{"id":7.0}]')], "payload_id long, status_code int, body string")
    assert json_users.flatten_payloads(row, "2026-01-01T00:00:00").first()["id"] == 7


def test_order_dates_take_two_forms_only(spark):
    dates = spark.createDataFrame([("2026-03-01",), ("2026-03-01 00:00:00",), (None,)], "d string")
    assert [r[0] for r in dates.select(parse_order_date(F.col("d"))).collect()] == [dt.date(2026, 3, 1)] * 2 + [None]
    with pytest.raises(Exception, match="not an order date"):
        dates.select(parse_order_date(F.lit("2026-03-01 and more"))).collect()
