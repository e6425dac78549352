"""Workbook decoding: generated .xlsx files (made up for the test) with
shared and inline strings, numbers, omitted cells, reordered and extra
columns, a cover sheet first, and broken files; plus the landed files
decoded by Spark against a plain loop over the same reader."""

import datetime as dt
import io
import os
import zipfile

import pytest

from vintagebook.plans.ingest import WorkbookIngest
from vintagebook.session import fresh_dir
from vintagebook.sources import workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def cell(ref, value, kind):
    if value is None:
        return ""
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{value}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def make_xlsx(sheets, shared=None):
    """sheets: list of (name, rows); a row is a list of (value, kind)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" '
                       f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {PNS}>{rels}</Relationships>')
        for i, (_, rows) in enumerate(sheets):
            body = ""
            for r, row in enumerate(rows, start=1):
                cells = "".join(cell(f"{chr(65 + c)}{r}", v, k) for c, (v, k) in enumerate(row))
                body += f'<row r="{r}">{cells}</row>'
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
        if shared is not None:
            si = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{si}</sst>")
    return buf.getvalue()


HEADERS = list(workbooks.config.WORKBOOK_HEADERS)


def test_reads_reordered_columns_strings_and_omitted_cells():
    shared = ["uen", "PR ", "Norte"]
    order = list(reversed(HEADERS)) + ["observaciones"]
    header = [(0, "s") if h == "uen" else (h, "inline") for h in order]
    # Made-up rows: one complete, one with omitted cells.
    values = {"numero_credito": ("8600000000001", "n"), "uen": (1, "s"),
              "nombre_sucursal": (2, "s"), "origen": ("Chatbot", "inline"),
              "mes_apertura": ("45306", "n"), "fecha_cierre": ("2024-01-31", "inline"),
              "bucket": ("000-000", "inline"), "saldo_capital_total": ("1,234.50", "inline"),
              "observaciones": ("nota", "inline")}
    row1 = [values[h] for h in order]
    row2 = [values[h] if h in ("numero_credito", "uen") else (None, "n") for h in order]
    content = make_xlsx([("portada", [[("Reporte", "inline")]]),
                         ("cartera", [header, row1, row2])], shared)
    got = list(workbooks.read_workbook(content))
    assert got[0] == (2, {"numero_credito": "8600000000001", "uen": "PR ", "nombre_sucursal": "Norte",
                          "origen": "Chatbot", "mes_apertura": "45306",
                          "fecha_cierre": "2024-01-31", "bucket": "000-000",
                          "saldo_capital_total": "1,234.50"})
    assert got[1][0] == 3 and got[1][1]["nombre_sucursal"] is None
    assert workbooks.whole_number("8600000000001") == 8600000000001
    assert workbooks.whole_number("12.5") is None and workbooks.whole_number("abc") is None


@pytest.mark.parametrize("content,reason", [
    (make_xlsx([("Hoja1", [[(h, "inline") for h in HEADERS]])]), "no sheet"),
    (make_xlsx([("cartera", [[(h, "inline") for h in HEADERS if h != "bucket"]])]),
     "missing column"),
    (make_xlsx([("cartera", [[(h, "inline") for h in HEADERS]])])[:200], "unreadable"),
    (b"not a zip", "unreadable"),
])
def test_invalid_files_raise_with_reason(content, reason):
    with pytest.raises(workbooks.WorkbookError) as err:
        list(workbooks.read_workbook(content))
    assert err.value.reason == reason


def test_spark_decoding_matches_a_plain_loop(spark, data_root):
    files = spark.read.parquet(os.path.join(data_root, "odd", "workbook_files.parquet"))
    expected_rows, expected_bad = set(), set()
    for f in files.toLocalIterator():
        try:
            for row_no, rec in workbooks.read_workbook(f["content"]):
                expected_rows.add((f["path"], row_no, workbooks.whole_number(rec["numero_credito"]),
                                   *[rec[c] for c in workbooks.TEXT_COLUMNS]))
        except workbooks.WorkbookError as err:
            expected_bad.add((f["path"], err.reason))
    job = WorkbookIngest(spark, fresh_dir(spark, "wb-test"))
    job.ingest(files)
    got = {tuple(r)[:10] for r in job.rows().collect()}
    assert got == expected_rows
    assert {(r.path, r.reason) for r in job.quarantine().collect()} == expected_bad
    assert expected_bad, "the landed files include broken ones"
    job.ingest(files)
    assert job.rows().count() == len(expected_rows)
    assert isinstance(job.rows().first().cargado_en, dt.datetime)


def test_rows_leave_in_batches_and_damaged_sheets_give_none(spark, monkeypatch):
    header = [(h, "inline") for h in HEADERS]
    rows = [[(str(n), "n"), *[("x", "inline")] * (len(HEADERS) - 1)] for n in range(2500)]
    content = make_xlsx([("cartera", [header, *rows])])
    place = content.rindex(b"<row r=\"2400\">")
    damaged = content[:place + 30] + b"<" + content[place + 31:]  # made-up damage near the end of the sheet
    monkeypatch.setattr(workbooks, "ROWS_AT_ONCE", 1000)
    assert [len(records) for records in workbooks._decode_file(content)] == [1000, 1000, 500]
    assert [records[0][0] for records in workbooks._decode_file(damaged)] == ["row", "row", "bad"]
    files = spark.createDataFrame([(f"{n}.xlsx", dt.datetime(2024, 1, 1), damaged if n == 3 else content) for n in range(4)],
                                  "path string, modification_time timestamp, content binary")
    job = WorkbookIngest(spark, fresh_dir(spark, "wb-damaged"))
    job.ingest(files.coalesce(1))
    assert {(r.path, r["count"]) for r in job.rows().groupBy("path").count().collect()} == {(f"{n}.xlsx", 2500) for n in range(3)}
    assert [r.path for r in job.quarantine().collect()] == ["3.xlsx"]
