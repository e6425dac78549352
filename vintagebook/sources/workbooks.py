"""Closing workbooks (.xlsx) to raw snapshot rows.

Spark has no spreadsheet source, so workbooks are read as binary files
(``spark.read.format("binaryFile")`` or a landed listing with the same
columns) and decoded on the executors with ``mapInArrow``: files are spread over
tasks, and each is decoded with the standard library's ``zipfile`` and
``xml.etree`` in a streaming pass over the sheet, whose rows leave the task in
batches of bounded size. Files that cannot be read
are not dropped silently; they come out as ``bad`` records with a reason.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.session import ship_package

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

REASON_UNREADABLE = "unreadable"
REASON_NO_SHEET = "no sheet"
REASON_MISSING_COLUMN = "missing column"
ROWS_AT_ONCE = 5000

TEXT_COLUMNS = tuple(c for c in config.WORKBOOK_HEADERS if c != "numero_credito")
PARSED_SCHEMA = (
    "kind string, path string, row_number int, numero_credito bigint, "
    + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    + ", cargado_en timestamp, reason string"
)
ROW_COLUMNS = ("path", "row_number", "numero_credito", *TEXT_COLUMNS, "cargado_en")
ROW_SCHEMA = ("path string, row_number int, numero_credito bigint, "
              + ", ".join(f"{c} string" for c in TEXT_COLUMNS) + ", cargado_en timestamp")
BAD_SCHEMA = "path string, cargado_en timestamp, reason string"


class WorkbookError(Exception):
    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(elem) -> str:
    """Concatenated text of every ``<t>`` under an element (rich text runs)."""
    return "".join(t.text or "" for t in elem.iter(f"{MAIN_NS}t"))


def _sheet_path(zf: zipfile.ZipFile, sheet_name: str) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for sheet in wb.iter(f"{MAIN_NS}sheet"):
        if sheet.get("name") == sheet_name:
            rid = sheet.get(f"{REL_NS}id")
            break
    if rid is None:
        raise WorkbookError(REASON_NO_SHEET, sheet_name)
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise WorkbookError(REASON_NO_SHEET, f"{sheet_name} has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return [_text_of(si) for si in _elements(io.BytesIO(data), "si")]


def _elements(stream, tag: str) -> Iterator[ElementTree.Element]:
    """Elements of one kind as they are read; the tree forgets each after use."""
    open_elements = []
    for event, elem in ElementTree.iterparse(stream, events=("start", "end")):
        if event == "start":
            open_elements.append(elem)
            continue
        open_elements.pop()
        if elem.tag == MAIN_NS + tag:
            yield elem
            if open_elements:
                open_elements[-1].remove(elem)


def _cell_value(c, strings: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        is_ = c.find(f"{MAIN_NS}is")
        return None if is_ is None else _text_of(is_)
    v = c.find(f"{MAIN_NS}v")
    if v is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    return v.text if v.text is not None else ""


def whole_number(text: str | None) -> int | None:
    """The value as a whole number, or None."""
    if text is None:
        return None
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    n = int(d)
    return n if -(1 << 63) <= n < (1 << 63) else None


def read_workbook(content: bytes, sheet_name: str = config.WORKBOOK_SHEET,
                  headers: tuple[str, ...] = config.WORKBOOK_HEADERS
                  ) -> Iterator[tuple[int, dict[str, str | None]]]:
    """Yield (sheet row number, {header: text}) for every row after the
    header row; raise WorkbookError when the file is not usable."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        path = _sheet_path(zf, sheet_name)
        strings = _shared_strings(zf)
        stream = zf.open(path)
    except WorkbookError:
        raise
    except Exception as exc:
        raise WorkbookError(REASON_UNREADABLE, type(exc).__name__) from exc
    columns: dict[int, str] | None = None
    row_no = 0
    try:
        for elem in _elements(stream, "row"):
            row_no = int(elem.get("r") or row_no + 1)  # rows may leave their number out
            values: dict[int, str | None] = {}
            for pos, c in enumerate(elem.iter(f"{MAIN_NS}c"), start=1):
                ref = c.get("r")
                values[_column_index(ref) if ref else pos] = _cell_value(c, strings)
            if columns is None:
                columns = {i: v for i, v in values.items() if v in headers}
                missing = set(headers) - set(columns.values())
                if missing:
                    raise WorkbookError(REASON_MISSING_COLUMN, ", ".join(sorted(missing)))
                continue
            yield row_no, {name: values.get(i) for i, name in columns.items()}
    except WorkbookError:
        raise
    except Exception as exc:
        raise WorkbookError(REASON_UNREADABLE, type(exc).__name__) from exc
    if columns is None:
        raise WorkbookError(REASON_MISSING_COLUMN, "empty sheet")


def _decode_file(content: bytes) -> Iterator[list[tuple]]:
    """Records of one workbook, at most ``ROWS_AT_ONCE`` at a time. If it turns
    out to be unusable, a last ``bad`` record says why."""
    records = []
    try:
        for row_no, rec in read_workbook(content):
            records.append(("row", row_no, whole_number(rec["numero_credito"]), *(rec[c] for c in TEXT_COLUMNS), None))
            if len(records) == ROWS_AT_ONCE:
                yield records
                records = []
    except WorkbookError as err:
        records = [("bad", None, None, *(None for _ in TEXT_COLUMNS), err.reason)]
    if records:
        yield records


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int32(), pa.int64(), *(pa.string() for _ in TEXT_COLUMNS), pa.string()]
    for batch in batches:
        times = batch.column("modification_time")
        for path, time, content in zip(batch.column("path"), times, batch.column("content")):
            for records in _decode_file(content.as_py()):
                kind, row_number, *values, reason = (pa.array(c, k) for c, k in zip(zip(*records), kinds))
                yield pa.RecordBatch.from_arrays(
                    [kind, pa.array([path.as_py()] * len(records), pa.string()), row_number, *values,
                     pa.array([time.as_py()] * len(records), times.type), reason],
                    names=["kind", "path", "row_number", "numero_credito", *TEXT_COLUMNS, "cargado_en", "reason"])


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode binary workbook files into tagged records.

    ``files`` has ``path``, ``modification_time`` and ``content`` (the
    binaryFile layout). Each file gives one ``row`` record per data row. An
    invalid file gives one ``bad`` record with its reason; records of rows read
    before it turned out so are left out by ``workbook_rows``.
    """
    ship_package(files.sparkSession)
    slim = files.select("path", "modification_time", "content")
    # A listing may hold all its files in one split; by path they spread over tasks.
    return slim.repartition("path").mapInArrow(_decode_batches, PARSED_SCHEMA)


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """The raw snapshot rows of the valid files."""
    return (decoded.where(F.col("kind") == "row").select(*ROW_COLUMNS)
            .join(bad_files(decoded).select("path"), "path", "left_anti"))


def bad_files(decoded: DataFrame) -> DataFrame:
    """One row per invalid file: path, load time and reason."""
    return decoded.where(F.col("kind") == "bad").select("path", "cargado_en", "reason")
