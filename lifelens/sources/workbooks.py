"""Ingestion of exported `.xlsx` workbooks into typed invoice lines.

Spark has no Excel source, so each file is decoded inside a task by
`mapInArrow` with the standard library (`zipfile` plus streaming XML
parsing): shared and inline strings, sparse cells, numeric invoice and
stock-code cells and serial dates.  Files are spread over tasks; a workbook
cannot be split, so one file is one unit of work.  Set
`spark.sql.execution.arrow.maxBytesPerBatch` so that a batch of file bytes
fits a Python worker.

Files that cannot be opened are quarantined with a reason instead of failing
the job.  `land_workbooks` writes both outputs through Spark's job commit, so
a rerun after a stop replaces the output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifelens.schema import WORKBOOK_LINE_SCHEMA

# The task functions of this module run in Python workers; ship them by value
# so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Workbook header texts and the line columns they fill; both header
# generations of the export are accepted.
HEADER_COLUMNS = {
    "Invoice": "invoice",
    "InvoiceNo": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "UnitPrice": "price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}

TEXT_COLUMNS = {"invoice", "stock_code", "description", "country"}
SERIAL_EPOCH = dt.datetime(1899, 12, 30)

DECODED_SCHEMA = (
    "file_name string, sheet string, row_number long, invoice string, stock_code string, "
    "description string, quantity double, invoice_date timestamp_ntz, price double, "
    "customer_id long, country string, reason string"
)

_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


class WorkbookError(Exception):
    """A file that does not open as a workbook with readable sheets."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node: ET.Element) -> str:
    # A string item is either one <t> or rich-text runs <r><t>; phonetic runs are not text.
    parts = []
    for child in node:
        if child.tag == f"{MAIN_NS}t":
            parts.append(child.text or "")
        elif child.tag == f"{MAIN_NS}r":
            for t in child.iter(f"{MAIN_NS}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text_of(si) for si in root.iter(f"{MAIN_NS}si")]


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    try:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    except KeyError as exc:
        raise WorkbookError(f"missing workbook part: {exc}") from exc
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    out = []
    for sheet in book.iter(f"{MAIN_NS}sheet"):
        target = targets.get(sheet.get(f"{REL_NS}id"))
        if target is None:
            raise WorkbookError(f"sheet {sheet.get('name')!r} has no part")
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        out.append((sheet.get("name"), path))
    if not out:
        raise WorkbookError("workbook has no sheets")
    return out


def _number_text(value: float) -> str:
    """Shortest decimal text of a number, without '.0' when integral."""
    if math.isfinite(value) and value == int(value) and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _convert(column: str, kind: str, raw: str | None):
    if raw is None:
        return None
    numeric = kind == "n"
    if column in TEXT_COLUMNS:
        return _number_text(float(raw)) if numeric else raw
    try:
        number = float(raw)
    except ValueError:
        return None
    if not math.isfinite(number) and column in ("invoice_date", "customer_id"):
        return None
    if column == "invoice_date":
        micros = math.floor(number * 86_400 + 0.5) * 1_000_000
        try:
            return SERIAL_EPOCH + dt.timedelta(microseconds=micros)
        except OverflowError:
            return None
    if column == "customer_id":
        return int(number) if number == int(number) and abs(number) < 2**63 else None
    return number


def _sheet_rows(zf: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict]]:
    header: dict[int, str] = {}
    previous = 0
    with zf.open(part) as fh:
        for _, row in ET.iterparse(fh, events=("end",)):
            if row.tag != f"{MAIN_NS}row":
                continue
            # The row index is optional in the format; without it a row follows the previous one.
            number = int(row.get("r")) if row.get("r") else previous + 1
            previous = number
            cells: dict[int, tuple[str, str | None]] = {}
            for pos, c in enumerate(row.iter(f"{MAIN_NS}c"), start=1):
                ref = c.get("r")
                idx = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
                kind = c.get("t", "n")
                if kind == "inlineStr":
                    node = c.find(f"{MAIN_NS}is")
                    cells[idx] = ("s", _text_of(node) if node is not None else None)
                    continue
                v = c.find(f"{MAIN_NS}v")
                text = v.text if v is not None else None
                if kind == "s" and text is not None:
                    cells[idx] = ("s", strings[int(text)])
                elif kind in ("str", "e", "b", "d"):
                    cells[idx] = ("s", text)
                else:
                    cells[idx] = ("n", text)
            row.clear()
            if number == 1:
                header = {i: HEADER_COLUMNS.get(str(v).strip()) for i, (_, v) in cells.items() if v is not None}
                continue
            values = {}
            for i, (kind, raw) in cells.items():
                column = header.get(i)
                if column is not None:
                    values[column] = _convert(column, kind, raw)
            yield number, values


def decode_workbook(file_name: str, content: bytes) -> tuple[list[dict], str | None]:
    """Decode one file into line dicts; returns (rows, None) or ([], reason)."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        strings = _shared_strings(zf)
        rows = []
        for sheet, part in _sheet_parts(zf):
            for number, values in _sheet_rows(zf, part, strings):
                rows.append({"file_name": file_name, "sheet": sheet, "row_number": number, **values})
        return rows, None
    except (
        zipfile.BadZipFile,
        WorkbookError,
        ET.ParseError,
        KeyError,
        EOFError,
        OSError,
        ValueError,
        IndexError,
        TypeError,
        AttributeError,
        zlib.error,
        NotImplementedError,
        RuntimeError,
    ) as exc:
        return [], f"{type(exc).__name__}: {exc}"


_ARROW_SCHEMA = None


def _arrow_schema():
    import pyarrow as pa

    global _ARROW_SCHEMA
    if _ARROW_SCHEMA is None:
        _ARROW_SCHEMA = pa.schema(
            [
                ("file_name", pa.string()),
                ("sheet", pa.string()),
                ("row_number", pa.int64()),
                ("invoice", pa.string()),
                ("stock_code", pa.string()),
                ("description", pa.string()),
                ("quantity", pa.float64()),
                ("invoice_date", pa.timestamp("us")),
                ("price", pa.float64()),
                ("customer_id", pa.int64()),
                ("country", pa.string()),
                ("reason", pa.string()),
            ]
        )
    return _ARROW_SCHEMA


def _decode_batches(batches):
    import pyarrow as pa

    schema = _arrow_schema()
    for batch in batches:
        names = batch.column("file_name").to_pylist()
        contents = batch.column("content").to_pylist()
        for file_name, content in zip(names, contents):
            rows, reason = decode_workbook(file_name, content or b"")
            if reason is not None:
                rows = [{"file_name": file_name, "reason": reason}]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def spread_files(files: DataFrame) -> DataFrame:
    """Spread the files over tasks: many files can share one Parquet row group,
    which would otherwise put all their decoding in a single task."""
    spark = files.sparkSession
    n_files = files.select("file_name").count()
    parts = max(1, min(n_files, spark.sparkContext.defaultParallelism * 4))
    return files.select("file_name", "content").repartition(parts, "file_name")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decoded lines and quarantined files in one table; `reason` is set on quarantined files only."""
    return spread_files(files).mapInArrow(_decode_batches, DECODED_SCHEMA)


def workbook_lines(files: DataFrame) -> DataFrame:
    """One typed row per data row of every sheet of every readable file."""
    decoded = decode_workbooks(files)
    return decoded.where(F.col("reason").isNull()).select(*[f.name for f in WORKBOOK_LINE_SCHEMA.fields])


def workbook_rejects(files: DataFrame) -> DataFrame:
    """file_name and reason of each file that cannot be opened as a workbook."""
    return decode_workbooks(files).where(F.col("reason").isNotNull()).select("file_name", "reason")


def land_workbooks(files: DataFrame, lines_path: str, rejects_path: str) -> None:
    """Decode once, then write the lines and the quarantine as Parquet tables (replacing earlier runs)."""
    from lifelens.session import materialize, release

    decoded = materialize(decode_workbooks(files))
    try:
        decoded.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(lines_path)
        decoded.where(F.col("reason").isNotNull()).select("file_name", "reason").write.mode("overwrite").parquet(
            rejects_path
        )
    finally:
        release(decoded)
