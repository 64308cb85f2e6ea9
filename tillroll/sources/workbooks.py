"""Spreadsheet ingest: one named sheet of every uploaded ``.xlsx`` file to typed raw lines.

Spark has no Excel source and a workbook cannot be split, so each file is
decoded whole inside one task (``mapInPandas``); files are spread over tasks
by name so different files decode in parallel. The decoder reads the Office
Open XML parts directly: the workbook's sheet list, its relationships, the
shared strings and the chosen sheet's cells.
"""

from __future__ import annotations

import sys

import datetime as dt
import io
import posixpath
import re
import zipfile
from contextlib import contextmanager
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_SHEET
from tillroll.functions.columns import WHITE_SPACE
from tillroll.schemas import LANDED_LINES

# Functions of this module run inside Python workers; ship them by value so that
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day zero of the 1900 date system as spreadsheets count it.
_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_ID_COLUMNS = (0, 1, 6)          # invoice, stock code, customer: numbers become integer digits
_TEXT_COLUMNS = (2, 7)           # description, country
_WIDTH = 8


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(si) -> str:
    """A cell's text, whole or in formatted runs; phonetic readings beside it aren't part of it."""
    runs = [si, *si.iter(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    for s in book.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{_REL}id")
            break
    if rel_id is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rel_id:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return None


def _integer_digits(raw: str) -> str | None:
    try:
        return str(int(Decimal(raw)))
    except (InvalidOperation, ValueError, OverflowError):
        return raw


def _number(raw: str) -> Decimal | None:
    try:
        return Decimal(raw)
    except InvalidOperation:
        return None


def decode_sheet(content: bytes, sheet: str = DEFAULT_SHEET) -> list[list]:
    """Data rows (after row 1) of one sheet as typed cells; an absent sheet gives no rows.

    Each row is ``[invoice_no, stock_code, description, quantity, invoice_date,
    unit_price, customer_id, country]``; an absent cell is None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, sheet)
        if part is None:
            return []
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        out, number = [], 0
        with z.open(part) as fh:
            for _, row in ET.iterparse(fh):
                if row.tag != f"{_MAIN}row":
                    continue
                # The row number is optional; a row without one follows the last.
                number = int(row.get("r") or number + 1)
                if number > 1:
                    out.append(_typed_row(row, shared))
                row.clear()
        return out


def _typed_row(row, shared: list[str]) -> list:
    cells = [None] * _WIDTH
    for pos, c in enumerate(row.iter(f"{_MAIN}c")):
        ref = c.get("r")
        col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
        if col >= _WIDTH:
            continue
        kind = c.get("t", "n")
        if kind == "inlineStr":
            is_ = c.find(f"{_MAIN}is")
            cells[col] = ("s", _text_of(is_) if is_ is not None else "")
            continue
        v = c.find(f"{_MAIN}v")
        if v is None or v.text is None:
            continue
        if kind == "s":
            cells[col] = ("s", shared[int(v.text)])
        elif kind in ("str", "e"):
            cells[col] = ("s", v.text)
        else:
            cells[col] = ("n", v.text)
    return _convert(cells)


def _convert(cells: list) -> list:
    out = [None] * _WIDTH
    for i in _ID_COLUMNS + _TEXT_COLUMNS:
        cell = cells[i]
        if cell is None:
            continue
        kind, raw = cell
        out[i] = _integer_digits(raw) if (kind == "n" and i in _ID_COLUMNS) else raw
    qty = cells[3]
    if qty is not None and qty[0] == "n":
        num = _number(qty[1])
        out[3] = int(num) if num is not None else None
    when = cells[4]
    if when is not None and when[0] == "n":
        num = _number(when[1])
        if num is not None:
            seconds = int((num * 86400).to_integral_value(rounding="ROUND_HALF_EVEN"))
            out[4] = _EPOCH + dt.timedelta(seconds=seconds)
    price = cells[5]
    if price is not None and price[0] == "n":
        out[5] = float(price[1])
    cust = out[6]
    if cust is not None:
        cust = cust.strip(WHITE_SPACE)
        out[6] = None if cust == "nan" else cust
    return out


def _decoder(sheet: str, counter=None):
    columns = [f.name for f in LANDED_LINES.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                for r in decode_sheet(bytes(content), sheet):
                    rows.append(r + [name])
            if counter is not None:
                counter.add(len(rows))
            frame = pd.DataFrame(rows, columns=columns)
            frame["quantity"] = frame["quantity"].astype("Int32")
            frame["unit_price"] = frame["unit_price"].astype("float64")
            frame["invoice_date"] = pd.to_datetime(frame["invoice_date"])
            yield frame
    return run


# Workbooks handed to the decoder at once; each is a whole file held in memory.
FILES_PER_BATCH = 16


@contextmanager
def file_batches(spark: SparkSession, files: int = FILES_PER_BATCH):
    """Limit the rows (whole files) per Arrow batch while a decoding job runs."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def read_sheet(workbooks: DataFrame, sheet: str = DEFAULT_SHEET, partitions: int | None = None,
               counter=None) -> DataFrame:
    """Typed raw lines of ``sheet`` from every workbook row (``file_name``, ``content``).

    Files stored in fewer partitions than there are cores are spread by name
    first, so they decode in parallel; a large upload table already reads in
    many tasks and is not shuffled. Run the job inside :func:`file_batches`
    so only a few whole files are in memory per task at a time.
    ``counter``, an optional accumulator, receives the number of decoded rows.
    """
    spark = workbooks.sparkSession
    files = workbooks.select("file_name", "content")
    cores = spark.sparkContext.defaultParallelism
    if not workbooks.isStreaming and (partitions or files.rdd.getNumPartitions() < cores):
        files = files.repartition(partitions or cores, F.col("file_name"))
    return files.mapInPandas(_decoder(sheet, counter), LANDED_LINES)
