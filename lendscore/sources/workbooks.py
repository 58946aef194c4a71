"""A folder of spreadsheet workbooks (.xlsx) read into one typed table.

Spark has no spreadsheet source, so the folder is scanned with the
``binaryFile`` source (one row per file, read in parallel by the
executors) and each workbook is parsed inside its task with the standard
library (``zipfile`` + ``xml.etree``) by ``mapInPandas``.  A worksheet holds
at most 1,048,576 rows, so one file per task is a bounded unit of work.

Cells are converted by the target schema: text cells stay exactly as
written (leading zeros, dashes, blanks), numeric cells become int, long or
double, and date columns accept both date-formatted serial numbers and ISO
text.  Missing cells are null.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_EPOCH = _dt.date(1899, 12, 30)
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Concatenated text of an <si> or <is> element (plain or rich runs)."""
    parts = [t.text or "" for t in node.iter(f"{{{_NS['m']}}}t")]
    return "".join(parts)


def _sheet_path(z: zipfile.ZipFile, sheet_prefix: str | None) -> str | None:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    for sheet in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        name = sheet.get("name") or ""
        if sheet_prefix is None or name.startswith(sheet_prefix):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            return target.lstrip("/") if target.startswith("/xl/") else f"xl/{target}"
    return None


def iter_workbook_rows(content: bytes, sheet_prefix: str | None) -> Iterator[dict]:
    """Rows (header name -> raw cell) of the first matching sheet, streamed."""
    z = zipfile.ZipFile(io.BytesIO(content))
    path = _sheet_path(z, sheet_prefix)
    if path is None:
        return
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    header: dict[int, str] = {}
    for _, row in ET.iterparse(z.open(path), events=("end",)):
        if row.tag != f"{{{_NS['m']}}}row":
            continue
        values = {}
        for c in row.findall("m:c", _NS):
            m = _REF.match(c.get("r", ""))
            idx = _col_index(m.group(1)) if m else len(values)
            kind = c.get("t", "n")
            if kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                values[idx] = ("s", _text(is_node) if is_node is not None else "")
                continue
            v = c.find("m:v", _NS)
            if v is None or v.text is None:
                continue
            if kind == "s":
                values[idx] = ("s", shared[int(v.text)])
            elif kind in ("str", "e"):
                values[idx] = ("s", v.text)
            elif kind == "b":
                values[idx] = ("n", v.text)
            else:
                values[idx] = ("n", v.text)
        row.clear()
        if not header:
            header = {i: val for i, (_, val) in values.items()}
        else:
            yield {header[i]: val for i, val in values.items() if i in header}


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    kind, raw = value
    if isinstance(dtype, T.StringType):
        if kind == "s":
            return raw
        f = float(raw)
        return str(int(f)) if f.is_integer() else raw
    if isinstance(dtype, T.DateType):
        if kind == "n":
            return _EPOCH + _dt.timedelta(days=int(float(raw)))
        return _dt.date.fromisoformat(raw.strip()[:10])
    if isinstance(dtype, T.TimestampType):
        if kind == "n":
            return _dt.datetime(1899, 12, 30) + _dt.timedelta(days=float(raw))
        return _dt.datetime.fromisoformat(raw.strip())
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int(round(float(raw)))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(raw)
    if isinstance(dtype, T.BooleanType):
        return raw.strip().lower() in ("1", "true")
    return raw


def _frame(rows: list[dict], fields) -> pd.DataFrame:
    out = {name: [_convert(r.get(name), dtype) for r in rows] for name, dtype in fields}
    frame = pd.DataFrame(out, columns=[n for n, _ in fields])
    for name, dtype in fields:
        if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
            frame[name] = frame[name].astype("Int64")
    return frame


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType,
                   sheet_prefix: str | None = None, pattern: str = "*.xlsx",
                   chunk_rows: int = 10_000) -> DataFrame:
    """Every workbook of ``folder`` as rows of ``schema``; files in parallel."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    fields = [(f.name, f.dataType) for f in schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                chunk = []
                for row in iter_workbook_rows(bytes(content), sheet_prefix):
                    chunk.append(row)
                    if len(chunk) >= chunk_rows:
                        yield _frame(chunk, fields)
                        chunk = []
                if chunk:
                    yield _frame(chunk, fields)

    return files.mapInPandas(parse, schema)
