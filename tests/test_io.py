"""Delimited text, workbooks and JDBC reads round trip exactly."""

from __future__ import annotations

import datetime as dt
import io
import os
import tracemalloc
import zipfile
from pyspark.sql import types as T

from lendscore.session import scratch_path
from lendscore.sources.workbooks import iter_workbook_rows, read_workbooks


def _xlsx(rows, sheet):
    """A minimal workbook: inline-string text cells, numeric and date cells."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
        if isinstance(v, dt.date):
            return f'<c r="{ref}" s="1"><v>{(v - dt.date(1899, 12, 30)).days}</v></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'
    body = "".join(f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r))
                   + "</row>" for i, r in enumerate(rows))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/'
                   f'spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_a_sheet_is_never_unpacked_whole():
    text = "x" * 10_000
    content = _xlsx([("id", "text")] + [(f"{i:05d}", text) for i in range(2_000)], "Cards")
    tracemalloc.start()
    n = sum(row["text"] == ("s", text) for row in iter_workbook_rows(content, "Cards"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 2_000
    assert peak < 5_000_000   # the sheet has 20 MB


def test_workbooks_folder_read(spark):
    folder = scratch_path(spark, "workbooks").replace("file:", "")
    os.makedirs(folder)
    header = ["month", "cnic", "ag", "salary", "amount"]
    with open(os.path.join(folder, "jan.xlsx"), "wb") as fh:
        fh.write(_xlsx([header, [dt.date(2019, 1, 1), "00012-3456789-0", 2, 50000, 1.5],
                        [dt.date(2019, 1, 1), "1234567890123 ", None, None, None]], "Cards Portfolio Jan 2019"))
    with open(os.path.join(folder, "feb.xlsx"), "wb") as fh:
        fh.write(_xlsx([header, [dt.date(2019, 2, 1), "0000000000001", 0, 7, -2.25]], "Cards Portfolio Feb 2019"))
    schema = T.StructType([T.StructField("month", T.DateType()), T.StructField("cnic", T.StringType()),
                           T.StructField("ag", T.IntegerType()), T.StructField("salary", T.LongType()),
                           T.StructField("amount", T.DoubleType())])
    out = sorted(map(tuple, read_workbooks(spark, folder, schema, "Cards Portfolio").collect()), key=str)
    assert out == sorted([(dt.date(2019, 1, 1), "00012-3456789-0", 2, 50000, 1.5),
                          (dt.date(2019, 1, 1), "1234567890123 ", None, None, None),
                          (dt.date(2019, 2, 1), "0000000000001", 0, 7, -2.25)], key=str)
