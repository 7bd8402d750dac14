"""Spreadsheet workbooks (XLSX): the first sheet of every file in a folder as one table.

Files are read with Spark's ``binaryFile`` source and parsed inside
``mapInPandas`` with ``zipfile`` and ``ElementTree`` (cell values only); one
workbook is one task's unit of work, and a broken file yields no rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_rows(data: bytes) -> list[list]:
    """Cell values of the first sheet, row by row (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", NS)
        rid = sheet.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in sst.findall("m:si", NS)]
        ws = ET.fromstring(z.read(path))
    rows = []
    for row in ws.iterfind("m:sheetData/m:row", NS):
        values: dict[int, object] = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t")
            if kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            else:
                v = c.find("m:v", NS)
                if v is None or v.text is None:
                    continue
                val = shared[int(v.text)] if kind == "s" else v.text if kind in ("str", "b") else float(v.text)
            values[_col_index(c.get("r"))] = val
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _convert(value, dtype):
    if value is None or value == "":
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int(float(value))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def read_workbooks(spark: SparkSession, path: str, schema: str | T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """First sheet of every workbook under ``path``: header row, then one row per data row."""
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in struct.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for content in pdf["content"]:
                try:
                    rows = first_sheet_rows(bytes(content))
                except Exception:
                    continue
                if not rows:
                    continue
                header = [str(h) if h is not None else "" for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                for r in rows[1:]:
                    out.append([_convert(r[pos[n]] if n in pos and pos[n] < len(r) else None, f.dataType)
                                for n, f in zip(names, struct.fields)])
            frame = pd.DataFrame(out, columns=names)
            for f in struct.fields:
                if isinstance(f.dataType, (T.LongType, T.IntegerType)):
                    frame[f.name] = frame[f.name].astype("Int64")
            yield frame

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("content")
    return files.mapInPandas(run, struct)
