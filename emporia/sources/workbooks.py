"""Workbook files (.xlsx) as a long cell table, and the pictures they embed.

Spark has no Excel source. Files come as rows of (path, content), from a table or
from a folder tree, and each is unpacked inside a task, so workbooks are read in
parallel. Everything after the cell table is plain Spark.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_M = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_R = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_P = "{http://schemas.openxmlformats.org/package/2006/relationships}"

CELL_SCHEMA = ("path string, sheet string, row_no int, col_no int, text string, link string, "
               "error string")
IMAGE_SCHEMA = "path string, name string, format string, bytes long, width int, height int"

# Built-in number formats that show dates or times.
_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_HYPERLINK = re.compile(r'HYPERLINK\(\s*"([^"]*)"', re.IGNORECASE)


def workbook_folder(spark: SparkSession, root: str) -> DataFrame:
    """(path, content) of every ``.xlsx`` under ``root``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.xlsx").load(root).select("path", "content"))


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _number_text(value: str, date_style: bool) -> str:
    x = float(value)
    if date_style:
        moment = datetime(1899, 12, 30) + timedelta(days=x)
        return moment.strftime("%Y-%m-%d") if x == int(x) else moment.strftime("%Y-%m-%d %H:%M:%S")
    if x == int(x) and abs(x) < 1e15:
        return str(int(x))
    return repr(x)


def _part(target: str, base: str = "xl/") -> str:
    return target.lstrip("/") if target.startswith("/") else base + target


def read_cells(content: bytes):
    """Yield ``(sheet, row, col, text, link, error)`` for every cell of one workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    names = set(z.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_M}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{_M}t")))
    date_styles: list[bool] = []
    if "xl/styles.xml" in names:
        styles = ET.fromstring(z.read("xl/styles.xml"))
        custom = {}
        fmts = styles.find(f"{_M}numFmts")
        if fmts is not None:
            for f in fmts:
                code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
                custom[int(f.get("numFmtId"))] = any(ch in code for ch in "yd")
        xfs = styles.find(f"{_M}cellXfs")
        for xf in (xfs if xfs is not None else []):
            fid = int(xf.get("numFmtId", "0"))
            date_styles.append(fid in _DATE_FORMATS or custom.get(fid, False))
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = {r.get("Id"): r.get("Target")
            for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_P}Relationship")}
    for sheet in book.iter(f"{_M}sheet"):
        part = _part(rels[sheet.get(f"{_R}id")])
        root = ET.fromstring(z.read(part))
        rel_part = part.rsplit("/", 1)[0] + "/_rels/" + part.rsplit("/", 1)[1] + ".rels"
        targets = {}
        if rel_part in names:
            targets = {r.get("Id"): r.get("Target")
                       for r in ET.fromstring(z.read(rel_part)).iter(f"{_P}Relationship")}
        links = {h.get("ref"): targets.get(h.get(f"{_R}id"), h.get("location"))
                 for h in root.iter(f"{_M}hyperlink")}
        for c in root.iter(f"{_M}c"):
            ref = c.get("r", "")
            m = re.match(r"([A-Z]+)([0-9]+)", ref)
            if not m:
                continue
            kind, v, f = c.get("t", "n"), c.find(f"{_M}v"), c.find(f"{_M}f")
            value = v.text if v is not None else None
            text, error = None, None
            if kind == "s" and value is not None:
                text = shared[int(value)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{_M}t"))
            elif kind == "str":
                text = value
            elif kind == "b" and value is not None:
                text = "true" if value == "1" else "false"
            elif kind == "e":
                error = value
            elif value is not None:
                style = int(c.get("s", "0"))
                text = _number_text(value, style < len(date_styles) and date_styles[style])
            link = links.get(ref)
            if link is None and f is not None and f.text:
                found = _HYPERLINK.search(f.text)
                link = found.group(1) if found else None
            if text is None and link is None and error is None:
                continue
            yield sheet.get("name"), int(m.group(2)), _col_number(m.group(1)), text, link, error


def _cells_of(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                for cell in read_cells(bytes(content)):
                    rows.append((path, *cell))
            except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
                rows.append((path, None, None, None, None, None, f"unreadable: {exc}"))
        yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "col_no", "text", "link", "error"])


def workbook_cells(files: DataFrame) -> DataFrame:
    """Every non-empty cell of every workbook of ``files`` (path, content):
    ``(path, sheet, row_no, col_no, text, link, error)``.

    Whole numbers lose ``.0``, date-formatted numbers become dates, formulas
    give their cached value, links come from the cell's hyperlink or a
    ``HYPERLINK()`` formula. An unreadable file gives one row with its error.
    """
    return files.select("path", "content").mapInPandas(_cells_of, CELL_SCHEMA)


def image_size(data: bytes) -> tuple[str, int | None, int | None]:
    """Format and pixel dimensions of PNG, JPEG or GIF bytes (None when unknown)."""
    if data[:8] == b"\x89PNG\r\n\x1a\n" and len(data) >= 24:
        w, h = struct.unpack(">II", data[16:24])
        return "png", w, h
    if data[:6] in (b"GIF87a", b"GIF89a"):
        w, h = struct.unpack("<HH", data[6:10])
        return "gif", w, h
    if data[:2] == b"\xff\xd8":
        i = 2
        while i + 9 < len(data):
            if data[i] != 0xFF:
                i += 1
                continue
            marker, length = data[i + 1], struct.unpack(">H", data[i + 2:i + 4])[0]
            if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
                h, w = struct.unpack(">HH", data[i + 5:i + 9])
                return "jpeg", w, h
            i += 2 + length
        return "jpeg", None, None
    return "unknown", None, None


def _images_of(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                z = zipfile.ZipFile(io.BytesIO(bytes(content)))
            except zipfile.BadZipFile:
                continue
            for name in z.namelist():
                if name.startswith("xl/media/"):
                    data = z.read(name)
                    fmt, w, h = image_size(data)
                    rows.append((path, name, fmt, len(data), w, h))
        yield pd.DataFrame(rows, columns=["path", "name", "format", "bytes", "width", "height"])


def workbook_images(files: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Embedded pictures of every workbook of ``files`` (path, content) with format, size and dimensions,
    and ``file_has_large`` when the file holds one of at least ``min_bytes`` bytes."""
    images = files.select("path", "content").mapInPandas(_images_of, IMAGE_SCHEMA)
    flags = images.groupBy("path").agg(
        (F.max("bytes") >= min_bytes).alias("file_has_large"))
    return images.join(flags, "path")
