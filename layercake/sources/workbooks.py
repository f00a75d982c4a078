"""Survey workbooks (.xlsx) read in parallel, one workbook per task.

``spark.read.format("binaryFile")`` lists the workbooks; ``mapInPandas``
decodes each on an executor with the standard library (an .xlsx file is a
zip of XML parts). A workbook cannot be split, so parallelism comes from the
number of files. The first worksheet is read row by row; its first row is the header.
Spreadsheet missing-value rules apply: blank and error cells, empty text and
the texts in ``MISSING_TEXTS`` become NULL; date-formatted numbers become
timestamps; blank rows are kept between data rows and dropped at the end; short
rows are padded.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType, TimestampNTZType

# Cell texts read as missing values.
MISSING_TEXTS = frozenset([
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan",
    "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
])
# Rows that are handed to Spark at once.
FRAME_ROWS = 5_000
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = frozenset(list(range(14, 23)) + [45, 46, 47])

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_EPOCH = datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_NS}t"))


def _is_date_format(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in plain for ch in "ymdhs")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(f"{_NS}numFmt")}
    xfs = root.find(f"{_NS}cellXfs")
    out = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
            out.add(i)
    return out


def _first_sheet(zf: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = next(wb.iter(f"{_NS}sheet"))
    rid = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first worksheet")


def _shared_texts(zf: zipfile.ZipFile) -> list[str]:
    texts = []
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as fh:
            for _, el in ElementTree.iterparse(fh):
                if el.tag == f"{_NS}si":
                    texts.append(_text_of(el))
                    el.clear()
    return texts


def _cell_value(el, shared: list[str], dates: set[int]) -> object:
    kind, v = el.get("t", "n"), el.find(f"{_NS}v")
    if kind == "inlineStr":
        return _text_of(el)
    if kind == "e" or v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "b"):
        return v.text
    num = float(v.text)
    if int(el.get("s", "0")) in dates:
        return _EPOCH + timedelta(days=num)
    return int(num) if num.is_integer() else num


def _cells_by_row(zf: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, object]]]:
    """Number and cells of each row of the first worksheet that has cells; read rows are freed."""
    shared, dates = _shared_texts(zf), _date_styles(zf)
    with zf.open(_first_sheet(zf)) as fh:
        row, sheet = 0, None
        for event, el in ElementTree.iterparse(fh, ("start", "end")):
            if event == "start":
                if el.tag == f"{_NS}sheetData":
                    sheet = el
                continue
            if el.tag != f"{_NS}row":
                continue
            # Row numbers and cell references are optional; without them, places are counted.
            row, col, cells = int(el.get("r", row + 1)), -1, {}
            for c in el.iter(f"{_NS}c"):
                m = _CELL_REF.match(c.get("r", ""))
                col, row = (_col_index(m.group(1)), int(m.group(2))) if m else (col + 1, row)
                cells[col] = _cell_value(c, shared, dates)
            sheet.clear()
            if cells:
                yield row, cells


def worksheet_rows(content: bytes) -> Iterator[list]:
    """The header, then every data row of the first worksheet, with cell values typed; one row is held at a time.

    Rows must stand in ascending order, as spreadsheet programs write them.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        rows = _cells_by_row(zf)
        last, cells = next(rows, (0, {}))
        if not cells:
            return
        width = max(cells) + 1
        yield [str(cells.get(i, "")) for i in range(width)]
        for number, cells in rows:
            if number <= last:
                raise ValueError(f"row {number} of the worksheet comes after row {last}")
            values = [cells.get(i) for i in range(width)]
            if all(x is None or x == "" for x in values):
                continue  # blank: counted below if data follow
            for _ in range(last + 1, number):
                yield [None] * width
            yield values
            last = number


def decode_workbook(content: bytes) -> tuple[list[str], list[list]]:
    """Header and data rows of the first worksheet, all at once."""
    rows = worksheet_rows(content)
    return next(rows, []), list(rows)


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, datetime):
        return value.isoformat(sep=" ")
    text = str(value)
    return None if text in MISSING_TEXTS else text


def _as_timestamp(value) -> datetime | None:
    if isinstance(value, datetime):
        return value
    if isinstance(value, str) and value not in MISSING_TEXTS:
        return pd.Timestamp(value).to_pydatetime()
    return None


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of every workbook under ``path`` (a folder or glob), typed by ``schema``.

    Columns are matched to the header by name; a schema column missing from
    a workbook's header is an error for that workbook.
    """
    names = [f.name for f in schema.fields]
    kinds = {f.name: f.dataType for f in schema.fields}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = worksheet_rows(bytes(content))
                header = next(rows, [])
                missing = [n for n in names if n not in header]
                if missing:
                    raise ValueError(f"{file_path}: columns {missing} are not in the header")
                pos = {n: header.index(n) for n in names}
                while data := list(islice(rows, FRAME_ROWS)):
                    out = {}
                    for n in names:
                        cells = [row[pos[n]] for row in data]
                        if isinstance(kinds[n], TimestampNTZType):
                            out[n] = pd.Series([_as_timestamp(c) for c in cells], dtype="object")
                        elif isinstance(kinds[n], StringType):
                            out[n] = pd.Series([_as_text(c) for c in cells], dtype="object")
                        else:
                            out[n] = pd.Series(cells, dtype="object")
                    yield pd.DataFrame(out, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    return files.mapInPandas(decode, schema)
