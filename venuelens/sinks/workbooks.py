"""Spreadsheet exports: one ``.xlsx`` workbook per group, split into parts that fit a sheet.

A sheet holds at most 1,048,576 rows, so each group (a month, a store) is
cut into parts by a hash of the row, with the number of parts taken from the
group's row count. The rows of a part reach one task in order and stream into
its file batch by batch, so memory does not grow with the part and nothing
passes through the driver. Files are written through Arrow's file systems, so
local, HDFS and object-store paths work alike. A part is written under a name
of its own and renamed when complete; file names carry the run, so a retried
task replaces its own file only.

Characters that XML cannot hold are written as ``_xHHHH_``, the escape that
spreadsheets use, and come back when the file is read.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import itertools
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO
from xml.sax.saxutils import escape

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per part: below the sheet limit with room for the header and hash imbalance.
PART_ROWS = 900_000

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{_PKG}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{_PKG}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)


def _column_letters(i: int) -> str:
    out, n = "", i + 1
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


# Control characters, and text that already looks like an escape of one.
_UNSAFE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def escape_controls(text: str) -> str:
    """Text with every character that XML cannot hold as ``_xHHHH_``."""
    return _UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", text)


def _escape_series(values: pd.Series) -> pd.Series:
    values = values.map(escape_controls)
    return values.str.replace("&", "&amp;", regex=False).str.replace("<", "&lt;", regex=False).str.replace(
        ">", "&gt;", regex=False
    )


def _cell_bodies(values: pd.Series) -> pd.Series:
    """The XML of cells after their reference, for values without missing ones."""
    if pd.api.types.is_bool_dtype(values):
        return ' t="b"><v>' + values.astype(int).astype(str) + "</v></c>"
    if pd.api.types.is_numeric_dtype(values):
        return "><v>" + values.astype(str) + "</v></c>"
    if pd.api.types.is_datetime64_any_dtype(values):
        return ' t="inlineStr"><is><t>' + values.dt.strftime("%Y-%m-%d %H:%M:%S") + "</t></is></c>"
    if values.map(lambda v: isinstance(v, (int, float, decimal.Decimal))).all():
        return "><v>" + values.astype(str) + "</v></c>"
    text = values.map(lambda v: v.isoformat() if isinstance(v, (_dt.date, _dt.datetime)) else v)
    return ' t="inlineStr"><is><t xml:space="preserve">' + _escape_series(text.astype(str)) + "</t></is></c>"


def _column_cells(values: pd.Series, letter: str, row_numbers: Sequence[str]) -> list[str]:
    """The XML of one column's cells; empty for missing values.

    Amounts, items and days repeat a lot, so each distinct value is formatted once.
    """
    present = values[values.notna()]
    try:
        codes, distinct = pd.factorize(present)
    except TypeError:  # lists can't be told apart by hash
        codes, distinct = range(len(present)), present
    bodies = _cell_bodies(pd.Series(distinct)).tolist() if len(present) else []
    start = f'<c r="{letter}'
    if len(present) == len(values):
        return [f'{start}{n}"{bodies[code]}' for n, code in zip(row_numbers, codes)]
    found = iter(codes)
    return [f'{start}{n}"{bodies[next(found)]}' if there else "" for n, there in zip(row_numbers, values.notna())]


def sheet_rows(frame: pd.DataFrame, first_row: int) -> str:
    """XML of one sheet row per record of ``frame``, numbered from ``first_row``."""
    row_numbers = [str(n) for n in range(first_row, first_row + len(frame))]
    columns = [_column_cells(frame[column], _column_letters(i), row_numbers) for i, column in enumerate(frame.columns)]
    return "".join(f'<row r="{n}">{"".join(cells)}</row>' for n, *cells in zip(row_numbers, *columns))


def write_workbook(out: BinaryIO, header: Sequence[str], frames: Iterable[pd.DataFrame], sheet_name: str = "Sheet1") -> int:
    """Stream a minimal ``.xlsx`` archive with one sheet: the header row, then the rows of all frames; returns their number."""
    workbook = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{_MAIN}" xmlns:r="{_REL}">'
        f'<sheets><sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    head = "".join(
        f'<c r="{_column_letters(i)}1" t="inlineStr"><is><t xml:space="preserve">{escape(escape_controls(str(h)))}</t></is></c>'
        for i, h in enumerate(header)
    )
    rows = 0
    # The fastest level: higher ones take as long as all other work and save a quarter of the size.
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.writestr("[Content_Types].xml", _CONTENT_TYPES)
        archive.writestr("_rels/.rels", _ROOT_RELS)
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        with archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}"><sheetData><row r="1">{head}</row>'.encode())
            for frame in frames:
                sheet.write(sheet_rows(frame, rows + 2).encode())
                rows += len(frame)
            sheet.write(b"</sheetData></worksheet>")
    return rows


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, resolved as Spark resolves it when reading and writing tables."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def _filesystem(path: str):
    uri = path
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if uri.startswith("file://"):
        return fs.LocalFileSystem(), uri[len("file://"):]
    return fs.FileSystem.from_uri(uri)


def _quoted(name: str):
    """A column reference that keeps dots and spaces in report names literal."""
    return F.col(f"`{name}`")


def export_workbooks(
    df: DataFrame,
    path: str,
    by: str,
    order_by: Sequence[str],
    sheet_name: str = "Sheet1",
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Write ``df`` as workbooks under ``path``: one folder per value of ``by``, one file per part.

    Rows in a part follow ``order_by``; every column except ``by`` is written
    under its own name. Returns the manifest: group value, part number,
    rows written and file path.
    """
    columns = [c for c in df.columns if c != by]
    # Report names may hold dots and spaces; the grouped Pandas call gets plain positional names.
    safe = {c: f"_c{i}" for i, c in enumerate(columns)}
    order = [safe[c] for c in order_by]
    # Spreadsheet numbers are doubles, so exact decimals are handed over as doubles.
    decimals = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DecimalType)}
    keyed = df.select(
        F.coalesce(_quoted(by).cast("string"), F.lit("__none__")).alias("_group"),
        *[(_quoted(c).cast("double") if c in decimals else _quoted(c)).alias(safe[c]) for c in columns],
    )
    parts = keyed.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")).select(
        "_group", F.greatest(F.ceil(F.col("_n") / F.lit(part_rows)), F.lit(1)).cast("int").alias("_parts")
    )
    chunked = keyed.join(parts, "_group").withColumn(
        "_part", F.pmod(F.xxhash64(*[F.col(safe[c]) for c in columns]), F.col("_parts")).cast("int")
    ).drop("_parts")
    root = _qualified(df.sparkSession, path).rstrip("/")
    run = uuid.uuid4().hex[:12]
    data_cols = [safe[c] for c in columns]

    def write_part(group: str, part: int, frames: Iterable[pd.DataFrame]) -> pd.DataFrame:
        target = f"{root}/{by}={group}/part-{part:05d}-{run}.xlsx"
        filesystem, file_path = _filesystem(target)
        filesystem.create_dir(file_path.rsplit("/", 1)[0], recursive=True)
        attempt = f"{file_path}.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(attempt) as out:
            rows = write_workbook(out, columns, (f[data_cols] for f in frames), sheet_name)
        filesystem.move(attempt, file_path)
        return pd.DataFrame({"group": [group], "part": [part], "rows": [rows], "file": [target]})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], pd.DataFrame]]:
        for batch in batches:
            for key, rows in batch.groupby(["_group", "_part"], sort=False):
                yield key, rows.reset_index(drop=True)

    def write_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (group, part), rows in itertools.groupby(pieces(batches), key=lambda piece: piece[0]):
            yield write_part(str(group), int(part), (frame for _, frame in rows))

    dealt = chunked.repartition("_group", "_part").sortWithinPartitions("_group", "_part", *order)
    return dealt.mapInPandas(write_parts, "group string, part int, rows long, file string")
