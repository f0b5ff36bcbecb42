"""Typed cell ranges cut from many exported spreadsheets.

Benchmark and review sheets arrive as spreadsheets saved to CSV, one file per
sheet, with the table of interest somewhere inside (for instance ``C42:I66``
below a title band).  :func:`read_sheet_range` reads every matching file,
numbers its lines exactly (each file is read whole, so line numbers do not
depend on how a file is split), cuts the rectangle, names and casts its
columns and stacks all sheets with the file each row came from.

A sheet is bounded by what a spreadsheet holds, so a whole file per task is
safe; many sheets spread over many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def parse_range(cell_range: str) -> tuple[int, int | None, int, int]:
    """``"C42:I66"`` -> (first row, last row, first column, last column),
    rows 1-based and columns 0-based, all inclusive.  ``"C42:I"`` has no last
    row and runs to the end of the sheet."""
    m = re.fullmatch(r"([A-Za-z]+)(\d+):([A-Za-z]+)(\d*)", cell_range.strip())
    if not m:
        raise ValueError(f"not a cell range: {cell_range!r}")
    c1, r1, c2, r2 = m.groups()
    return int(r1), int(r2) if r2 else None, _column_index(c1), _column_index(c2)


#: Private characters that stand for the line breaks inside quoted cells.
_HELD = "\ue000\ue001"


def _hold_breaks(sheet: Column) -> Column:
    """Replace line breaks inside quotes, so that a sheet can be cut into rows: what
    lies between two quotes is every second part of the text split at quotes."""
    parts = F.transform(F.split(sheet, '"', -1), lambda p, i: F.when(i % 2 == 1, F.translate(p, "\r\n", _HELD)).otherwise(p))
    return F.array_join(parts, '"')


def read_sheet_range(
    spark: SparkSession,
    path: str,
    cell_range: str,
    names: list[str],
    types: list[str],
    header: bool = True,
    glob: str | None = None,
    drop_blank: bool = True,
) -> DataFrame:
    """Cut ``cell_range`` from every CSV sheet under ``path`` and stack them.

    With ``header`` the range's first row holds column titles and is skipped;
    ``names`` and ``types`` (Spark SQL type names) give the columns.  Rows whose
    cells are all empty are dropped.  Adds ``sheet`` (the source file path) and
    ``sheet_row`` (the 1-based row number in it).
    """
    first, last, c_lo, c_hi = parse_range(cell_range)
    width = c_hi - c_lo + 1
    if len(names) != width or len(types) != width:
        raise ValueError(f"{cell_range} has {width} columns; got {len(names)} names and {len(types)} types")
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    text = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("sheet"), "value")
    lines = text.select("sheet", F.posexplode(F.split(_hold_breaks(F.col("value")), r"\r?\n")).alias("pos", "line"))
    start = first + (1 if header else 0)
    body = lines.where((F.col("pos") + 1 >= start) & (F.lit(True) if last is None else F.col("pos") + 1 <= last))
    csv_schema = ", ".join(f"c{i} string" for i in range(c_hi + 1))
    cells = body.select("sheet", (F.col("pos") + 1).alias("sheet_row"), F.from_csv("line", csv_schema, {"escape": '"'}).alias("r"))
    cut = cells.select(
        "sheet",
        "sheet_row",
        *[F.trim(F.translate(F.col(f"r.c{c_lo + i}"), _HELD, "\r\n")).alias(f"_raw{i}") for i in range(width)],
    )
    if drop_blank:
        blank = None
        for i in range(width):
            e = F.coalesce(F.col(f"_raw{i}"), F.lit("")) == ""
            blank = e if blank is None else blank & e
        cut = cut.where(~blank)
    return cut.select(
        *[F.nullif(F.col(f"_raw{i}"), F.lit("")).try_cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types))],
        "sheet",
        "sheet_row",
    )
