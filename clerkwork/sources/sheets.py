"""Read sheets from many workbooks, or the CSV files converted from them, into one DataFrame.

Columns vary by file, so a sheet is represented as *blocks*: Spark rows with the sheet's ``headers``, a
zero-based ``block`` index and up to ``BLOCK_ROWS`` ``rows``, each a ``row_number`` with its ``cells``.
Headers are therefore processed once per block, and Spark rows do not grow with the length of the sheet.
Every file produces at least block 0.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame

from clerkwork.runtime.files import FolderFiles
from clerkwork.runtime.folders import qualify
from clerkwork.runtime.tasks import Record, map_records, ensure_parallelism
from clerkwork.sources.xlsx import Cells, Workbook

READ = "read"
UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"

BLOCK_ROWS = 1000
_BLOCKS_PER_BATCH = 64
_BLOCK_DDL = "headers ARRAY<STRING>, block INT, rows ARRAY<STRUCT<row_number: BIGINT, cells: ARRAY<STRING>>>"


def _split_into_blocks(
    headers: Cells, rows: Iterable[tuple[int, Cells]]
) -> Iterator[Record]:
    row_iter = iter(rows)
    block_index = 0
    while (chunk := list(islice(row_iter, BLOCK_ROWS))) or block_index == 0:
        yield {"headers": headers, "block": block_index, "rows": chunk}
        block_index += 1


def _read_workbook_blocks(
    content: bytes | None, sheet: str | None, dates: bool
) -> Iterator[Record]:
    try:
        workbook = Workbook(content, dates)
        sheets = {
            name: workbook.rows(name)
            for name in workbook.sheet_paths
            if sheet in (name, None)
        }
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files raise too many exception types to list, and one bad file must not block the others.
        yield {
            "status": UNREADABLE,
            "error": f"{type(error).__name__}: {error}",
            "block": 0,
        }
        return
    if not sheets:
        yield {"status": NO_SHEET, "block": 0}
    for name, rows in sheets.items():
        headers = rows.get(1, [])
        headers += [None] * (max(map(len, rows.values()), default=0) - len(headers))
        data_rows = (
            (row_number - 2, rows[row_number])
            for row_number in sorted(rows)
            if row_number > 1
        )
        yield from (
            {"status": READ, "sheet": name, **block}
            for block in _split_into_blocks(headers, data_rows)
        )


def scan_excel_sheet(
    workbooks_df: DataFrame, sheet: str | None, dates: bool = False
) -> DataFrame:
    """Read ``sheet`` (every sheet if None) into blocks for each workbook in the ``content`` column.

    Row 1 holds the headers, and row 2 has ``row_number`` 0. The other input columns pass through. ``status``
    is ``'read'``, ``'no_sheet'`` or ``'unreadable'``, the last with ``error`` set. Workbooks are compressed
    and not splittable, so each is read by a single task and parallelism is across workbooks.
    """

    def read_partition(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            for block in _read_workbook_blocks(record.pop("content"), sheet, dates):
                yield record | block

    added_ddl = f"status STRING, error STRING, sheet STRING, {_BLOCK_DDL}"
    return map_records(
        workbooks_df, read_partition, added_ddl, ["content"], _BLOCKS_PER_BATCH
    )


def scan_csv_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Read converted CSV files into blocks, given a stored table whose ``csv_path`` is relative to ``folder``.

    Spark's CSV source would list every path on one machine and match the columns of all files by position.
    """
    root = qualify(files_df.sparkSession, folder)

    def read_partition(records: Iterator[Record]) -> Iterator[Record]:
        source = FolderFiles(root)
        csv.field_size_limit(2**31 - 1)
        for record in records:
            with io.TextIOWrapper(
                source.open(record["csv_path"]), "utf-8", newline=""
            ) as csv_file:
                reader = csv.reader(csv_file)
                headers = next(reader)[1:]
                rows = (
                    (int(row_number), [cell or None for cell in cells])
                    for row_number, *cells in reader
                )
                yield from (
                    record | block for block in _split_into_blocks(headers, rows)
                )

    converted_df = ensure_parallelism(files_df.dropna(subset="csv_path"))
    return map_records(
        converted_df, read_partition, _BLOCK_DDL, rows_per_batch=_BLOCKS_PER_BATCH
    )
