"""Clean the sheet blocks read by ``sources.sheets`` and convert them to cells, rows and CSV text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_position,
    array_prepend,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    inline_outer,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from clerkwork.functions.file_names import OUTPUT_FOLDER, csv_name
from clerkwork.functions.text import csv_line
from clerkwork.operators.workbooks.arrivals import OBJECT_KEY

# Maps monthly report headers to CSV column names.
REPORT_HEADERS = {
    "Org Name": "Name",
    "Calendar Month": "Month",
    "Calendar Year": "Year",
    "Count of Unique": "Count",
    "Total Number of Encounters": "Encounters",
    "Total Appointments Recorded": "Appointments",
}

# Cell values treated as null. These match the pandas defaults, which producers and consumers expect.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MAX_NAME_BYTES = 255


@dataclass(frozen=True)
class SheetLayout:
    """The sheet to convert, its key column and its header renames. Rows with a null key are dropped."""

    sheet: str = "AutoPopulate"
    key_header: str = "ID"
    renames: Mapping[str, str] = field(default_factory=REPORT_HEADERS.copy)
    null_markers: Sequence[str] = NULL_MARKERS

    @property
    def sheet_headers(self) -> list[str]:
        return [self.key_header, *self.renames]

    @property
    def csv_headers(self) -> list[str]:
        return [self.key_header, *self.renames.values()]


REPORT_LAYOUT = SheetLayout()


def _header_index(header: str) -> Column:
    """Return the 0-based index of the first column named ``header``, or -1 if there is none."""
    return (array_position("headers", header) - 1).cast("int")


def strip_headers(blocks: DataFrame) -> DataFrame:
    """Trim whitespace from each header. Blank headers become null."""

    def trim_to_null(header: Column) -> Column:
        return when(
            header.rlike(r"(?U)\S"), regexp_extract(header, r"(?Us)\S(?:.*\S)?", 0)
        )

    return blocks.withColumn("headers", transform("headers", trim_to_null))


def rename_columns(blocks: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename headers that exactly match a key in ``renames``."""
    old_names, new_names = (
        lit(list(names)).cast("array<string>") for names in (renames, renames.values())
    )
    rename_map = map_from_arrays(old_names, new_names)
    return blocks.withColumn(
        "headers", transform("headers", lambda name: coalesce(rename_map[name], name))
    )


def assign_unique_headers(blocks: DataFrame) -> DataFrame:
    """Fill null headers with ``Unnamed: <index>`` and suffix duplicates as ``Name.1``, ``Name.2``.

    To keep names unique, suffixes that collide with an existing header are skipped and ``row_number`` is reserved.
    """

    def append_unique(acc: Column, name: Column) -> Column:
        candidates = transform(
            sequence(lit(1), size("headers")),
            lambda suffix: concat_ws(".", name, suffix),
        )
        first_unused = array_except(candidates, concat(acc, "headers"))[0]
        return array_append(
            acc, when(array_contains(acc, name), first_unused).otherwise(name)
        )

    names = transform(
        "headers",
        lambda header, index: coalesce(header, concat(lit("Unnamed: "), index)),
    )
    unique_names = aggregate(
        names, lit(["row_number"]).cast("array<string>"), append_unique
    )
    return blocks.withColumn("headers", array_remove(unique_names, "row_number"))


def replace_null_markers(
    blocks: DataFrame, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Replace cell values that match any of ``markers`` with null."""

    def clean_row(row: Column) -> Column:
        return row.withField(
            "cells",
            transform(row["cells"], lambda cell: when(~cell.isin(*markers), cell)),
        )

    return blocks.withColumn("rows", transform("rows", clean_row))


def filter_not_null(blocks: DataFrame, header: str) -> DataFrame:
    """Drop rows where the ``header`` column is null, preserving the original row numbers."""
    valid_rows = F.filter(
        "rows", lambda row: get(row["cells"], "_key_column").isNotNull()
    )
    return (
        blocks.withColumn("_key_column", _header_index(header))
        .withColumn("rows", valid_rows)
        .drop("_key_column")
    )


def clean_report(blocks: DataFrame, layout: SheetLayout = REPORT_LAYOUT) -> DataFrame:
    """Clean a sheet for CSV export and add ``has_key``, which flags whether the key column exists."""
    blocks = replace_null_markers(strip_headers(blocks), layout.null_markers)
    blocks = blocks.withColumn("has_key", _header_index(layout.key_header) >= 0)
    return assign_unique_headers(
        rename_columns(filter_not_null(blocks, layout.key_header), layout.renames)
    )


def csv_path() -> Column:
    """Build the path of a sheet's CSV file under the output folder.

    Each sheet gets its own folder, named by a hash of its object key and sheet name, so workbooks with the same
    file name do not overwrite each other. The hash is split into two levels to limit the entries per folder.
    """
    digest = sha2(to_json(array(*OBJECT_KEY, "sheet")), 256)
    name = csv_name("object_key")
    is_valid_name = (
        ~name.isin("", ".", "..")
        & ~name.contains("\0")
        & (octet_length(name) <= _MAX_NAME_BYTES)
    )
    parts = [
        digest.substr(1, 2),
        digest.substr(3, 30),
        when(is_valid_name, name).otherwise("sheet.csv"),
    ]
    return concat(lit(OUTPUT_FOLDER), concat_ws("/", *parts))


def render_csv(blocks: DataFrame) -> DataFrame:
    """Replace headers and rows with CSV ``text`` (``row_number`` first) and a ``data_rows`` count."""

    def render_row(row: Column) -> Column:
        padding = array_repeat(lit(""), size("headers") - size(row["cells"]))
        return csv_line(
            concat(array(row["row_number"].cast("string")), row["cells"], padding)
        )

    header_line = when(
        col("block") == 0, csv_line(array_prepend("headers", "row_number"))
    )
    text = concat_ws("", header_line, transform("rows", render_row))
    return blocks.withColumns({"text": text, "data_rows": array_size("rows")}).drop(
        "headers", "rows"
    )


def explode_cells(blocks: DataFrame, keys: Sequence[str] = OBJECT_KEY) -> DataFrame:
    """Return a row per non-null cell: ``keys``, ``row_number``, 1-based ``column_number``, ``header`` and ``value``."""
    indexed_cells = posexplode(arrays_zip("headers", "cells")).alias("index", "cell")
    return (
        blocks.select(*keys, "headers", inline_outer("rows"))
        .select(*keys, "row_number", indexed_cells)
        .select(
            *keys,
            "row_number",
            (col("index") + 1).alias("column_number"),
            col("cell.headers").alias("header"),
            col("cell.cells").alias("value"),
        )
        .dropna(subset="value")
    )


def extract_rows_by_header(
    blocks: DataFrame, keys: Sequence[str], headers: Sequence[str]
) -> DataFrame:
    """Return one row per sheet row with ``keys``, ``row_number`` and a string column for each of ``headers``.

    Headers are lowercased to form the column names. A missing header yields a null column.
    """
    indexed_df = blocks.select(
        *keys, array(*map(_header_index, headers)).alias("columns"), "rows"
    )
    value_cols = [
        get("cells", col("columns")[index]).alias(name.lower())
        for index, name in enumerate(headers)
    ]
    return indexed_df.select(*keys, "columns", inline("rows")).select(
        *keys, "row_number", *value_cols
    )
