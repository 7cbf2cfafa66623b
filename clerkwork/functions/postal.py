"""United States postal formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, rtrim, when

from clerkwork.functions.text import is_blank

# Mailing labels use a bare carriage return as the line separator.
LINE_BREAK = "\r"


def format_zip(zip5: Column, zip4: Column) -> Column:
    """Return ZIP+4 if there is an extension, otherwise the ZIP unchanged. An extension without a ZIP yields ``''``."""
    zip_plus4 = when(is_blank(zip5), "").otherwise(concat_ws("-", rtrim(zip5), zip4))
    return when(is_blank(zip4), zip5).otherwise(zip_plus4)


def format_full_address(
    line1: Column,
    line2: Column,
    city: Column,
    state: Column,
    zip5: Column,
    zip4: Column,
) -> Column:
    """Format a mailing label, omitting blank fields and their separators. Return null if the formatted ZIP is null."""
    fields = [
        ("", line1),
        (LINE_BREAK, line2),
        (LINE_BREAK, rtrim(city)),
        (", ", state),
    ]
    parts = [
        when(~is_blank(field), concat(lit(separator), field))
        for separator, field in fields
    ]
    is_extension_only = is_blank(zip5) & ~is_blank(zip4)
    return concat(
        concat_ws("", *parts),
        when(is_extension_only, "").otherwise(" "),
        format_zip(zip5, zip4),
    )
