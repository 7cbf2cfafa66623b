"""String helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    replace,
    rtrim,
    to_json,
    transform,
    upper,
    when,
)


def null_to_blank(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or all spaces. Never returns null."""
    return rtrim(null_to_blank(text)) == ""


def normalize_code(text: Column | str) -> Column:
    """Normalize a manually entered code so that comparisons ignore case and trailing spaces."""
    return upper(rtrim(text))


def matches_any_code(text: Column | str, codes: Iterable[str]) -> Column:
    """Check whether ``text`` is in ``codes`` after normalization (see ``normalize_code``). Null input yields null."""
    return normalize_code(text).isin([code.rstrip(" ").upper() for code in codes])


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def json_string(text: Column) -> Column:
    """Encode ``text`` as a quoted JSON string literal. Null input yields null."""
    json_array = to_json(array(text))
    return when(text.isNotNull(), btrim(json_array, lit("[]")))


def csv_line(fields: Column) -> Column:
    """Serialize a string array as a newline-terminated CSV record. Nulls become empty fields; nothing is trimmed."""

    def quote_field(field: Column) -> Column:
        escaped = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n]|\A\s|\s\z'), escaped).otherwise(field)

    return concat(array_join(transform(fields, quote_field), ",", ""), lit("\n"))


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null, or null if all checks pass."""
    return coalesce(
        *(when(~condition.eqNullSafe(True), name) for name, condition in checks.items())
    )
