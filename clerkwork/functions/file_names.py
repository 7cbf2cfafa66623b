"""Column expressions for parsing file names and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

OUTPUT_FOLDER = "output/"


def path_basename(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def file_stem(name: Column | str) -> Column:
    """Return the text before the first dot. A file shares its stem with its companion and correction files."""
    return substring_index(name, ".", 1)


def parse_compact_date(digits: Column) -> Column:
    """Parse eight digits as ``yyyyMMdd``. Return null unless they form a valid date in years 1 to 9999."""
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(digits >= "0001", iso_date.try_cast("date"))


def file_date(name: Column | str) -> Column:
    """Parse the first eight consecutive digits of a name as a date. Later matches are not tried if that fails."""
    return parse_compact_date(regexp_extract(name, "[0-9]{8}", 0))


def is_data_file(name: Column) -> Column:
    """Check that a name has an extension, is not hidden and does not allow path traversal."""
    return name.contains(".") & ~name.startswith(".") & ~name.contains("/")


def decode_object_key(key: Column) -> Column:
    """Decode a form-URL-encoded object key. An unescaped ``%`` is preserved, and invalid bytes become U+FFFD."""
    escaped = regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    # Unicode calls for one replacement character per byte of an encoded surrogate; Java emits only one in total.
    return url_decode(regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def csv_name(object_key: Column | str) -> Column:
    """Derive a workbook's CSV file name by replacing every lowercase ``.xlsx`` in its basename with ``.csv``."""
    return replace(path_basename(object_key), lit(".xlsx"), lit(".csv"))


def output_key(object_key: Column | str) -> Column:
    """Build the flattened output key that the sender uses to identify a workbook's CSV file."""
    return concat(lit(OUTPUT_FOLDER), csv_name(object_key))
