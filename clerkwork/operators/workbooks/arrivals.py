"""Parse object store event notifications and build their conversion receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    exists,
    format_string,
    from_json,
    get,
    lit,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    when,
)

from clerkwork.functions.file_names import decode_object_key, output_key, path_basename
from clerkwork.functions.text import first_failed_check, is_blank, json_string
from clerkwork.operators.skew import skew_join

OBJECT_KEY = ["bucket", "object_key"]
RECORD_KEY = ["event_id", "record_index"]
# Status code and message prefix for a successful conversion. The output key is appended to the prefix.
RECEIPT_STATUS = 200
RECEIPT_MESSAGE_PREFIX = "uploaded csv file location - "


def _with_parsed_payload(events: DataFrame) -> DataFrame:
    """Add the parsed payload as ``document``, which is null unless the payload is exactly one JSON object.

    The parser ignores trailing text, so a sentinel is appended and must be parsed directly after the payload. The
    sentinel is the payload's own hash, which the payload cannot contain. Records are kept as strings so that a
    malformed record does not affect the others.
    """
    sentinel = sha2("payload", 256)
    wrapped = concat(lit("["), "payload", lit(', {"end": "'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped,
        "ARRAY<STRUCT<Records: ARRAY<STRING>, end: STRING>>",
        {"allowSingleQuotes": "false"},
    )
    validated = when(get("document", 1)["end"] == sentinel, get("document", 0))
    return events.withColumn("document", parsed).withColumn("document", validated)


def _extract_object_ref(record: Column, index: Column) -> Column:
    """Extract the ``bucket`` and ``object`` from an event record.

    Once read as a string, a JSON object is indistinguishable from a JSON string that encodes one. Such strings
    require escapes, so the element is rechecked in the raw payload only if the payload contains a backslash.
    """
    object_ref = from_json(
        record, "s3 STRUCT<bucket: STRUCT<name: STRING>, object: STRUCT<key: STRING>>"
    )["s3"]
    raw_ref = call_function(
        "get_json_object", col("payload"), format_string("$.Records[%d].s3", index)
    )
    return when(~col("payload").contains("\\") | raw_ref.isNotNull(), object_ref)


def _is_valid_object_ref(named: Column) -> Column:
    return named["bucket"]["name"].isNotNull() & named["object"]["key"].isNotNull()


def parse_object_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event record that references an object, with the object key decoded."""
    decoded_key = decode_object_key(col("named.object.key"))
    return (
        _with_parsed_payload(events)
        .select(
            "event_id",
            posexplode_outer(transform("document.Records", _extract_object_ref)),
        )
        .toDF(*RECORD_KEY, "named")
        .filter(_is_valid_object_ref(col("named")))
        .select(
            *RECORD_KEY,
            col("named.bucket.name").alias("bucket"),
            decoded_key.alias("object_key"),
        )
        .distinct()
        .withColumns(
            {
                "file_name": path_basename("object_key"),
                "output_key": output_key("object_key"),
            }
        )
    )


def get_referenced_objects(events: DataFrame) -> DataFrame:
    """Return the distinct objects referenced by the events."""
    return parse_object_events(events).select(*OBJECT_KEY).distinct()


def find_rejected_events(events: DataFrame) -> DataFrame:
    """Return the distinct events with no valid object reference, along with their ``reject_reason``."""
    reason = first_failed_check(
        {
            "empty": ~is_blank("payload"),
            "malformed": col("document").isNotNull(),
            "no_records": size("document.Records") > 0,
            "no_object": exists(
                transform("document.Records", _extract_object_ref), _is_valid_object_ref
            ),
        }
    )
    checked_events = _with_parsed_payload(events).select(
        *events.columns, reason.alias("reject_reason")
    )
    return checked_events.dropna(subset="reject_reason").distinct()


def build_conversion_receipts(
    records: DataFrame, conversion_results: DataFrame
) -> DataFrame:
    """Build a receipt for each event record. The response fields are null if no CSV file was written.

    ``message`` contains the flattened output key known to the sender; ``csv_path`` is the file's actual location.
    """
    is_written = col("csv_path").isNotNull()
    message = when(is_written, concat(lit(RECEIPT_MESSAGE_PREFIX), "output_key"))
    return skew_join(
        records, conversion_results.select(*OBJECT_KEY, "csv_path"), OBJECT_KEY, "left"
    ).select(
        *RECORD_KEY,
        *OBJECT_KEY,
        when(is_written, RECEIPT_STATUS).alias("status_code"),
        message.alias("message"),
        json_string(message).alias("body"),
        "csv_path",
    )


def find_output_collisions(objects: DataFrame) -> DataFrame:
    """Find objects in a bucket that share an ``output_key``, flagging the latest, which a flat layout would keep."""
    group_keys = ["bucket", "output_key"]
    sort_key = struct("stored_at", "object_key")
    keyed_objects = objects.select(
        *OBJECT_KEY, "stored_at", output_key("object_key").alias("output_key")
    )
    groups = keyed_objects.groupBy(*group_keys).agg(
        count("*").alias("group_size"), F.max(sort_key).alias("last")
    )
    return skew_join(
        keyed_objects, groups.filter(col("group_size") > 1), group_keys
    ).select(
        *OBJECT_KEY,
        "output_key",
        "group_size",
        (sort_key == col("last")).alias("survives"),
    )
