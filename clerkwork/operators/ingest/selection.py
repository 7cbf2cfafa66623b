"""Identify new staged files and build run summaries and alerts. File names are matched exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    format_string,
    lit,
    to_date,
    when,
)

from clerkwork.functions.file_names import file_date, file_stem, is_data_file
from clerkwork.operators.ingest.ledger import get_completed_loads
from clerkwork.operators.ingest.lookback import Lookback
from clerkwork.operators.skew import skew_join

LANDED = "landed"
FAILED = "failed"
BAD_NAME = "bad_name"
TOO_OLD = "too_old"
SKIPPED = "skipped"

# Outbox text: the notice for a run with no new files, and the subject line for each kind of alert.
NOTHING_NEW_NOTICE = "No new file to process."
ALERT_SUBJECTS = {
    "error": "File ingest: error",
    "empty": "File ingest: nothing new",
    "summary": "File ingest: summary",
}


def annotate_data_files(files: DataFrame, lookback: Lookback) -> DataFrame:
    """Filter to data files and add ``stem``, ``file_date`` and an ``in_lookback`` flag."""
    return (
        files.filter(is_data_file(col("file_name")))
        .withColumns(
            {"stem": file_stem("file_name"), "file_date": file_date("file_name")}
        )
        .withColumn("in_lookback", col("file_date") >= lookback.cutoff)
    )


def get_recent_loads(ledger: DataFrame, lookback: Lookback) -> DataFrame:
    """Return the ``file_name`` of each load in the lookback window. The cutoff is pushed down to the ledger scan."""
    return (
        get_completed_loads(ledger)
        .filter(col("file_date") >= lookback.cutoff)
        .select("file_name")
    )


def find_new_stems(
    manifest: DataFrame, ledger: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return the stems that have a file but no completed load in the lookback window."""
    recent_stems = manifest.filter("in_lookback").select(
        "stem", lit(False).alias("known")
    )
    loaded_stems = get_recent_loads(ledger, lookback).select(
        file_stem("file_name"), lit(True)
    )
    stems = (
        recent_stems.union(loaded_stems)
        .groupBy("stem")
        .agg(bool_or("known").alias("known"))
    )
    return stems.filter(~col("known")).select("stem")


def _transfer_outcome() -> Column:
    return when(col("error").isNull(), LANDED).otherwise(FAILED)


def plan_ingest(manifest: DataFrame, new_stems: DataFrame) -> DataFrame:
    """Add ``is_new`` and the planned ``outcome`` to each staged file, assuming landing succeeds.

    Files that share a stem belong together, so all dated files of a new stem are included, even before the cutoff.
    """
    outcome = when(col("file_date").isNull(), BAD_NAME).when(
        col("is_new"), _transfer_outcome()
    )
    flagged = skew_join(
        manifest, new_stems.withColumn("is_new", lit(True)), ["stem"], "left"
    )
    return flagged.fillna({"is_new": False}).withColumn(
        "outcome", outcome.otherwise(SKIPPED)
    )


def plan_published_files(files: DataFrame, lookback_days: int) -> DataFrame:
    """Add ``file_date`` and ``outcome`` to files as they are published.

    Each file's age is measured at its own ``published_at``, so lateness does not depend on other files.
    """
    outcome = (
        when(col("file_date").isNull() | ~is_data_file(col("file_name")), BAD_NAME)
        .when(datediff(to_date("published_at"), "file_date") > lookback_days, TOO_OLD)
        .otherwise(_transfer_outcome())
    )
    return files.withColumn("file_date", file_date("file_name")).withColumn(
        "outcome", outcome
    )


def mark_files_skipped(planned: DataFrame, file_names: DataFrame) -> DataFrame:
    """Set the planned outcome to skipped for each file in ``file_names``, which must not contain duplicates."""
    joined = planned.join(
        file_names.select("file_name", lit(SKIPPED).alias("_outcome")),
        "file_name",
        "left",
    )
    return joined.withColumn("outcome", coalesce("_outcome", "outcome")).drop(
        "_outcome"
    )


def drop_unplanned_content(planned: DataFrame) -> DataFrame:
    """Set ``content`` to null for files that are not planned to land."""
    return planned.withColumn("content", when(col("outcome") == LANDED, col("content")))


def finalize_outcomes(planned: DataFrame) -> DataFrame:
    """Update planned outcomes to reflect landing errors. Only landed files retain ``size_bytes``."""
    is_landed = col("outcome") == LANDED
    finalized = planned.withColumn(
        "outcome", when(is_landed, _transfer_outcome()).otherwise(col("outcome"))
    )
    return finalized.withColumn("size_bytes", when(is_landed, col("size_bytes")))


def summarize_run(outcomes: DataFrame) -> DataFrame:
    """Return one row of counts, even for empty input, with a ``notice`` if no load was attempted."""
    outcome = col("outcome")
    counts = outcomes.agg(
        count("*").alias("staged_files"),
        count_distinct(when(col("is_new"), col("stem"))).alias("new_stems"),
        count_if(outcome == BAD_NAME).alias("bad_names"),
        count_if(outcome == LANDED).alias("landed"),
        count_if(outcome == FAILED).alias("failed"),
    )
    return counts.withColumn(
        "notice", when(col("landed") + col("failed") == 0, NOTHING_NEW_NOTICE)
    )


def build_ingest_alerts(df: DataFrame, kind: str, message: Column) -> DataFrame:
    """Build one alert per input row."""
    return df.select(lit(kind), lit(ALERT_SUBJECTS[kind]), message).toDF(
        "kind", "subject", "message"
    )


def build_run_alerts(outcomes: DataFrame, summary: DataFrame) -> DataFrame:
    """Build an error alert per failed or misnamed file, a notice if nothing was new, and a summary for every run."""
    failures = outcomes.filter(col("outcome").isin(FAILED, BAD_NAME))
    summary_message = format_string(
        "%d landed, %d not landed", "landed", col("failed") + col("bad_names")
    )
    return (
        build_ingest_alerts(failures, "error", concat_ws(": ", "outcome", "file_name"))
        .union(
            build_ingest_alerts(summary.dropna(subset="notice"), "empty", col("notice"))
        )
        .union(build_ingest_alerts(summary, "summary", summary_message))
    )
