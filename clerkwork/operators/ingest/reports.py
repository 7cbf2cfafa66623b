"""Reports that reconcile source listings with the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    regexp_extract,
    split,
    substring_index,
    to_date,
    when,
    zeroifnull,
)

from clerkwork.functions.file_names import (
    parse_compact_date,
    file_date,
    file_stem,
    is_data_file,
)
from clerkwork.functions.statistics import quantile_estimates
from clerkwork.operators.ingest.ledger import is_job_event, is_pull, get_completed_loads
from clerkwork.operators.ingest.lookback import Lookback
from clerkwork.operators.ingest.selection import BAD_NAME, TOO_OLD
from clerkwork.operators.skew import skew_join

# A well-formed file name starts with the dataset prefix <source>_<market>_<table>_, followed by the date.
_DATASET_PREFIX = "^(?:[a-z]+_){3}"
_NAME_PARTS = ["source", "market_desc", "tablename"]


def _dataset_prefix() -> Column:
    return regexp_extract("file_name", _DATASET_PREFIX, 0)


def build_dataset_lookup(
    ledger: DataFrame, previous_lookup: DataFrame | None = None
) -> DataFrame:
    """Return the minimum ``dataset_id`` and maximum ``job_id`` for each file name ``prefix`` in the ledger.

    If ``previous_lookup`` is given, it is updated incrementally from newer jobs only; job IDs increase over time.
    """
    if (
        previous_lookup is not None
        and (max_job_id := previous_lookup.agg(F.max("job_id")).first()[0]) is not None
    ):
        ledger = ledger.filter(col("job_id") > max_job_id)
    entries = ledger.select(_dataset_prefix().alias("prefix"), "dataset_id", "job_id")
    by_prefix = (
        entries if previous_lookup is None else entries.union(previous_lookup)
    ).groupBy("prefix")
    return by_prefix.agg(
        F.min("dataset_id").alias("dataset_id"), F.max("job_id").alias("job_id")
    )


def add_file_attributes(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parse ``file_name`` and add a ``parsed`` flag, the source, market, table, file date and ``dataset_id``.

    ``dataset_id`` is looked up by prefix in ``datasets``, the output of ``build_dataset_lookup``.
    """
    parsed_date = parse_compact_date(
        regexp_extract("file_name", _DATASET_PREFIX + "([0-9]{8})", 1)
    )
    is_parsed = col("source_file_date").isNotNull()
    keyed = files.withColumn("source_file_date", parsed_date).withColumn(
        "_prefix", when(is_parsed, _dataset_prefix())
    )
    lookup = datasets.select(col("prefix").alias("_prefix"), "dataset_id")
    name_parts = [
        split("_prefix", "_")[index].alias(name)
        for index, name in enumerate(_NAME_PARTS)
    ]
    return skew_join(keyed, lookup, ["_prefix"], "left").select(
        *files.columns,
        is_parsed.alias("parsed"),
        *name_parts,
        "source_file_date",
        "dataset_id",
    )


def find_missed_files(
    listing: DataFrame, ledger: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return listed files that were never loaded, with the ``reason`` and the number of ``failed_attempts``."""
    attempts = (
        ledger.filter(is_pull() & (is_job_event("completed") | is_job_event("error")))
        .groupBy("file_name")
        .agg(
            bool_or(is_job_event("completed")).alias("loaded"),
            count_distinct(when(is_job_event("error"), col("job_id"))).alias(
                "failed_attempts"
            ),
        )
    )
    stem = file_stem("file_name").alias("stem")
    unloaded = (
        listing.select("file_name").distinct().join(attempts, "file_name", "left")
    )
    unloaded = unloaded.filter(~col("loaded").eqNullSafe(True)).select("*", stem)
    loaded_stems = (
        get_completed_loads(ledger)
        .select(stem, lit(True).alias("stem_taken"))
        .distinct()
    )
    reason = (
        when(col("file_date").isNull() | ~is_data_file(col("file_name")), BAD_NAME)
        .when(col("stem_taken"), "stem_taken")
        .when(col("file_date") < lookback.cutoff, TOO_OLD)
        .otherwise("waiting")
    )
    return (
        skew_join(
            unloaded, loaded_stems, ["stem"], "left", keys_like=listing.select(stem)
        )
        .withColumns(
            {
                "file_date": file_date("file_name"),
                "failed_attempts": zeroifnull("failed_attempts"),
            }
        )
        .select("file_name", "file_date", reason.alias("reason"), "failed_attempts")
    )


def summarize_publication_delays(listing: DataFrame, lookback_days: int) -> DataFrame:
    """Count each source's dated files and those too late for the lookback window, with delay quantiles in days."""
    delays = (
        listing.select(
            "file_name",
            datediff(to_date("published_at"), file_date("file_name")).alias("delay"),
        )
        .distinct()
        .groupBy(substring_index("file_name", "_", 1).alias("source"))
        .agg(
            count("delay").alias("files"),
            count_if(col("delay") > lookback_days).alias("beyond_lookback"),
            quantile_estimates("delay").alias("estimates"),
        )
    )
    return delays.filter(col("files") > 0).select(
        "source", "files", "beyond_lookback", "estimates.*"
    )
