"""Operators for market quotes and portfolio holdings. Symbols are matched exactly."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    year,
)

from clerkwork.functions.amounts import is_finite
from clerkwork.operators.frames import latest_per_key
from clerkwork.operators.ranges import compute_calendar_ranges
from clerkwork.operators.skew import get_shuffle_partitions, skew_join

ENTRY_COLUMNS = ["portfolio_id", "list_index", "symbol"]
QUOTE_ORDER = ["trade_date", "quoted_at"]
SYMBOLS_PER_REQUEST = 25


def has_provider_error() -> Column:
    return col("provider_error").isNotNull()


def has_close_price() -> Column:
    return ~has_provider_error() & col("close_price").isNotNull()


def last_trading_date(quotes: DataFrame, as_of: date) -> date | None:
    """Return the latest date on or before ``as_of`` on which any symbol was quoted."""
    return quotes.filter(col("trade_date") <= as_of).agg(F.max("trade_date")).first()[0]


def batch_symbols(
    portfolios: DataFrame, batch_size: int = SYMBOLS_PER_REQUEST
) -> DataFrame:
    """Batch the distinct symbols of all portfolios into ``symbols`` arrays of at most ``batch_size`` elements.

    Symbols are hashed into buckets and numbered within each bucket to avoid a single-partition window.
    """
    bucket = pmod(
        xxhash64("symbol"), lit(get_shuffle_partitions(portfolios.sparkSession))
    )
    row_index = row_number().over(Window.partitionBy("lane").orderBy("symbol")) - 1
    symbols = portfolios.select("symbol").dropna().distinct().withColumn("lane", bucket)
    batches = symbols.withColumn("batch", floor(row_index / batch_size)).groupBy(
        "lane", "batch"
    )
    return batches.agg(collect_list("symbol").alias("symbols")).select("symbols")


def latest_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per symbol and day, so closing quotes supersede intraday quotes."""
    return latest_per_key(quotes, ["symbol", "trade_date"], ["quoted_at"])


def count_portfolios_per_symbol(portfolios: DataFrame) -> DataFrame:
    """Count the distinct ``portfolios`` that contain each ``symbol``."""
    return portfolios.groupBy("symbol").agg(
        count_distinct("portfolio_id").alias("portfolios")
    )


def find_unquoted_entries(
    portfolios: DataFrame, quotes: DataFrame, as_of: date
) -> DataFrame:
    """Return portfolio entries without a quote on the last trading day, with the ``reason`` and ``last_good_date``."""
    last_day = lit(last_trading_date(quotes, as_of)).cast("date")
    is_last_day = col("trade_date") == last_day
    reason = when(bool_or(is_last_day & has_provider_error()), "error").when(
        bool_or(is_last_day), "quoted"
    )
    status_by_symbol = (
        quotes.filter(col("trade_date") <= last_day)
        .groupBy("symbol")
        .agg(
            reason.otherwise("stale").alias("reason"),
            F.max(when(~is_last_day & ~has_provider_error(), col("trade_date"))).alias(
                "last_good_date"
            ),
        )
    )
    return (
        skew_join(portfolios, status_by_symbol, ["symbol"], "left")
        .select(
            *ENTRY_COLUMNS,
            coalesce("reason", lit("unknown")).alias("reason"),
            "last_good_date",
        )
        .filter(col("reason") != "quoted")
    )


def compute_yearly_growth(portfolios: DataFrame, quotes: DataFrame) -> DataFrame:
    """Average the ratio of last close to first close over each portfolio's ``entries``, per ``year``."""
    close = col("close_price")
    sort_key = struct(*QUOTE_ORDER)
    growth_by_symbol = (
        quotes.filter(~has_provider_error() & (close > 0) & is_finite(close))
        .groupBy("symbol", year("trade_date").alias("year"))
        .agg((max_by(close, sort_key) / min_by(close, sort_key)).alias("growth"))
    )
    return (
        skew_join(
            portfolios.select("portfolio_id", "symbol"), growth_by_symbol, ["symbol"]
        )
        .groupBy("portfolio_id", "year")
        .agg(count("*").alias("entries"), avg("growth").alias("mean_growth"))
    )


def compute_trading_ranges(quotes: DataFrame) -> DataFrame:
    """Return each symbol's ranges of consecutive quoted trading days. Any date in ``quotes`` is a trading day."""
    ranges = compute_calendar_ranges(
        quotes.filter(has_close_price()), "trade_date", ["symbol"], calendar=quotes
    )
    return ranges.withColumnRenamed("days", "trading_days")
