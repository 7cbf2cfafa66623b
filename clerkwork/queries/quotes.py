"""Portfolio quote queries that use the ``symbol_quotes`` table as the quote provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clerkwork.functions.dates import timestamp_ntz_literal
from clerkwork.operators import quotes
from clerkwork.plans.portfolio_quotes import (
    QuoteStore,
    fetch_last_quotes,
    fetch_symbol_quotes,
)
from clerkwork.queries.closing import PREVIOUS_QUOTE_LOAD, QUOTE_PERIOD, QUOTES_AS_OF
from clerkwork.runtime.scratch import create_scratch_folder
from clerkwork.sources.catalog import scan_table
from clerkwork.sources.quote_providers import TableProvider
from clerkwork.streaming.job import stream_table
from clerkwork.streaming.quotes import LastQuoteStream


def _scan_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "portfolio_symbols")


def _scan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "symbol_quotes")


def portfolio_last_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last trading day's quotes for each portfolio entry."""
    provider = TableProvider(_scan_quotes(spark, data_dir))
    return fetch_last_quotes(
        _scan_portfolios(spark, data_dir), provider, QUOTES_AS_OF
    ).quotes


def portfolio_service_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same quotes as ``portfolio_last_quotes``, fetching one symbol per request."""
    provider = TableProvider(_scan_quotes(spark, data_dir))
    return fetch_last_quotes(
        _scan_portfolios(spark, data_dir), provider, QUOTES_AS_OF, batch_size=1
    ).quotes


def portfolio_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last full month's quotes for each portfolio entry."""
    provider = TableProvider(_scan_quotes(spark, data_dir))
    return fetch_symbol_quotes(
        _scan_portfolios(spark, data_dir), provider, *QUOTE_PERIOD
    ).quotes


def portfolio_quote_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries with no quote on the last trading day, with the reason: error, stale or unknown."""
    return quotes.find_unquoted_entries(
        _scan_portfolios(spark, data_dir), _scan_quotes(spark, data_dir), QUOTES_AS_OF
    )


def portfolio_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted yearly growth of each portfolio."""
    return quotes.compute_yearly_growth(
        _scan_portfolios(spark, data_dir), _scan_quotes(spark, data_dir)
    )


def symbol_trading_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive trading days on which each symbol was quoted."""
    return quotes.compute_trading_ranges(_scan_quotes(spark, data_dir))


def quote_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the quote store, upsert all later rows and return one quote per symbol and day."""
    quotes_df = _scan_quotes(spark, data_dir)
    is_initial_load = col("quoted_at") < timestamp_ntz_literal(PREVIOUS_QUOTE_LOAD)
    store = QuoteStore(spark, create_scratch_folder(spark, "quotes"))
    store.merge(quotes_df.filter(is_initial_load))
    store.merge(quotes_df.filter(~is_initial_load))
    return store.quotes.read()


def stream_last_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the quotes as a stream and return the latest quote for each portfolio symbol."""
    job = LastQuoteStream(
        spark,
        create_scratch_folder(spark, "last_quotes"),
        _scan_portfolios(spark, data_dir),
    )
    job.catch_up(stream_table(spark, data_dir, "symbol_quotes"))
    return job.quotes.read()
