"""Fetch quotes for portfolios and maintain a store of daily quotes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.frames import create_empty_df, split_failures
from clerkwork.operators.quotes import (
    SYMBOLS_PER_REQUEST,
    latest_daily_quotes,
    batch_symbols,
)
from clerkwork.operators.skew import skewed_many_to_many_join
from clerkwork.runtime.scratch import materialize
from clerkwork.runtime.tasks import run_concurrently
from clerkwork.sinks.tables import KeyedTable
from clerkwork.sources.catalog import table_schema
from clerkwork.sources.quote_providers import QuoteProvider


@dataclass(frozen=True)
class PortfolioQuotes:
    """``quotes`` has one row per portfolio entry and matching quote; ``failures`` has one per failed symbol."""

    quotes: DataFrame
    failures: DataFrame


def _join_quotes_to_portfolios(
    portfolios: DataFrame, responses: DataFrame
) -> PortfolioQuotes:
    valid_df, failed_df = split_failures(responses, "provider_error")
    columns = [*portfolios.columns, *valid_df.drop("symbol").columns]
    return PortfolioQuotes(
        quotes=skewed_many_to_many_join(portfolios, valid_df, ["symbol"]).select(
            *columns
        ),
        failures=failed_df.select("symbol", "provider_error"),
    )


def fetch_symbol_quotes(
    portfolios: DataFrame,
    provider: QuoteProvider,
    start_date: date,
    end_date: date,
    batch_size: int = SYMBOLS_PER_REQUEST,
) -> PortfolioQuotes:
    """Fetch quotes from ``start_date`` to ``end_date`` and join them to ``portfolios`` on ``symbol``.

    Each distinct symbol is requested once, in parallel batches. Responses are materialized before use,
    so rereading the result does not call the provider again.
    """
    responses = provider.fetch(
        batch_symbols(portfolios, batch_size), start_date, end_date
    )
    return _join_quotes_to_portfolios(portfolios, materialize(responses))


def fetch_last_quotes(
    portfolios: DataFrame,
    provider: QuoteProvider,
    as_of: date,
    batch_size: int = SYMBOLS_PER_REQUEST,
) -> PortfolioQuotes:
    """Fetch quotes for the last trading day up to ``as_of``. All symbols use that day, not their own latest."""
    day = provider.last_trading_date(as_of)
    if day is None:
        return _join_quotes_to_portfolios(
            portfolios,
            create_empty_df(portfolios.sparkSession, table_schema("symbol_quotes")),
        )
    return fetch_symbol_quotes(portfolios, provider, day, day, batch_size)


class QuoteStore:
    """Stores the latest quote per symbol and trading day in ``quotes``, and provider error rows in ``errors``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.quotes = KeyedTable(spark, f"{folder}/quotes", ["trade_date", "symbol"])
        self.errors = KeyedTable(
            spark, f"{folder}/errors", ["trade_date", "symbol", "quoted_at"]
        )

    def merge(self, responses: DataFrame) -> None:
        """Merge a batch of provider responses. Batches may arrive out of order or be replayed."""
        valid_df, failed_df = split_failures(responses, "provider_error")
        run_concurrently(
            responses.sparkSession,
            [
                lambda: self.quotes.merge(
                    latest_daily_quotes(valid_df), latest_daily_quotes
                ),
                lambda: self.errors.upsert(failed_df.distinct()),
            ],
        )
