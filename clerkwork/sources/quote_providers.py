"""Market data providers, backed by a table or by a service called from the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import to_arrow_schema

from clerkwork.operators.quotes import has_provider_error, last_trading_date
from clerkwork.operators.skew import skew_join
from clerkwork.runtime.tasks import Record, map_records
from clerkwork.sources.catalog import TABLE_DDL, table_schema


class QuoteProvider(Protocol):
    def last_trading_date(self, as_of: date) -> date | None:
        """Return the last trading date on or before ``as_of``."""

    def fetch(self, batches_df: DataFrame, start: date, end: date) -> DataFrame:
        """Fetch quotes for the ``symbols`` arrays in ``batches_df``, as rows with the ``symbol_quotes`` schema.

        There are no partial results for a symbol: a failure yields a single row with ``provider_error`` set.
        """


@dataclass(frozen=True)
class TableProvider:
    """A quote provider backed by a table. A symbol fails if any of its rows in the date range has an error."""

    quotes: DataFrame

    def last_trading_date(self, as_of: date) -> date | None:
        return last_trading_date(self.quotes, as_of)

    def fetch(self, batches_df: DataFrame, start: date, end: date) -> DataFrame:
        in_range_df = self.quotes.where(col("trade_date").between(start, end))
        errors_df = (
            in_range_df.where(has_provider_error())
            .groupBy("symbol")
            .agg(F.min("provider_error").alias("provider_error"))
        )
        requests_df = batches_df.select(explode("symbols").alias("symbol")).join(
            errors_df, "symbol", "left"
        )
        valid_df = skew_join(
            in_range_df,
            requests_df.where(~has_provider_error()).select("symbol"),
            ["symbol"],
            "left_semi",
        )
        return valid_df.unionByName(
            requests_df.where(has_provider_error()), allowMissingColumns=True
        )


@dataclass(frozen=True)
class ServiceProvider:
    """A quote provider backed by a service, accessed through two functions that wrap its client.

    ``quotes_of(symbol, start, end)`` runs on the executors and returns dictionaries with the columns of
    ``symbol_quotes``, or None. ``calendar(as_of)`` returns the last trading date. At most ``connections``
    batches are processed concurrently.
    """

    quotes_of: Callable[[str, date, date], Iterable[Record] | None]
    calendar: Callable[[date], date | None]
    connections: int = 32

    def last_trading_date(self, as_of: date) -> date | None:
        return self.calendar(as_of)

    def fetch(self, batches_df: DataFrame, start: date, end: date) -> DataFrame:
        get_quotes = self.quotes_of
        arrow_schema = to_arrow_schema(table_schema("symbol_quotes"))

        def fetch_symbol(symbol: str) -> list[Record]:
            try:
                rows = [
                    {**quote, "symbol": symbol}
                    for quote in get_quotes(symbol, start, end) or ()
                ]
                # Validate types here so a malformed response fails only this symbol, not the whole task later.
                return pa.Table.from_pylist(rows, arrow_schema).to_pylist()
            except Exception as error:
                return [
                    {
                        "symbol": symbol,
                        "provider_error": f"{type(error).__name__}: {error}",
                    }
                ]

        def fetch_partition(requests: Iterator[Record]) -> Iterator[Record]:
            return (
                row
                for request in requests
                for symbol in request["symbols"]
                for row in fetch_symbol(symbol)
            )

        partitioned_df = batches_df.repartition(self.connections)
        return map_records(
            partitioned_df,
            fetch_partition,
            TABLE_DDL["symbol_quotes"],
            drops=["symbols"],
        )
