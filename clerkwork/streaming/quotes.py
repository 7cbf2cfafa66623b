"""Streaming job that tracks the latest quote for every symbol held in a portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.frames import latest_per_key
from clerkwork.operators.quotes import (
    QUOTE_ORDER,
    count_portfolios_per_symbol,
    has_close_price,
)
from clerkwork.runtime.scratch import materialize
from clerkwork.sinks.tables import KeyedTable
from clerkwork.streaming.job import StreamJob


class LastQuoteStream(StreamJob):
    """Maintains ``quotes``, with one row per held symbol.

    State holds one quote per symbol, and a late-arriving older quote never overwrites it.
    """

    feed = "symbol_quotes"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, portfolios: DataFrame):
        super().__init__(spark, folder)
        self.quotes = KeyedTable(spark, f"{folder}/quotes", ["symbol"])
        self._holders = materialize(count_portfolios_per_symbol(portfolios))

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_quotes = stream.filter(has_close_price()).select(
            "symbol", *QUOTE_ORDER, "close_price", "volume"
        )
        return latest_per_key(valid_quotes, ["symbol"], QUOTE_ORDER)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.quotes.upsert(batch.join(self._holders, "symbol"), batch_id)
