from __future__ import annotations

from datetime import date, datetime

from clerkwork.operators.quotes import batch_symbols
from clerkwork.plans.portfolio_quotes import QuoteStore, fetch_last_quotes
from clerkwork.queries import quotes, quotes_sql
from clerkwork.sources.catalog import scan_table
from clerkwork.sources.quote_providers import ServiceProvider
from tests.support.compare import assert_matches_sql, assert_rows


def test_batch_symbols_deduplicates_and_limits_batch_size_to_25(spark):
    portfolios_df = spark.range(3000).selectExpr(
        "nullif(CAST(id % 1000 AS STRING), '0') AS symbol"
    )
    batches = [row.symbols for row in batch_symbols(portfolios_df).collect()]
    assert sorted(int(symbol) for batch in batches for symbol in batch) == list(
        range(1, 1000)
    )
    assert max(map(len, batches)) == 25


def test_service_is_called_once_per_symbol_and_failures_are_isolated(spark, tmp_path):
    call_log_path = tmp_path / "calls"
    last_trade_date = date(2024, 3, 8)

    def fetch_quotes(symbol, start, end):
        with call_log_path.open("a") as log:
            log.write(f"{symbol}\n")
        if symbol != "S0":
            yield {
                "trade_date": start,
                "close_price": "not a number" if symbol == "S2" else 1.5,
            }
        if symbol == "S1":
            raise TimeoutError("cut off halfway")

    symbols = [f"S{index}" for index in range(60)]
    portfolios_df = spark.createDataFrame(zip([*symbols, "S9", None]), "symbol STRING")
    provider = ServiceProvider(
        fetch_quotes, calendar=lambda as_of: last_trade_date, connections=4
    )
    result = fetch_last_quotes(portfolios_df, provider, date(2024, 3, 10))

    quotes_df = result.quotes.select("symbol", "trade_date", "close_price")
    assert_rows(
        quotes_df, [(symbol, last_trade_date, 1.5) for symbol in [*symbols[3:], "S9"]]
    )
    errors = dict(result.failures.collect())
    assert (
        set(errors) == {"S1", "S2"} and errors["S1"] == "TimeoutError: cut off halfway"
    )
    assert sorted(call_log_path.read_text().split()) == sorted(symbols)


def test_each_portfolio_entry_has_either_quotes_or_failure(spark, awkward_dir):
    key_columns = ["portfolio_id", "list_index"]
    quoted_df = (
        quotes.portfolio_last_quotes(spark, awkward_dir).select(*key_columns).distinct()
    )
    failed_df = quotes.portfolio_quote_failures(spark, awkward_dir).select(*key_columns)
    assert_rows(
        quoted_df.union(failed_df),
        scan_table(spark, awkward_dir, "portfolio_symbols")
        .select(*key_columns)
        .collect(),
    )


def test_quote_store_handles_out_of_order_and_duplicate_batches(
    spark, tmp_path, awkward_dir
):
    responses_df = scan_table(spark, awkward_dir, "symbol_quotes")
    is_after_cutoff = responses_df.quoted_at.cast("string") > str(
        datetime(2024, 3, 10, 2, 45)
    )
    store = QuoteStore(spark, str(tmp_path))
    for batch_filter in (is_after_cutoff, ~is_after_cutoff, is_after_cutoff):
        store.merge(responses_df.filter(batch_filter))
    assert_matches_sql(store.quotes.read(), awkward_dir, quotes_sql.QUOTE_STORE_UPSERT)
    assert_rows(
        store.errors.read(),
        responses_df.dropna(subset="provider_error").distinct().collect(),
    )
