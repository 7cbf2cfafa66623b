"""The lookback window of an ingest run and the source listing months that it covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_date,
    when,
)

from clerkwork.functions.dates import date_labels, month_bounds

LOOKBACK_DAYS = 60
LISTING_MONTH = ["source_year", "source_month"]
# Error message templates for future periods, keyed by verdict and formatted with the run date.
PERIOD_MESSAGES = {
    "future_year": "INVALID YEAR, MUST BE {0.year} OR BEFORE",
    "future_month": "INVALID MONTH, MUST BE {0.month} OR BEFORE",
}


@dataclass(frozen=True)
class Lookback:
    run_date: date
    days: int = LOOKBACK_DAYS

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(f"A look-back cannot be negative: {self.days} days")

    @property
    def cutoff(self) -> date:
        """The inclusive lower bound on file dates. There is no upper bound."""
        return self.run_date - timedelta(days=self.days)

    @property
    def months(self) -> list[date]:
        """The first day of each month from the run date back to the cutoff, newest first."""
        end_month, start_month = (
            day.year * 12 + day.month - 1 for day in (self.run_date, self.cutoff)
        )
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(end_month, start_month - 1, -1)
        ]

    def covers_listing(self) -> Column:
        """Build a filter for files listed under the window's months, in a form that allows predicate pushdown."""
        predicate = lit(False)
        for year in sorted({month.year for month in self.months}):
            month_numbers = [month.month for month in self.months if month.year == year]
            predicate |= (col("source_year") == year) & col("source_month").isin(
                month_numbers
            )
        return predicate


def build_month_spine(spark: SparkSession, lookback: Lookback) -> DataFrame:
    """Build one row per month in the lookback window, with its bounds, ``months_back`` offset and date labels."""
    months = spark.tvf.posexplode(lit(lookback.months)).toDF("months_back", "month")
    return months.select(*month_bounds("month"), "months_back", *date_labels("month"))


def compute_monthly_totals(staged: DataFrame, lookback: Lookback) -> DataFrame:
    """Aggregate staged file counts and bytes for each month in the lookback window, including empty months."""
    totals = staged.groupBy(make_date(*LISTING_MONTH, lit(1)).alias("first_day")).agg(
        count("*").alias("files"),
        count("error").alias("failed_files"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    return (
        build_month_spine(staged.sparkSession, lookback)
        .join(totals, "first_day", "left")
        .fillna(0)
    )


def flag_future_period(listing: DataFrame, run_date: date) -> DataFrame:
    """Validate each listing month against ``run_date``, returning a ``verdict``, ``message`` and ``files`` count."""
    year, month = map(col, LISTING_MONTH)
    verdict = (
        when(year.isNull() | month.isNull() | ~month.between(1, 12), "malformed")
        .when(year > run_date.year, "future_year")
        .when((year == run_date.year) & (month > run_date.month), "future_month")
        .otherwise("valid")
    )
    message = coalesce(
        *(
            when(verdict == name, text.format(run_date))
            for name, text in PERIOD_MESSAGES.items()
        )
    )
    periods = listing.groupBy(*LISTING_MONTH).agg(
        count_distinct("file_name").alias("files")
    )
    return periods.select(
        *LISTING_MONTH, verdict.alias("verdict"), message.alias("message"), "files"
    )
