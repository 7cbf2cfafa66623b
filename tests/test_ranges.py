from __future__ import annotations

from datetime import date, timedelta

from hypothesis import given
from hypothesis import strategies as st

from clerkwork.operators import ranges
from clerkwork.plans.range_store import RangeStore
from tests.support.compare import assert_rows

ONE_DAY = timedelta(days=1)


def make_november_dates(*days: int) -> list[date]:
    return [date(2018, 11, day) for day in days]


def compute_expected_date_ranges(days: set[date]) -> list[tuple[date, date, int]]:
    date_ranges = []
    for start in (day for day in days if day - ONE_DAY not in days):
        end = start
        while end + ONE_DAY in days:
            end += ONE_DAY
        date_ranges.append((start, end, (end - start).days + 1))
    return date_ranges


def test_date_ranges_with_and_without_last_range(spark):
    df = spark.createDataFrame(
        zip([*make_november_dates(1, 2, 2, 5, 6, 7, 8, 9, 12, 13), None]), "day DATE"
    )
    closed_ranges = [(*make_november_dates(1, 2), 2), (*make_november_dates(5, 9), 5)]
    assert_rows(ranges.date_ranges(df, "day", include_last=False), closed_ranges)
    assert_rows(
        ranges.date_ranges(df, "day"),
        [*closed_ranges, (*make_november_dates(12, 13), 2)],
    )


def test_date_range_can_span_multiple_years(spark):
    df = spark.range(3000).selectExpr(
        "1 AS key", "DATE '2016-02-28' + CAST(id AS INT) AS day"
    )
    assert_rows(
        ranges.date_ranges(df, "day"),
        [(date(2016, 2, 28), date(2016, 2, 28) + 2999 * ONE_DAY, 3000)],
    )
    assert_rows(
        ranges.chain_consecutive_dates(df, "day", ["key"]).select("depth"),
        zip(range(3000)),
    )


_DATES_NEAR_NEW_YEAR = st.builds(
    lambda year, offset: date(year, 1, 1) + offset * ONE_DAY,
    st.integers(2022, 2024),
    st.integers(-3, 3),
)


@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1]), _DATES_NEAR_NEW_YEAR),
        min_size=10,
        max_size=30,
    )
)
def test_date_ranges_match_reference_implementation(spark, rows):
    df = spark.createDataFrame(rows, "key INT, day DATE")
    keyed_ranges = [
        (key, *date_range)
        for key in (None, 1)
        for date_range in compute_expected_date_ranges(
            {day for k, day in rows if k == key}
        )
    ]
    assert_rows(ranges.date_ranges(df, "day", ["key"]), keyed_ranges)
    assert_rows(
        ranges.date_ranges(df, "day"),
        compute_expected_date_ranges({day for _, day in rows}),
    )


def test_merges_nested_adjacent_and_duplicate_ranges(spark):
    bounds = [(1, 9), (2, 3), (2, 3), (5, 6), (10, 10), (12, 14), (13, 15)]
    df = spark.createDataFrame(
        [(1, *make_november_dates(*pair)) for pair in bounds],
        "k INT, range_start DATE, range_end DATE",
    )
    assert_rows(
        ranges.merge_ranges(df, ["k"]),
        [(1, *make_november_dates(1, 10), 10), (1, *make_november_dates(12, 15), 4)],
    )


def test_range_store_merges_late_arriving_dates_and_ignores_duplicates(spark, tmp_path):
    def make_days_df(**days_by_key):
        rows = [
            (key, day)
            for key, days_of_month in days_by_key.items()
            for day in make_november_dates(*days_of_month)
        ]
        return spark.createDataFrame(rows, "key STRING, day DATE")

    store = RangeStore(spark, str(tmp_path), "key STRING")
    store.add_days(make_days_df(joined=[1, 2, 4], extended=[5], untouched=[7]), "day")
    expected = [
        ("joined", *make_november_dates(1, 4), 4),
        ("extended", *make_november_dates(4, 6), 3),
        ("untouched", *make_november_dates(7, 7), 1),
        ("new", *make_november_dates(9, 9), 1),
    ]
    for _ in range(2):
        store.add_days(make_days_df(joined=[2, 3], extended=[4, 6], new=[9]), "day")
        assert_rows(store.read(), expected)
