"""Tests for skew handling when a single key accounts for a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from clerkwork.operators import skew
from clerkwork.operators.ordering import add_row_number
from clerkwork.operators.timeline import RunningAggregator
from tests.support.compare import assert_rows

NUM_ROWS = 90_000


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def create_skewed_df(spark, hot_key_expr: str) -> DataFrame:
    """Create a DataFrame in which a third of the rows are duplicates with the key ``hot_key_expr``."""
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, {hot_key_expr}, id) AS key"
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_uniform_distribution_has_no_hot_keys(spark):
    assert skew.find_hot_keys(spark.range(NUM_ROWS), ["id"]) is None


@pytest.mark.parametrize(
    ("hot", "how"),
    [("2", "inner"), ("NULL", "left"), ("2", "left_semi"), ("1", "left_anti")],
)
def test_skew_join_reduces_skew_and_matches_unsalted_join(spark, hot, how):
    fact_df = create_skewed_df(spark, hot)
    lookup_df = spark.range(0, NUM_ROWS, 2).selectExpr(
        "CAST(id AS INT) AS key", "-id AS value"
    )
    unsalted_df = fact_df.join(lookup_df, "key", how)
    salted_df = skew.skew_join(fact_df, lookup_df, ["key"], how)
    assert_rows(salted_df, unsalted_df.collect())
    assert (
        get_max_partition_fraction(salted_df)
        < 0.25
        < 0.33
        < get_max_partition_fraction(unsalted_df)
    )


def test_skew_join_rejects_join_types_that_expose_salted_duplicates(spark):
    with pytest.raises(ValueError, match="salted copies"):
        skew.skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_many_to_many_join_handles_hot_keys_on_both_sides(spark):
    left_df = create_skewed_df(spark, "1")
    right_df = create_skewed_df(spark, "2")
    joined_df = skew.skewed_many_to_many_join(left_df, right_df, ["key"])
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    assert get_max_partition_fraction(joined_df) < 0.25


def test_dimension_join_broadcasts_only_within_size_threshold(
    spark, monkeypatch, capsys
):
    fact_df = create_skewed_df(spark, "2")
    dimension_df = spark.range(100).toDF("key")
    for max_bytes, expect_broadcast in [(10_000, True), (100, False)]:
        monkeypatch.setattr(skew, "BROADCAST_MAX_BYTES", max_bytes)
        joined_df = skew.dimension_join(fact_df, dimension_df, ["key"], "inner")
        joined_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
        assert joined_df.count() == NUM_ROWS // 3 + 66


@pytest.mark.parametrize("distinct_times", [20_000, 1])
def test_running_aggregator_splits_hot_key_without_changing_results(
    spark, distinct_times
):
    events_df = spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key",
        "id",
        f"TIMESTAMP_NTZ '1969-12-20' + make_dt_interval(0, 0, CAST(id * 7919 % {distinct_times} AS INT)) AS at",
    )

    def add_window_columns(aggregator: RunningAggregator) -> DataFrame:
        is_marker = col("id") % 1001 == 0
        return (
            aggregator.with_previous("before", is_marker)
            .with_next("after", is_marker)
            .with_earlier_count("seen", is_marker)
            .rows
        )

    split_df = add_window_columns(RunningAggregator.of(events_df, "key", ["at", "id"]))
    baseline_df = add_window_columns(RunningAggregator(events_df, "key", ["at", "id"]))
    assert_rows(split_df, baseline_df.collect())
    assert (
        get_max_partition_fraction(split_df.filter("seen >= 0"))
        < 0.25
        < 0.33
        < get_max_partition_fraction(baseline_df.filter("seen >= 0"))
    )


def test_rows_are_numbered_across_partitions(spark):
    unsorted_df = spark.range(5000).select(
        (col("id") * 7919 % 5000).cast("string").alias("text")
    )
    expected = [
        (text, row_number)
        for row_number, text in enumerate(sorted(map(str, range(5000))), 1)
    ]
    assert_rows(add_row_number(unsorted_df, ["text"], "place"), expected)
