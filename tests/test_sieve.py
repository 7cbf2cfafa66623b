from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, create_map, lit, sha2

from clerkwork.operators import sieve
from clerkwork.operators.frames import column_named
from clerkwork.operators.sieve import prefiltered_join
from tests.support.compare import assert_rows
from tests.support.event_log import event_log

pytestmark = pytest.mark.usefixtures("no_table_is_small")

# Column names that the join uses internally or that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "_page",
    "_bitmap",
    "_salt",
    "bit",
    "digest",
    "count",
    "a.b",
    "`c",
]


def create_df(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("sieve_bits", [sieve.SIEVE_BITS, 128, 8])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_matches_regular_join_regardless_of_bitmap_saturation(
    spark, monkeypatch, how, sieve_bits
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", sieve_bits)
    left_df = create_df(
        spark, row=[*range(502)], code=[*range(300), *[3] * 150, *[4] * 50, None, None]
    )
    right_df = create_df(spark, code=[None, 3, *range(0, 330, 3)], note=[*range(112)])
    expected_df = left_df.join(right_df, "code", how)
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES} | {
        "properties": create_map(lit("a"), lit(1))
    }
    joined_df = prefiltered_join(
        left_df.withColumns(extra_columns), right_df, ["code"], how
    )
    assert sorted(joined_df.columns) == sorted([*expected_df.columns, *extra_columns])
    assert_rows(
        joined_df.select(
            *expected_df.columns, *map(column_named, CONFLICTING_COLUMN_NAMES)
        ),
        [
            (*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES))
            for row in expected_df.collect()
        ],
    )


def test_matches_regular_join_on_composite_keys(spark):
    left_df = create_df(
        spark,
        row=[0, 1, 2, 3, 4],
        part=[1, 1, 1, 2, 1],
        number=[-0.0, math.nan, None, 1.5, 1.5],
    )
    right_df = create_df(spark, part=[1] * 4, number=[0.0, -math.nan, None, 1.5])
    assert_rows(
        prefiltered_join(left_df, right_df, ["part", "number"], "left_semi").select(
            "row"
        ),
        [(0,), (1,), (4,)],
    )


def test_handles_empty_input_on_either_side(spark):
    non_empty_df = create_df(spark, code=[1])
    empty_df = create_df(spark, code=[1], note=["gone"]).limit(0)
    assert_rows(prefiltered_join(non_empty_df, empty_df, ["code"], "left"), [(1, None)])
    assert_rows(prefiltered_join(empty_df, non_empty_df, ["code"], "left"), [])


def test_unmatched_rows_are_not_shuffled(spark, tmp_path):
    row_count, text_bytes = 4000, 2048
    payload = concat(
        *(
            sha2(concat_ws("/", "id", lit(chunk)), 512)
            for chunk in range(text_bytes // 128)
        )
    )
    left_df = spark.range(row_count).withColumn("text", payload)
    right_df = spark.range(0, row_count, 50).selectExpr("id", "-id AS note")
    with event_log(spark, tmp_path / "log") as log:
        prefiltered_join(left_df, right_df, ["id"], "left").write.format("noop").mode(
            "overwrite"
        ).save()
    assert (
        0
        < log.total("Shuffle Write Metrics", "Shuffle Bytes Written")
        < row_count * text_bytes / 10
    )
