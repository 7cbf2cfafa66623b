from __future__ import annotations

import csv
import io
import json
import math
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import unquote_plus

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clerkwork.functions import amounts, dates, file_names, postal, text


def evaluate_column_function(
    spark, function, data_types: list[str], arguments: list[tuple]
) -> list:
    column_names = [f"c{index}" for index in range(len(data_types))]
    df = spark.createDataFrame(
        arguments, ", ".join(map(" ".join, zip(column_names, data_types)))
    )
    return [row[0] for row in df.select(function(*map(col, column_names))).collect()]


def assert_function_results(spark, function, data_type: str, cases: dict) -> None:
    arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert evaluate_column_function(
        spark, function, [data_type] * len(arguments[0]), arguments
    ) == list(cases.values())


def test_zip_codes(spark):
    cases = {
        ("01234", None): "01234",
        ("01234 ", "0042"): "01234-0042",
        ("01234 ", " "): "01234 ",
        ("", "0042"): "",
        (None, "0042"): "",
        (None, None): None,
    }
    assert_function_results(spark, postal.format_zip, "string", cases)


def test_mailing_labels(spark):
    cases = {
        ("1 Elm", None, "Ayr", "VA", "01234", None): "1 Elm\rAyr, VA 01234",
        (
            "1 Elm",
            "Apt 2",
            "Ayr ",
            "VA",
            "01234 ",
            "0042",
        ): "1 Elm\rApt 2\rAyr, VA 01234-0042",
        ("1 Elm", " ", "Ayr", "VA", "01234 ", ""): "1 Elm\rAyr, VA 01234 ",
        ("1 Elm", None, "Ayr", "VA", "", "0042"): "1 Elm\rAyr, VA",
        (None, None, "Ayr", None, "", None): "\rAyr ",
        ("1 Elm", None, "Ayr", "VA", None, None): None,
    }
    assert_function_results(spark, postal.format_full_address, "string", cases)


def test_order_labels(spark):
    cases = {
        0.00999: "for order 0.01",
        7.125: "for order 7.13",
        1.005: "for order 1.01",
        -2.675: "for order -2.68",
        1234567.0: "for order 1234567.00",
        1e40: "for order 1" + "0" * 40 + ".00",
        2e23: "for order 2" + "0" * 23 + ".00",
        2.82879384806159e17: "for order 282879384806159000.00",
        -1.25e40: "for order -125" + "0" * 38 + ".00",
        1e15 + 0.125: "for order 1000000000000000.10",
        -math.inf: None,
        math.nan: None,
    }
    assert_function_results(spark, amounts.order_label, "double", cases)


def test_money_delta_is_exact_for_double_inputs(spark):
    assert_function_results(
        spark,
        amounts.money_delta,
        "double",
        {(1.0, 1.1): Decimal("0.1"), (1.1, None): None},
    )


def test_file_date_parses_only_first_eight_digit_sequence(spark):
    cases = {
        "a_20240229.txt": date(2024, 2, 29),
        "a_20240301173000.txt": date(2024, 3, 1),
        "a7_20240301.txt": date(2024, 3, 1),
        "a_15821010.txt": date(1582, 10, 10),
        "a_20230229.txt": None,
        "a_00000101.txt": None,
        "a_99999999_20240301.txt": None,
        "notes.txt": None,
    }
    assert_function_results(spark, file_names.file_date, "string", cases)


def test_output_keys(spark):
    cases = {
        "in/Q1 a+.xlsx": "output/Q1 a+.csv",
        "a.xlsx.xlsx": "output/a.csv.csv",
        "B.XLSX": "output/B.XLSX",
    }
    assert_function_results(spark, file_names.output_key, "string", cases)


def test_elapsed_time_ignores_daylight_saving(spark):
    cases = {
        (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30, 0, 1)): Decimal(
            "7200.000001"
        )
    }
    assert_function_results(spark, dates.seconds_between, "timestamp_ntz", cases)


def test_run_id_encodes_timestamp_and_round_trips():
    run_ts = datetime(2024, 3, 15, 6)
    assert dates.make_run_id(run_ts) == 20240315060000
    assert dates.run_time(dates.make_run_id(run_ts)) == run_ts


_PERCENT_ESCAPES = st.integers(0, 255).map("%{:02X}".format)
_KEY_FRAGMENTS = (
    st.sampled_from(["%", "+", "a", "é", "2", "%ED", "%F0", "%E0"]) | _PERCENT_ESCAPES
)


@given(st.lists(st.lists(_KEY_FRAGMENTS).map("".join), min_size=100, max_size=100))
def test_decode_object_key_matches_unquote_plus(spark, keys):
    keys += ["in/Q1+report%2B.xlsx", "100%+x", "%ed%a0%80", "%252B"]
    assert evaluate_column_function(
        spark, file_names.decode_object_key, ["string"], list(zip(keys))
    ) == list(map(unquote_plus, keys))


@given(st.lists(st.text() | st.text('[]"\\'), min_size=30, max_size=30))
def test_json_string_round_trips(spark, texts):
    assert (
        list(
            map(
                json.loads,
                evaluate_column_function(
                    spark, text.json_string, ["string"], list(zip(texts))
                ),
            )
        )
        == texts
    )


@given(
    st.lists(
        st.lists(st.none() | st.text(' ,"\r\n\\aé'), min_size=2, max_size=4),
        min_size=30,
        max_size=30,
    )
)
def test_csv_line_round_trips(spark, rows):
    csv_text = "".join(
        evaluate_column_function(
            spark, text.csv_line, ["array<string>"], list(zip(rows))
        )
    )
    assert list(csv.reader(io.StringIO(csv_text, newline=""))) == [
        [field or "" for field in row] for row in rows
    ]
