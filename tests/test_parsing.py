"""Tests for parsing raw string values. The malformed inputs are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from panelmend.functions.codes import plain_code, published_code
from panelmend.functions.frames import typed_literal, single_row_df
from panelmend.functions.parsing import moment_of, number_of
from tests.helpers import utc


def evaluate(spark, column_fn, texts):
    df = single_row_df(spark).select(
        explode(typed_literal(list(texts), "array<string>")).alias("text")
    )
    results = df.select(column_fn("text")).toArrow().column(0).to_pylist()
    return dict(zip(texts, results, strict=True))


def test_parses_numbers(spark):
    expected = {
        "0": 0,
        " 12 ": 12,
        "+12.00": 12,
        "-.5": -0.5,
        "5.": 5,
        "1.5E+03": 1500,
        "tRuE": 1,
        "FALSE": 0,
        "999999999999999": 999_999_999_999_999,
    }
    assert evaluate(spark, number_of, expected) == expected


def test_invalid_numbers_parse_to_null(spark):
    texts = ["", ".", "1,200", "NaN", "Infinity", "12d", "0x1F", "１２", "4\n", "\t4"]
    texts += ["1e15", "1e400", None, "falſe", "9" * 100_000 + "x"]
    assert set(evaluate(spark, number_of, texts).values()) == {None}


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0159.eE+- ", max_size=6), min_size=100, unique=True))
def test_number_parsing_matches_python_reference(spark, texts):
    def parse_reference(text):
        is_decimal = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()
        )
        return float(text) if is_decimal and abs(float(text)) < 1e15 else None

    assert evaluate(spark, number_of, texts) == {
        text: parse_reference(text) for text in texts
    }


def test_parses_timestamps(spark):
    expected = {
        "2024-02-29": utc(2024, 2, 29),
        " 2024-03-01 10:20:30 ": utc(2024, 3, 1, 10, 20, 30),
        "2024-03-01T10:20:30.25Z": utc(2024, 3, 1, 10, 20, 30, 250_000),
        "2023-02-29": None,
        "2024-3-1": None,
        "2024-03-01Z": None,
        "2024-03-01T10:20": None,
        "2024-03-01T23:59:60": None,
        "2024-03-01T10:20:30+01:00": None,
        "2024": None,
    }
    assert evaluate(spark, moment_of, expected) == expected


def test_strips_only_trailing_code_suffix(spark):
    expected = {"A_IP": "A", "A_IPX_IP": "A_IPX", "A_IP_IP": "A_IP", "A_IPX": "A_IPX"}
    assert evaluate(spark, plain_code, expected) == expected
    assert evaluate(spark, published_code, ["A_IPX"]) == {"A_IPX": "A_IPX_IP"}
