"""Tests for column expressions on edge cases where Spark's default behavior is unsuitable."""

import csv
import io
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from lendloom.functions import csv_text, numeric
from lendloom.functions.aggregates import build_aggregates
from lendloom.functions.flags import null_safe_not_equal, flag
from lendloom.operators.reshape import create_local_frame
from tests.awkward_tables import TIMESTAMPS
from tests.support import NAN


def evaluate(spark, expression, values, data_type):
    df = create_local_frame(spark, enumerate(values), f"position int, x {data_type}")
    return [row[1] for row in sorted(df.select("position", expression).collect())]


def test_parse_double(spark):
    valid = {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3, "1E-2": 0.01}
    invalid = [
        "1d",
        "1f",
        "NaN",
        "Infinity",
        "0x1p3",
        "1,250",
        "1\n",
        "\t1",
        ".",
        "1e",
        "",
        None,
    ]
    results = evaluate(spark, numeric.parse_double("x"), [*valid, *invalid], "string")
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer(spark):
    values = [" +7 ", "-0012", str(2**63 - 1), str(2**63), "3.0", "1e2", "٣"]
    results = evaluate(spark, numeric.parse_integer("x"), values, "string")
    assert results == [7, -12, 2**63 - 1, None, None, None, None]


def test_safe_division_handles_zero_and_null_divisors(spark):
    divisors, numerator = [4.0, 0.0, None], F.lit(1.0)
    assert evaluate(
        spark, numeric.divide_or_zero(numerator, "x"), divisors, "double"
    ) == [0.25, 0, 0]
    quotient = numeric.divide_or_null(numerator, "x", epsilon=0)
    assert evaluate(spark, quotient, divisors, "double") == [0.25, None, None]


def test_clip_lower_preserves_nulls(spark):
    assert evaluate(spark, numeric.clip_lower("x"), [-1.0, 2.0, None], "double") == [
        0,
        2,
        None,
    ]


def test_is_whole_number_accepts_only_finite_integers(spark):
    values = [-3.0, 1e300, 0.5, NAN, float("inf"), None]
    assert evaluate(spark, flag(numeric.is_whole_number("x")), values, "double") == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_round_for_comparison_removes_floating_point_error(spark):
    values = [0.1 + 0.2, 1.0000000004, 1e300, None]
    assert evaluate(spark, numeric.round_for_comparison("x"), values, "double") == [
        0.3,
        1,
        1e300,
        None,
    ]


def test_epoch_micros_ignores_session_time_zone(spark):
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in TIMESTAMPS
    ]
    assert (
        evaluate(spark, numeric.epoch_micros("x"), TIMESTAMPS, "timestamp_ntz")
        == expected
    )


def test_null_safe_not_equal_treats_null_as_distinct(spark):
    results = evaluate(
        spark, null_safe_not_equal("x", "XNA"), ["XNA", "F", None], "string"
    )
    assert results == [False, True, True]


def test_unknown_aggregate_functions_are_rejected():
    with pytest.raises(ValueError, match="median"):
        build_aggregates({"x": ["mean", "median"]})


def test_fields_round_trip_through_python_csv_writer(spark):
    rng = Random(1)
    records = [
        ["".join(rng.choices('a ,"\né', k=rng.randrange(5))) for _ in range(num_fields)]
        for num_fields in [2, 3, 7] * 60
    ]
    records.append(['say "hi", ' * 20_000, *["x"] * 5_000])

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    parse_expr = F.struct(
        csv_text.is_well_quoted("x"),
        csv_text.field_count("x"),
        csv_text.split_fields("x"),
    )
    results = evaluate(spark, parse_expr, map(to_csv_line, records), "string")
    assert results == [(True, len(fields), fields) for fields in records]


def test_is_well_quoted_rejects_malformed_quoting(spark):
    lines = ['a,"b', 'a"b,c', '"a"b', '"a" ,b', ' "a"', '"a"""b"']
    assert not any(evaluate(spark, csv_text.is_well_quoted("x"), lines, "string"))
