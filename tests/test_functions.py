"""Tests for column expressions, using known values and Python reference implementations."""

import csv
import math
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immolake.functions import dates, numeric, parsing, text

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, values, data_type="string"):
    """Apply a column function to each value in Spark and return the results."""
    items = F.array(*(F.lit(value).cast(data_type) for value in values))
    df = spark.range(1, numPartitions=1).select(F.explode(items).alias("x"))
    return [row[0] for row in df.select(function("x")).collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_trim_removes_only_leading_and_trailing_whitespace(spark):
    cases = {f"{char}a{char}b{char}": f"a{char}b" for char in text.WHITESPACE}
    unchanged = {"é": "é", "\u200bx": "\u200bx", "🏠": "🏠", "": "", None: None}
    assert_maps(
        spark,
        text.trim,
        {**cases, **unchanged, text.WHITESPACE: "", " x": "x", "x\t": "x"},
    )


@hypothesis_settings
@given(st.lists(st.text(st.characters(max_codepoint=0x52F)), min_size=30, max_size=30))
def test_strip_accents_matches_nfd_without_nonspacing_marks(spark, samples):
    values = [*samples, "Fès", "Fe\u0300s", "서울", "ﬁ²", "Łódź", "أكادير", "কো"]
    expected = [
        "".join(
            c
            for c in unicodedata.normalize("NFD", value)
            if unicodedata.category(c) != "Mn"
        )
        for value in values
    ]
    assert evaluate(spark, text.strip_accents, [*values, None]) == [*expected, None]


def test_aliases_match_whole_values_and_patterns_match_substrings(spark):
    aliases = {"casa": "casablanca"}
    exact_cases = {"casa": "casablanca", "grand casa": "grand casa", None: None}
    assert_maps(spark, lambda x: text.map_aliases(x, aliases), exact_cases)
    substring_cases = {
        "grand\ncasa sud": "casablanca",
        "rabat": "rabat",
        "": "",
        None: None,
    }
    assert_maps(spark, lambda x: text.canonicalize(x, aliases), substring_cases)


def test_keyword_priority_follows_list_order_not_text_position(spark):
    cases = {
        "Duplex dans VILLA": "villa",
        "village": "villa",
        "duplex": "duplex",
        "riad": None,
    }
    assert_maps(
        spark,
        lambda x: text.first_matching_keyword(x, ["villa", "duplex"]),
        {**cases, None: None},
    )


def test_fingerprint_distinguishes_similar_rows(table):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        (None, "ab"),
        ("ab", None),
        (None, None),
        ("", ""),
    ]
    digests_df = table("a string, b string", pairs * 2).select(
        text.fingerprint("a", "b")
    )
    assert digests_df.distinct().count() == len(pairs)


def test_parse_number_accepts_only_valid_finite_numbers(spark):
    valid = {
        " 12 ": 12,
        "\xa012\n": 12,
        "1e3": 1000,
        "+.5": 0.5,
        "-3.": -3,
        "1.2E+06": 1.2e6,
    }
    invalid = [
        "12d",
        "12f",
        "1,5",
        "950 000",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "٣",
        ".",
        "",
    ]
    assert_maps(
        spark, parsing.parse_number, {**valid, **dict.fromkeys([*invalid, None])}
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    cases = {
        " +7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "3.0": None,
        "1e3": None,
    }
    assert_maps(spark, parsing.parse_integer, cases)


def test_parse_date_requires_valid_date_and_supported_format(spark):
    leap_day = dict.fromkeys(
        ["2024-02-29", "\t2024-02-29 23:59:59 "], date(2024, 2, 29)
    )
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 24:00:00",
        "2024-02-29T10:00:00",
        "hier",
    ]
    assert_maps(
        spark, parsing.parse_date, {**leap_day, **dict.fromkeys([*invalid, None])}
    )

    day_first = {"15/01/2024": date(2024, 1, 15), "hier": None, **leap_day}
    assert_maps(spark, lambda x: parsing.parse_date(x, ["dd/MM/yyyy"]), day_first)


def test_unit_price_rounds_half_to_even_and_is_never_infinite(spark):
    by_area = {8.0: 0.12, 3.0: 0.33, 0.0: None, 1e-320: None, None: None}
    assert_maps(
        spark, lambda area: numeric.unit_price(F.lit(1.0), area), by_area, "double"
    )


def test_building_age_is_zero_for_future_years_and_null_for_invalid_years(spark):
    cases = {2000.9: 26, 2031.0: 0, None: None, 3e9: None, -2147483000.0: None}
    assert_maps(spark, lambda year: numeric.building_age(year, 2026), cases, "double")


def test_truncate_to_int_rounds_toward_zero(spark):
    cases = {2.5: 2, -2.5: -2, 2147483647.9: 2**31 - 1, 2147483648.0: None}
    assert_maps(spark, numeric.truncate_to_int, cases, "double")


def test_bin_upper_edges_are_inclusive(spark):
    cases = {80.0: "small", 80.1: "medium", 150.0: "medium", 151.0: "large", None: None}
    labels = ["small", "medium", "large"]
    assert_maps(
        spark, lambda x: numeric.bin_by_edges(x, [80, 150], labels), cases, "double"
    )


def test_decimals_round_half_away_from_zero_before_overflow_check(spark):
    rounding_cases = {
        0.125: Decimal("0.13"),
        -1.005: Decimal("-1.01"),
        math.inf: None,
        1e8: None,
    }
    assert_maps(
        spark,
        lambda x: numeric.to_decimal(x, "decimal(10,2)"),
        rounding_cases,
        "double",
    )
    overflow_cases = {99999999.994: False, -99999999.995: True, 1e300: True}
    overflow_cases |= {math.inf: False, None: False}
    assert_maps(
        spark, lambda x: numeric.overflows(x, "decimal(10,2)"), overflow_cases, "double"
    )


@pytest.mark.parametrize(
    ("function", "label"),
    [
        (dates.quarter_label, "2024 T3"),
        (dates.month_label, "août 2024"),
        (dates.month_sort_key, 202408),
        (lambda day: dates.calendar_labels(day)["month"], "August"),
        (lambda day: dates.calendar_labels(day)["quarter"], "Q3"),
    ],
)
def test_calendar_labels(spark, function, label):
    assert_maps(spark, function, {"2024-08-31": label, None: None}, "date")


def test_subtract_months_preserves_month_end(spark):
    cases = {
        "2024-04-30": date(2024, 1, 31),
        "2024-05-30": date(2024, 2, 29),
        "2024-04-29": date(2024, 1, 29),
    }
    assert_maps(spark, lambda day: dates.subtract_months(day, 3), cases, "date")
