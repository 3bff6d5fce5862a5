"""Tests that compare column expressions with plain Python reference results."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicmart.functions import dates, numbers
from civicmart.functions.strict_json import is_json
from civicmart.sources import census, regional
from tests.building import at, make_regional_body

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\,]}', max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.just("Code"), children),
    max_leaves=6,
)


@st.composite
def response_bodies(draw):
    """Generate JSON response bodies that are intact, truncated or have extra text inserted."""
    text = draw(st.sampled_from([json.dumps, make_regional_body]))(draw(JSON_VALUES))
    offset = draw(st.integers(0, len(text)))
    noise = draw(st.sampled_from([",", "}", "]", "'", " ", ',"a":1', "\t", "0"]))
    return draw(
        st.sampled_from(
            [text, text[:offset], text + noise, text[:offset] + noise + text[offset:]]
        )
    )


def evaluate(spark, column_fn, *columns):
    table = pa.table({f"c{i}": column for i, column in enumerate(columns)})
    result_df = spark.createDataFrame(table).select(
        column_fn(*map(F.col, table.column_names))
    )
    return result_df.toArrow().column(0).to_pylist()


def test_parse_integer_accepts_only_signed_digits_with_optional_padding(spark):
    valid_cases = {
        "01000": 1000,
        " +7 ": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
        "0" * 40 + "1": 1,
    }
    invalid_inputs = [
        "",
        " ",
        "1.0",
        "1e3",
        "1\n",
        "\t1",
        "1 2",
        "--1",
        "\N{DEVANAGARI DIGIT ONE}",
    ]
    cases = {**valid_cases, **dict.fromkeys([*invalid_inputs, str(2**63), None])}
    assert evaluate(spark, numbers.parse_integer, list(cases)) == list(cases.values())


def test_parse_decimal_accepts_up_to_18_integer_and_6_fractional_digits(spark):
    valid_inputs = [
        " 245354.7 ",
        "-0.000001",
        "+5",
        "9" * 18 + ".999999",
        "0" * 40 + "1.5",
    ]
    invalid_inputs = [
        "(NA)",
        "1,234.5",
        ".5",
        "5.",
        "0.1234567",
        "1e3",
        "NaN",
        "1" * 19,
    ]
    expected = [*map(Decimal, valid_inputs), *[None] * len(invalid_inputs)]
    assert (
        evaluate(spark, numbers.parse_decimal, valid_inputs + invalid_inputs)
        == expected
    )


def test_rounded_ratio_uses_exact_half_up_rounding(spark):
    pairs = [(a, b) for b in (8, 200, 3) for a in range(5 * b)] + [
        (29 * 10**12 - 1, 200 * 10**12)
    ]
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    assert evaluate(spark, numbers.rounded_ratio, *zip(*pairs, strict=True)) == expected
    assert evaluate(spark, numbers.rounded_ratio, [0], [0]) == [None]


def test_round_half_even_matches_numpy(spark):
    rates = np.arange(20_000) / 20_000 * 100
    assert evaluate(spark, numbers.round_half_even, rates) == rates.round(2).tolist()


def test_truncate_rounds_toward_zero_and_returns_null_on_int64_overflow(spark):
    values = [1.9, -1.9, -(2.0**63), 2.0**63, 1e300, float("nan"), float("-inf")]
    assert evaluate(spark, numbers.truncate, values) == [
        1,
        -1,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


def test_dates_and_quarters_use_utc(spark):
    timestamps = [
        at("2025-03-31T23:59:59"),
        at("2025-04-01"),
        at("1969-12-31T23:59:59.5"),
    ]
    expected_dates = [date(2025, 3, 31), date(2025, 4, 1), date(1969, 12, 31)]
    assert evaluate(spark, dates.utc_date, timestamps) == expected_dates
    assert evaluate(spark, dates.utc_quarter, timestamps) == [1, 2, 4]


@pytest.mark.parametrize(
    "run_time",
    [
        datetime(2025, 1, 1),
        datetime(2024, 12, 31, 23, tzinfo=timezone(timedelta(hours=-5))),
    ],
)
def test_candidate_years_returns_six_years_before_utc_run_year(run_time):
    assert dates.candidate_years(run_time) == [2024, 2023, 2022, 2021, 2020, 2019]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(response_bodies(), min_size=60, max_size=60))
def test_response_parsing_matches_python_json_parser(spark, bodies):
    def summarize_with_spark(body):
        record_count = F.array_size(regional.parse_record_list(body))
        return F.array(
            is_json(body).cast("int"),
            record_count,
            F.array_size(census.parse_matrix(body)),
        )

    def summarize_with_python(body):
        try:
            value = json.loads(body)
        except ValueError:
            return [0, None, None]
        match value:
            case {"BEAAPI": {"Results": {"Data": list(records)}}}:
                return [1, len(records), None]
            case list(rows) if all(isinstance(row, list) for row in rows):
                return [1, None, len(rows)]
        return [1, None, None]

    assert evaluate(spark, summarize_with_spark, bodies) == list(
        map(summarize_with_python, bodies)
    )
