"""Tests for reading survey release files. The malformed bytes and cells are synthetic."""

import csv
import io
import re

import pyarrow as pa
import pytest

from civicmart import analysis, steps
from civicmart.codebook import CODED_COLUMNS, HEADER_NAMES, HOME_STATE, TRUST
from civicmart.errors import ConfigurationError
from tests.building import make_survey_response, make_survey_csv, make_survey_file
from tests.comparing import collect_sorted_rows

_CSV_FRAGMENTS = ['"', '""', ",", "\n", "\r\n", "\r", "1", "é", "\N{BYTE ORDER MARK}"]


def test_selects_coded_columns_by_name_regardless_of_column_order_and_file_size(
    spark, land
):
    def make_answers(row_number):
        return {
            name: row_number * 100 + index for index, name in enumerate(CODED_COLUMNS)
        }

    long_note = {"note": '"' + "word, " * 100_000 + '"'}
    files = [
        make_survey_file(
            1,
            make_survey_csv(
                [make_answers(1) | long_note], ("Note", *reversed(HEADER_NAMES))
            ),
        ),
        make_survey_file(
            2,
            make_survey_csv(
                [make_answers(row_number) for row_number in range(1, 5_001)]
            ),
        ),
    ]
    row_keys = [(1, 1), *((2, row_number) for row_number in range(1, 5_001))]
    expected = [
        (2020, file_id, row_number, *make_answers(row_number).values(), [])
        for file_id, row_number in row_keys
    ]
    assert (
        collect_sorted_rows(
            steps.select_survey_columns(spark, land(survey_files=files))
        )
        == expected
    )


def test_invalid_bytes_are_replaced(spark, land):
    decoded_df = steps.decode_utf8_lossy(
        spark, land(survey_files=[make_survey_file(1, b"a\xffb")])
    )
    assert collect_sorted_rows(decoded_df) == [(1, "a\N{REPLACEMENT CHARACTER}b")]


def test_weighted_estimates_reject_unweighted_survey_files(spark, land):
    with pytest.raises(ConfigurationError, match="weight"):
        analysis.weighted_trust_estimates(spark, land(survey_files=[]))
