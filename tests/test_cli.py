"""Tests for the command-line interface."""

import pytest

from civicmart.cli import JOBS, build_parser
from tests.building import make_regional_payload, make_survey_response


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
