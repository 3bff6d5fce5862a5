"""Default run time and survey wave, identifying the release that jobs reproduce."""

from datetime import UTC, datetime

RUN_TIME = datetime(2025, 12, 28, tzinfo=UTC)
SURVEY_WAVE = 2020
