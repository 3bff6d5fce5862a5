"""Structured Streaming jobs that update tables incrementally as input arrives."""

from civicmart.streaming.payloads import (
    stream_census_load,
    stream_fetch_alerts,
    stream_indicator_refresh,
    stream_regional_upsert,
)
from civicmart.streaming.survey import stream_fieldwork_daily, stream_survey_summary

__all__ = [
    "stream_census_load",
    "stream_fetch_alerts",
    "stream_fieldwork_daily",
    "stream_indicator_refresh",
    "stream_regional_upsert",
    "stream_survey_summary",
]
