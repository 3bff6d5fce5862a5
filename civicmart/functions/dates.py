"""UTC helpers for run times, load timestamps and candidate data years."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Total attempts per run, starting with the previous year and going back a year after each failure.
MAX_ATTEMPTS = 6

_SECONDS_PER_DAY = 86_400


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_run_time(run_time: datetime) -> str:
    """Format a run time for use in directory and file names."""
    return f"{as_utc(run_time):%Y%m%dT%H%M%S}"


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def candidate_years(run_time: datetime) -> list[int]:
    """Return the data years to try for a run, most recent first."""
    return [as_utc(run_time).year - attempt for attempt in range(1, MAX_ATTEMPTS + 1)]


def attempt_number(request_year: Column, run_at: Column) -> Column:
    """Return the 1-based attempt number for a year, or null outside the run's lookback window."""
    years_back = F.year(utc_date(run_at)).cast("bigint") - request_year
    return F.when(years_back.between(1, MAX_ATTEMPTS), years_back.cast("int"))


def load_timestamp(run_time: datetime) -> Column:
    """Return the ``dblast_update`` timestamp shared by all rows in a load."""
    return F.lit(as_utc(run_time).isoformat()).cast("timestamp")


def utc_quarter(timestamp: Column) -> Column:
    """Return the UTC quarter of a load timestamp, which is unrelated to the reporting period."""
    return F.quarter(utc_date(timestamp))
