"""The result type that sources pass to loads, and selection of an API's latest published year."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.errors import NoPublishedYearError
from civicmart.functions.dates import candidate_years


class Delivery(NamedTuple):
    """Valid rows ready to load, and the rejected payloads or files, each with a ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def filter_latest_published(
    payloads: DataFrame, is_published: Column, run_time: datetime, source: str
) -> DataFrame:
    """Return the payloads of the latest candidate year in which any satisfies ``is_published``.

    That year applies to the whole source. Years are checked in descending order and each check
    stops at its first match, so most of the archive is never parsed.
    """
    years = candidate_years(run_time)
    for year in years:
        year_payloads = payloads.filter(F.col("request_year") == year)
        if not year_payloads.filter(is_published).isEmpty():
            return year_payloads
    raise NoPublishedYearError(
        f"'{source}' has no answer for {years[-1]} to {years[0]}."
    )
