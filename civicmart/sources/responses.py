"""Combine regional and census API responses for jobs that process all three sources uniformly."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.runtime.concurrency import run_concurrently
from civicmart.schemas import SERIES
from civicmart.sources import census, regional
from civicmart.sources.delivery import Delivery

CENSUS = "census"


def union_responses(
    regional_payloads: DataFrame, census_payloads: DataFrame
) -> DataFrame:
    """Union both payload tables, setting ``source`` to the series name or ``census``."""
    return regional_payloads.withColumnRenamed("series", "source").unionByName(
        census_payloads.withColumn("source", F.lit(CENSUS))
    )


def entry_count(source: Column, body: Column) -> Column:
    """Count a response's records or data rows, or return null if its structure is invalid."""
    census_row_count = F.array_size(census.drop_header(census.parse_matrix(body)))
    return F.when(source == CENSUS, census_row_count).otherwise(
        F.array_size(regional.parse_record_list(body))
    )


def answers(source: Column, body: Column) -> Column:
    """Check whether a response has its source's expected structure, even if it has no entries."""
    return entry_count(source, body).isNotNull()


def build_deliveries(
    regional_payloads: DataFrame, census_payloads: DataFrame, run_time: datetime
) -> dict[str, Delivery]:
    """Build each source's delivery for its latest published year available to the run."""
    tasks = {
        series: partial(regional.deliver, regional_payloads, series, run_time)
        for series in SERIES
    }
    tasks[CENSUS] = partial(census.deliver, census_payloads, run_time)
    deliveries = run_concurrently(regional_payloads.sparkSession, tasks.values())
    return dict(zip(tasks, deliveries, strict=True))
