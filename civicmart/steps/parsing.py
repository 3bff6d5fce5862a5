"""Steps that build API requests and parse raw payloads into typed, timestamped rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.defaults import RUN_TIME
from civicmart.functions.dates import (
    MAX_ATTEMPTS,
    load_timestamp,
    utc_date,
    utc_quarter,
)
from civicmart.sources import census, regional, survey_files
from civicmart.sources.endpoints import Endpoints, with_attempts, with_sources
from civicmart.storage.warehouse import Warehouse


def candidate_years(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the candidate request years, by attempt, for each regional page in each archived run."""
    payloads = Warehouse(spark, data_dir, warehouse_dir).read("regional_payloads")
    return (
        payloads.select("series", "run_at", "page_id")
        .distinct()
        .withColumn("attempt", F.explode(F.sequence(F.lit(1), F.lit(MAX_ATTEMPTS))))
        .withColumn(
            "request_year", F.year(utc_date(F.col("run_at"))) - F.col("attempt")
        )
    )


def build_request_urls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build a run's first-attempt request URL for each source and geography."""
    geo_df = Warehouse(spark, data_dir, warehouse_dir).read("dim_geo")
    requests_df = with_attempts(with_sources(geo_df), run_time)
    return requests_df.filter("attempt = 1").select(
        "geo_id", "source", Endpoints().url().alias("url")
    )


def scan_bea_gdp(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the GDP records for the run's latest published year as unvalidated strings."""
    return _read_latest_records(
        Warehouse(spark, data_dir, warehouse_dir), "gdp", run_time
    )


def scan_bea_rpp(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the price parity records for the run's latest published year as unvalidated strings."""
    return _read_latest_records(
        Warehouse(spark, data_dir, warehouse_dir), "rpp", run_time
    )


def scan_acs_profile(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the census rows for the run's latest published year as unvalidated strings."""
    payloads = Warehouse(spark, data_dir, warehouse_dir).read("census_payloads")
    latest_payloads = census.get_latest_payloads(payloads, run_time)
    return census.explode_raw_rows(latest_payloads).select(
        *census.LANDING_ORDER, "request_year", "cells"
    )


def json_path_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract all regional records from their JSON envelopes, leaving the fields as strings."""
    return _extract_raw_fields(
        Warehouse(spark, data_dir, warehouse_dir).read("regional_payloads")
    )


def drop_header_row(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the cells of every census row, excluding each response's header row."""
    payloads = Warehouse(spark, data_dir, warehouse_dir).read("census_payloads")
    return census.explode_raw_rows(payloads).select(*census.LANDING_ORDER, "cells")


def parse_numbers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each regional record's raw value and parsed number, which is null if unparseable."""
    payloads = Warehouse(spark, data_dir, warehouse_dir).read("regional_payloads")
    records_df = regional.explode_raw_records(payloads)
    raw_value = F.col("record.DataValue")
    parsed_value = regional.NUMBER_PARSERS["DataValue"](raw_value)
    return records_df.select(
        *regional.LANDING_ORDER, raw_value.alias("text"), parsed_value.alias("number")
    )


def type_named_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse every regional record into typed columns. Unparseable values become null."""
    records_df = regional.records(
        Warehouse(spark, data_dir, warehouse_dir).read("regional_payloads")
    )
    return records_df.select(
        *regional.LANDING_ORDER, *(field.lower() for field in regional.FIELDS)
    )


def type_positional_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse every census row into typed columns. Unparseable values become null."""
    raw_df = census.explode_raw_rows(
        Warehouse(spark, data_dir, warehouse_dir).read("census_payloads")
    )
    return raw_df.select(*census.LANDING_ORDER, *census.parse_cells(F.col("cells")))


def tag_period(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the geography and data year under which each census row would be stored."""
    parsed_df = census.parse_rows(
        Warehouse(spark, data_dir, warehouse_dir).read("census_payloads")
    )
    return parsed_df.select(*census.LANDING_ORDER, "geo_id", "timeperiod")


def stamp_load_time(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Map every regional record to the history schema, adding the run's load timestamp and quarter."""
    records_df = regional.records(
        Warehouse(spark, data_dir, warehouse_dir).read("regional_payloads")
    )
    return records_df.select(
        *regional.LANDING_ORDER, *regional.history_columns(load_timestamp(run_time))
    )


def load_quarter(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each GDP row's stored quarter and the quarter derived from its load timestamp."""
    derived_quarter = utc_quarter(F.col("dblast_update")).alias("stamp_quarter")
    history_df = Warehouse(spark, data_dir, warehouse_dir).read("gdp_history")
    return history_df.select(
        "geofips", "timeperiod", "dblast_update", "quarter", derived_quarter
    )


def decode_utf8_lossy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode each raw survey file to text the same way the load does."""
    files_df = Warehouse(spark, data_dir, warehouse_dir).read("survey_files")
    return files_df.select("file_id", survey_files.file_text().alias("text"))


def select_survey_columns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Select the coded columns of every survey record, resolved by name from each file's header.

    Includes files that a load rejects. ``missing_columns`` lists the columns absent from a file.
    """
    return survey_files.all_records(
        Warehouse(spark, data_dir, warehouse_dir).read("survey_files")
    )


def _read_latest_records(
    warehouse: Warehouse, series: str, run_time: datetime
) -> DataFrame:
    payloads = warehouse.read("regional_payloads")
    return _extract_raw_fields(regional.newest_payloads(payloads, series, run_time))


def _extract_raw_fields(payloads: DataFrame) -> DataFrame:
    return regional.explode_raw_records(payloads).select(
        *regional.LANDING_ORDER, "record.*"
    )
