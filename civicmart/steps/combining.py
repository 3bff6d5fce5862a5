"""Steps that build the combined table from stored tables: each join, and each metric with its inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.defaults import SURVEY_WAVE
from civicmart.functions.metrics import GDP_UNIT
from civicmart.functions.numbers import round_half_even, truncate
from civicmart.operators.indicators import join_source, compute_latest_metrics
from civicmart.operators.picking import filter_latest_period
from civicmart.operators.trust import build_state_summary
from civicmart.plans.derived import combined_rows
from civicmart.storage.csv_export import format_for_csv
from civicmart.storage.warehouse import Warehouse


def join_survey(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = SURVEY_WAVE
) -> DataFrame:
    """Join every geography to its trust metrics. Unknown state codes are dropped by this join."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    summary_df = build_state_summary(warehouse.answers(), wave)
    return join_source(warehouse.read("dim_geo"), "summary", summary_df)


def join_census(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join every geography to its census data, with one row per stored year."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return join_source(
        warehouse.read("dim_geo"), "census", warehouse.read("census_history")
    )


def join_gdp(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join every geography to its GDP for the latest stored year."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return join_source(
        warehouse.read("dim_geo"),
        "gdp",
        filter_latest_period(warehouse.read("gdp_history")),
    )


def join_rpp(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join every geography to its regional price parity (RPP) for the latest stored year."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return join_source(
        warehouse.read("dim_geo"),
        "rpp",
        filter_latest_period(warehouse.read("rpp_history")),
    )


def project_combined(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = SURVEY_WAVE
) -> DataFrame:
    """Compute the combined table's rows without writing them."""
    return combined_rows(Warehouse(spark, data_dir, warehouse_dir), wave)


def fill_missing_label(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = SURVEY_WAVE
) -> DataFrame:
    """Format the combined rows as strings, replacing nulls with the export's missing-value label."""
    combined_df = project_combined(spark, data_dir, warehouse_dir, wave=wave)
    return format_for_csv(combined_df, decimal_places={})


def gdp_per_capita(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each geography's latest GDP per capita and its inputs."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return _select_latest_metrics(
        warehouse, "gdp_value", "total_population", "gdp_per_capita"
    )


def employment_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each geography's latest employment rate and its inputs."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return _select_latest_metrics(
        warehouse, "civ_employed", "civ_labor_force_total", "employment_rate"
    )


def gdp_at_rpp(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each geography's latest RPP-adjusted GDP and its inputs."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return _select_latest_metrics(warehouse, "gdp_value", "rpp_value", "gdp_at_rpp")


def gdp_per_capita_at_rpp(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each geography's latest RPP-adjusted GDP per capita and its inputs."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return _select_latest_metrics(
        warehouse, "gdp_per_capita", "rpp_value", "gdp_per_capita_at_rpp"
    )


def median_household_income_at_rpp(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each geography's latest RPP-adjusted median household income and its inputs."""
    columns = ("median_household_income", "rpp_value", "median_household_income_at_rpp")
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return _select_latest_metrics(warehouse, *columns)


def round_float(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each stored census row's employment rate before and after rounding."""
    rate = F.try_divide("civ_employed", "civ_labor_force_total") * 100
    census_df = Warehouse(spark, data_dir, warehouse_dir).read("census_history")
    return census_df.select(
        "geo_id",
        "timeperiod",
        rate.alias("unrounded"),
        round_half_even(rate).alias("rounded"),
    )


def truncate_to_int(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each geography's latest GDP per capita before and after truncation to an integer."""
    untruncated = F.try_divide(
        F.col("gdp_value").cast("double") * GDP_UNIT, "total_population"
    )
    return gdp_per_capita(spark, data_dir, warehouse_dir).select(
        "geo_id",
        untruncated.alias("untruncated"),
        truncate(untruncated).alias("truncated"),
    )


def _select_latest_metrics(warehouse: Warehouse, *columns: str) -> DataFrame:
    metrics_df = compute_latest_metrics(
        warehouse.read("dim_geo"), warehouse.histories()
    )
    return metrics_df.select("geo_id", *columns)
