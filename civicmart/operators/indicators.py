"""Join indicator measures to geographies.

Census and survey measures are keyed by ``geo_id``, GDP and prices by ``geo_fips``, and only
``dim_geo`` links the two. ``geo_fips`` can be shared by or null for any number of geographies, so
joins on it use ``join_lookup`` to handle skew.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from civicmart.functions.metrics import metric_columns
from civicmart.operators.joins import join_lookup, join_as_of, prevent_broadcast
from civicmart.operators.picking import filter_latest_period
from civicmart.schemas import CENSUS_MEASURES, SERIES

# Maps each column that the combined table adds to a geography to its (source, source column).
COMBINED_COLUMNS = {
    "avg_trust_in_gov": ("summary", "avg_trust_in_gov"),
    "perct_trust_in_gov": ("summary", "perct_trust_in_gov"),
    **{measure: ("census", measure) for measure in CENSUS_MEASURES},
    "gdp_cl_unit": ("gdp", "cl_unit"),
    "gdp_unit_multi": ("gdp", "unit_mult"),
    "gdp_value": ("gdp", "datavalue"),
    "rpp_cl_unit": ("rpp", "cl_unit"),
    "rpp_unit_multi": ("rpp", "unit_mult"),
    "rpp_value": ("rpp", "datavalue"),
    "anes_timeperiod": ("summary", "timeperiod"),
    "acs_timeperiod": ("census", "timeperiod"),
    "gdp_timeperiod": ("gdp", "timeperiod"),
    "rpp_timeperiod": ("rpp", "timeperiod"),
}

# Join keys for each source, as (source column, matching ``dim_geo`` column).
SOURCE_KEYS = {
    "summary": ("res_state", "geo_id"),
    "census": ("geo_id", "geo_id"),
    **{series: ("geofips", "geo_fips") for series in SERIES},
}


class Histories(NamedTuple):
    """The GDP, RPP and census history tables, each with one row per geography and year."""

    gdp: DataFrame
    rpp: DataFrame
    census: DataFrame

    def latest(self) -> "Histories":
        """Filter each table to its own latest year."""
        return Histories(*map(filter_latest_period, self))


def counties(geo_df: DataFrame) -> DataFrame:
    """Return the county-level geographies."""
    return geo_df.filter(F.col("geo_level") == "county")


def select_source_measures(source: str, source_df: DataFrame) -> DataFrame:
    """Select a source's join key and measures, aliased to ``dim_geo`` and combined table names."""
    source_key, geo_key = SOURCE_KEYS[source]
    measure_exprs = [
        f"{source_col} AS {alias}"
        for alias, (source_name, source_col) in COMBINED_COLUMNS.items()
        if source_name == source
    ]
    return source_df.selectExpr(f"{source_key} AS {geo_key}", *measure_exprs)


def join_source(geo_df: DataFrame, source: str, source_df: DataFrame) -> DataFrame:
    """Left join a source's measures to geographies. Multiple matches produce multiple rows."""
    _, geo_key = SOURCE_KEYS[source]
    if geo_key == "geo_id":
        return geo_df.join(select_source_measures(source, source_df), geo_key, "left")
    return join_lookup(geo_df, select_source_measures(source, source_df), [geo_key])


def join_source_as_of(
    geo_df: DataFrame,
    source: str,
    history_df: DataFrame,
    year_col: str,
    years: Sequence[int] = (),
) -> DataFrame:
    """Left join a source's latest measures as of each row's ``year_col``, inclusive.

    Pass all distinct values of ``year_col`` as ``years`` to make the join cheaper.
    """
    _, geo_key = SOURCE_KEYS[source]
    period_col = {origin: alias for alias, origin in COMBINED_COLUMNS.items()}[
        source, "timeperiod"
    ]
    measures_df = select_source_measures(source, history_df)
    return join_as_of(
        geo_df, measures_df, geo_key, year=year_col, period=period_col, years=years
    )


def with_county_income(df: DataFrame, census_df: DataFrame) -> DataFrame:
    """Add the latest positive ``county_income`` as of each row's ``wave``; drop unmatched rows."""
    income_df = census_df.filter(F.col("median_household_income") > 0).selectExpr(
        "geo_id AS county_id", "timeperiod", "median_household_income AS county_income"
    )
    return join_as_of(
        df, income_df, "county_id", year="wave", period="timeperiod", how="inner"
    )


def join_histories(geo_df: DataFrame, histories: Histories) -> DataFrame:
    """Left join GDP, RPP and census measures to geographies, given one year each of GDP and RPP."""
    gdp_df = select_source_measures("gdp", histories.gdp)
    rpp_df = select_source_measures("rpp", histories.rpp)
    geo_regional_df = join_lookup(
        geo_df, gdp_df.join(rpp_df, "geo_fips", "full"), ["geo_fips"]
    )
    return join_source(geo_regional_df, "census", histories.census)


def build_combined_table(
    geo_df: DataFrame, summary_df: DataFrame, histories: Histories
) -> DataFrame:
    """Build the combined table, with one row per geography and census year.

    The GDP and RPP histories must each contain a single year.
    """
    combined_df = join_source(join_histories(geo_df, histories), "summary", summary_df)
    return combined_df.select(*geo_df.columns, *COMBINED_COLUMNS)


def build_final_table(combined_df: DataFrame) -> DataFrame:
    """Build the final table by casting decimal columns to double and adding the five metrics."""
    decimal_cols = [
        field.name
        for field in combined_df.schema
        if isinstance(field.dataType, DecimalType)
    ]
    double_casts = {name: F.col(name).cast("double") for name in decimal_cols}
    return combined_df.withColumns(double_casts).withColumns(metric_columns())


def compute_latest_metrics(geo_df: DataFrame, histories: Histories) -> DataFrame:
    """Return one row per geography with measures and metrics from each source's latest year."""
    return join_histories(geo_df, histories.latest()).withColumns(metric_columns())


def select_yearly_values(history_df: DataFrame, series: str) -> DataFrame:
    """Select ``geo_fips``, ``timeperiod`` and ``<series>_value``, with a sort-merge join hint."""
    columns = "geofips AS geo_fips", "timeperiod", f"datavalue AS {series}_value"
    return prevent_broadcast(history_df.selectExpr(*columns))


def build_county_years(
    geo_df: DataFrame, census_df: DataFrame, regional_df: DataFrame
) -> DataFrame:
    """Return the county-years with both census and regional data, for counties with a known state.

    ``regional_df`` must have the columns produced by ``select_yearly_values``.
    """
    counties_df = counties(geo_df).filter(F.col("state_id").isNotNull())
    measures_df = census_df.select("geo_id", "timeperiod", *CENSUS_MEASURES)
    county_census_df = counties_df.join(prevent_broadcast(measures_df), "geo_id")
    return join_lookup(
        county_census_df,
        prevent_broadcast(regional_df),
        ["geo_fips", "timeperiod"],
        "inner",
    )
