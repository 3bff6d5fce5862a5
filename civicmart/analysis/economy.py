"""GDP and price index time series. One row per geography and year keeps window partitions small."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.functions.logic import first_matching_label
from civicmart.storage.warehouse import Warehouse


def gdp_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute year-over-year GDP growth, five-year CAGR and GDP as a share of its running peak.

    Only positive values are used. A missing comparison year never falls back to an earlier one.
    """
    return compute_growth_rates(
        Warehouse(spark, data_dir, warehouse_dir).read("gdp_history")
    )


def fill_price_index_gaps(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_year: int = 2014,
    last_year: int = 2024,
) -> DataFrame:
    """Fill gaps in each geography's price index series from its first observed year onward.

    Each year is labelled ``observed``, ``interpolated`` (linearly) or ``carried`` (forward-filled).
    """
    history = Warehouse(spark, data_dir, warehouse_dir).read("rpp_history")
    return fill_missing_years(history, first_year, last_year)


def compute_growth_rates(history: DataFrame) -> DataFrame:
    """Compute yearly growth, five-year CAGR and share of the running peak for positive values."""
    value = F.col("datavalue").cast("double")
    year_window = Window.partitionBy("geofips").orderBy(
        F.col("timeperiod").cast("bigint")
    )

    def growth_factor(lag_years: int) -> Column:
        return value / F.max(value).over(
            year_window.rangeBetween(-lag_years, -lag_years)
        )

    return history.filter(F.col("datavalue") > 0).select(
        "geofips",
        "timeperiod",
        F.col("datavalue").alias("gdp_value"),
        (growth_factor(1) - 1).alias("yearly_growth"),
        (F.pow(growth_factor(5), 1 / 5) - 1).alias("five_year_growth"),
        (value / F.max(value).over(year_window)).alias("share_of_peak"),
    )


def fill_missing_years(
    history: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Explode each observation into one filled row per in-range year until the next observation."""
    year_window = Window.partitionBy("geofips").orderBy("base_year")
    observations = history.filter(F.col("datavalue") > 0).selectExpr(
        "geofips", "bigint(timeperiod) AS base_year", "double(datavalue) AS base_value"
    )
    intervals = observations.withColumns(
        {
            "next_year": F.lead("base_year").over(year_window),
            "next_value": F.lead("base_value").over(year_window),
        }
    )
    start = F.greatest("base_year", F.lit(first_year))
    end = F.least(F.col("next_year") - 1, F.lit(last_year))

    year_offset = F.col("timeperiod") - F.col("base_year")
    interval_fraction = year_offset / (F.col("next_year") - F.col("base_year"))
    delta = (F.col("next_value") - F.col("base_value")) * interval_fraction
    method = first_matching_label(
        {
            "observed": year_offset == 0,
            "interpolated": delta.isNotNull(),
            "carried": F.lit(True),
        }
    )
    return (
        intervals.filter(start <= end)
        .withColumn("timeperiod", F.explode(F.sequence(start, end)))
        .select(
            "geofips",
            F.col("timeperiod").cast("int"),
            (F.col("base_value") + F.coalesce(delta, F.lit(0.0))).alias("rpp_value"),
            method.alias("method"),
            F.col("base_year").cast("int"),
        )
    )
