"""Geographic comparisons: hierarchical rollups, rankings, inequality and choropleth classes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.defaults import SURVEY_WAVE
from civicmart.functions.logic import all_of, all_positive, first_matching_label
from civicmart.functions.metrics import GDP_UNIT, METRICS, adjust_for_prices, per_capita
from civicmart.operators.indicators import (
    join_histories,
    counties,
    build_county_years,
    build_final_table,
    select_yearly_values,
)
from civicmart.operators.joins import broadcast_if_small, join_lookup
from civicmart.operators.picking import get_top_n_per_key
from civicmart.operators.ranking import (
    quantile_class,
    value_counts,
    with_running_totals,
)
from civicmart.plans.derived import combined_rows
from civicmart.runtime.scratch import checkpoint
from civicmart.storage.warehouse import Warehouse

MAP_METRICS = ("avg_trust_in_gov", "perct_trust_in_gov", *METRICS)

_HIERARCHY = {"region": "region_name", "division": "division_name", "state": "state_id"}
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The rank error of an approximate quantile is at most row count / accuracy.
_QUANTILE_ACCURACY = 2_000


def geography_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up county measures to state, division, region and country level, using ratios of sums.

    A county-year must have all four measures, so numerators and denominators cover the same rows.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return roll_up_geographies(_read_county_gdp(warehouse), warehouse.read("dim_state"))


def top_counties_per_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    places: int = 10,
) -> DataFrame:
    """Return the top counties by price-indexed GDP per capita for each state and year.

    A county is ranked only in years when its GDP, price index and population are all positive.
    Ties are broken by ascending ``geo_id``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    gdp, rpp, census = warehouse.histories()
    regional = select_yearly_values(gdp, "gdp").join(
        select_yearly_values(rpp, "rpp"), ["geo_fips", "timeperiod"]
    )
    score = adjust_for_prices(
        per_capita(F.col("gdp_value"), F.col("total_population")), F.col("rpp_value")
    )
    candidates = (
        build_county_years(warehouse.read("dim_geo"), census, regional)
        .filter(
            all_positive("gdp_value", "rpp_value", "total_population")
            & score.isNotNull()
        )
        .withColumn("gdp_per_capita_at_rpp", score)
    )
    order_by = [F.desc("gdp_per_capita_at_rpp"), F.asc("geo_id")]
    return get_top_n_per_key(
        candidates, ["state_id", "timeperiod"], order_by, places
    ).select(
        "state_id", "timeperiod", "place", "geo_id", "geo_name", "gdp_per_capita_at_rpp"
    )


def purchasing_power(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deflate each geography's latest GDP per capita and household income to national prices.

    These metrics divide by the price index, whereas the published ``*_at_rpp`` metrics multiply by
    it. A metric is null unless all its inputs are positive.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)

    def deflate(amount: Column, *input_cols: str) -> Column:
        at_national_prices = F.try_divide(amount.cast("double") * 100, "rpp_value")
        return F.when(all_positive(*input_cols, "rpp_value"), at_national_prices)

    gdp_per_capita = F.try_divide(
        F.col("gdp_value").cast("double") * GDP_UNIT, "total_population"
    )
    income = F.col("median_household_income")
    return join_histories(
        warehouse.read("dim_geo"), warehouse.histories().latest()
    ).select(
        "geo_id",
        "geo_name",
        "geo_level",
        "rpp_value",
        deflate(gdp_per_capita, "gdp_value", "total_population").alias(
            "real_gdp_per_capita"
        ),
        deflate(income, "median_household_income").alias("real_household_income"),
    )


def regional_inequality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute population-weighted Gini and Theil indices of county GDP per capita.

    Returns one row per year and state with at least two counties. National rows have a null state.
    """
    return compute_inequality(
        _read_county_gdp(Warehouse(spark, data_dir, warehouse_dir))
    )


def approx_income_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of county median household income by year and state.

    Each quantile is an observed income, selected from a sketch to avoid a full sort. Counties are
    weighted equally regardless of population. National rows have a null state.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    counties_with_state = counties(warehouse.read("dim_geo")).filter(
        F.col("state_id").isNotNull()
    )
    incomes = warehouse.read("census_history").filter(
        all_positive("median_household_income")
    )
    quantiles = F.percentile_approx(
        "median_household_income", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        incomes.join(counties_with_state, "geo_id")
        .groupingSets(
            [["timeperiod", "state_id"], ["timeperiod"]], "timeperiod", "state_id"
        )
        .agg(F.count("*").alias("counties"), quantiles.alias("quantiles"))
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )


def map_layer_classes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = SURVEY_WAVE,
    classes: int = 5,
) -> DataFrame:
    """Rebuild the map layers by binning each published metric into quantile colour classes.

    A layer is one metric at one geographic level in one census year.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    final_table = build_final_table(combined_rows(warehouse, wave))
    return warehouse.rebuild(
        "map_layers", assign_choropleth_classes(final_table, classes)
    )


def roll_up_geographies(county_years: DataFrame, states: DataFrame) -> DataFrame:
    """Compute yearly totals at each level, pre-aggregating counties by state before the rollup."""
    measure_cols = [
        "total_population",
        "gdp_value",
        "civ_employed",
        "civ_labor_force_total",
    ]
    sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
    by_state = (
        county_years.filter(all_of(F.col(name) >= 0 for name in measure_cols))
        .groupBy("timeperiod", "state_id")
        .agg(F.count("*").alias("counties"), *sum_exprs)
    )
    group_cols = ["timeperiod", *_HIERARCHY.values()]
    level_conditions = {
        level: F.grouping(name) == 0 for level, name in reversed(_HIERARCHY.items())
    }
    level = F.coalesce(first_matching_label(level_conditions), F.lit("country"))
    gdp = F.col("gdp_value").cast("double")
    employed = F.col("civ_employed").cast("double")
    return (
        by_state.join(states, "state_id")
        .groupingSets(
            [group_cols[:depth] for depth in range(1, len(group_cols) + 1)], *group_cols
        )
        .agg(
            level.alias("rollup_level"), F.sum("counties").alias("counties"), *sum_exprs
        )
        .select(
            "timeperiod",
            "rollup_level",
            *_HIERARCHY.values(),
            "counties",
            "total_population",
            "gdp_value",
            F.try_divide(gdp * GDP_UNIT, "total_population").alias("gdp_per_capita"),
            F.try_divide(employed * 100, "civ_labor_force_total").alias(
                "employment_rate"
            ),
        )
    )


def compute_inequality(county_years: DataFrame) -> DataFrame:
    """Compute the yearly mean, Gini and Theil of GDP per capita, by state and nationally.

    The Gini's pairwise sum is rewritten as a sum over counties ordered by GDP per capita, each
    weighted by the population below it minus the population above it. This avoids a self-join.
    """
    group_cols = ["timeperiod", "state_id"]
    # Scale the decimal before casting so that equal ratios produce identical doubles.
    gdp_per_capita = (F.col("gdp_value") * GDP_UNIT).cast("double") / F.col(
        "total_population"
    )
    state_and_country = F.explode(F.array("state_id", F.lit(None)))
    distribution = (
        county_years.filter(all_positive("gdp_value", "total_population"))
        .withColumn("state_id", state_and_country)
        .groupBy(*group_cols, gdp_per_capita.alias("x"))
        .agg(F.count("*").alias("counties"), F.sum("total_population").alias("people"))
        .withColumn("output", F.col("x") * F.col("people"))
    )
    mean = F.col("output_total") / F.col("people_total")
    output_share = F.col("output") / F.col("output_total")
    rank_weight = 2 * F.col("people_below") + F.col("people") - F.col("people_total")
    theil = F.sum(output_share * F.log(F.col("x") / mean))
    return (
        with_running_totals(distribution, group_cols, "x", ["people", "output"])
        .groupBy(*group_cols)
        .agg(
            F.sum("counties").alias("counties"),
            F.max(mean).alias("mean_gdp_per_capita"),
            F.sum(output_share * rank_weight / F.col("people_total")).alias("gini"),
            F.when(F.count("*") > 1, theil).otherwise(0.0).alias("theil"),
        )
        .filter(F.col("counties") >= 2)
    )


def assign_choropleth_classes(final_table: DataFrame, num_classes: int) -> DataFrame:
    """Unpivot the map metrics and assign each non-null, non-negative value an exact quantile class.

    Class breaks (the lower bound of each class) are computed by ranking each layer's distinct
    values. Rows are then binned against this small set of breaks.
    """
    layer_keys = ["geo_level", "acs_timeperiod", "metric"]
    id_cols = ["geo_id", "geo_level", "acs_timeperiod"]
    metrics = checkpoint(final_table.select(*id_cols, *MAP_METRICS))
    values = metrics.unpivot(id_cols, list(MAP_METRICS), "metric", "value").filter(
        "value >= 0"
    )

    def lower_bound(class_id: int) -> Column:
        return F.min(F.when(F.col("colour_class") >= class_id, F.col("value")))

    upper_classes = range(num_classes, 1, -1)
    breaks = (
        value_counts(values, layer_keys, "value")
        .withColumn("colour_class", quantile_class("count", num_classes))
        .groupBy(*layer_keys)
        .agg(
            *(
                lower_bound(class_id).alias(f"from_{class_id}")
                for class_id in upper_classes
            )
        )
    )
    class_matches = (
        F.when(F.col("value") >= F.col(f"from_{n}"), n) for n in upper_classes
    )
    return join_lookup(
        values, broadcast_if_small(breaks), layer_keys, match_nulls=True
    ).select(
        *values.columns, F.coalesce(*class_matches, F.lit(1)).alias("colour_class")
    )


def _read_county_gdp(warehouse: Warehouse) -> DataFrame:
    gdp = select_yearly_values(warehouse.read("gdp_history"), "gdp")
    return build_county_years(
        warehouse.read("dim_geo"), warehouse.read("census_history"), gdp
    )
