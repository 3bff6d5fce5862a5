"""Data quality checks for the stored GDP, price and census data."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.codebook import HOME_STATE
from civicmart.defaults import RUN_TIME
from civicmart.functions.dates import load_timestamp
from civicmart.functions.logic import (
    all_not_null,
    any_of,
    all_matching_labels,
    first_matching_label,
)
from civicmart.functions.metrics import METRICS
from civicmart.functions.survey import is_eligible
from civicmart.operators.frames import union_labelled
from civicmart.operators.indicators import (
    Histories,
    counties,
    compute_latest_metrics,
    select_yearly_values,
)
from civicmart.operators.joins import join_lookup, prevent_broadcast, filter_new_keys
from civicmart.operators.picking import get_last_per_key
from civicmart.schemas import (
    CENSUS_KEY,
    CENSUS_MEASURES,
    FIGURE_TYPE,
    REGIONAL_KEY,
    SERIES,
)
from civicmart.sources import census, regional, responses
from civicmart.storage.warehouse import Warehouse

_MILLIONS_UNIT_MULT = 6


def indicator_rule_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag stored values that would break or distort the metrics, one row per record and rule.

    The rules detect missing, negative and impossible values, GDP that isn't in millions, and GDP
    rows that contain the price index instead.
    """
    return find_rule_violations(Warehouse(spark, data_dir, warehouse_dir).histories())


def join_coverage_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List unmatched join keys between the fact tables and ``dim_geo``, by source and year.

    ``no_geography`` marks a key missing from ``dim_geo``, and ``no_fact`` a key missing from the
    source in a year that it otherwise covers. The survey is expected to cover states only.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    geo, (gdp, rpp, census_df) = warehouse.read("dim_geo"), warehouse.histories()
    eligible = warehouse.answers().filter(is_eligible())
    fips_keys = geo.selectExpr("geo_fips AS geo_key", "true AS expected")
    join_inputs = {
        "gdp": (gdp.selectExpr("geofips AS geo_key", "timeperiod"), fips_keys),
        "rpp": (rpp.selectExpr("geofips AS geo_key", "timeperiod"), fips_keys),
        "census": (
            census_df.selectExpr("geo_id AS geo_key", "timeperiod"),
            geo.selectExpr("geo_id AS geo_key", "true AS expected"),
        ),
        "survey": (
            eligible.selectExpr(f"{HOME_STATE} AS geo_key", "wave AS timeperiod"),
            geo.selectExpr("geo_id AS geo_key", "geo_level <=> 'state' AS expected"),
        ),
    }
    return union_labelled(
        "source",
        {name: find_coverage_gaps(*pair) for name, pair in join_inputs.items()},
    )


def county_state_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each state's published GDP, population and employment with the sum of its counties.

    The sources publish both levels separately, so a ``gap`` isn't necessarily an error. Check it
    against ``counties_reported``, the number of the state's ``counties`` with a value that year.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return reconcile_state_totals(warehouse.read("dim_geo"), warehouse.histories())


def census_ignored_revisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find census values that the source has revised but the insert-only load leaves stale.

    Returns one row per geography, year and measure that differs from the most recently fetched
    valid row, along with that row's ``payload_id``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    source_df = census.parse_valid_rows(warehouse.read("census_payloads"))
    return find_stale_measures(warehouse.read("census_history"), source_df)


def indicators_as_known_at(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_year: int = 2021,
    last_year: int = 2025,
) -> DataFrame:
    """Return a snapshot of each geography's latest values as of 1 January of each year.

    Snapshots are based on load timestamps, which makes historical results reproducible.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    cutoffs = [
        datetime(year, 1, 1, tzinfo=UTC) for year in range(first_year, last_year + 1)
    ]
    return build_as_of_snapshots(
        warehouse.read("dim_geo"), warehouse.histories(), cutoffs
    )


def refresh_change_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Dry-run a quarterly refresh and report which metrics would be changed, gained or lost."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    deliveries = responses.build_deliveries(
        warehouse.read("regional_payloads"), warehouse.read("census_payloads"), run_time
    )

    def append_new_rows(source: str, history: DataFrame) -> DataFrame:
        key = REGIONAL_KEY if source in SERIES else CENSUS_KEY
        return history.unionByName(
            filter_new_keys(deliveries[source].rows, history, key)
        )

    before = warehouse.histories()
    after = Histories(*map(append_new_rows, Histories._fields, before))
    return diff_metrics(warehouse.read("dim_geo"), before, after)


def revision_sizes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the number and size of revisions per series and year, comparing first and last values.

    Changes are relative to the first fetched value, so only initially positive values are included.
    This measures how far the insert-only loads, which keep the first value, drift from the source.
    """
    records = regional.parse_valid_records(
        Warehouse(spark, data_dir, warehouse_dir).read("regional_payloads")
    )
    fetch_order = F.struct(*regional.FETCH_ORDER)
    first, last = F.col("first"), F.col("last")
    relative_change = F.when(
        last != first, (last - first).cast("double") / first.cast("double")
    )
    return (
        records.groupBy(*regional.FIGURE_KEY)
        .agg(
            F.min_by("datavalue", fetch_order).alias("first"),
            F.max_by("datavalue", fetch_order).alias("last"),
        )
        .filter(first > 0)
        .groupBy("series", "timeperiod")
        .agg(
            F.count("*").alias("figures"),
            F.count(relative_change).alias("revised"),
            F.avg(relative_change).alias("mean_change"),
            F.avg(F.abs(relative_change)).alias("mean_absolute_change"),
            F.max(F.abs(relative_change)).alias("largest_change"),
        )
    )


def find_rule_violations(histories: Histories) -> DataFrame:
    """Return one row per record and violated ``rule``. A null comparison is not a violation."""
    value = F.col("datavalue")
    regional_rules = {"missing_value": value.isNull(), "not_positive": value <= 0}
    gdp_rules = {
        **regional_rules,
        "not_millions": ~F.col("unit_mult").eqNullSafe(_MILLIONS_UNIT_MULT),
        "same_as_rpp": value == F.col("price_index"),
    }
    population = F.col("total_population")
    labor_force = F.col("civ_labor_force_total")
    census_rules = {
        "missing_value": ~all_not_null(*CENSUS_MEASURES),
        "negative_code": any_of(F.col(measure) < 0 for measure in CENSUS_MEASURES),
        "zero_divisor": (population == 0) | (labor_force == 0),
        "employed_over_force": (F.col("civ_employed") > labor_force)
        & (labor_force >= 0),
        "adults_over_population": (F.col("over16_population") > population)
        & (population >= 0),
    }

    def apply_rules(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
        rule = F.explode(all_matching_labels(rules)).alias("rule")
        return df.select(F.col(key).alias("geo_key"), "timeperiod", rule)

    prices = histories.rpp.select(*REGIONAL_KEY, value.alias("price_index"))
    gdp = histories.gdp.join(prevent_broadcast(prices), list(REGIONAL_KEY), "left")
    return union_labelled(
        "source",
        {
            "gdp": apply_rules(gdp, "geofips", gdp_rules),
            "rpp": apply_rules(histories.rpp, "geofips", regional_rules),
            "census": apply_rules(histories.census, "geo_id", census_rules),
        },
    )


def find_coverage_gaps(facts: DataFrame, geo_keys: DataFrame) -> DataFrame:
    """Find gaps between facts (``geo_key``, ``timeperiod``) and keys (``geo_key``, ``expected``).

    Each key's set of years is compared with the source's, which avoids a cross join of geographies
    and years.
    """
    source_years = facts.select(F.collect_set("timeperiod")).scalar()
    expected = F.col("expected")
    unmatched_years = F.when(expected.isNull(), F.col("years")).when(
        expected, F.array_except(source_years, "years")
    )
    problem = first_matching_label(
        {"no_geography": expected.isNull(), "no_fact": expected}
    )
    return (
        facts.unionByName(geo_keys, allowMissingColumns=True)
        .filter(F.col("geo_key").isNotNull())
        .groupBy("geo_key")
        .agg(
            F.collect_set("timeperiod").alias("years"),
            F.bool_or(expected).alias("expected"),
        )
        .withColumn("faulty_years", unmatched_years)
        .select(
            F.explode("faulty_years").alias("timeperiod"),
            "geo_key",
            problem.alias("problem"),
        )
    )


def reconcile_state_totals(geo: DataFrame, histories: Histories) -> DataFrame:
    """Compare state values with county sums by year and measure. Negatives count as missing."""
    level = F.col("geo_level")
    is_state = level == "state"
    is_county = level == "county"
    state_id = F.when(is_state, F.col("geo_id")).when(is_county, F.col("state_id"))
    geographies = geo.withColumn("state_id", state_id).filter(
        F.col("state_id").isNotNull()
    )

    id_columns = ["state_id", "geo_level", "timeperiod"]
    gdp = join_lookup(
        geographies, select_yearly_values(histories.gdp, "gdp"), ["geo_fips"], "inner"
    ).select(
        *id_columns, F.lit("gdp").alias("measure"), F.col("gdp_value").alias("value")
    )
    census_df = (
        geographies.join(histories.census, "geo_id")
        .unpivot(id_columns, ["total_population", "civ_employed"], "measure", "value")
        .withColumn("value", F.col("value").cast(FIGURE_TYPE))
    )
    totals = (
        gdp.unionByName(census_df)
        .filter(F.col("value") >= 0)
        .groupBy("state_id", "timeperiod", "measure")
        .agg(
            F.max(F.when(is_state, F.col("value"))).alias("state_value"),
            F.count_if(is_county).alias("counties_reported"),
            F.sum(F.when(is_county, F.col("value")).otherwise(0)).alias("county_sum"),
        )
        .filter(F.col("state_value").isNotNull())
    )
    county_counts = (
        counties(geo).groupBy("state_id").agg(F.count("*").alias("counties"))
    )
    return join_lookup(totals, county_counts, ["state_id"]).selectExpr(
        "state_id",
        "timeperiod",
        "measure",
        "CAST(state_value AS decimal(38,6)) AS state_value",
        "coalesce(counties, 0) AS counties",
        "counties_reported",
        "CAST(county_sum AS decimal(38,6)) AS county_sum",
        "CAST(state_value - county_sum AS decimal(38,6)) AS gap",
    )


def find_stale_measures(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return stored census measures that differ from the latest fetched row for the same key."""
    measures = source_df.select(*CENSUS_KEY, *CENSUS_MEASURES, *census.FETCH_ORDER)
    latest_df = get_last_per_key(measures, CENSUS_KEY, census.FETCH_ORDER)
    comparisons = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(f"stored.{measure}").alias("stored_value"),
            F.col(f"newest.{measure}").alias("source_value"),
        )
        for measure in CENSUS_MEASURES
    ]
    return (
        latest_df.alias("newest")
        .join(stored_df.alias("stored"), list(CENSUS_KEY))
        .select(*CENSUS_KEY, F.inline(F.array(*comparisons)), "payload_id")
        .filter(~F.col("stored_value").eqNullSafe(F.col("source_value")))
    )


def build_as_of_snapshots(
    geo: DataFrame, histories: Histories, cutoffs: list[datetime]
) -> DataFrame:
    """Return one row per geography and cutoff, with each source's latest year loaded before it.

    Before the join, each source is aggregated to one row per key, with an array entry per cutoff.
    """

    def aggregate_snapshots(
        history: DataFrame, key: Column, name: str, columns: list[str]
    ) -> DataFrame:
        def latest_as_of(cutoff: datetime) -> Column:
            year = F.when(
                F.col("dblast_update") < load_timestamp(cutoff), F.col("timeperiod")
            )
            values = (F.max_by(column, year).alias(column) for column in columns)
            return F.struct(F.max(year).alias("timeperiod"), *values)

        return history.groupBy(key).agg(
            F.array(*map(latest_as_of, cutoffs)).alias(name)
        )

    fips = F.col("geofips").alias("geo_fips")
    gdp = aggregate_snapshots(histories.gdp, fips, "gdp", ["datavalue"])
    rpp = aggregate_snapshots(histories.rpp, fips, "rpp", ["datavalue"])
    census_df = aggregate_snapshots(
        histories.census,
        F.col("geo_id"),
        "census",
        ["total_population", "median_household_income"],
    )
    dates = F.array(
        *(F.lit(cutoff.date().isoformat()).cast("date") for cutoff in cutoffs)
    )
    return (
        join_lookup(
            geo.select("geo_id", "geo_fips"),
            gdp.join(rpp, "geo_fips", "full"),
            ["geo_fips"],
        )
        .join(census_df, "geo_id", "left")
        .select("*", F.posexplode(dates).alias("at", "known_at"))
        .selectExpr(
            "geo_id",
            "known_at",
            "census[at].timeperiod AS acs_timeperiod",
            "census[at].total_population AS total_population",
            "census[at].median_household_income AS median_household_income",
            "gdp[at].timeperiod AS gdp_timeperiod",
            "gdp[at].datavalue AS gdp_value",
            "rpp[at].timeperiod AS rpp_timeperiod",
            "rpp[at].datavalue AS rpp_value",
        )
    )


def diff_metrics(geo: DataFrame, before: Histories, after: Histories) -> DataFrame:
    """Return one row per geography and metric that differs between two versions of the history."""
    old, new = F.col("old_value"), F.col("new_value")
    comparisons = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(f"old.{metric}").cast("double").alias("old_value"),
            F.col(f"new.{metric}").cast("double").alias("new_value"),
        )
        for metric in METRICS
    ]
    change_type = first_matching_label(
        {"gained": old.isNull(), "lost": new.isNull(), "changed": F.lit(True)}
    )
    old_metrics, new_metrics = (
        compute_latest_metrics(geo, histories).select("geo_id", *METRICS)
        for histories in (before, after)
    )
    return (
        old_metrics.alias("old")
        .join(new_metrics.alias("new"), "geo_id")
        .select("geo_id", F.inline(F.array(*comparisons)))
        .filter(~old.eqNullSafe(new))
        .withColumn("kind", change_type)
    )
