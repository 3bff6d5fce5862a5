"""Jobs that relate trust to the economic indicators of respondents' home areas."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.codebook import HOME_STATE, TRUST
from civicmart.defaults import SURVEY_WAVE
from civicmart.functions.metrics import METRICS
from civicmart.functions.survey import (
    is_eligible,
    merge_trust_aggregates,
    trust_metrics,
    trust_aggregates,
)
from civicmart.operators.frames import create_single_row_df, union_labelled
from civicmart.operators.indicators import (
    Histories,
    join_source_as_of,
    compute_latest_metrics,
    with_county_income,
)
from civicmart.operators.joins import join_lookup, join_skewed_lookup
from civicmart.operators.ranking import (
    average_rank,
    quantile_class,
    value_counts,
    with_running_totals,
)
from civicmart.operators.trust import aggregate_trust_by_geography
from civicmart.runtime.scratch import checkpoint
from civicmart.storage.warehouse import Warehouse

# The survey column used as the join key at each geographic level.
_GEO_KEY_COLUMNS = {"state": HOME_STATE, "county": "county_id"}

_CONTEXT_COLUMNS = (
    "acs_timeperiod",
    "total_population",
    "median_household_income",
    "gdp_timeperiod",
    "gdp_value",
    "rpp_timeperiod",
    "rpp_value",
)


def respondent_context(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of eligible respondents enriched with home-area indicators as of the wave.

    The home area is the county if it is a known geography, otherwise the state. Indicators from
    years after the wave are never used.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    survey = warehouse.respondents()
    geo = warehouse.read("dim_geo")
    return warehouse.rebuild(
        "respondent_context", with_economic_context(survey, geo, warehouse.histories())
    )


def trust_by_county_income(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare trust across each wave's respondent deciles, ranked by county median income."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return compute_income_deciles(
        warehouse.respondents(), warehouse.read("census_history")
    )


def trust_indicator_correlation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = SURVEY_WAVE,
) -> DataFrame:
    """Correlate mean trust with each metric at the state and county levels.

    A higher mean indicates less trust, so a negative correlation means more trust where a metric
    is high. State means match the state summary. County results require stored responses.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    surveys = {"state": warehouse.answers()}
    if warehouse.has_respondents():
        surveys["county"] = warehouse.respondents()
    trust_by_level = {
        level: aggregate_trust_by_geography(
            survey, wave, _GEO_KEY_COLUMNS[level]
        ).selectExpr(
            f"{_GEO_KEY_COLUMNS[level]} AS geo_id", "double(avg_trust_in_gov) AS trust"
        )
        for level, survey in surveys.items()
    }
    observations = (
        compute_latest_metrics(warehouse.read("dim_geo"), warehouse.histories())
        .join(union_labelled("geo_level", trust_by_level), ["geo_id", "geo_level"])
        .unpivot(["geo_level", "trust"], list(METRICS), "metric", "value")
        .filter(F.col("value") >= 0)
    )
    all_groups = (
        create_single_row_df(spark)
        .select(F.explode(F.lit(list(_GEO_KEY_COLUMNS))).alias("geo_level"))
        .withColumn("metric", F.explode(F.lit(list(METRICS))))
    )
    correlations = compute_trust_correlations(observations, all_groups.columns)
    return all_groups.join(correlations, all_groups.columns, "left").fillna(
        0, ["geographies"]
    )


def with_economic_context(
    survey: DataFrame, geo: DataFrame, histories: Histories
) -> DataFrame:
    """Look up indicators once per home area and wave, then join them to eligible respondents."""
    join_keys = ["wave", "county_id", HOME_STATE]
    respondents = survey.filter(is_eligible()).select("case_id", *join_keys, TRUST)

    def build_geo_lookup(key_col: str, alias: str) -> DataFrame:
        return geo.select(
            F.col("geo_id").alias(key_col), F.struct("geo_id", "geo_fips").alias(alias)
        )

    areas = respondents.groupBy(*join_keys).count()
    areas = join_lookup(areas, build_geo_lookup("county_id", "county"), ["county_id"])
    areas = join_lookup(areas, build_geo_lookup(HOME_STATE, "state"), [HOME_STATE])
    areas = areas.withColumn("area", F.coalesce("county", "state")).select(
        "*", "area.*"
    )
    for source in ("gdp", "census", "rpp"):
        areas = join_source_as_of(areas, source, getattr(histories, source), "wave")
    context_lookup = areas.select(*join_keys, "count", "geo_id", *_CONTEXT_COLUMNS)
    return join_skewed_lookup(respondents, context_lookup, join_keys, "count").select(
        "case_id",
        "wave",
        F.col(TRUST).alias("trust_in_gov"),
        "geo_id",
        *_CONTEXT_COLUMNS,
    )


def compute_income_deciles(survey: DataFrame, census: DataFrame) -> DataFrame:
    """Compute exact respondent deciles from aggregates by wave and income. Ties share a decile."""
    by_county = (
        survey.filter(is_eligible())
        .groupBy("wave", "county_id")
        .agg(*trust_aggregates())
    )
    by_income = (
        with_county_income(by_county, census)
        .groupBy("wave", "county_income")
        .agg(*merge_trust_aggregates())
    )
    return (
        with_running_totals(by_income, ["wave"], "county_income", ["respondents"])
        .groupBy("wave", quantile_class("respondents", 10).alias("decile"))
        .agg(
            F.min("county_income").alias("min_income"),
            F.max("county_income").alias("max_income"),
            *merge_trust_aggregates(),
        )
        .select(
            "wave",
            "decile",
            "respondents",
            "min_income",
            "max_income",
            *trust_metrics(),
        )
    )


def compute_trust_correlations(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count geographies and correlate ``trust`` with ``value`` (Pearson, Spearman) per group."""
    df = checkpoint(df)
    # A plain window suffices: trust has only a few hundred distinct values (1 to 5, two decimals).
    cumulative_window = Window.partitionBy(*group_cols).orderBy("trust")
    trust_ranks = (
        df.groupBy(*group_cols, "trust")
        .count()
        .withColumn(
            "count_below", F.sum("count").over(cumulative_window) - F.col("count")
        )
        .select(*group_cols, "trust", average_rank("count").alias("trust_rank"))
    )
    value_ranks = value_counts(df, group_cols, "value").select(
        *group_cols, "value", average_rank("count").alias("value_rank")
    )
    ranked = join_lookup(
        join_lookup(df, trust_ranks, [*group_cols, "trust"]),
        value_ranks,
        [*group_cols, "value"],
    )
    return ranked.groupBy(*group_cols).agg(
        F.count("*").alias("geographies"),
        _correlation("trust", "value").alias("pearson"),
        _correlation("trust_rank", "value_rank").alias("spearman"),
    )


def _correlation(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
