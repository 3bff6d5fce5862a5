"""Update the geography dimension with the geographies found in the source data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions.logic import first_matching_label
from civicmart.operators.frames import union_labelled
from civicmart.operators.indicators import Histories
from civicmart.operators.joins import join_lookup
from civicmart.runtime.scratch import checkpoint
from civicmart.storage.warehouse import Warehouse


def extend_geography(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add new counties to ``dim_geo`` and backfill missing regional keys, matching by name.

    A census geography without a ``geo_fips`` is linked to a regional geography missing from the
    dimension if their names match one-to-one. A new county's name must end in the name of exactly
    one state. Unlinked geographies are written to ``geography_rejects``. Returns the updated
    dimension with an ``action`` of ``kept``, ``filled`` or ``added`` for each row.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    geo_df = warehouse.read("dim_geo")
    candidates_df = checkpoint(
        _match_across_sources(
            checkpoint(_find_unlinked_geographies(geo_df, warehouse.histories()))
        )
    )
    census_df = candidates_df.filter(F.col("source") == "census").withColumnRenamed(
        "place", "geo_id"
    )

    existing_df = geo_df.join(
        census_df.select("geo_id", "match"), "geo_id", "left"
    ).withColumns(
        {
            "geo_fips": F.coalesce("geo_fips", "match"),
            "action": F.nvl2("match", F.lit("filled"), F.lit("kept")),
        }
    )
    new_counties_df = _parse_county_names(
        census_df.join(geo_df, "geo_id", "left_anti"), warehouse.read("dim_state")
    )
    added_df = new_counties_df.filter(F.col("state_id").isNotNull()).withColumn(
        "action", F.lit("added")
    )
    columns = [*geo_df.columns, "action"]
    extended_df = checkpoint(
        existing_df.select(columns).union(added_df.select(columns))
    )

    unknown_state_df = new_counties_df.filter(
        F.col("state_id").isNull() & F.col("match").isNotNull()
    ).selectExpr(
        "stack(2, 'census', geo_id, 'regional', match) AS (source, place)",
        "name",
        "'unknown_state' AS reason",
    )
    unmatched_df = candidates_df.filter(F.col("match").isNull()).select(
        unknown_state_df.columns
    )
    warehouse.table("geography_rejects").replace(unmatched_df.union(unknown_state_df))
    warehouse.table("dim_geo").replace(extended_df.drop("action"))
    return extended_df


def _find_unlinked_geographies(geo_df: DataFrame, histories: Histories) -> DataFrame:
    """Return each source's geographies not linked in the dimension, with their latest ``name``."""

    def get_unlinked_names(
        history_df: DataFrame, key: str, order_by: list[str], linked_df: DataFrame
    ) -> DataFrame:
        latest_name = F.max_by(
            "geoname", F.when(F.col("geoname").isNotNull(), F.struct(*order_by))
        )
        trimmed_name = F.rtrim(latest_name, F.lit(" *")).alias("name")
        names_df = history_df.groupBy(F.col(key).alias("place")).agg(trimmed_name)
        return names_df.join(linked_df.distinct().toDF("place"), "place", "left_anti")

    # Within a year, the GDP name takes precedence over the RPP name.
    regional_df = union_labelled("rank", {"1": histories.rpp, "2": histories.gdp})
    linked_df = geo_df.filter(F.col("geo_fips").isNotNull())
    unlinked_by_source = {
        "census": get_unlinked_names(
            histories.census, "geo_id", ["timeperiod"], linked_df.select("geo_id")
        ),
        "regional": get_unlinked_names(
            regional_df, "geofips", ["timeperiod", "rank"], linked_df.select("geo_fips")
        ),
    }
    return union_labelled("source", unlinked_by_source)


def _match_across_sources(candidates_df: DataFrame) -> DataFrame:
    """Add each geography's ``match`` in the other source, or the ``reason`` it is unmatched."""

    def aggregate_source(source: str) -> Column:
        geo_key = F.when(F.col("source") == source, F.col("place"))
        return F.struct(
            F.count(geo_key).alias("places"), F.min(geo_key).alias("place")
        ).alias(source)

    source_aggs = aggregate_source("census"), aggregate_source("regional")
    count_columns = "census.places", "regional.places"
    reason = first_matching_label(
        {
            "no_name": F.col("name").isNull(),
            "no_counterpart": F.least(*count_columns) == 0,
            "ambiguous_name": F.greatest(*count_columns) > 1,
        }
    )
    other_source_key = F.expr("if(source = 'census', regional.place, census.place)")
    return join_lookup(
        candidates_df, candidates_df.groupBy("name").agg(*source_aggs), ["name"]
    ).select(
        *candidates_df.columns,
        F.when(reason.isNull(), other_source_key).alias("match"),
        reason.alias("reason")
    )


def _parse_county_names(counties_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Parse names as ``County, State``. ``state_id`` is null unless exactly one state matches."""
    unique_state_id = F.when(F.count("*") == 1, F.min("state_id")).alias("state_id")
    state_name = F.when(
        F.col("name").contains(", "), F.substring_index("name", ", ", -1)
    )
    with_state_df = counties_df.withColumn("state_name", state_name)
    return join_lookup(
        with_state_df,
        states_df.groupBy("state_name").agg(unique_state_id),
        ["state_name"],
    ).withColumns(
        {
            "geo_fips": F.col("match"),
            "geo_name": F.left("name", F.length("name") - F.length("state_name") - 2),
            "geo_level": F.lit("county"),
        }
    )
