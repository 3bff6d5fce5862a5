"""Parse census API responses: JSON arrays of rows, where the first row is the header."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.dates import load_timestamp
from civicmart.functions.logic import all_not_null, any_of, first_matching_label
from civicmart.functions.numbers import parse_decimal, parse_integer
from civicmart.functions.strict_json import parse_json
from civicmart.operators.frames import with_column_evaluated_once
from civicmart.operators.picking import get_first_per_key
from civicmart.operators.skew import split_hot_keys
from civicmart.runtime.scratch import checkpoint
from civicmart.runtime.session import get_shuffle_partitions
from civicmart.schemas import CENSUS_KEY, CENSUS_MEASURES
from civicmart.sources.delivery import Delivery, filter_latest_published

NAME_HEADER = "NAME"
GEOGRAPHY_HEADERS = ("state", "county")

LANDING_ORDER = ("payload_id", "row_no")
FETCH_ORDER = ("fetched_at", *LANDING_ORDER)

_NUMERIC_COLUMNS = (*CENSUS_MEASURES, "geo_id")


def parse_matrix(body: Column) -> Column:
    """Parse the header and data rows as strings; null unless the body is an array of arrays."""
    parsed = F.array(parse_json(body, "array<array<string>>"))
    return F.get(F.filter(parsed, lambda matrix: F.forall(matrix, F.isnotnull)), 0)


def answers(body: Column) -> Column:
    """Check whether the body is an array of arrays, even if header-only. Ignores HTTP status."""
    return parse_matrix(body).isNotNull()


def drop_header(matrix: Column) -> Column:
    """Return the data rows of a ``parse_matrix`` result."""
    return F.filter(matrix, lambda _, position: position > 0)


def parse_cells(cells: Column) -> list[Column]:
    """Parse a row's first eight cells into columns. Missing or invalid numbers become null."""
    measures = [
        parse_integer(F.get(cells, position), "int").alias(measure)
        for position, measure in enumerate(CENSUS_MEASURES, start=1)
    ]
    geo_id = parse_integer(F.get(cells, len(CENSUS_MEASURES) + 1))
    return [F.get(cells, 0).alias("geoname"), *measures, geo_id.alias("geo_id")]


def explode_raw_rows(payloads: DataFrame) -> DataFrame:
    """Explode payloads into data rows with ``cells``, a 1-based ``row_no`` and payload metadata."""
    exploded = F.posexplode(parse_matrix(F.col("body"))).alias("row_no", "cells")
    numbered_rows = payloads.select("*", exploded).drop("body")
    return numbered_rows.filter(F.col("row_no") > 0)


def parse_rows(payloads: DataFrame) -> DataFrame:
    """Parse payloads into typed rows. Bodies have no year, so ``timeperiod`` is the request's."""
    year = F.col("request_year").alias("timeperiod")
    return (
        explode_raw_rows(payloads)
        .select("*", *parse_cells(F.col("cells")), year)
        .drop("cells")
    )


def parse_valid_rows(payloads: DataFrame) -> DataFrame:
    """Return the rows whose numbers all parse, even if other rows in the payload are invalid."""
    return parse_rows(payloads).filter(all_not_null(*_NUMERIC_COLUMNS))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Replace each body with typed ``rows``, plus a rejection ``reason`` unless fully valid."""
    typed_rows = F.transform(
        drop_header(parse_matrix(F.col("body"))),
        lambda cells: F.struct(*parse_cells(cells)),
    )

    def has_invalid_number(row: Column) -> Column:
        return any_of(row[name].isNull() for name in _NUMERIC_COLUMNS)

    reason = first_matching_label(
        {
            "no_answer": F.col("rows").isNull(),
            "bad_number": F.exists("rows", has_invalid_number),
        }
    )
    parsed = with_column_evaluated_once(payloads, "rows", typed_rows)
    return parsed.withColumn("reason", reason).drop("body")


def split(validated_df: DataFrame) -> Delivery:
    """Split validated payloads into accepted rows, shaped like ``parse_rows``, and rejects."""
    rows = (
        validated_df.filter(F.col("reason").isNull())
        .select("*", F.posexplode("rows").alias("row_no", "row"))
        .select("*", "row.*", F.col("request_year").alias("timeperiod"))
        .withColumn("row_no", F.col("row_no") + 1)
        .drop("rows", "row", "reason")
    )
    rejects = validated_df.filter(F.col("reason").isNotNull()).select(
        "payload_id", "reason"
    )
    return Delivery(rows, rejects)


def history_columns(loaded_at: Column) -> list[Column | str]:
    """Return the history table's columns for a typed row and its load timestamp."""
    return ["geoname", *CENSUS_MEASURES, *CENSUS_KEY, loaded_at.alias("dblast_update")]


def get_latest_payloads(payloads: DataFrame, run_time: datetime) -> DataFrame:
    """Return the payloads for the latest published year among the run's candidate years."""
    return filter_latest_published(payloads, answers(F.col("body")), run_time, "census")


def deliver(payloads: DataFrame, run_time: datetime) -> Delivery:
    """Strictly validate the latest published year, keeping the first landed row per geography."""
    latest_df = get_latest_payloads(payloads, run_time).select(
        "payload_id", "request_year", "body"
    )
    rows, rejects = split(checkpoint(validate_payloads(latest_df)))
    deduplicated = get_first_per_key(
        rows.drop("request_year"), CENSUS_KEY, LANDING_ORDER
    )
    return Delivery(
        deduplicated.select(*history_columns(load_timestamp(run_time))), rejects
    )


def extract_variables(payloads: DataFrame) -> DataFrame:
    """Return the first ``value`` in landing order for each geography, year and variable."""
    cells = explode_variable_cells(payloads, gathered=True)
    order_by = [*LANDING_ORDER, "position"]
    return get_first_per_key(cells, [*CENSUS_KEY, "variable"], order_by).drop(
        "row_no", "position"
    )


def explode_variable_cells(payloads: DataFrame, *, gathered: bool = False) -> DataFrame:
    """Explode each payload to one row per geography and variable, resolving columns by header name.

    ``value`` is null if the cell is absent, unparseable or negative (the missing-value sentinel).
    If ``gathered``, the result is partitioned by geography and year, so deduplicating by landing
    order needs no further shuffle; later duplicates may then be dropped early.
    """
    parsed = with_column_evaluated_once(payloads, "matrix", parse_matrix(F.col("body")))
    columns = F.transform(
        "header",
        lambda name, index: F.struct(name.alias("variable"), index.alias("position")),
    )
    geo_columns = F.filter(
        columns, lambda column: column["variable"].isin(*GEOGRAPHY_HEADERS)
    )
    year = F.col("request_year").alias("timeperiod")
    rows = (
        parsed.withColumn("header", F.get("matrix", 0))
        .withColumn("geo_position", F.get(geo_columns, 0)["position"])
        .select(
            "*", F.posexplode(drop_header(F.col("matrix"))).alias("row_no", "cells")
        )
        .withColumn("geo_id", parse_integer(F.get("cells", F.col("geo_position"))))
        .filter(F.col("geo_id").isNotNull())
        .select("geo_id", year, *LANDING_ORDER, "header", "cells")
    )
    if gathered:
        rows = _repartition_by_geo_year(rows)
    value = parse_decimal(F.get("cells", F.col("position")))
    return (
        rows.select("*", F.posexplode("header").alias("position", "variable"))
        .filter(_is_variable(F.col("variable")))
        .select(
            *CENSUS_KEY,
            "variable",
            F.when(value >= 0, value).alias("value"),
            *LANDING_ORDER,
            "position",
        )
    )


def _is_variable(name: Column) -> Column:
    return ~name.isin(NAME_HEADER, *GEOGRAPHY_HEADERS)


def _repartition_by_geo_year(df: DataFrame) -> DataFrame:
    """Repartition by geography and year before exploding cells, which shuffles far less data."""
    # Null out place names: they are the largest cells and aren't needed downstream.
    pruned_cells = F.transform(
        "header", lambda name, index: F.when(_is_variable(name), F.get("cells", index))
    )
    regular_df, hot_df = split_hot_keys(
        checkpoint(df.withColumn("cells", pruned_cells)), CENSUS_KEY
    )
    # Deduplicate hot keys before their rows are shuffled to a single task. A later row with the
    # same header is never selected for any variable, because the first cell is kept even if null.
    hot_df = get_first_per_key(hot_df, [*CENSUS_KEY, "header"], LANDING_ORDER)
    # The rows are about to be exploded, so partitions that look small must not be coalesced.
    return regular_df.unionByName(hot_df).repartition(
        get_shuffle_partitions(df.sparkSession), *CENSUS_KEY
    )
