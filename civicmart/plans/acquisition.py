"""Jobs that plan and execute the API requests for a run."""

import time
from collections.abc import Sequence
from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.defaults import RUN_TIME
from civicmart.errors import ConfigurationError
from civicmart.functions.dates import candidate_years, load_timestamp, format_run_time
from civicmart.operators.frames import union_all
from civicmart.operators.joins import join_lookup
from civicmart.operators.picking import get_first_per_key
from civicmart.schemas import INPUT_SCHEMAS
from civicmart.sources import census, regional, responses
from civicmart.sources.endpoints import (
    Endpoints,
    with_area,
    with_attempts,
    with_sources,
)
from civicmart.sources.fetching import REGIONAL, fetch
from civicmart.storage.keyed import append_new
from civicmart.storage.table import Table
from civicmart.storage.warehouse import Warehouse

# IDs of fetched payloads start here. IDs of landed input payloads must stay below this value.
FIRST_FETCHED_ID = 1 << 62
_FIRST_CUSTOM_PAYLOAD_ID = FIRST_FETCHED_ID + (1 << 61)


def plan_source_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    regional_api: str = Endpoints.regional_api,
    census_api: str = Endpoints.census_api,
) -> DataFrame:
    """List the requests that a run may make for every geography, source and candidate year.

    ``url`` never contains an API key. It is null when the geography lacks the code required by the
    source.
    """
    geo_df = Warehouse(spark, data_dir, warehouse_dir).read("dim_geo")
    url = Endpoints(regional_api, census_api).url()
    return with_attempts(with_sources(geo_df), run_time).select(
        "geo_id", "source", "attempt", "request_year", url.alias("url")
    )


def fetch_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    regional_api: str,
    census_api: str,
    run_time: datetime = RUN_TIME,
    gdp_table: str = Endpoints.gdp_table,
    rpp_table: str = Endpoints.rpp_table,
    line_code: int = Endpoints.line_code,
    connections: int = 8,
    pause_seconds: float = 10.0,
) -> DataFrame:
    """Fetch the latest data for every area from both APIs and archive all responses.

    Batch loads and streams read the archived responses together with the landed payloads. Returns
    one row per attempt, like ``fetch_pages``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table_options = {
        "gdp_table": gdp_table,
        "rpp_table": rpp_table,
        "line_code": line_code,
    }
    url = Endpoints(regional_api, census_api, **table_options).area_url()
    pages_df = build_area_pages(warehouse)
    attempts_df = fetch_pages(
        warehouse, pages_df, url, run_time, connections, pause_seconds
    )
    archive_attempts(warehouse, attempts_df)
    return attempts_df


def fetch_chosen_indicators(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    regional_api: str,
    census_api: str,
    tables: Sequence[str] = (),
    variables: Sequence[str] = (),
    line_code: int = Endpoints.line_code,
    regional_dataset: str = Endpoints.regional_dataset,
    census_dataset: str = Endpoints.census_dataset,
    run_time: datetime = RUN_TIME,
    connections: int = 8,
    pause_seconds: float = 10.0,
) -> DataFrame:
    """Fetch the given regional tables and census variables and rebuild a long-format table.

    Each request covers one area and either one table or all variables, and independently falls back
    to earlier years until it succeeds. ``chosen_indicators`` has one row per geography and returned
    indicator. Once fetched, the variables are also included in ``census_variables_long``.
    """
    if not tables and not variables:
        raise ConfigurationError(
            "Choose at least one regional table or census variable."
        )
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    endpoints = Endpoints(
        regional_api,
        census_api,
        regional_dataset,
        line_code=line_code,
        census_dataset=census_dataset,
        census_variables=(census.NAME_HEADER, *variables),
    )
    geo_df = with_area(warehouse.read("dim_geo"))
    # A null table marks the census request, which fetches all variables at once.
    requested_tables = F.lit([*dict.fromkeys(tables), *[None] * bool(variables)]).cast(
        "array<string>"
    )
    pages_df = (
        geo_df.select("area")
        .distinct()
        .withColumn("table", F.explode(requested_tables))
    )
    pages_df = pages_df.withColumn(
        "source", F.nvl2("table", F.lit(REGIONAL), F.lit(responses.CENSUS))
    )
    url = endpoints.area_url(F.col("table"))
    config_hash = sha256(repr((endpoints, list(tables))).encode()).hexdigest()[:12]
    attempts_df = fetch_pages(
        warehouse, pages_df, url, run_time, connections, pause_seconds, config_hash
    )
    # Keep these responses out of the main archive, whose loads read the six measures by position.
    with_page_id_df = attempts_df.withColumn(
        "page_id", F.xxhash64("area", F.lit(config_hash))
    )
    schema = INPUT_SCHEMAS["census_payloads"]
    payloads_df = split_by_payload_table(with_page_id_df)["census_payloads"]
    _append_payloads(
        warehouse.table("variable_payloads"),
        schema,
        payloads_df,
        _FIRST_CUSTOM_PAYLOAD_ID,
    )
    indicators_df = _extract_requested_values(
        attempts_df.filter("succeeded"), geo_df, variables
    )
    return warehouse.rebuild("chosen_indicators", indicators_df)


def build_area_pages(warehouse: Warehouse) -> DataFrame:
    """Return one page per source and area, with a ``page_id`` that is stable across runs."""
    areas_df = with_area(warehouse.read("dim_geo")).select("area").distinct()
    return with_sources(areas_df.withColumn("page_id", F.xxhash64("area")))


def fetch_pages(
    warehouse: Warehouse,
    pages_df: DataFrame,
    url: Column,
    run_time: datetime,
    connections: int = 8,
    pause_seconds: float = 0.0,
    checkpoint_key: str = "sources",
) -> DataFrame:
    """Fetch every page, retrying failures with the previous year, and persist the responses.

    ``pages_df`` must contain ``source`` and every column ``url`` uses except ``request_year``.
    Pages with a null URL are skipped. Returns one row per attempt, including failed attempts.

    Each year's responses are written to a table before use, and only failed pages are retried. A
    restart with the same run time and ``checkpoint_key`` reads completed years from those tables
    instead of fetching them again.
    """
    attempt_dfs: list[DataFrame] = []
    pending_df = pages_df
    for attempt, year in enumerate(candidate_years(run_time), start=1):
        table = warehouse.table(
            f"fetches/{format_run_time(run_time)}/{checkpoint_key}/attempt_{attempt}"
        )
        if not table.exists():
            if attempt_dfs:
                time.sleep(pause_seconds)
            requests_df = pending_df.withColumns(
                {"attempt": F.lit(attempt), "request_year": F.lit(year)}
            )
            table.replace(_run_fetch_attempt(requests_df, url, run_time, connections))
        attempt_dfs.append(table.read())
        pending_df = (
            attempt_dfs[-1].filter(~F.col("succeeded")).select(*pages_df.columns)
        )
        if pending_df.isEmpty():
            break
    return union_all(attempt_dfs)


def archive_attempts(warehouse: Warehouse, attempts_df: DataFrame) -> None:
    """Idempotently append attempts to the fetched payloads, with IDs above all existing ones."""
    for table_name, payloads_df in split_by_payload_table(attempts_df).items():
        _append_payloads(
            warehouse.fetched(table_name),
            INPUT_SCHEMAS[table_name],
            payloads_df,
            FIRST_FETCHED_ID,
        )


def split_by_payload_table(attempts_df: DataFrame) -> dict[str, DataFrame]:
    """Split the attempts from the three sources by target payload table."""
    is_census = F.col("source") == responses.CENSUS
    return {
        "regional_payloads": attempts_df.filter(~is_census).withColumnRenamed(
            "source", "series"
        ),
        "census_payloads": attempts_df.filter(is_census),
    }


def _append_payloads(
    table: Table, schema: str, payloads_df: DataFrame, first_id: int
) -> None:
    table.create_if_absent(schema)
    existing_df = table.read()
    next_id = F.coalesce(
        existing_df.select(F.max("payload_id") + 1).scalar(), F.lit(first_id)
    )
    with_id_df = payloads_df.withColumn(
        "payload_id", next_id + F.monotonically_increasing_id()
    )
    key_columns = existing_df.drop(
        "payload_id", "fetched_at", "http_status", "body"
    ).columns
    append_new(table, with_id_df, key_columns)


def _run_fetch_attempt(
    requests_df: DataFrame, url: Column, run_time: datetime, connections: int
) -> DataFrame:
    with_url_df = requests_df.withColumn("url", url).filter(F.col("url").isNotNull())
    return fetch(with_url_df, connections).withColumns(
        {
            "succeeded": responses.answers(F.col("source"), F.col("body")),
            "run_at": load_timestamp(run_time),
            "fetched_at": F.current_timestamp(),
        }
    )


def _extract_requested_values(
    responses_df: DataFrame, geo_df: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Extract the first value per geography and indicator, limited to each response's own area."""
    regional_df = regional.records(
        responses_df.filter(F.col("source") == REGIONAL)
    ).selectExpr(
        "geofips AS geo_fips",
        "table AS indicator",
        "area",
        "request_year AS timeperiod",
        "datavalue AS value",
        "record_no AS place",
    )
    regional_df = get_first_per_key(
        regional_df.dropna(), ["area", "geo_fips", "indicator"], ["place"]
    )
    census_payloads_df = split_by_payload_table(responses_df)[
        "census_payloads"
    ].withColumn("payload_id", F.col("area"))
    census_df = census.explode_variable_cells(census_payloads_df).selectExpr(
        "geo_id",
        "variable AS indicator",
        "payload_id AS area",
        "timeperiod",
        "value",
        "struct(row_no, position) AS place",
    )
    census_df = census_df.dropna().filter(F.col("indicator").isin(*variables))
    census_df = get_first_per_key(census_df, ["area", "geo_id", "indicator"], ["place"])
    joined_dfs = [
        join_lookup(geo_df, regional_df, ["area", "geo_fips"], "inner"),
        geo_df.join(census_df, ["area", "geo_id"]),
    ]
    columns = ("geo_id", "indicator", "area", "timeperiod", "value")
    return union_all(df.select(*columns) for df in joined_dfs)
