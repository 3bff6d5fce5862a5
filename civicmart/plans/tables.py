"""Table maintenance jobs: create, import, read and materialize individual tables."""

from datetime import datetime
from functools import partial
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.defaults import RUN_TIME
from civicmart.errors import ConfigurationError
from civicmart.functions.dates import load_timestamp
from civicmart.operators.frames import union_labelled
from civicmart.operators.indicators import Histories
from civicmart.operators.picking import get_first_per_key
from civicmart.runtime.concurrency import run_concurrently
from civicmart.runtime.scratch import checkpoint
from civicmart.schemas import (
    CENSUS_KEY,
    PAYLOAD_TABLES,
    REGIONAL_HISTORY_SCHEMA,
    REGIONAL_KEY,
)
from civicmart.sources import census
from civicmart.storage.database import SETTINGS_PREFIX, Database
from civicmart.storage.database_tables import DatabaseWarehouse
from civicmart.storage.keyed import append_new, append_unique
from civicmart.storage.warehouse import Warehouse

_GDP_COVERAGE_SQL = """
    SELECT timeperiod, count(*) AS geographies, count(datavalue) AS figures
    FROM {gdp_history} GROUP BY timeperiod
"""


def scan_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    name: str = "gdp_history",
    in_database: bool = False,
) -> DataFrame:
    """Read a full table from the warehouse, falling back to the input table if it is absent."""
    return _open_warehouse(spark, data_dir, warehouse_dir, in_database).read(name)


def create_table_if_absent(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create any missing history tables and return the row counts of all three.

    New tables are seeded with the input rows, if any. Existing tables are left unchanged.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table_names = [f"{source}_history" for source in Histories._fields]
    run_concurrently(
        spark, [partial(warehouse.take_over, name) for name in table_names]
    )
    row_counts = {
        name: warehouse.read(name).agg(F.count("*").alias("row_count"))
        for name in table_names
    }
    return union_labelled("table_name", row_counts)


def append_unique_gdp(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically import the input GDP history, failing on any null, duplicate or existing key."""
    return _import_history(Warehouse(spark, data_dir, warehouse_dir), "gdp_history")


def append_unique_rpp(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically import the input price history, failing on any null, duplicate or existing key."""
    return _import_history(Warehouse(spark, data_dir, warehouse_dir), "rpp_history")


def append_skip_existing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill the census history with valid rows from any year and return the inserted rows."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    valid_df = census.parse_valid_rows(warehouse.read("census_payloads"))
    deduplicated_df = get_first_per_key(valid_df, CENSUS_KEY, census.LANDING_ORDER)
    timestamped_df = checkpoint(
        deduplicated_df.select(*census.history_columns(load_timestamp(run_time)))
    )
    return append_new(warehouse.take_over("census_history"), timestamped_df, CENSUS_KEY)


def replace_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    name: str = "dim_geo",
    in_database: bool = False,
) -> DataFrame:
    """Overwrite a warehouse table with the input table, for example to load new geographies."""
    if name in PAYLOAD_TABLES:
        raise ConfigurationError(
            f"'{name}' is read where it lands; a copy would never be used."
        )
    warehouse = _open_warehouse(spark, data_dir, warehouse_dir, in_database)
    return warehouse.rebuild(name, warehouse.read_input(name))


def materialize_query(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    name: str = "gdp_coverage",
    query: str = _GDP_COVERAGE_SQL,
) -> DataFrame:
    """Rebuild a table from a SQL query that references its sources as ``{table}`` placeholders."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    source_dfs = {
        table: warehouse.read(table)
        for _, table, _, _ in Formatter().parse(query)
        if table
    }
    return warehouse.rebuild(name, spark.sql(query, **source_dfs))


def superseded_folders(
    spark: SparkSession, data_dir: str, warehouse_dir: str, *, name: str
) -> DataFrame:
    """List the folders that a table no longer references, so a retention policy can expire them."""
    folders = Warehouse(spark, data_dir, warehouse_dir).table(name).superseded_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _open_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, in_database: bool
) -> Warehouse:
    if not in_database:
        return Warehouse(spark, data_dir, warehouse_dir)
    if (database := Database.from_settings(spark)) is None:
        raise ConfigurationError(
            f"Set {SETTINGS_PREFIX}.url to say which database is meant."
        )
    return DatabaseWarehouse(spark, data_dir, database)


def _import_history(warehouse: Warehouse, name: str) -> DataFrame:
    table = warehouse.table(name)
    table.create_if_absent(REGIONAL_HISTORY_SCHEMA)
    append_unique(table, warehouse.read_input(name), REGIONAL_KEY)
    return table.read()
