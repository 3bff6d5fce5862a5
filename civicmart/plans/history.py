"""Build and update the history tables from archived raw payloads."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.defaults import RUN_TIME
from civicmart.functions.dates import attempt_number, load_timestamp
from civicmart.functions.logic import all_not_null, first_matching_label
from civicmart.operators.frames import create_single_row_df, union_labelled
from civicmart.operators.joins import broadcast_if_small, join_lookup, prevent_broadcast
from civicmart.operators.picking import get_first_per_key, get_last_per_key
from civicmart.operators.versions import build_value_versions
from civicmart.plans.loads import set_aside
from civicmart.runtime.concurrency import run_concurrently
from civicmart.runtime.scratch import checkpoint
from civicmart.schemas import CENSUS_HISTORY_SCHEMA, CENSUS_KEY, REGIONAL_KEY, SERIES
from civicmart.sources import census, regional
from civicmart.storage.keyed import append_new, upsert
from civicmart.storage.warehouse import Warehouse

# Metadata columns that fall back to the stored value when null in a revision.
_DESCRIPTIVE_COLUMNS = ("code", "geoname", "cl_unit", "unit_mult")


def replay_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs_per_commit: int = 8,
) -> DataFrame:
    """Rebuild the census table by replaying archived runs with their original years and timestamps.

    Writes to a separate table, ``replayed_census``, so the first replay starts empty on any warehouse.
    Runs are processed chronologically in batches and recorded in ``replayed_runs`` after their rows
    are written. An interrupted replay resumes from the first unrecorded run.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.table("replayed_census")
    progress_table = warehouse.table("replayed_runs")
    table.create_if_absent(CENSUS_HISTORY_SCHEMA)
    progress_table.create_if_absent("run_at timestamp")
    payloads = warehouse.read("census_payloads")

    while runs := _get_pending_runs(payloads, progress_table.read(), runs_per_commit):
        run_times = [F.timestamp_micros(F.lit(run)) for run in runs]
        append_new(
            table,
            replayed_rows(payloads.filter(F.col("run_at").isin(run_times))),
            CENSUS_KEY,
        )
        progress_table.append(
            create_single_row_df(spark).select(
                F.explode(F.array(run_times)).alias("run_at")
            )
        )
        if len(runs) < runs_per_commit:
            break
    return table.read()


def backfill_regional_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill missing GDP and price history from archived payloads of any year.

    Unparseable values are stored as null, and only records without a valid key are quarantined.
    Existing rows are never updated. Returns the union of both tables, with ``added`` flagging
    the rows inserted by this call.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    backfilled_dfs = run_concurrently(
        spark, [partial(_backfill, warehouse, name, run_time) for name in SERIES]
    )
    return union_labelled("series", dict(zip(SERIES, backfilled_dfs, strict=True)))


def upsert_regional_revisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert revisions into the GDP and price history so that each key has its latest value.

    Returns all records after the merge, with ``action`` set to ``inserted``, ``updated`` or ``kept``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    merged_dfs = run_concurrently(
        spark, [partial(_merge_revisions, warehouse, name) for name in SERIES]
    )
    return union_labelled("series", dict(zip(SERIES, merged_dfs, strict=True)))


def regional_value_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 table of published regional values and their validity intervals.

    Consecutive fetches with the same value form one version; reverting to an earlier value starts
    a new one. ``revision`` is the difference from the previous version.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    records_df = regional.parse_valid_records(warehouse.read("regional_payloads"))
    return warehouse.rebuild("regional_versions", build_figure_versions(records_df))


def replayed_rows(payloads: DataFrame) -> DataFrame:
    """Return the census rows these payloads would add to an empty table, with their run timestamps."""
    attempt = attempt_number(F.col("request_year"), F.col("run_at"))
    validated_df = checkpoint(
        census.validate_payloads(payloads.filter(attempt.isNotNull()))
    )
    latest_year_df = broadcast_if_small(
        validated_df.filter(F.col("rows").isNotNull())
        .groupBy("run_at")
        .agg(F.max("request_year").alias("request_year"))
    )
    records_df = census.split(
        join_lookup(validated_df, latest_year_df, ["run_at", "request_year"], "semi")
    ).rows
    deduplicated_df = get_first_per_key(
        records_df, CENSUS_KEY, ["run_at", *census.LANDING_ORDER]
    )
    return deduplicated_df.select(*census.history_columns(F.col("run_at")))


def detect_revisions(history_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the history rows to upsert from one series' latest records, each with an ``action``.

    An existing row is updated only if the incoming value differs and was fetched after the row was loaded.
    """
    projected_df = records_df.select(
        *REGIONAL_KEY, *_DESCRIPTIVE_COLUMNS, "datavalue", *regional.FETCH_ORDER
    )
    latest_df = get_last_per_key(projected_df, REGIONAL_KEY, regional.FETCH_ORDER)
    existing_df = history_df.select(*REGIONAL_KEY, F.struct("*").alias("stored"))
    is_newer = F.col("fetched_at") > F.col("stored.dblast_update")
    value_changed = ~F.col("datavalue").eqNullSafe(F.col("stored.datavalue"))
    action = first_matching_label(
        {"inserted": F.col("stored").isNull(), "updated": is_newer & value_changed}
    )
    return (
        latest_df.join(prevent_broadcast(existing_df), list(REGIONAL_KEY), "left")
        .withColumns(
            {name: F.coalesce(name, f"stored.{name}") for name in _DESCRIPTIVE_COLUMNS}
        )
        .select(*regional.history_columns(F.col("fetched_at")), action.alias("action"))
        .filter(F.col("action").isNotNull())
    )


def build_figure_versions(records_df: DataFrame) -> DataFrame:
    """Build each key's value versions in fetch order, with ``revision`` as the delta from the previous one."""
    versions_df = build_value_versions(
        records_df,
        regional.FIGURE_KEY,
        "fetched_at",
        "datavalue",
        regional.LANDING_ORDER,
    )
    revision = F.col("datavalue") - F.col("previous_value")
    return versions_df.withColumn("revision", revision).drop("previous_value")


def _get_pending_runs(
    payloads: DataFrame, replayed_runs_df: DataFrame, limit: int
) -> list[int]:
    """Return the earliest pending run times as epoch microseconds to avoid time zone conversion."""
    pending_df = (
        payloads.select("run_at")
        .distinct()
        .join(replayed_runs_df, "run_at", "left_anti")
    )
    earliest_runs = (
        pending_df.select(F.unix_micros("run_at").alias("run")).sort("run").take(limit)
    )
    return [run for (run,) in earliest_runs]


def _read_series_payloads(warehouse: Warehouse, series: str) -> DataFrame:
    return warehouse.read("regional_payloads").filter(F.col("series") == series)


def _backfill(warehouse: Warehouse, series: str, run_time: datetime) -> DataFrame:
    table = warehouse.take_over(f"{series}_history")
    existing_df = table.read()
    records_df = checkpoint(
        regional.records(_read_series_payloads(warehouse, series)).select(
            *regional.history_columns(load_timestamp(run_time)), *regional.LANDING_ORDER
        )
    )
    has_key = all_not_null(*REGIONAL_KEY)
    missing_key_df = records_df.filter(~has_key).selectExpr(
        *regional.LANDING_ORDER, "'no_key' AS reason"
    )
    set_aside(
        warehouse,
        f"{series}_record",
        missing_key_df,
        list(regional.LANDING_ORDER),
        run_time,
    )

    deduplicated_df = get_first_per_key(
        records_df.filter(has_key), REGIONAL_KEY, regional.LANDING_ORDER
    )
    inserted_df = append_new(table, deduplicated_df, REGIONAL_KEY)
    return existing_df.selectExpr("*", "false AS added").union(
        inserted_df.selectExpr("*", "true AS added")
    )


def _merge_revisions(warehouse: Warehouse, series: str) -> DataFrame:
    table = warehouse.take_over(f"{series}_history")
    records_df = regional.parse_valid_records(_read_series_payloads(warehouse, series))
    changes_df = checkpoint(detect_revisions(table.read(), records_df))
    upsert(table, changes_df.drop("action"), REGIONAL_KEY)
    return (
        table.read()
        .join(changes_df.select(*REGIONAL_KEY, "action"), list(REGIONAL_KEY), "left")
        .fillna("kept", ["action"])
        .select(*REGIONAL_KEY, "datavalue", "dblast_update", "action")
    )
