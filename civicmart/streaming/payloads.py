"""Streaming jobs that load API responses on arrival instead of waiting for the quarterly run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.defaults import RUN_TIME
from civicmart.functions.dates import attempt_number, candidate_years
from civicmart.functions.logic import all_not_null, first_matching_label
from civicmart.functions.metrics import METRICS, metric_columns
from civicmart.operators.frames import union_all
from civicmart.operators.indicators import Histories, join_histories
from civicmart.operators.joins import broadcast_if_small, join_lookup
from civicmart.operators.picking import get_last_per_key
from civicmart.runtime.scratch import checkpoint
from civicmart.schemas import CENSUS_KEY, CENSUS_MEASURES, SERIES
from civicmart.sources import census, regional
from civicmart.sources.endpoints import with_sources
from civicmart.sources.responses import CENSUS
from civicmart.storage.keyed import append_new, upsert_first_per_key
from civicmart.storage.warehouse import Warehouse
from civicmart.streaming.runner import run_stream

_PAGE_KEY = ("series", "run_at", "page_id")


def stream_regional_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert regional responses into ``live_regional``, keeping the latest fetched value per key.

    A late-arriving response never overwrites a newer one, but is still counted in ``sightings``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    latest_df = (
        regional.parse_valid_records(
            warehouse.stream("regional_payloads", files_per_batch)
        )
        .groupBy(*regional.FIGURE_KEY)
        .agg(
            F.max(F.struct(*regional.FETCH_ORDER, "datavalue")).alias("newest"),
            F.count("*").alias("sightings"),
        )
        .select(
            *regional.FIGURE_KEY,
            "newest.datavalue",
            "newest.fetched_at",
            "newest.payload_id",
            "sightings",
        )
    )
    table = warehouse.live("live_regional")
    table.create_if_absent(latest_df.schema)
    run_stream(
        warehouse, "regional_upsert", latest_df, lambda df, _: table.put(df), interval
    )
    return table.read()


def stream_census_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream census responses into ``live_census``, deduplicated by geography and year.

    The table is seeded from the census history, whose rows are never updated. For other keys, the
    row with the lowest ``payload_id`` is kept regardless of file arrival order, so lineage columns
    are stored with each row. Payloads that can't be fully loaded go to ``live_census_rejects``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.table("live_census")
    rejects_table = warehouse.table("live_census_rejects")
    if not table.exists():
        # Null lineage sorts first, so history rows take precedence over any payload.
        null_lineage = {
            "payload_id": F.lit(None).cast("bigint"),
            "row_no": F.lit(None).cast("int"),
        }
        table.replace(warehouse.read("census_history").withColumns(null_lineage))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        valid_df, rejected_df = census.split(batch_df)
        updates_df = valid_df.select(
            *census.history_columns(F.col("fetched_at")), *census.LANDING_ORDER
        )
        upsert_first_per_key(table, updates_df, CENSUS_KEY, census.LANDING_ORDER)
        append_new(rejects_table, rejected_df, ["payload_id"])

    validated_df = census.validate_payloads(
        warehouse.stream("census_payloads", files_per_batch)
    )
    run_stream(warehouse, "census_load", validated_df, process_batch, interval)
    return table.read().drop(*census.LANDING_ORDER)


def stream_indicator_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the per-geography metrics in ``live_indicators`` as responses from both APIs arrive.

    Unlike a batch run, this uses each geography's own latest year among the candidate years, and
    accepts every parseable record even if others in its payload are invalid. Each micro-batch
    recomputes only the affected geographies. On startup, the job also reconciles geographies that
    were added, removed or rekeyed in ``dim_geo``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    is_candidate_year = F.col("request_year").isin(candidate_years(run_time))
    latest_df = get_latest_figures(
        warehouse.stream("regional_payloads", files_per_batch).filter(
            is_candidate_year
        ),
        warehouse.stream("census_payloads", files_per_batch).filter(is_candidate_year),
    )
    figures = warehouse.live("live_figures")
    indicators = warehouse.live("live_indicators")
    geo_df = warehouse.read("dim_geo").select("geo_id", "geo_fips")
    figures.create_if_absent(latest_df.schema)
    indicators.create_if_absent(compute_live_metrics(geo_df, figures.read()).schema)

    def recompute_metrics(affected_df: DataFrame) -> DataFrame:
        keys_df = (
            _build_source_geo_keys(affected_df).select("source", "geo_key").distinct()
        )
        return compute_live_metrics(affected_df, checkpoint(figures.read(keys_df)))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        figures.put(batch_df)
        affected_df = join_lookup(
            _build_source_geo_keys(geo_df), batch_df, ["source", "geo_key"], "semi"
        )
        indicators.put(
            recompute_metrics(
                checkpoint(affected_df.select(*geo_df.columns).distinct())
            )
        )

    stored_df = indicators.read().select(*geo_df.columns)
    changed_df = checkpoint(geo_df.subtract(stored_df))
    removed_df = stored_df.join(geo_df, "geo_id", "left_anti")
    if not (changed_df.isEmpty() and removed_df.isEmpty()):
        indicators.put(recompute_metrics(changed_df), removed=removed_df)
    run_stream(warehouse, "indicator_refresh", latest_df, process_batch, interval)
    return indicators.read().drop("geo_fips")


def stream_fetch_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``live_alerts``: regional pages that ``failed`` or ``fell_back`` to an older year.

    A late response can clear its page's alert or raise alerts for other pages, so each run affected
    by a micro-batch is re-evaluated in full. Only changed alerts are written.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    progress_df = aggregate_page_progress(
        warehouse.stream("regional_payloads", files_per_batch)
    )
    pages = warehouse.live("live_pages")
    alerts = warehouse.live("live_alerts")
    pages.create_if_absent(progress_df.schema)
    alerts.create_if_absent(find_open_alerts(pages.read()).schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        pages.put(batch_df)
        runs_df = broadcast_if_small(batch_df.select("series", "run_at").distinct())
        old_df = alerts.read(runs_df)
        new_df = checkpoint(find_open_alerts(pages.read(runs_df)))
        alerts.put(
            new_df.subtract(old_df),
            removed=old_df.join(new_df, list(_PAGE_KEY), "left_anti"),
        )

    run_stream(warehouse, "fetch_alerts", progress_df, process_batch, interval)
    return alerts.read()


def get_latest_figures(
    regional_payloads: DataFrame, census_payloads: DataFrame
) -> DataFrame:
    """Return the latest figures per ``source`` and ``geo_key``, by request year then fetch time."""
    order_cols = ["timeperiod", "fetched_at", "payload_id", "position"]
    regional_df = (
        regional.records(regional_payloads.filter(F.col("series").isin(*SERIES)))
        .filter(all_not_null("geofips", "datavalue"))
        .withColumns(
            {"timeperiod": F.col("request_year"), "position": F.col("record_no")}
        )
        .withColumnsRenamed({"series": "source", "geofips": "geo_key"})
        .select("source", "geo_key", *order_cols, "cl_unit", "unit_mult", "datavalue")
    )
    census_df = (
        census.parse_valid_rows(census_payloads)
        .withColumn("position", F.col("row_no"))
        .selectExpr(
            f"'{CENSUS}' AS source", "geo_id AS geo_key", *order_cols, *CENSUS_MEASURES
        )
    )
    return get_last_per_key(
        union_all([regional_df, census_df]), ["source", "geo_key"], order_cols
    )


def compute_live_metrics(geo_df: DataFrame, figures_df: DataFrame) -> DataFrame:
    """Compute each geography's source years and metrics from ``get_latest_figures`` output."""
    join_keys = {"geo_id": F.col("geo_key"), "geofips": F.col("geo_key")}
    histories = Histories._make(
        figures_df.filter(F.col("source") == source).withColumns(join_keys)
        for source in Histories._fields
    )
    return (
        join_histories(geo_df, histories)
        .withColumns(metric_columns())
        .select(
            *geo_df.columns,
            "acs_timeperiod",
            "gdp_timeperiod",
            "rpp_timeperiod",
            *METRICS,
        )
    )


def aggregate_page_progress(payloads: DataFrame) -> DataFrame:
    """Return the latest successful candidate year and count of years tried.

    Results are grouped by series, run and page.
    """
    attempt = attempt_number(F.col("request_year"), F.col("run_at"))
    answered_year = F.when(regional.answers(F.col("body")), F.col("request_year"))
    # Streaming doesn't support distinct counts, so use a bitmask with one bit per attempt.
    years_tried = F.bit_count(F.bit_or(F.expr("shiftleft(1, attempt)")))
    return (
        payloads.filter(attempt.isNotNull())
        .select(
            *_PAGE_KEY, attempt.alias("attempt"), answered_year.alias("answered_year")
        )
        .groupBy(*_PAGE_KEY)
        .agg(
            F.max("answered_year").alias("page_year"), years_tried.alias("years_tried")
        )
    )


def find_open_alerts(pages_df: DataFrame) -> DataFrame:
    """Return alerts for pages whose year is null or older than the latest in their series and run.

    ``pages_df`` is the output of ``aggregate_page_progress``.
    """
    source_years_df = pages_df.groupBy("series", "run_at").agg(
        F.max("page_year").alias("source_year")
    )
    year = F.col("page_year")
    alert = first_matching_label(
        {"failed": year.isNull(), "fell_back": year < F.col("source_year")}
    )
    return (
        join_lookup(pages_df, source_years_df, ["series", "run_at"], "inner")
        .select(
            *_PAGE_KEY, alert.alias("alert"), "page_year", "source_year", "years_tried"
        )
        .filter(F.col("alert").isNotNull())
    )


def _build_source_geo_keys(geo_df: DataFrame) -> DataFrame:
    """Return one row per geography and ``source``, with that source's join key as ``geo_key``."""
    geo_key = F.when(F.col("source") == CENSUS, F.col("geo_id")).otherwise(
        F.col("geo_fips")
    )
    return with_sources(geo_df).withColumn("geo_key", geo_key)
