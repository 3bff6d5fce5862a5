"""Pre-load data quality checks for landed responses and files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.defaults import RUN_TIME
from civicmart.functions.dates import MAX_ATTEMPTS, attempt_number
from civicmart.functions.logic import all_not_null, first_matching_label
from civicmart.functions.strict_json import is_json
from civicmart.operators.frames import union_labelled, with_column_evaluated_once
from civicmart.operators.joins import join_lookup, prevent_broadcast
from civicmart.schemas import REGIONAL_KEY, SERIES
from civicmart.sources import regional, responses, survey_files
from civicmart.storage.warehouse import Warehouse


def payload_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count landed responses by source, run and outcome to surface silent failures.

    Outcomes are ``no_body``, ``not_json``, ``no_data`` (an error envelope), ``empty`` and ``ok``.
    """
    return count_outcomes(_read_responses(Warehouse(spark, data_dir, warehouse_dir)))


def latest_available_period(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the latest available year per run and source, and how many pages returned it.

    ``attempts`` is the number of years tried to reach that year. If no request succeeded,
    ``settled_year`` is null and all attempts are counted. ``pages_answered`` excludes pages that
    succeeded only for an earlier year.
    """
    return resolve_published_years(
        _read_responses(Warehouse(spark, data_dir, warehouse_dir))
    )


def strict_append_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check each regional payload against the key constraint of its history table.

    A payload is ``accepted`` if it has no unparseable, duplicate or already stored keys. Payloads
    are checked independently, and no table is modified.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    keys_by_series = {
        series: warehouse.read(f"{series}_history").select(*REGIONAL_KEY)
        for series in SERIES
    }
    payloads_df = warehouse.read("regional_payloads").filter(
        F.col("series").isin(*SERIES)
    )
    return find_key_conflicts(payloads_df, union_labelled("series", keys_by_series))


def rejected_inputs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """List the payloads and files that a run would reject, and why, without loading anything."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    deliveries = responses.build_deliveries(
        warehouse.read("regional_payloads"), warehouse.read("census_payloads"), run_time
    )
    rejects_by_source = {
        source: delivery.rejects.selectExpr("payload_id AS input_id", "reason")
        for source, delivery in deliveries.items()
    }
    rejected_files_df = survey_files.deliver(warehouse.read("survey_files")).rejects
    rejects_by_source["survey"] = rejected_files_df.selectExpr(
        "file_id AS input_id", "reason"
    )
    return union_labelled("source", rejects_by_source)


def quarantine_regional_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the quarantine table of regional records that would fail a strict load.

    Each row contains the payload ID, the record's 1-based position, the reason, and the first
    invalid field with its raw value.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    invalid_df = find_invalid_records(warehouse.read("regional_payloads"))
    return warehouse.rebuild("regional_quarantine", invalid_df.hint("rebalance"))


def survey_file_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check each landed survey file's encoding, columns and field counts, and flag duplicate files.

    ``ragged_records`` have more or fewer fields than the header, and ``copy_of`` identifies the
    first byte-identical file. The load accepts ragged records, so review this before relying on it.
    """
    return survey_files.shapes(
        Warehouse(spark, data_dir, warehouse_dir).read("survey_files")
    )


def count_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count responses, entries, bytes and non-200 HTTP statuses per source, run and outcome."""
    body = F.col("body")
    entry_count = F.col("entries")
    # Successful responses are known to be valid JSON, so only the few failures are parsed again.
    outcome = first_matching_label(
        {
            "ok": entry_count > 0,
            "empty": entry_count == 0,
            "no_body": body.isNull() | ~body.rlike(r"\S"),
            "no_data": is_json(body),
            "not_json": F.lit(True),
        }
    )
    return (
        with_column_evaluated_once(
            responses_df, "entries", responses.entry_count(F.col("source"), body)
        )
        .groupBy("source", "run_at", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("payloads"),
            F.sum(F.coalesce(entry_count, F.lit(0))).alias("records"),
            F.sum(F.coalesce(F.octet_length(body), F.lit(0))).alias("body_bytes"),
            F.count_if(~F.col("http_status").eqNullSafe(200)).alias("bad_status"),
        )
    )


def resolve_published_years(responses_df: DataFrame) -> DataFrame:
    """Return the latest successful candidate year and page counts per source and run."""
    year = F.col("request_year")
    run_at = F.col("run_at")
    is_successful_attempt = attempt_number(
        year, run_at
    ).isNotNull() & responses.answers(F.col("source"), F.col("body"))
    attempt_count = F.coalesce(
        attempt_number(F.col("settled_year"), run_at), F.lit(MAX_ATTEMPTS)
    )
    return (
        responses_df.select(
            "source",
            "run_at",
            "page_id",
            F.when(is_successful_attempt, year).alias("answered_year"),
        )
        .groupBy("source", "run_at", "page_id")
        .agg(F.max("answered_year").alias("page_year"))
        .groupBy("source", "run_at", "page_year")
        .agg(F.count("*").alias("pages"))
        .groupBy("source", "run_at")
        .agg(
            F.max("page_year").alias("settled_year"),
            F.sum("pages").alias("pages_asked"),
            F.coalesce(F.max_by("pages", "page_year"), F.lit(0)).alias(
                "pages_answered"
            ),
        )
        .withColumn("attempts", attempt_count)
        .select(
            "source",
            "run_at",
            "settled_year",
            "attempts",
            "pages_asked",
            "pages_answered",
        )
    )


def find_key_conflicts(
    payloads_df: DataFrame, existing_keys_df: DataFrame
) -> DataFrame:
    """Count unparseable, duplicate and existing keys independently for each successful payload."""
    parsed_df = _with_entries(payloads_df)
    key_counts_df = (
        parsed_df.select(
            "payload_id", "series", F.posexplode_outer("entries").alias("at", "record")
        )
        .select("payload_id", "series", "at", *regional.parse_fields(F.col("record")))
        .groupBy("payload_id", *regional.FIGURE_KEY)
        .agg(F.count("at").alias("copies"))
    )
    has_key = all_not_null(*REGIONAL_KEY)
    conflict_count = F.col("null_keys") + F.col("repeated_keys") + F.col("stored_keys")
    lookup_df = prevent_broadcast(existing_keys_df.withColumn("stored", F.lit(True)))
    return (
        join_lookup(key_counts_df, lookup_df, regional.FIGURE_KEY)
        .groupBy("payload_id", "series")
        .agg(
            F.sum("copies").alias("records"),
            F.sum(F.when(has_key, 0).otherwise(F.col("copies"))).alias("null_keys"),
            F.count_if(has_key & (F.col("copies") > 1)).alias("repeated_keys"),
            F.count("stored").alias("stored_keys"),
        )
        .withColumn("accepted", conflict_count == 0)
    )


def find_invalid_records(payloads_df: DataFrame) -> DataFrame:
    """Return each invalid record's first error: ``missing_field``, ``bad_number`` or ``repeated_key``."""
    raw_values = {field: F.col("record")[field] for field in regional.FIELDS}

    def build_error(reason: str, field: str, condition: Column) -> Column:
        details = {
            "reason": F.lit(reason),
            "field": F.lit(field),
            "raw_value": raw_values[field],
        }
        return F.when(
            condition, F.struct(*(value.alias(name) for name, value in details.items()))
        )

    first_error = F.coalesce(
        *(
            build_error("missing_field", field, raw_values[field].isNull())
            for field in regional.FIELDS
        ),
        *(
            build_error("bad_number", field, parser(raw_values[field]).isNull())
            for field, parser in regional.NUMBER_PARSERS.items()
        ),
        build_error("repeated_key", "GeoFips", F.col("repeats")),
    )
    return (
        _flag_duplicate_records(payloads_df)
        .withColumn("fault", first_error)
        .filter(F.col("fault").isNotNull())
        .select("payload_id", "series", "record_no", "fault.*")
    )


def _read_responses(warehouse: Warehouse) -> DataFrame:
    return responses.union_responses(
        warehouse.read("regional_payloads"), warehouse.read("census_payloads")
    )


def _with_entries(payloads_df: DataFrame) -> DataFrame:
    return regional.with_entries(payloads_df).filter(F.col("entries").isNotNull())


def _flag_duplicate_records(payloads_df: DataFrame) -> DataFrame:
    """Explode records, setting ``repeats`` when a geography appeared earlier in the same payload.

    Sorting each payload's array makes duplicates adjacent, which avoids a shuffle.
    """

    def add_sort_key(record: Column, index: Column) -> Column:
        geofips = regional.NUMBER_PARSERS["GeoFips"](record["GeoFips"]).alias("geofips")
        return F.struct(geofips, (index + 1).alias("record_no"), record.alias("record"))

    def flag_duplicate(entry: Column, index: Column) -> Column:
        return entry.withField(
            "repeats", entry["geofips"] == F.get("ordered", index - 1)["geofips"]
        )

    sorted_entries = F.sort_array(F.transform("entries", add_sort_key))
    return with_column_evaluated_once(
        _with_entries(payloads_df), "ordered", sorted_entries
    ).select("payload_id", "series", F.inline(F.transform("ordered", flag_duplicate)))
