"""Parse regional economy API responses, which wrap a list of records in a JSON envelope."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.dates import load_timestamp, utc_quarter
from civicmart.functions.logic import all_not_null, any_of, first_matching_label
from civicmart.functions.numbers import parse_decimal, parse_integer
from civicmart.functions.strict_json import parse_json
from civicmart.operators.frames import with_column_evaluated_once
from civicmart.operators.joins import broadcast_if_small
from civicmart.runtime.scratch import checkpoint
from civicmart.schemas import REGIONAL_KEY
from civicmart.sources.delivery import Delivery, filter_latest_published

# JSON field names of a record. The corresponding column names are lowercase.
FIELDS = (
    "Code",
    "GeoFips",
    "GeoName",
    "TimePeriod",
    "CL_UNIT",
    "UNIT_MULT",
    "DataValue",
)

NUMBER_PARSERS: dict[str, Callable[[Column], Column]] = {
    "GeoFips": parse_integer,
    "TimePeriod": partial(parse_integer, data_type="int"),
    "UNIT_MULT": parse_decimal,
    "DataValue": parse_decimal,
}

FIGURE_KEY = ("series", *REGIONAL_KEY)
LANDING_ORDER = ("payload_id", "record_no")
FETCH_ORDER = ("fetched_at", *LANDING_ORDER)

_RECORD_SCHEMA = f"struct<{', '.join(f'{field}: string' for field in FIELDS)}>"


def parse_record_list(body: Column) -> Column:
    """Parse the ``BEAAPI.Results.Data`` array with string fields, or return null if it is absent."""

    def parse_data_array(element_schema: str) -> Column:
        envelope_schema = (
            f"struct<BEAAPI: struct<Results: struct<Data: array<{element_schema}>>>>"
        )
        return parse_json(body, envelope_schema)["BEAAPI"]["Results"]["Data"]

    def parse_record(text: Column, variant: Column) -> Column:
        return F.when(
            ~F.schema_of_variant(variant).eqNullSafe("STRING"),
            F.from_json(text, _RECORD_SCHEMA),
        )

    # A non-object entry makes the direct parse fail. The slower fallback keeps it in position
    # as a record with null fields, even if it is a string containing a serialized JSON object.
    variants = F.coalesce(parse_data_array("variant"), F.array())
    fallback_records = F.zip_with(parse_data_array("string"), variants, parse_record)
    return F.coalesce(parse_data_array(_RECORD_SCHEMA), fallback_records)


def answers(body: Column) -> Column:
    """Check whether the body contains a (possibly empty) record list, regardless of HTTP status."""
    return parse_record_list(body).isNotNull()


def parse_fields(record: Column) -> list[Column]:
    """Convert a record to typed columns. Strings are unchanged; unparseable numbers become null."""
    columns = {field: record[field] for field in FIELDS}
    columns.update(
        {field: parser(record[field]) for field, parser in NUMBER_PARSERS.items()}
    )
    return [column.alias(field.lower()) for field, column in columns.items()]


def with_entries(payloads: DataFrame) -> DataFrame:
    """Replace ``body`` with an ``entries`` column parsed by ``parse_record_list``."""
    return with_column_evaluated_once(
        payloads, "entries", parse_record_list(F.col("body"))
    ).drop("body")


def explode_raw_records(payloads: DataFrame) -> DataFrame:
    """Return one row per ``record``, with the payload's metadata and a 1-based ``record_no``."""
    entries = F.posexplode(parse_record_list(F.col("body"))).alias(
        "record_no", "record"
    )
    exploded_df = payloads.select("*", entries).drop("body")
    return exploded_df.withColumn("record_no", F.col("record_no") + 1)


def records(payloads: DataFrame) -> DataFrame:
    """Explode payloads into typed records. A malformed record doesn't affect the others."""
    return (
        explode_raw_records(payloads)
        .select("*", *parse_fields(F.col("record")))
        .drop("record")
    )


def parse_valid_records(payloads: DataFrame) -> DataFrame:
    """Return the typed records with a non-null geography, year and value."""
    return records(payloads).filter(all_not_null(*REGIONAL_KEY, "datavalue"))


def history_columns(loaded_at: Column) -> list[Column | str]:
    """Return the history table projection for a typed record and its load timestamp."""
    return [
        "code",
        "geofips",
        "geoname",
        "timeperiod",
        utc_quarter(loaded_at).alias("quarter"),
        "cl_unit",
        "unit_mult",
        "datavalue",
        loaded_at.alias("dblast_update"),
    ]


def newest_payloads(payloads: DataFrame, series: str, run_time: datetime) -> DataFrame:
    """Return a series' payloads for the latest published year available to the run."""
    series_df = payloads.filter(F.col("series") == series)
    return filter_latest_published(series_df, answers(F.col("body")), run_time, series)


def deliver(payloads: DataFrame, series: str, run_time: datetime) -> Delivery:
    """Validate a series' latest published year and deliver at most one row per geography.

    Each payload is accepted or rejected as a whole. Rejection reasons are ``no_answer``,
    ``missing_field``, ``bad_number``, ``repeated_key``, and ``key_taken`` if it shares a geography
    with an earlier payload that passed per-payload validation.
    """
    validated_df = checkpoint(
        _validate_payloads(newest_payloads(payloads, series, run_time))
    )
    # Count the geographies first seen in each payload to avoid a skewed join on geography.
    first_seen_counts_df = (
        validated_df.filter(F.col("reason").isNull())
        .select("payload_id", F.explode("records.geofips").alias("geofips"))
        .groupBy("geofips")
        .agg(F.min("payload_id").alias("payload_id"))
        .groupBy("payload_id")
        .agg(F.count("*").alias("firsts"))
    )
    record_counts_df = validated_df.select(
        "payload_id", "reason", F.size("records").alias("size")
    )
    conflict_reason = F.when(
        F.coalesce("firsts", F.lit(0)) < F.col("size"), "key_taken"
    )
    payload_stats_df = record_counts_df.join(first_seen_counts_df, "payload_id", "left")
    rejected_df = broadcast_if_small(
        payload_stats_df.select(
            "payload_id", F.coalesce("reason", conflict_reason).alias("reason")
        ).dropna()
    )
    accepted_df = validated_df.join(rejected_df, "payload_id", "left_anti").select(
        F.inline("records")
    )
    return Delivery(
        accepted_df.select(*history_columns(load_timestamp(run_time))), rejected_df
    )


def _validate_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each payload independently, returning typed ``records`` and any rejection ``reason``."""
    typed_entries = F.transform("entries", lambda entry: F.struct(*parse_fields(entry)))
    typed_df = with_column_evaluated_once(
        with_entries(payloads), "records", typed_entries
    )

    def has_missing_field(entry: Column) -> Column:
        return any_of(entry[field].isNull() for field in FIELDS)

    def has_invalid_number(record: Column) -> Column:
        return any_of(record[field.lower()].isNull() for field in NUMBER_PARSERS)

    reason = first_matching_label(
        {
            "no_answer": F.col("entries").isNull(),
            "missing_field": F.exists("entries", has_missing_field),
            "bad_number": F.exists("records", has_invalid_number),
            "repeated_key": F.size(F.array_distinct("records.geofips"))
            < F.size("records"),
        }
    )
    return typed_df.select("payload_id", "records", reason.alias("reason"))
