"""Streaming jobs that update survey tables as records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions.dates import utc_date
from civicmart.functions.survey import res_state
from civicmart.operators.joins import broadcast_if_small
from civicmart.operators.trust import aggregate_trust_by_state_and_wave
from civicmart.storage.warehouse import Warehouse
from civicmart.streaming.runner import run_stream

_DAY_KEY = ("wave", "res_state", "interview_day")
_INTERVIEW_KEY = (*_DAY_KEY, "case_id", "interviewed_at")
_LATE_AFTER_MICROSECONDS = 24 * 3600 * 1_000_000


def stream_survey_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the trust metrics by state and wave in ``live_summary`` as records arrive."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    summary_df = aggregate_trust_by_state_and_wave(
        warehouse.stream("survey_responses", files_per_batch)
    )
    table = warehouse.live("live_summary")
    table.create_if_absent(summary_df.schema)
    run_stream(
        warehouse, "survey_summary", summary_df, lambda df, _: table.put(df), interval
    )
    return table.read()


def stream_fieldwork_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``live_fieldwork``: interview, record and late interview counts by state and day.

    Resent records count as the same interview. An interview is late if its first record took more
    than a day to arrive. Per-batch interview aggregates are stored in ``live_interviews``, so the
    stream is stateless and each micro-batch recomputes only the affected days.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    events_df = extract_interview_events(
        warehouse.stream("survey_responses", files_per_batch)
    )
    interviews = warehouse.live("live_interviews")
    fieldwork = warehouse.live("live_fieldwork")
    interviews.create_if_absent(
        deduplicate_interviews(events_df)
        .withColumn("batch", F.lit(0).cast("long"))
        .schema
    )
    fieldwork.create_if_absent(count_daily_interviews(interviews.read()).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        interviews.put(
            deduplicate_interviews(batch_df).withColumn("batch", F.lit(batch_id))
        )
        days_df = broadcast_if_small(
            batch_df.select(*_DAY_KEY, "interview_month").distinct()
        )
        fieldwork.put(
            count_daily_interviews(deduplicate_interviews(interviews.read(days_df)))
        )

    run_stream(warehouse, "fieldwork_daily", events_df, process_batch, interval)
    return fieldwork.read()


def extract_interview_events(responses_df: DataFrame) -> DataFrame:
    """Return one interview event for each record that has an interview timestamp."""
    day = utc_date(F.col("interviewed_at"))
    return responses_df.filter(F.col("interviewed_at").isNotNull()).select(
        "case_id",
        "wave",
        res_state(),
        "interviewed_at",
        day.alias("interview_day"),
        F.trunc(day, "month").alias("interview_month"),
        F.lit(1).alias("records"),
        F.col("received_at").alias("first_received_at"),
    )


def deduplicate_interviews(events_df: DataFrame) -> DataFrame:
    """Return one row per interview, with its record count and earliest received timestamp."""
    return events_df.groupBy(*_INTERVIEW_KEY, "interview_month").agg(
        F.sum("records").alias("records"),
        F.min("first_received_at").alias("first_received_at"),
    )


def count_daily_interviews(interviews_df: DataFrame) -> DataFrame:
    """Count the output of ``deduplicate_interviews`` by wave, state and UTC interview date."""
    delay_micros = F.unix_micros("first_received_at") - F.unix_micros("interviewed_at")
    return interviews_df.groupBy(*_DAY_KEY).agg(
        F.count("*").alias("interviews"),
        F.sum("records").alias("records"),
        F.count_if(delay_micros > _LATE_AFTER_MICROSECONDS).alias("late_interviews"),
    )
