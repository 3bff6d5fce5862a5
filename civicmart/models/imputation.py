"""Regression imputation of missing income bands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.codebook import INCOME_BAND, SCALES
from civicmart.functions.numbers import clamp
from civicmart.functions.survey import is_on_scale, answer_or_null
from civicmart.models.item_model import fit_item_model
from civicmart.storage.warehouse import Warehouse

# Hold out one in this many respondents from training, so accuracy can be measured from the output.
HOLD_OUT_EVERY = 5


def impute_income_band(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each row's income band from its other answers and impute missing values.

    To measure the error, compare ``predicted_band`` with ``reported_band`` on ``held_out`` rows.
    """
    return impute(Warehouse(spark, data_dir, warehouse_dir).respondents())


def impute(survey_df: DataFrame) -> DataFrame:
    """Return the reported, predicted and filled income band for each survey row."""
    is_held_out = F.col("case_id") % HOLD_OUT_EVERY == 0
    model = fit_item_model(
        survey_df.filter(is_on_scale(INCOME_BAND) & ~is_held_out), INCOME_BAND
    )
    predicted_band = clamp(F.rint(model.prediction()), *SCALES[INCOME_BAND])
    return survey_df.select(
        "case_id",
        "wave",
        answer_or_null(INCOME_BAND).cast("int").alias("reported_band"),
        is_held_out.alias("held_out"),
        predicted_band.cast("int").alias("predicted_band"),
    ).withColumn("filled_band", F.coalesce("reported_band", "predicted_band"))
