"""Binary classifier that predicts trust in government from the other survey items.

Uses Fisher's linear discriminant analysis (LDA), which trains in a single pass over the data.
Logistic regression would need one pass for each of its dozens of iterations.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.codebook import SCALES, TRUST
from civicmart.functions.numbers import clamp
from civicmart.functions.survey import is_eligible, is_trusting
from civicmart.models.item_model import ItemModel, fit_item_model
from civicmart.storage.table import Table
from civicmart.storage.warehouse import Warehouse

_MODEL_SCHEMA = "level double, items array<string>, means array<double>, slopes array<double>, r_squared double"

# Probabilities are clamped to stay at least this far from 0 and 1.
_MIN_PROBABILITY = 1e-5


def trust_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = 2024
) -> DataFrame:
    """Train on earlier waves to predict a favourable trust response, then score the given wave.

    The model is saved to the ``trust_model`` warehouse table and reloaded for scoring.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    eligible_df = warehouse.respondents().filter(is_eligible())
    model_table = warehouse.table("trust_model")
    save_model(train(eligible_df.filter(F.col("wave") < wave)), model_table)
    return score(load_model(model_table), eligible_df.filter(F.col("wave") == wave))


def train(eligible_df: DataFrame) -> ItemModel:
    """Fit a model of the log odds of trusting, using all other items as features.

    Regressing the label on the items gives the discriminant direction. Its scale is derived from
    the separation between the classes relative to the within-class variance.
    """
    scale_min, scale_max = SCALES[TRUST]
    labelled_df = eligible_df.withColumn(
        TRUST, F.when(is_trusting(), scale_max).otherwise(scale_min)
    )
    scale_range = scale_max - scale_min
    linear_model = fit_item_model(labelled_df, TRUST).rescaled(
        -scale_min / scale_range, 1 / scale_range
    )

    prior = min(max(linear_model.level, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
    midpoint = prior + linear_model.r_squared * (0.5 - prior)
    logit_scale = 1 / (prior * (1 - prior) * (1 - linear_model.r_squared))
    return linear_model.rescaled(
        math.log(prior / (1 - prior)) - logit_scale * midpoint, logit_scale
    )


def score(model: ItemModel, eligible_df: DataFrame) -> DataFrame:
    """Return each row's actual ``trusting`` label and predicted ``probability``."""
    probability = clamp(
        1 / (1 + F.exp(-model.prediction())), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    return eligible_df.select(
        "case_id", is_trusting().alias("trusting"), probability.alias("probability")
    )


def save_model(model: ItemModel, table: Table) -> None:
    """Overwrite the table with a single row containing the model."""
    model_row = pa.Table.from_pylist([model._asdict()])
    table.replace(table.spark.createDataFrame(model_row, _MODEL_SCHEMA))


def load_model(table: Table) -> ItemModel:
    """Load the most recently saved model from the table."""
    return ItemModel(**table.read().first().asDict())
