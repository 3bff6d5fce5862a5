"""Working storage that survives the loss of an executor: the folder in ``spark.checkpoint.dir``."""

import tempfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from civicmart.errors import ConfigurationError
from civicmart.runtime.folder import HadoopFolder
from civicmart.runtime.session import is_local


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that all executors can access until the application exits."""
    return f"{_get_application_folder(spark, _get_shared_folder(spark))}/{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so a plan that reuses it computes it only once."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(new_scratch_path(df.sparkSession))
    return df.checkpoint()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    return HadoopFolder(spark, shared).make_temporary(f"civicmart-{uuid4().hex}")
