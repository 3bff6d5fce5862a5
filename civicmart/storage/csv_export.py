"""CSV exports for external consumers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicmart.runtime.folder import SUCCESS_MARKER_OPTIONS, HadoopFolder

MISSING_LABEL = "NA"

# Use standard CSV quoting and disable Spark's whitespace trimming so that strings round-trip.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_for_csv(df: DataFrame, decimal_places: Mapping[str, int]) -> DataFrame:
    """Cast all columns to strings, applying ``decimal_places`` and filling nulls with ``MISSING_LABEL``."""

    def format_column(name: str) -> Column:
        value = F.col(name)
        if name in decimal_places:
            value = value.cast(f"decimal(38,{decimal_places[name]})")
        return F.coalesce(value.cast("string"), F.lit(MISSING_LABEL)).alias(name)

    return df.select(*map(format_column, df.columns))


class CsvExport:
    """A versioned CSV export that serves the latest committed release in its folder.

    A release becomes current only once fully written, so consumers never see a partial export.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, location)

    def replace(self, df: DataFrame) -> None:
        """Write a new release with a header row in each file."""
        release_path = self._folder.path(self._folder.next_write("release"))
        df.write.options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, quoteAll=True).csv(
            release_path
        )

    def current_folder(self) -> str:
        """Return the path of the latest committed release."""
        return self._folder.path(self._folder.last_finished_write())

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Read the current release as strings. The read fails if a header doesn't match ``columns``."""
        schema = StructType([StructField(name, StringType()) for name in columns])
        reader = self._spark.read.options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False
        )
        # Spark reads an empty field as null, but in an export it represents the empty string.
        return reader.csv(self.current_folder(), schema).fillna("")
