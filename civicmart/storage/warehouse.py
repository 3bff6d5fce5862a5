"""Access to a job's read-only input folder and its output warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicmart.errors import ConfigurationError
from civicmart.operators.frames import union_all
from civicmart.operators.indicators import Histories
from civicmart.runtime.concurrency import run_concurrently
from civicmart.runtime.folder import HadoopFolder
from civicmart.runtime.scratch import new_scratch_path
from civicmart.schemas import INPUT_SCHEMAS, PAYLOAD_TABLES
from civicmart.storage.live_table import LiveTable
from civicmart.storage.table import Table

# Partition column of each partitioned table.
PARTITION_COLUMNS = {
    "gdp_history": "timeperiod",
    "rpp_history": "timeperiod",
    "census_history": "timeperiod",
    "replayed_census": "timeperiod",
    "survey_answers": "wave",
    "census_variables": "timeperiod",
    "indicator_panel": "timeperiod",
    "respondent_context": "wave",
    "map_layers": "metric",
    "live_census": "timeperiod",
    "live_interviews": "interview_month",
}

# Key columns of each table that receives streaming upserts.
LIVE_KEYS = {
    "live_regional": ("series", "geofips", "timeperiod"),
    "live_figures": ("source", "geo_key"),
    "live_indicators": ("geo_id",),
    "live_summary": ("res_state", "timeperiod"),
    "live_interviews": ("case_id", "wave", "res_state", "interviewed_at", "batch"),
    "live_fieldwork": ("wave", "res_state", "interview_day"),
    "live_pages": ("series", "run_at", "page_id"),
    "live_alerts": ("series", "run_at", "page_id"),
}


class Warehouse:
    """Resolves tables by name from the warehouse, falling back to the input folder.

    ``data_dir`` holds each input as ``<name>.parquet``, a file or a folder, and is read-only.
    Without a ``warehouse_dir``, tables go to scratch storage that lasts as long as the application.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.location = str(warehouse_dir or new_scratch_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the warehouse path of the named table, model, export or log."""
        return f"{self.location}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to a warehouse table, which may not exist yet."""
        return Table(self.spark, self.path(name), PARTITION_COLUMNS.get(name))

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. Payload tables combine input and fetched rows."""
        if name in PAYLOAD_TABLES and (fetched_table := self.fetched(name)).exists():
            input_dfs = [self.read_input(name)] if self.has_input(name) else []
            return union_all([*input_dfs, fetched_table.read()])
        if name in LIVE_KEYS:
            return self.live(name).read()
        table = self.table(name)
        if name in PAYLOAD_TABLES or (name in INPUT_SCHEMAS and not table.exists()):
            return self.read_input(name)
        return table.read()

    def read_input(self, name: str) -> DataFrame:
        """Read a table from the input folder, ignoring any warehouse table of the same name."""
        if name not in INPUT_SCHEMAS:
            raise ConfigurationError(
                f"'{name}' is none of the inputs: {', '.join(INPUT_SCHEMAS)}."
            )
        self._require_input(name)
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def live(self, name: str) -> LiveTable:
        """Return a handle to a table listed in ``LIVE_KEYS``, which may not exist yet."""
        return LiveTable(self.table(name), LIVE_KEYS[name])

    def fetched(self, name: str) -> Table:
        """Return the table that stores the payloads fetched into this warehouse."""
        return Table(self.spark, self.path(f"fetched_{name}"))

    def answers(self) -> DataFrame:
        """Read ``survey_answers`` if it has been loaded, otherwise ``survey_responses``.

        Jobs that need only ``wave`` and the coded columns use this to stay consistent with the
        summary.
        """
        answers_table = self.table("survey_answers")
        return (
            answers_table.read()
            if answers_table.exists()
            else self.read("survey_responses")
        )

    def has_respondents(self) -> bool:
        """Return whether ``survey_responses`` exists in the input folder or the warehouse."""
        return (
            self.has_input("survey_responses")
            or self.table("survey_responses").exists()
        )

    def respondents(self) -> DataFrame:
        """Read the responses, for jobs that need respondent ids, counties, weights or times."""
        if not self.has_respondents():
            raise ConfigurationError(
                f"This job needs survey_responses.parquet in {self.data_dir}: survey files don't "
                "name a respondent's id, county, weight or times."
            )
        return self.read("survey_responses")

    def histories(self) -> Histories:
        """Read the GDP, price and census history tables for all years."""
        return Histories(
            *(self.read(f"{source}_history") for source in Histories._fields)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream an input table's Parquet files, including any fetched payloads."""

        def read_file_stream(pattern: str) -> DataFrame:
            reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
            if files_per_batch is not None:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            return reader.parquet(pattern)

        if name not in PAYLOAD_TABLES or not self.fetched(name).exists():
            self._require_input(name)
        # A streaming source must be a folder or a glob; the braces turn a single file into a glob.
        df = read_file_stream(f"{self.data_dir}/{{{name}.parquet}}")
        if name not in PAYLOAD_TABLES:
            return df
        return df.union(
            read_file_stream(self.fetched(name).file_pattern()).select(*df.columns)
        )

    def rebuild(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its rows as stored."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def take_over(self, name: str) -> Table:
        """Return a writable table, seeded from its input on first use or else created empty."""
        table = self.table(name)
        if not table.exists() and self.has_input(name):
            table.replace(self.read_input(name))
        table.create_if_absent(INPUT_SCHEMAS[name])
        return table

    def together(self, *actions: Callable) -> list:
        """Run actions concurrently and return their results.

        The actions must be independent and write to different tables.
        """
        return run_concurrently(self.spark, actions)

    def has_input(self, name: str) -> bool:
        """Return whether the table exists in the input folder."""
        return bool(HadoopFolder(self.spark, self.data_dir).find(f"{name}.parquet"))

    def _require_input(self, name: str) -> None:
        if not self.has_input(name):
            raise ConfigurationError(f"There is no {name}.parquet in {self.data_dir}.")
