"""Parquet tables with atomic writes.

Overwriting a plain Parquet folder deletes the old rows before the new ones exist, so a job that
fails midway loses both. Here each write goes to its own numbered folder and is committed only once
Spark has written the ``_SUCCESS`` marker there::

    gdp_history/write=00000001-replace/timeperiod=2023/part-...
    gdp_history/write=00000002-append/timeperiod=2024/part-...

Files are never modified or deleted, so a DataFrame is a snapshot of the table at read time, and a
table can be overwritten from its own data. Concurrent writers are not supported.
"""

import json
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicmart.errors import NoCommittedWriteError
from civicmart.operators.frames import create_empty_df
from civicmart.runtime.folder import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    HadoopFolder,
)
from civicmart.runtime.session import set_conf_if_unset

_SCHEMA_FILE = "_schema.json"
_LABEL_FILE_PREFIX = "_label-"

_REPLACE = "replace"
_APPEND = "append"
_PARTITIONS = "partitions"

# Maximum concurrent partition writers per task. Beyond this, Spark sorts the remaining rows.
_MAX_OPEN_FILES = 16


class Table:
    """A Parquet table stored in a folder, optionally partitioned by one column."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self._folder = HadoopFolder(spark, location)
        self.location = self._folder.location

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._folder.finished_writes())

    def has_files(self) -> bool:
        """Return whether a read would scan anything, without running a Spark job."""
        return bool(_get_active_folders(self._data_folders(self._writes_in_force())))

    def filled_writes(self) -> int:
        """Count the active writes that produced at least one data file."""
        writes_with_data = {
            path.split("/")[0] for path in self._folder.find("write=*/[!_.]*")
        }
        return len(writes_with_data.intersection(self._writes_in_force()))

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        writes = self._writes_in_force()
        return self._scan(
            _get_active_folders(self._data_folders(writes)), self._schema(writes)
        )

    def create_if_absent(self, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._folder.write_text(
                f"{self._begin(_REPLACE, struct_type)}/{SUCCESS_MARKER}", ""
            )

    def replace(self, df: DataFrame) -> str:
        """Overwrite the table's schema and data, and return the new plain Parquet folder's path."""
        return self._folder.path(self._write(_REPLACE, df))

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows to the existing table, matching columns by name, and return them as stored.

        A ``label`` is committed atomically with the rows, so ``has_write`` can detect the append.
        """
        return self._add(_APPEND, df, label)

    def has_write(self, label: str) -> bool:
        """Return whether an append with this label has been committed since the last replace."""
        labelled_writes = map(
            dirname, self._folder.find(f"write=*/{_LABEL_FILE_PREFIX}{label}")
        )
        return not set(labelled_writes).isdisjoint(self._writes_in_force())

    def overwrite_partitions(self, df: DataFrame) -> DataFrame:
        """Write like ``append``, but overwrite the partitions present in ``df``."""
        if self.partition_by is None:
            raise ValueError(f"{self.location} is not partitioned.")
        return self._add(_PARTITIONS, df)

    def file_pattern(self) -> str:
        """Return a glob matching the files of all writes, for reading appends as a stream."""
        return self._folder.path("write=*/*.parquet")

    def superseded_folders(self) -> list[str]:
        """List the folders that the table no longer reads, for a retention policy to expire."""
        base_write, *_ = writes = self._writes_in_force()
        folders_by_write = self._data_folders(writes)
        active_folders = set(_get_active_folders(folders_by_write))
        superseded = [
            write for write in self._folder.finished_writes() if write < base_write
        ]
        for write, folders in folders_by_write.items():
            stale = [folder for folder in folders if folder not in active_folders]
            superseded += [write] if stale == folders and write != base_write else stale
        return list(map(self._folder.path, superseded))

    def _writes_in_force(self) -> list[str]:
        """Return the latest committed replace, which defines the schema, and all later commits."""
        writes = self._folder.finished_writes()
        replace_indices = [
            i for i, write in enumerate(writes) if write.endswith(_REPLACE)
        ]
        if not replace_indices:
            raise NoCommittedWriteError(self.location)
        return writes[replace_indices[-1] :]

    def _data_folders(self, writes: list[str]) -> dict[str, list[str]]:
        """Map each write to its partition folders, or to its own folder if unpartitioned."""
        if self.partition_by is None:
            return {write: [write] for write in writes}
        folders_by_write: dict[str, list[str]] = {write: [] for write in writes}
        for partition in self._folder.find(f"write=*/{self.partition_by}=*"):
            if dirname(partition) in folders_by_write:
                folders_by_write[dirname(partition)].append(partition)
        return folders_by_write

    def _schema(self, writes: list[str]) -> StructType:
        schema_json = self._folder.read_text(f"{writes[0]}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def _add(self, mode: str, df: DataFrame, label: str | None = None) -> DataFrame:
        schema = self._schema(self._writes_in_force())
        write = self._write(mode, df.select(*schema.names).to(schema), label)
        return self._scan(self._data_folders([write])[write], schema)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*map(self._folder.path, folders)).select(*schema.names)

    def _begin(self, mode: str, schema: StructType) -> str:
        write = self._folder.next_write(mode)
        self._folder.write_text(f"{write}/{_SCHEMA_FILE}", schema.toNullable().json())
        return write

    def _write(self, mode: str, df: DataFrame, label: str | None = None) -> str:
        write = self._begin(mode, df.schema)
        if label is not None:
            self._folder.write_text(f"{write}/{_LABEL_FILE_PREFIX}{label}", "")
        # Partition columns have low cardinality, so each task writes directly to its partitions.
        # Repartitioning by the column would send a skewed year or wave to one task, and sorting
        # by it, as Spark does without concurrent writers, would spill every wide row.
        if self.partition_by is not None:
            conf_key = "spark.sql.maxConcurrentOutputFileWriters"
            set_conf_if_unset(self.spark, conf_key, str(_MAX_OPEN_FILES))
        writer = df.write.options(**SUCCESS_MARKER_OPTIONS).mode("append")
        writer.parquet(self._folder.path(write), partitionBy=self.partition_by)
        return write


def _get_active_folders(folders_by_write: dict[str, list[str]]) -> list[str]:
    """Return the data folders that have not been superseded by a later write."""
    active: list[str] = []
    for write, folders in folders_by_write.items():
        if write.endswith(_PARTITIONS):
            overwritten_partitions = set(map(basename, folders))
            active = [
                folder
                for folder in active
                if basename(folder) not in overwritten_partitions
            ]
        active += folders
    return active
