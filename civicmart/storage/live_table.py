"""Keyed merge-on-read tables for streaming, where each batch writes only its changed rows.

Changes are appended with an increasing sequence number, and reads return the latest row per key.
Periodic compaction bounds the number of changes that a read has to merge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmart.operators.frames import union_all
from civicmart.operators.joins import join_lookup
from civicmart.operators.picking import get_last_per_key
from civicmart.storage.keyed import read_matching_partitions
from civicmart.storage.table import Table

COMPACT_AFTER = 50

_CHANGE_METADATA_SCHEMA = "_change int, _removed boolean"


class LiveTable:
    """A merge-on-read table with one row per key. Key comparison is null-safe."""

    def __init__(self, table: Table, key: Sequence[str]) -> None:
        self._table, self._key = table, key

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it doesn't already exist."""
        self._table.create_if_absent(
            StructType([*schema, *StructType.fromDDL(_CHANGE_METADATA_SCHEMA)])
        )

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``filter_df`` on all of its columns.

        Those columns must be immutable per key, since the filter is applied before the merge. For a
        partitioned table they must include the partition column, and other partitions are pruned.
        """
        changes_df = self._table.read()
        if filter_df is not None:
            changes_df = read_matching_partitions(self._table, filter_df)
            changes_df = join_lookup(
                changes_df, filter_df, filter_df.columns, "semi", match_nulls=True
            )
        if self._table.filled_writes() > 1:
            changes_df = get_last_per_key(changes_df, self._key, ["_change"])
        return changes_df.filter(F.col("_removed").isNull()).drop("_change", "_removed")

    def put(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``rows`` and delete the keys in ``removed`` in a single idempotent write."""
        if removed is not None:
            rows = union_all(
                [rows, removed.select(*self._key, F.lit(True).alias("_removed"))]
            )
        else:
            rows = rows.withColumn("_removed", F.lit(None))
        sequence_number = self._table.filled_writes()
        self._table.append(rows.withColumn("_change", F.lit(sequence_number)))
        if sequence_number >= COMPACT_AFTER:
            initial_metadata = {
                "_change": F.lit(0),
                "_removed": F.lit(None).cast("boolean"),
            }
            self._table.replace(self.read().withColumns(initial_metadata))
