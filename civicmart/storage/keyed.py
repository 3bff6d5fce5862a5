"""Append and upsert operations that enforce key uniqueness, since Parquet has no key constraints.

In a partitioned table the key must determine the partition, except for ``append_unique``. Only the
affected partitions are then read, so cost scales with the incoming batch, not the table's history.
Incoming rows are read more than once, so they should come from a checkpoint or a table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.errors import KeyViolationError
from civicmart.functions.logic import all_not_null
from civicmart.operators.joins import join_lookup, filter_new_keys
from civicmart.operators.picking import get_first_per_key
from civicmart.runtime.scratch import checkpoint
from civicmart.storage.table import Table


def append_unique(
    table: Table, df: DataFrame, key_columns: Sequence[str], label: str | None = None
) -> DataFrame:
    """Append all rows, or raise without writing if any key is null, duplicated or already stored."""
    key_counts_df = df.groupBy(*key_columns).agg(F.count("*").alias("copies"))
    invalid_keys_df = key_counts_df.filter(
        (F.col("copies") > 1) | ~all_not_null(*key_columns)
    )
    violations_df = invalid_keys_df.select(*key_columns)
    if table.has_files():
        existing_keys_df = table.read().select(*key_columns)
        violations_df = violations_df.union(
            existing_keys_df.join(key_counts_df, list(key_columns), "left_semi")
        )
    violation = violations_df.first()
    if violation is not None:
        raise KeyViolationError(
            f"Nothing was added to {table.location}: "
            f"the key {violation.asDict()} is missing, repeated or already stored."
        )
    return table.append(df, label)


def append_new(table: Table, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Append and return the rows whose key isn't in the table. Existing rows are never modified.

    The input must be unique on the key. The call is idempotent, so it is safe to retry.
    """
    if not table.exists():
        table.replace(df)
        return table.read()
    return table.append(
        filter_new_keys(df, read_matching_partitions(table, df), key_columns)
    )


def upsert(table: Table, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Replace existing rows that match on the key, and insert rows with new keys.

    The input must be unique on the key, and key comparison is null-safe. Affected partitions are
    rewritten, and all of their rows are returned.
    """
    table.create_if_absent(df.schema)
    unmatched_df = join_lookup(
        read_matching_partitions(table, df),
        df.select(*key_columns),
        key_columns,
        "anti",
        match_nulls=True,
    )
    return table.overwrite_partitions(unmatched_df.unionByName(df))


def upsert_first_per_key(
    table: Table, df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> None:
    """Keep the first row per key, sorted by ``order_by``, across existing and incoming rows.

    In-order data is only appended. Partitions are rewritten if an existing row must be replaced.
    """
    sort_key = F.struct(*order_by)
    existing_sort_key = F.col("_stored_place")
    existing_df = read_matching_partitions(table, df).select(
        *key_columns, sort_key.alias("_stored_place")
    )
    candidates_df = get_first_per_key(df, key_columns, order_by).join(
        existing_df, list(key_columns), "left"
    )
    changes_df = checkpoint(
        candidates_df.filter(
            existing_sort_key.isNull() | (sort_key < existing_sort_key)
        )
    )
    if changes_df.filter(existing_sort_key.isNotNull()).isEmpty():
        table.append(changes_df)
    else:
        upsert(table, changes_df.drop("_stored_place"), key_columns)


def read_matching_partitions(table: Table, df: DataFrame) -> DataFrame:
    """Read the table, pruning partitions whose values don't appear in ``df``."""
    existing_df = table.read()
    if table.partition_by is None or not table.has_files():
        return existing_df
    values = [value for (value,) in df.select(table.partition_by).distinct().collect()]
    partition_column = F.col(table.partition_by)
    return existing_df.filter(
        partition_column.isin(values) | (partition_column.isNull() & (None in values))
    )
