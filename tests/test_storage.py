"""Test that table writes are atomic and keyed writes preserve key uniqueness."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civicmart.errors import KeyViolationError, NoCommittedWriteError
from civicmart.storage.keyed import (
    append_new,
    append_unique,
    upsert_first_per_key,
    upsert,
)
from civicmart.storage.table import Table
from tests.comparing import collect_sorted_rows

KEY = ["place", "year"]
STORED = [(1, 2022, "a"), (1, 2023, "b")]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "place int, year int, value string"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(spark, str(tmp_path / "a table"), partition_by="year")
    seeded_table.replace(rows(*STORED))
    return seeded_table


def test_read_raises_before_first_write(spark, tmp_path):
    with pytest.raises(NoCommittedWriteError):
        Table(spark, str(tmp_path)).read()


def test_create_if_absent_creates_empty_typed_table_and_skips_existing(
    spark, tmp_path, table
):
    new_table = Table(spark, str(tmp_path / "new"))
    for target in (new_table, table):
        target.create_if_absent("other decimal(24,6)")
    assert (new_table.read().dtypes, new_table.read().count()) == (
        [("other", "decimal(24,6)")],
        0,
    )
    assert collect_sorted_rows(table.read()) == STORED


def test_table_can_be_replaced_from_itself_with_new_schema(table):
    original_df = table.read()
    table.replace(original_df.select("year", F.upper("value").alias("shout")))
    assert collect_sorted_rows(table.read()) == [(2022, "A"), (2023, "B")]
    assert collect_sorted_rows(original_df) == STORED


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, Table.overwrite_partitions]
)
def test_failed_write_leaves_table_unchanged(table, rows, write):
    with pytest.raises(PySparkException):
        write(
            table,
            table.read().withColumn("value", F.raise_error("stopped").cast("string")),
        )
    table.append(rows((2, 2023, "c")))
    assert collect_sorted_rows(table.read()) == [*STORED, (2, 2023, "c")]


def test_read_ignores_uncommitted_files(table, tmp_path, rows):
    uncommitted_path = tmp_path / "a table" / "write=00000002-replace" / "year=2023"
    rows((9, 2023, "half")).drop("year").write.parquet(str(uncommitted_path))
    assert collect_sorted_rows(table.read()) == STORED


def test_overwrite_partitions_supersedes_only_partitions_in_batch(table, rows):
    table.overwrite_partitions(rows((2, 2023, "c"), (2, None, "d")))
    assert collect_sorted_rows(table.read()) == [
        (1, 2022, "a"),
        (2, None, "d"),
        (2, 2023, "c"),
    ]
    assert [Path(folder).name for folder in table.superseded_folders()] == ["year=2023"]


def test_fully_superseded_write_is_listed_as_one_folder_unless_it_defines_schema(
    table, rows
):
    def list_superseded():
        return [
            folder.removeprefix(f"{table.location}/")
            for folder in table.superseded_folders()
        ]

    for value in ("second", "third"):
        table.overwrite_partitions(rows((1, 2022, value), (1, 2023, value)))
    initial_partitions = [
        f"write=00000001-replace/year={year}" for year in (2022, 2023)
    ]
    assert list_superseded() == [*initial_partitions, "write=00000002-partitions"]

    table.replace(rows(*STORED))
    assert list_superseded()[0] == "write=00000001-replace"
    assert len(list_superseded()) == 3


@pytest.mark.parametrize(
    "offender", [(1, 2023, "stored"), (2, 2023, "twice"), (None, 2023, "")]
)
def test_append_unique_rejects_entire_batch_on_key_violation(table, rows, offender):
    with pytest.raises(KeyViolationError):
        append_unique(table, rows((2, 2023, "fine"), offender), KEY)
    assert collect_sorted_rows(table.read()) == STORED


def test_append_new_skips_existing_keys_and_is_idempotent(table, rows):
    batch_df = rows((1, 2023, "revised"), (2, 2023, "new"))
    assert collect_sorted_rows(append_new(table, batch_df, KEY)) == [(2, 2023, "new")]
    assert collect_sorted_rows(append_new(table, batch_df, KEY)) == []
    assert collect_sorted_rows(table.read()) == [*STORED, (2, 2023, "new")]


def test_upsert_is_null_safe_and_preserves_other_partitions(table, rows):
    upsert(table, rows((None, None, "first"), (2, 2023, "new")), KEY)
    upsert(table, rows((None, None, "second"), (1, 2023, "revised")), KEY)
    expected = [
        (None, None, "second"),
        (1, 2022, "a"),
        (1, 2023, "revised"),
        (2, 2023, "new"),
    ]
    assert collect_sorted_rows(table.read()) == expected
    assert not any(
        folder.endswith("year=2022") for folder in table.superseded_folders()
    )


def test_upsert_first_per_key_rewrites_only_when_existing_row_is_replaced(table, rows):
    upsert_first_per_key(
        table, rows((1, 2023, "c"), (2, 2023, "z"), (2, 2023, "y")), KEY, ["value"]
    )
    assert collect_sorted_rows(table.read()) == [*STORED, (2, 2023, "y")]
    assert table.superseded_folders() == []

    upsert_first_per_key(table, rows((2, 2023, "x")), KEY, ["value"])
    assert collect_sorted_rows(table.read()) == [*STORED, (2, 2023, "x")]
