"""Tests that compare skew-aware operators with plain Python on groups large enough to be split."""

from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicmart.operators.joins import join_lookup, join_as_of
from civicmart.operators.picking import get_first_per_key, get_last_per_key
from civicmart.operators.ranking import (
    RANGE_BUCKET,
    average_rank,
    value_counts,
    with_range_buckets,
)
from civicmart.operators.skew import split_hot_keys, with_group_aggregates
from civicmart.operators.versions import build_value_versions
from tests.comparing import collect_sorted_rows


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 23,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_join_lookup_matches_null_keys_only_when_enabled(spark):
    df = table(spark, key=[1, None, 3])
    lookup_df = table(spark, key=[1, None], label=["one", "none"])
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
        (3, None),
    ]
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"], match_nulls=True))[
        0
    ] == (None, "none")


def test_join_as_of_never_matches_future_periods(spark):
    df = table(spark, key=[1, 1, 1, 1, 2], wave=[2015, 2016, 2020, 2030, 2020])
    history_df = table(spark, key=[1, 1, 1], period=[2016, 2019, 2021])
    joined_df = join_as_of(df, history_df, "key", year="wave", period="period")
    assert [period for *_, period in collect_sorted_rows(joined_df)] == [
        None,
        2016,
        2019,
        2021,
        None,
    ]


def test_join_as_of_with_explicit_years_preserves_matches(spark):
    df = table(
        spark, key=[1, 1, 1, 1, 2, None], wave=[2010, 2016, 2020, None, 2020, 2020]
    )
    history_df = table(
        spark,
        key=[1, 1, 1, 1, 1, 1, 1, 2, None],
        period=[None, 2015, 2016, 2017, 2018, 2018, 2021, 1990, 2019],
    )
    years = [2010, 2016, 2020]
    joined_df = join_as_of(
        df, history_df, "key", year="wave", period="period", years=years
    )
    assert [period for *_, period in collect_sorted_rows(joined_df)] == [
        None,
        None,
        None,
        2016,
        2018,
        1990,
    ]


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = table(spark, value=[None, "b", "c"], key=[1, 1, 1], place=[1, 2, 3])
    assert collect_sorted_rows(get_first_per_key(df, ["key"], ["place"])) == [
        (None, 1, 1)
    ]
    assert collect_sorted_rows(get_last_per_key(df, ["key"], ["place"])) == [
        ("c", 1, 3)
    ]


def test_range_buckets_split_single_hot_key_evenly(spark, many_slices):
    df = spark.range(5_000).withColumn("key", F.lit("hot"))
    bucket_sizes = [
        size
        for _, size in collect_sorted_rows(
            with_range_buckets(df, ["key"], "id").groupBy(RANGE_BUCKET).count()
        )
    ]
    assert sum(bucket_sizes) == 5_000
    assert max(bucket_sizes) < 500


def test_ranks_are_exact_across_range_buckets(spark, many_slices):
    rng = Random(1)
    keys = rng.choices(["hot", "hot", "hot", "cold", None], k=900)
    values = [rng.choice([50, rng.randrange(200)]) for _ in keys]
    counts_df = value_counts(table(spark, key=keys, value=values), ["key"], "value")
    ranked_rows = counts_df.withColumn("rank", average_rank("count")).collect()

    assert len(ranked_rows) == len(set(zip(keys, values, strict=True)))
    for row in ranked_rows:
        group_values = sorted(
            value for key, value in zip(keys, values, strict=True) if key == row.key
        )
        positions = [
            position
            for position, value in enumerate(group_values, start=1)
            if value == row.value
        ]
        assert (row.count_below, row.count_total) == (
            positions[0] - 1,
            len(group_values),
        )
        assert row.rank == sum(positions) / len(positions)


def test_versions_are_merged_across_bucket_boundaries(spark, many_slices):
    rng = Random(2)
    series = {
        "hot": [
            value for value in rng.choices([1, 2, 3], k=25) for _ in range(value**4)
        ],
        "steady": [7] * 150,
        "restless": [1, 2] * 60,
        "single": [5],
    }
    observations = [
        (key, *observation)
        for key, values in series.items()
        for observation in enumerate(values)
    ]
    expected = []
    for key, values in series.items():
        version_starts = [
            next(run)
            for _, run in groupby(
                enumerate(values), key=lambda observation: observation[1]
            )
        ]
        padded_starts = [(None, None), *version_starts, (None, None)]
        expected += [
            (
                key,
                version,
                value,
                padded_starts[version - 1][1],
                time,
                padded_starts[version + 1][0],
            )
            for version, (time, value) in enumerate(version_starts, start=1)
        ]

    df = spark.createDataFrame(observations, "key string, time int, value int")
    assert collect_sorted_rows(
        build_value_versions(df, ["key"], "time", "value")
    ) == sorted(expected)


@pytest.mark.parametrize("other_keys", [0, 5_000], ids=["hot", "ordinary"])
def test_versions_handle_ties_duplicates_and_null_keys(spark, many_slices, other_keys):
    observations = [
        (None, 4, 0),
        (1, 9, 1),
        (1, 5, 2),
        (2, 5, 3),
        (3, 6, 4),
        (3, 6, 4),
        (4, 5, None),
    ]
    df = spark.createDataFrame(
        [(key, *observation) for key in (-1, None) for observation in observations],
        "key bigint, time int, value int, place int",
    )
    other_keys_df = spark.range(other_keys).selectExpr("id", "1", "1", "1")
    versions_df = build_value_versions(
        df.union(other_keys_df), ["key"], "time", "value", ["place"]
    )
    assert collect_sorted_rows(versions_df) == [
        (-1, 1, 4, None, None, 1),
        (-1, 2, 5, 4, 1, 3),
        (-1, 3, 6, 5, 3, 4),
        (-1, 4, 5, 6, 4, None),
        *((key, 1, 1, None, 1, None) for key in range(other_keys)),
    ]


def test_empty_input_returns_no_versions(spark):
    df = spark.createDataFrame([], "key string, time int, value int")
    assert collect_sorted_rows(build_value_versions(df, ["key"], "time", "value")) == []


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_split_hot_keys_isolates_all_hot_rows_without_data_loss(
    spark, many_slices, hot_key
):
    df = spark.range(50_000).selectExpr(f"if(id % 5 = 0, {hot_key}, id) AS key", "id")
    regular_ids, hot_ids = (
        split_df.toPandas().id.tolist() for split_df in split_hot_keys(df, ["key"])
    )
    assert sorted(regular_ids + hot_ids) == list(range(50_000))
    assert set(hot_ids) >= set(range(0, 50_000, 5))
    assert len(hot_ids) < 10_500


def test_group_aggregates_cover_hot_and_regular_keys_and_drop_null_keys(
    spark, many_slices
):
    keys = [0] * 500 + [None] * 3 + [*range(1, 1_001)] * 2
    df = table(spark, key=keys, value=range(len(keys)))
    result_df = with_group_aggregates(
        df, ["key"], {"rows": F.count("*"), "least": F.min("value")}
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, value, keys.count(key), keys.index(key))
        for value, key in enumerate(keys)
        if key is not None
    )
