"""Setting hot keys apart, so that only their rows pay for a plan that spreads a key over tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.logic import all_not_null
from civicmart.operators.joins import join_lookup
from civicmart.runtime.session import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 16
# A bucket is crowded if it holds more than this part of an average shuffle partition's rows.
_HOT_BUCKET_THRESHOLD = 0.25


def split_hot_keys(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of keys that are small beside a shuffle partition, and those of all other keys.

    Rows are counted by hash bucket, because counting by key would shuffle about as many rows as
    there are. So the second part also has the keys that share a bucket with a hot one. The count
    and each part read the rows anew; checkpoint them first if they are costly.
    """
    partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*key), F.lit(partitions * _BUCKETS_PER_PARTITION))
    sizes = rows.groupBy(bucket.alias("bucket")).count()
    limit = sizes.select(F.sum("count") / partitions * _HOT_BUCKET_THRESHOLD).scalar()
    is_hot = bucket.isin(
        [row.bucket for row in sizes.filter(F.col("count") > limit).collect()]
    )
    return rows.filter(~is_hot), rows.filter(is_hot)


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Give each row the named aggregates over its key's rows. Rows with a null key are left out.

    A window does this in one shuffle, but holds a key in one task. So hot keys are aggregated
    before their shuffle instead, and get the result by a ``lookup``, which can be split.
    """
    ordinary, hot = split_hot_keys(rows.filter(all_not_null(*key)), key)
    of_key = Window.partitionBy(*key)
    whole = ordinary.withColumns(
        {name: value.over(of_key) for name, value in aggregates.items()}
    )
    summary = hot.groupBy(*key).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return whole.unionByName(join_lookup(hot, summary, key, "inner"))
