"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed body, evaluating it only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row DataFrame with no columns, for selecting literals.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    return spark.range(1, numPartitions=1).select()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
