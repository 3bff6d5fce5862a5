"""Spark execution helpers: Arrow kernels on bounded slices and checkpoints with shuffle cleanup."""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmart.llm.arrays import bounded_slices
from civicmart.operators.frames import with_column_evaluated_once
from civicmart.runtime.scratch import checkpoint
from civicmart.runtime.session import limit_arrow_batch_size

# Input size limit per kernel call, since kernels allocate several arrays with an entry per byte.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitise_text(name: str) -> Column:
    """Prepare a text column for kernels: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def with_kernel_columns(
    df: DataFrame, source: Column, schema: str, kernel: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``kernel`` to a text or list column.

    Only ``source`` is sent to Python, and only once, regardless of downstream filters. Each task
    has its own copy of the kernel, so the kernel can safely keep a cache.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            for batch_slice in bounded_slices(length_fn(batch).to_numpy(), SLICE_BYTES):
                yield _record_batch(
                    kernel(batch[batch_slice]), arrow_schema
                ).to_struct_array()
            _release_memory()

    limit_arrow_batch_size(df.sparkSession)
    temp_column = temp_column_name()
    result_df = with_column_evaluated_once(df, temp_column, compute(source))
    return result_df.withColumns(
        {field: F.col(temp_column)[field] for field in spark_schema.names}
    ).drop(temp_column)


def map_batches(
    df: DataFrame,
    schema: str,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields the columns of ``schema`` as arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_record_batch(columns, arrow_schema) for columns in kernel(batches))
        _release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(compute, schema)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage and let Spark delete upstream shuffle files.

    A multi-step job then needs disk space only for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # Spark reads this setting when a DataFrame is created, so create a new one with select.
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def hash_sample(df: DataFrame, key_column: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct keys, one row per key, independently of partitioning.

    A plain top-n would collect n rows from every partition in one place. Instead, the row count
    sets a sampling rate first, so only about twice the sample size passes the scan filter.
    """
    candidates_df = df.where(
        F.pmod(F.xxhash64(key_column), F.lit(df.count() + 1)) <= 2 * size
    )
    return (
        candidates_df.dropDuplicates([key_column])
        .sort(F.xxhash64(key_column), key_column)
        .limit(size)
    )


def _record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _release_memory() -> None:
    """Release unused Arrow memory, as reused workers would otherwise keep their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
