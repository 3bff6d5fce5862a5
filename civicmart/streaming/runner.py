"""Run streaming queries that write to warehouse tables.

Spark checkpoints a stream's offsets and aggregation state, and may replay the last micro-batch
after a restart. Every sink here upserts whole rows by key, so replays are idempotent.
No stream uses a watermark, because late data must always be counted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from civicmart.operators.frames import create_empty_df
from civicmart.runtime.scratch import checkpoint
from civicmart.runtime.session import is_local
from civicmart.storage.warehouse import Warehouse

# State grows with the number of keys, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = Lock()


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch id.

    Resumes from the checkpoint and returns once all available input is processed. With an
    ``interval``, such as ``"5 minutes"``, it polls for new input until the query is stopped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in the stream's own session. The union moves the batch to the caller's
        # session, where its many small state partitions are coalesced before being written.
        df = create_empty_df(warehouse.spark, batch_df.schema).union(batch_df)
        process_batch(checkpoint(df.hint("rebalance")), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.path(f"streams/{name}"))
        .trigger(**trigger)
    )
    with _stream_defaults(warehouse.spark):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset keys while a starting query copies the session conf."""
    defaults = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # AQE doesn't coalesce streaming partitions, and each one opens a state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
