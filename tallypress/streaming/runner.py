"""Run a streaming query over all available data. Rerunning with the same directory resumes from the checkpoint."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallypress.storage.scratch import step_scratch
from tallypress.storage.tables import KeyedTable

# State is never evicted by a watermark, so use RocksDB to keep it on disk rather than in executor memory.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a query starts, without overriding existing session config."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def process_available_batches(
    stream_df: DataFrame, base_dir: str, batch_handler: Callable[[DataFrame, int], None]
) -> None:
    """Process all available data, calling ``batch_handler`` with each micro-batch and its batch ID.

    The checkpoint is stored in ``<base_dir>/progress``. The last batch may be replayed after a restart.
    Intermediate tables are cleaned up after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with step_scratch():
            batch_handler(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _apply_state_store_defaults(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{base_dir}/progress")
    query.awaitTermination()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, key_columns: Sequence[str], base_dir: str, table_name: str
) -> DataFrame:
    """Upsert a streaming aggregate into the table ``<base_dir>/<table_name>`` and return the table's contents.

    Each micro-batch writes only the groups it updated.
    """
    table = KeyedTable(
        aggregate_df.sparkSession,
        f"{base_dir}/{table_name}",
        aggregate_df.schema,
        key_columns,
    )
    process_available_batches(aggregate_df, base_dir, table.upsert)
    return table.read()
