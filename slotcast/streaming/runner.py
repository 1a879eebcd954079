"""Helpers for running streaming queries with the available-now trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slotcast.session import default_settings, full_width
from slotcast.sources.storage import scratch_scope
from slotcast.sources.upsert_table import UpsertTable

# Without a watermark, state grows with the number of keys. RocksDB stores it on disk rather than on the heap,
# and changelog checkpointing uploads only each micro-batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str
) -> None:
    """Process all available data, checkpointing progress and state under `job_dir`."""
    with default_settings(spark, _STATE_STORE_CONFIG), full_width(spark):
        query = (
            writer.option("checkpointLocation", f"{job_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    agg_df: DataFrame,
    key: Sequence[str],
    table_path: str,
    after_batch: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Upsert each micro-batch's updated rows into the table at `table_path` and return that table.

    The rows hold full aggregate values rather than increments, so replaying a batch after a restart is idempotent.
    `after_batch` is called with the full table after every upsert and must also be idempotent.
    """
    spark = agg_df.sparkSession
    table = UpsertTable(spark, table_path, agg_df.schema, key)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)
        if after_batch:
            with scratch_scope(spark):
                after_batch(table.read())

    run_available_now(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table_path,
    )
    return table.read()
