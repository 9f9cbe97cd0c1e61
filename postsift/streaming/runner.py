"""Run a streaming query to the end of its currently available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A micro-batch takes files up to this size, one file at least, so that a backlog is worked off in steps.
TRIGGER_BYTES = 1 << 30


def table_stream(spark: SparkSession, data_dir: str, pattern: str, schema: str | StructType | None = None) -> DataFrame:
    """The Parquet tables of ``data_dir`` that match ``pattern`` as a stream; a table is one file or a folder of files.

    Files are taken in order of their modification time. Without a ``schema``, it is read from the files there are.
    """
    # A stream takes a single file only from a path with a pattern; braces make one of a plain name.
    path = f"{data_dir}/{{{pattern}}}"
    return (spark.readStream.schema(schema or spark.read.parquet(path).schema)
            .option("maxBytesPerTrigger", TRIGGER_BYTES).parquet(path))


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark) -> None:
    """Use the RocksDB state store unless the session chose a provider.

    It keeps large state on local disk with incremental checkpoints instead of
    in executor memory. A query records its provider in its checkpoint, so a
    restarted query keeps the one it started with.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_available(writer_df: DataFrame, checkpoint: str, foreach_batch=None, sink_path: str | None = None,
                  output_mode: str = "append", partition_by: list[str] | None = None,
                  processing_time: str | None = None, stateful: bool = False):
    """Start a stream with ``availableNow`` (or a processing-time trigger) and wait for it.

    ``availableNow`` processes all input present at start in bounded
    micro-batches and then stops, which is how a scheduled job or a test drives
    a stream; a long-running service passes ``processing_time`` instead.
    """
    if stateful:
        prefer_rocksdb_state(writer_df.sparkSession)
    w = writer_df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    if foreach_batch is not None:
        q = w.foreachBatch(foreach_batch).start()
    else:
        if partition_by:
            w = w.partitionBy(*partition_by)
        q = w.format("parquet").start(sink_path)
    if processing_time is None:
        q.awaitTermination()
    return q


def stop_gracefully(query, poll_seconds: float = 0.5, timeout_seconds: float = 600.0) -> None:
    """Stop a running stream between micro-batches, never in the middle of one.

    The next start from the same checkpoint resumes exactly after the last
    committed micro-batch.
    """
    import time

    deadline = time.monotonic() + timeout_seconds
    while query.isActive and query.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(poll_seconds)
    query.stop()
