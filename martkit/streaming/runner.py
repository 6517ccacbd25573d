"""Read source tables as streams, and run streaming queries over all available data."""

import threading
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from martkit.operators.frames import literal_rows
from martkit.session import using_settings
from martkit.sources.files import Location
from martkit.sources.schemas import SCHEMAS
from martkit.sources.tables import StoredTable

BatchSink = Callable[[DataFrame, int], None]

FILES_PER_BATCH = 10_000

# Late rows must never be dropped, so state grows with the number of keys and must stay off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up every new file, however old its modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read `<name>.parquet` as a stream, whether it is a single file or a directory."""
    folder = Location(spark, str(source_dir))
    filename = f"{name}.parquet"
    # The file source requires a directory or a glob, so a single file is passed as a glob.
    source = folder / (
        filename if (folder / filename).is_folder() else f"{{{filename}}}"
    )
    return (
        file_stream(spark, files_per_batch).schema(SCHEMAS[name]).parquet(source.path)
    )


def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> AbstractContextManager:
    """Return a context manager that temporarily applies any settings the session hasn't set."""
    missing_settings = {
        name: v for name, v in settings.items() if not spark.conf.get(name, None)
    }
    return using_settings(spark, missing_settings)


def run_available_now(writer: DataStreamWriter, checkpoint: Location) -> None:
    """Process all data that has arrived since the checkpoint in micro-batches, then stop."""
    spark = checkpoint.spark
    parallelism = str(spark.sparkContext.defaultParallelism)
    state_settings = dict(ROCKSDB_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        state_settings["spark.sql.shuffle.partitions"] = (
            parallelism  # one state store per partition
        )
    writer = writer.option("checkpointLocation", checkpoint.path).trigger(
        availableNow=True
    )
    # By default Spark starts a task for every file of a batch, just to read its size.
    with _with_default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        with _query_start_lock, _with_default_settings(
            spark, state_settings
        ):  # a query copies these when it starts
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def run_stream_to_table(
    stream: DataFrame, output_mode: str, sink: BatchSink, table: StoredTable
) -> DataFrame:
    """Write `stream` to `sink`, which maintains `table`, and return that table's rows.

    The checkpoint is stored in the table's directory, so the two can't be separated by accident.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink)
    run_available_now(writer, table.location / "_checkpoint")
    if not table.exists():  # no file has arrived yet
        sink(literal_rows(stream.sparkSession, [], stream.schema), -1)
    return table.read()


def make_upsert_sink(table: StoredTable, *key: str) -> BatchSink:
    """Return an update-mode upsert sink. Rows hold current values, so replays are idempotent."""
    return lambda batch, batch_id: table.upsert(
        batch, key, properties={"batch": batch_id}
    )


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed. Spark may replay the last batch on restart."""
    return table.properties().get("batch", batch_id - 1) < batch_id


def with_cached_batch(sink: BatchSink) -> BatchSink:
    """Cache each batch so state is updated once, even if `sink` reads it repeatedly or never."""

    def cached_sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist().count()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return cached_sink
