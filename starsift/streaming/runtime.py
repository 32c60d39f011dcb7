"""Utilities for reading file streams and running streaming queries with exactly-once writes."""

import math
import posixpath
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from starsift.schemas import Schema, ddl, require_columns
from starsift.sources.scratch import scratch_path
from starsift.sources.stored_table import StoredTable
from starsift.sources.tables import file_stream

# State without a watermark outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_starting = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming job.

    If ``every`` is set, e.g. to "1 minute", the job keeps triggering at that interval. Otherwise it
    processes the available data and stops; restarting with the same ``checkpoint`` picks up any
    new data.

    ``partitions`` sets the number of state store partitions, unless the session sets its own number
    of shuffle partitions. Spark fixes that number when the query first starts.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def update_table(
        self,
        stream: DataFrame,
        table: StoredTable,
        write_batch: Callable[[DataFrame, str], object],
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_df, batch_label)`` for each micro-batch.

        The callback must write to ``table`` last. Spark retries a batch if the query stopped before
        committing it. The retry has the same label, and stored tables commit each label only once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_label = f"{query_id}.{batch_id}"
            if table.has(batch_label):
                # The batch must still be consumed so that the query's state store is updated.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_label)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                f"{self.checkpoint}/{posixpath.basename(table.path)}",
            )
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with _temporary_conf_defaults(
            stream.sparkSession, _STATE_SETTINGS | shuffle_conf
        ):
            return writer.start()


def read_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    return file_stream(spark, files_per_batch).schema(ddl(schema)).parquet(folder)


def replay(
    spark: SparkSession, path: str, schema: Schema, batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``batches`` micro-batches to backfill a job.

    If the table has too few files, its rows are first copied unchanged into smaller files.
    """
    source_df = require_columns(spark.read.parquet(path), schema)
    num_files = len(source_df.inputFiles())
    if num_files < max(batches, 2):
        path = scratch_path(spark, "replayed")
        rows_per_file = max(1, math.ceil(source_df.count() / batches))
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(spark.read.schema(source_df.schema).parquet(path).inputFiles())
    return read_stream(spark, path, schema, max(1, num_files // batches))


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], min_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``keys``, emitting each key in its first batch however late duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation merges
    them within each task first, and a group is new if all its rows have the same batch timestamp.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
            *(F.min(name).alias(name) for name in min_columns),
        )
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that the session has not set.

    A query copies the session config when it starts, so the config can be restored right after.
    """
    with _starting:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
