"""Exactly-once streaming sinks and query lifecycle helpers."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barlake.sources.commits import StreamBatch
from barlake.sources.versioned import VersionedTable
from barlake.workspace import is_local, short_lived_checkpoints

BatchHandler = Callable[[DataFrame, StreamBatch], object]

# State grows with the number of symbols, so keep it on disk unless the session is configured otherwise.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count for progress reports costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_table_sink(
    df: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table."""
    return _start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        checkpoint,
        interval,
    )


def start_versioned_sink(
    df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
    before_append: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Append a stream to a versioned table, committing one version per non-empty batch.

    `before_append` runs at the start of each batch, so it can modify the table without conflicting with the stream.
    """

    def append_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        if before_append:
            before_append()
        if table.has_batch(batch):
            # Streaming state only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch)

    return start_foreach_batch(df, append_batch, checkpoint, interval)


def start_foreach_batch(
    df: DataFrame, handler: BatchHandler, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Pass each micro-batch to `handler`. A batch replayed after a restart has the same `StreamBatch`.

    Checkpoints that the handler creates with `materialize` are deleted when it returns.
    """
    sc = df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # For the lifetime of a checkpoint, the query ID is stable and batch IDs increase monotonically.
        batch = StreamBatch(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
        with short_lived_checkpoints():
            handler(batch_df, batch)

    return _start_query(
        df.sparkSession,
        df.writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the queries as a list, stopping all of them on exit or if one fails to start."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(query.stop)
            started.append(query)
        yield started


def process_all_available(queries: Iterable[StreamingQuery]) -> None:
    """Block until a chain of running queries, ordered upstream to downstream, has processed all available input."""
    for query in queries:
        # A source poll that was already in flight can make the first call return early, but not the second.
        query.processAllAvailable()
        query.processAllAvailable()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Spark cannot coalesce state partitions, and in local mode the default 200 would only add files to every batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config on start, so the original config can be restored immediately.
    with ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        return writer.option("checkpointLocation", checkpoint).start()
