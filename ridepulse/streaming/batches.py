"""Running a streaming transform into several sinks, once per micro-batch.

Each trigger hands the new rows (or, for stateful queries, the newly final
rows) to a batch transform and writes the result to every sink in turn.
Sinks are keyed writers that take the micro-batch id, so a micro-batch that
is retried after a failure rewrites the same keys and changes nothing. The
checkpoint folder records offsets and state, so a restarted query resumes
where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchSink = Callable[[DataFrame, int], None]
BatchTransform = Callable[[DataFrame, int], DataFrame]

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
"""Keeps what a query remembers on the executors' disks, and a join's in one store a partition instead of four."""


@contextmanager
def meanwhile(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for queries started meanwhile; afterwards the session has its own again."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for queries started meanwhile; if the session has one of them already, it keeps all its own."""
    with meanwhile(spark, {} if any(spark.conf.get(name, None) is not None for name in settings) else settings):
        yield


def with_lateness(df: DataFrame, time_col: str = "timestamp", delay: str = "5 seconds") -> DataFrame:
    """Declare how late a record may arrive: an event-time watermark of ``delay`` on ``time_col``.

    Stateful operators downstream (windowed aggregations, stream-stream
    joins, de-duplication) use it to drop records that come after their
    window or join partners were finalised, and to evict state.
    """
    return df.withWatermark(time_col, delay)


def write_batches(
    stream: DataFrame,
    sinks: Sequence[BatchSink],
    checkpoint: str,
    *,
    transform: BatchTransform | None = None,
    trigger: str = "30 seconds",
    available_now: bool = False,
    output_mode: str = "append",
    query_name: str | None = None,
    idle_batches: bool = True,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start a query that, per micro-batch, applies ``transform`` and writes to every sink.

    With several sinks the transformed batch is persisted once, so it is
    computed once and every sink sees the same rows. ``available_now``
    processes what is available and stops (for backfills and replays);
    otherwise the query runs on a processing-time ``trigger``.

    Windows are closed by a batch without records that follows the last one.
    Streams that give their rows at once need none: without ``idle_batches``,
    old state is cleared with the next records. ``state_on_disk`` is for joins,
    whose state can outgrow memory; small state is faster in memory.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        many = len(sinks) > 1
        if many:
            out = out.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for sink in sinks:
                sink(out, batch_id)
        finally:
            if many:
                out.unpersist()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(run_batch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    idle = {} if idle_batches else {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with unless_set(stream.sparkSession, STATE_ON_DISK if state_on_disk else {}), unless_set(stream.sparkSession, idle):
        return writer.start()
