"""Base class for streaming jobs: checkpointing, state store config and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from poolspeed.sources.output import Output

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint are stored under ``output``.

    On restart, Spark replays the unfinished micro-batch with the same ID, and each table skips a
    batch it has already committed. No job sets a watermark, because late data must not be dropped.
    """

    output_mode = "append"
    # Disable only for stateless plans whose batches are cheaper to re-read than to cache.
    caches_batches = True

    def __init__(self, spark: SparkSession, output: str):
        self.output = Output(spark, output)

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming transformation, which may be stateful."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one non-empty micro-batch of ``plan``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query in the background.

        ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query processes all
        available data and stops.

        ``state_partitions`` cannot change after the first start, so size it for future growth. It
        defaults to the session's shuffle partitions if set, otherwise to the number of cores.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _default_stream_settings(self.output.spark, state_partitions):
            return writer.foreachBatch(self._on_batch).start(
                checkpointLocation=f"{self.output.location}/checkpoint"
            )

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process everything that has arrived since the last run, then return the result."""
        with _default_stream_settings(self.output.spark, state_partitions):
            self.start(*streams).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.caches_batches:
            if not batch_df.isEmpty():
                self.store(batch_df, batch_id)
            return
        # count() runs the stateful operators to completion, which Spark requires even for a batch
        # that is already committed. Caching avoids recomputing them for each output table.
        batch_df.persist()
        try:
            if batch_df.count():
                self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()


@contextmanager
def _default_stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply streaming defaults for configs that the session has not set."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # State never expires, so keep it on disk in RocksDB and use changelog checkpointing.
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        _SHUFFLE_PARTITIONS_CONF_KEY: num_cores,
        # Otherwise file listing launches a separate task for every small file in a batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
    }
    original_conf = {name: spark.conf.get(name, None) for name in defaults}
    overrides = {
        name: value for name, value in defaults.items() if original_conf[name] is None
    }
    if state_partitions is not None:
        overrides[_SHUFFLE_PARTITIONS_CONF_KEY] = str(state_partitions)
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])
