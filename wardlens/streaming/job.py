"""Base classes for streaming jobs, with a root directory for checkpoints and tables, and exactly-once batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlens.rules import ORIGINAL, StudyRules
from wardlens.sinks.batches import KeyedTable

# State is never evicted, so keep it off the JVM heap and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Stored readings take only a few bytes each, so the default split size would put ten million rows in one task.
SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session, while a query copies its config or a batch runs."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``. Restarting with the same root resumes it.

    On restart, Spark replays the last batch with the same ID and rows. Each table skips batches it has already
    committed, and the result is written last, so no rows are lost or duplicated regardless of where the job stopped.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: StudyRules = ORIGINAL
    ) -> None:
        self.spark = spark
        self.root = root
        self.rules = rules

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows are passed to :meth:`apply_batch`."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``). If unset, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        with _apply_default_settings(self.spark, STATE_SETTINGS | SCAN_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self.root}/progress")
                .trigger(**trigger)
                .start()
            )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with _apply_default_settings(self.spark, SCAN_SETTINGS):
            self.apply_batch(batch_df, batch_id)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()


class UpsertJob(StreamJob):
    """A job that upserts into ``result`` on ``keys``. By default, it writes the output of a streaming aggregation."""

    keys: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, root: str, rules: StudyRules = ORIGINAL
    ) -> None:
        super().__init__(spark, root, rules)
        self.result = KeyedTable(spark, f"{root}/result", self.keys)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.result.last_batch:
            # Consume the replayed batch anyway: Spark commits aggregation state only when the output is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.result.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.result.read().drop("batch_id")
