"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faunalake.scratch import new_scratch_path, short_lived_stages
from faunalake.sources.tables import MAX_BYTES_PER_TRIGGER, stream_table
from faunalake.streaming.tables import ResponseLedger

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Streams tables from `data_dir` and writes its checkpoint and tables under `output`.

    Restarting with the same `output` resumes from the checkpoint. No job sets a watermark, because
    rows can arrive days late and must still be processed. Replays are idempotent: each micro-batch
    uses its batch ID as the version it writes, and reads tables as of just before that version.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        max_bytes_per_batch: int = MAX_BYTES_PER_TRIGGER,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output = output or new_scratch_path(spark, "stream")
        self.max_bytes_per_batch = max_bytes_per_batch

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose new or updated rows are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has committed so far."""

    def source(self, table: str) -> DataFrame:
        """Read a table from `data_dir` as a stream."""
        return stream_table(self.spark, self.data_dir, table, self.max_bytes_per_batch)

    def new_responses(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate responses within the micro-batch and against this job's earlier batches."""
        return ResponseLedger(self.spark, f"{self.output}/seen").admit(
            batch_df, batch_id
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as `processingTime="1 minute"`.

        Uses RocksDB so that state can exceed the heap, unless the session configures a state store.
        """
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .foreachBatch(short_lived_stages()(self.apply))
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
        )
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return `result()`."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
