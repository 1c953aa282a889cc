"""Trigger and checkpoint configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.functions.json_text import allow_duplicate_keys
from pulsekeep.runtime import job_folder

DEFAULT_INTERVAL = "5 minutes"


def tick_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one ``tick`` per trigger, so that a job runs even without new input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .load(rowsPerBatch=1)
        .select(col("value").alias("tick"))
    )


@dataclass(frozen=True)
class Schedule:
    """A streaming job's checkpoint location and trigger interval.

    Without an interval, the job processes all available data and then stops. Micro-batches never overlap.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID.

        A micro-batch replayed after a failure has the same rows and the same ID, which tables use
        to make writes idempotent. Batch IDs are unique across checkpoint locations.
        Intermediate tables are removed at the end of each micro-batch.
        """
        # The query runs on a cloned session, and handlers use both the original and the clone.
        allow_duplicate_keys(stream.sparkSession)

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "micro-batches cannot be named without PySpark's pinned threads"
                )
            with job_folder(batch_df.sparkSession):
                batch_handler(batch_df, f"{query_id}-{epoch_id}")

        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
