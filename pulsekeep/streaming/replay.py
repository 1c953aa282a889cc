"""Replay historical data through a streaming job to backfill its datasets or test checkpoint recovery."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsekeep.operators.batches import arrival_batches
from pulsekeep.runtime import run_concurrently, new_work_folder
from pulsekeep.streaming.schedule import Schedule

DEFAULT_NUM_BATCHES = 3


def replay(
    start_job: Callable[..., StreamingQuery],
    *dfs: DataFrame,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream all rows of each DataFrame, unchanged, through ``start_job(*streams, schedule)``.

    Each DataFrame's first column, ``seq`` or ``id``, defines its arrival order, and batches are consecutive
    ranges of that column. The job stops after each batch and resumes from its checkpoint,
    so it never reads a partially written batch.
    """
    spark = dfs[0].sparkSession
    work_dir = new_work_folder(spark, "replay")
    input_dirs = [f"{work_dir}/inbox-{index}" for index in range(len(dfs))]
    batches_by_source = run_concurrently(
        spark, *[partial(arrival_batches, df, num_batches) for df in dfs]
    )
    for batch_dfs in zip(*batches_by_source):
        writes = [
            partial(df.write.mode("append").parquet, path)
            for df, path in zip(batch_dfs, input_dirs)
        ]
        run_concurrently(spark, *writes)
        streams = [
            spark.readStream.schema(df.schema).parquet(path)
            for df, path in zip(dfs, input_dirs)
        ]
        start_job(
            *streams, Schedule(f"{work_dir}/checkpoint", interval=None)
        ).awaitTermination()
