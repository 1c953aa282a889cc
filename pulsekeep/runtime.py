"""Spark session utilities: shared working directories, lineage truncation and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pulsekeep.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Below this many bytes per core, files have too few row groups to use every core.
BYTES_TO_FILL_A_CORE = 16 << 20
# Minimum compressed size of payload bodies that justifies a separate task.
BODY_BYTES_PER_TASK = 128 << 10

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes queries slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets micro-batches and restarted streams reuse previously generated code from the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

Result = TypeVar("Result")

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def create_session(name: str = "pulsekeep") -> SparkSession:
    """Return the active session or create one. Master, memory and partition settings come from spark-submit."""
    builder = SparkSession.builder.appName(name).config(map=SESSION_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulsekeep-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the current :func:`job_folder`, falling back to the shared directory."""
    return f"{_job_folder.get() or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def job_folder(spark: SparkSession, keep: bool = False) -> Iterator[str]:
    """Yield a new directory for a job's intermediate tables, and delete it on exit unless ``keep`` is set.

    Results that depend on intermediate tables must be written or collected before the context exits.
    """
    persistent_context = nullcontext(Folder(spark, new_work_folder(spark, "job")))
    with (
        persistent_context
        if keep
        else Folder(spark, shared_folder(spark)).scratch("job")
    ) as folder:
        token = _job_folder.set(folder.path)
        try:
            yield folder.path
        finally:
            _job_folder.reset(token)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory, where it survives executor loss.

    Unlike ``checkpoint()``, Parquet supports column pruning and gives Spark accurate size statistics. A
    checkpoint inherits its source plan's size estimate, which grows without bound in iterative joins.
    """
    path = new_work_folder(rows.sparkSession, "step")
    rows.write.partitionBy(list(partition_by)).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def repartition_for_parsing(
    rows: DataFrame, size_bytes: int, key: str | None = None
) -> DataFrame:
    """Repartition a small input across cores by ``key`` or its first column, since parsing costs more than reading."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // BODY_BYTES_PER_TASK)
    is_small = size_bytes < num_cores * BYTES_TO_FILL_A_CORE
    return (
        rows.repartition(num_partitions, key or rows.columns[0])
        if is_small and num_partitions > 1
        else rows
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while several sinks read it. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
