"""Read the corpus tables (``documents``, ``labels`` and ``embeddings``), stored as Parquet in one directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from pulsekeep.runtime import repartition_for_parsing
from pulsekeep.sources.files import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").pattern)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for compute-heavy processing, repartitioning a single small file across the cores."""
    docs = read_table(spark, data_dir, "documents")
    location = Folder(spark, data_dir) / "documents.parquet"
    return (
        repartition_for_parsing(docs, location.size(), "doc_id")
        if location.is_file()
        else docs
    )


def is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
