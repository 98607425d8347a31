"""Readers for station status responses in a landing folder, with one JSON document per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_status_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as a snapshot. ``ts`` is the file modification time, so it is stable across loads."""
    return _as_snapshots(spark.read.text(folder, wholetext=True))


def stream_status_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as snapshots as they arrive, with the same columns as ``read_status_files``."""
    return _as_snapshots(spark.readStream.text(folder, wholetext=True))


def _as_snapshots(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("_metadata.file_modification_time").alias("ts"),
        F.col("value").alias("json_doc"),
    )
