"""Feed landing folders read as file streams."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def feed_stream(
    spark: SparkSession, folder: str, schema: StructType | None = None, max_files_per_trigger: int = 64
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``.

    A file stream needs a fixed schema; without one it is taken from the files already in
    the folder (footers only). ``file_tdate=`` subfolders fill the ``file_tdate`` column.
    ``max_files_per_trigger`` bounds the work of one micro-batch.
    """
    schema = schema or spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def feed_streams(
    spark: SparkSession, landing: dict[str, str], feeds: tuple[str, ...], schemas: dict[str, StructType] | None, max_files_per_trigger: int
) -> dict[str, DataFrame]:
    """The streams of ``feeds`` from their landing folders. Known ``schemas`` save a look at all files."""
    return {f: feed_stream(spark, landing[f], (schemas or {}).get(f), max_files_per_trigger) for f in feeds}


def lists_in_few_tasks(job: Callable) -> Callable:
    """Decorate a job of ``(spark, ...)`` so that folders are listed with one task per core.

    Spark otherwise starts a task for each daily folder, several times per stream, and for each file of a
    micro-batch. The session's own setting is back in place when the job ends.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(setting)
        spark.conf.set(setting, min(int(before), spark.sparkContext.defaultParallelism))
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(setting, before)

    return run


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    """Drain what has landed and stop (``available_now``), or poll every ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
