"""Days whose figures must be restated because feed rows came too late, while the feeds stream in.

Exports deliver some rows again and again. Each micro-batch stores the file day of every row beside a
128-bit digest of the row, without a shuffle; a digest's earliest file day over all batches is when
the row first came. A replayed batch overwrites its own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrisk.functions import day_from_yyyymmdd
from fundrisk.plans.incremental import read_stored
from fundrisk.session import job_dir
from fundrisk.sources.tables import FEEDS, typed_day
from fundrisk.streaming.sources import feed_streams, lists_in_few_tasks, with_trigger


def row_digest(rows: DataFrame, without: str) -> list[Column]:
    """Two hashes that agree for rows with the same values in all columns but ``without``; nulls and NaNs are equal."""
    values = []
    for field in rows.schema.fields:
        if field.name != without:
            value = F.col(f"`{field.name}`")
            # A hash skips nulls, so each value is told apart by whether it is there. Adding 0 makes -0.0 into 0.0.
            values += [value.isNull(), value + F.lit(0.0) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else value]
    return [F.xxhash64(*values).alias("digest"), F.xxhash64(F.lit(1), *values).alias("digest2")]


def deliveries(rows: DataFrame) -> DataFrame:
    """``trade_day, digest, digest2, file_tdate`` of each row with a trade day."""
    days = rows.select(typed_day(rows).alias("trade_day"), *row_digest(rows, "file_tdate"), F.col("file_tdate").cast("int").alias("file_tdate"))
    return days.filter("trade_day is not null")


def late_days(delivered: DataFrame, n: int = 2) -> DataFrame:
    """``feed, trade_day, late_rows, last_file_tdate`` of rows that first came more than ``n`` calendar days late."""
    firsts = delivered.groupBy("feed", "trade_day", "digest", "digest2").agg(F.min("file_tdate").alias("file_tdate"))
    late = firsts.filter(F.datediff(day_from_yyyymmdd(F.col("file_tdate")), "trade_day") > n)
    return late.groupBy("feed", "trade_day").agg(F.count("*").alias("late_rows"), F.max("file_tdate").alias("last_file_tdate"))


@lists_in_few_tasks
def streaming_late_rows(
    spark: SparkSession, landing: dict[str, str], n: int = 2, state_dir: str | None = None, max_files_per_trigger: int = 64, available_now: bool = True,
    schemas: dict[str, T.StructType] | None = None,
) -> DataFrame:
    """Consume all landed rows of the three feeds, and return the days with late rows.

    With ``state_dir`` a rerun resumes where the last one stopped.
    """
    state_dir = state_dir or job_dir(spark, "streaming_late_rows")
    queries = []
    for feed, rows in feed_streams(spark, landing, FEEDS, schemas, max_files_per_trigger).items():

        def store(batch: DataFrame, batch_id: int, feed: str = feed) -> None:
            deliveries(batch).write.mode("overwrite").parquet(os.path.join(state_dir, "seen", f"feed={feed}", f"batch={batch_id}"))

        writer = rows.writeStream.foreachBatch(store)
        queries.append(with_trigger(writer.option("checkpointLocation", os.path.join(state_dir, "_checkpoint", feed)), available_now, "1 minute").start())
    for query in queries:
        query.awaitTermination()
    seen = read_stored(spark, os.path.join(state_dir, "seen"))
    if seen is None:
        return spark.createDataFrame([], "feed STRING, trade_day DATE, late_rows BIGINT, last_file_tdate INT")
    return late_days(seen, n)
