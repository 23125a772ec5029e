"""Feed health while exports stream in: accepted and quarantined rows per file day.

Each feed is one query. Rows are selected by the calendar's file days and tagged with the
first rule they break, exactly as the batch quarantine does (stateless, plus a
stream-static join with the known contract codes). Every micro-batch writes its
quarantined rows and its counts per ``(file_tdate, reason)`` under its batch id; the
monitor's answer is the sum of the stored counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundrisk.config import DEFAULT_CONFIG, ReportConfig
from fundrisk.operators.audits import tagged_rows
from fundrisk.operators.joins import broadcast_if_small
from fundrisk.plans.fund_report import FundReport
from fundrisk.plans.incremental import read_stored
from fundrisk.session import job_dir
from fundrisk.sources.calendar import select_file_days
from fundrisk.sources.tables import FEEDS, load_tables, typed_contracts
from fundrisk.streaming.sources import feed_streams, lists_in_few_tasks, with_trigger


def tagged_stream(plan: FundReport, feed: str, raw: DataFrame, known_codes: DataFrame) -> DataFrame:
    """The feed's selected rows as they came, with their quarantine ``reason``."""
    return tagged_rows(feed, select_file_days(raw, plan.file_keys), known_codes)


@lists_in_few_tasks
def streaming_feed_monitor(
    spark: SparkSession,
    root: str,
    landing: dict[str, str],
    cfg: ReportConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
    schemas: dict[str, StructType] | None = None,
) -> DataFrame:
    """Run the three monitor queries over the landing folders; return the counts per feed,
    file day and reason."""
    plan = FundReport(load_tables(spark, root), cfg)
    out_dir = out_dir or job_dir(spark, "streaming_feed_monitor")
    codes = broadcast_if_small(typed_contracts(plan.tables.contracts).select("code").distinct(), cfg.max_broadcast_bytes)
    queries = []
    for feed, raw in feed_streams(spark, landing, FEEDS, schemas, max_files_per_trigger).items():
        tagged = tagged_stream(plan, feed, raw, codes)

        def sink(batch: DataFrame, batch_id: int, feed: str = feed) -> None:
            # Reading the files twice costs less than keeping all columns of a batch in memory.
            bad = batch.filter(F.col("reason") != "ok")
            bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantined", feed, f"batch={batch_id}"))
            counts = batch.groupBy(F.col("file_tdate").cast("int").alias("file_tdate"), "reason").agg(F.count(F.lit(1)).alias("rows"))
            counts.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "counts", f"feed={feed}", f"batch={batch_id}"))

        writer = tagged.writeStream.foreachBatch(sink).option(
            "checkpointLocation", os.path.join(out_dir, "_checkpoint", feed)
        )
        queries.append(with_trigger(writer, available_now, "1 minute").start())
    for q in queries:
        q.awaitTermination()
    return monitor_counts(spark, out_dir)


def monitor_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored per-batch counts summed per feed, file day and reason."""
    counts = read_stored(spark, os.path.join(out_dir, "counts"))
    if counts is None:
        return spark.createDataFrame([], "feed STRING, file_tdate INT, reason STRING, rows BIGINT")
    return counts.groupBy(F.col("feed").cast("string").alias("feed"), "file_tdate", "reason").agg(F.sum("rows").cast("long").alias("rows"))
