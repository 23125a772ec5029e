"""Ingest jobs: raw exports to typed tables in the shared folder, and row quarantine.

Each job writes its tables (overwriting the previous run of the same inputs) and returns a
summary computed from what was written, so the result proves the write.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.config import EXPORTED_BAR_YEARS
from fundrisk.functions import product_of
from fundrisk.jobs.core import fund_report
from fundrisk.jobs.exports import output_dir
from fundrisk.operators import audits
from fundrisk.sources.tables import (
    FEEDS,
    typed_balances,
    typed_bars,
    typed_calendar,
    typed_contracts,
    typed_pnl,
    typed_positions,
    typed_products,
)


def require(c: str, message: str) -> Column:
    """The column, failing the job on a null value."""
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(c)).alias(c)


def typed_feed(selected: DataFrame, feed: str) -> DataFrame:
    """A feed's selected rows typed, all accounts kept, with the checks ingestion enforces.

    Positions and balances must name an account; a position code must contain letters
    (its product is added). Extra raw columns are dropped.
    """
    if feed == "positions":
        rows = typed_positions(selected, keep=("file_tdate", "hedge_flag"))
        return rows.withColumn("pid", require("pid", "null pid in positions")).withColumn(
            "product", product_of(F.col("code"))
        )
    if feed == "balances":
        rows = typed_balances(selected, keep=("file_tdate", "broker"))
        return rows.withColumn("pid", require("pid", "null pid in balances"))
    return typed_pnl(selected, keep=("file_tdate", "pnl_type", "trade_count"))


def write_by_day(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``rows`` partitioned by ``trade_day``.

    Rows are range-partitioned on ``(trade_day, pid)`` first, so a heavy day is split over
    several tasks and each task writes few day folders.
    """
    rows.repartitionByRange("trade_day", "pid").write.mode("overwrite").partitionBy("trade_day").parquet(path)


def ingest_account_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write the calendar's daily feed rows as typed tables keyed by day; count per day."""
    plan = fund_report(spark, root)
    base = output_dir(spark, "ingest_account_feeds", root)
    parts = []
    for feed in FEEDS:
        path = os.path.join(base, feed)
        write_by_day(typed_feed(plan.selected(feed), feed), path)
        stored = spark.read.parquet(path)
        parts.append(
            stored.groupBy("trade_day").agg(
                F.count(F.lit(1)).alias("rows"), F.count_distinct("file_tdate").alias("files")
            ).select(F.lit(feed).alias("feed"), F.col("trade_day").cast("date").alias("trade_day"), "rows", "files")
        )
    return audits.union_all(parts)


def ingest_market_data(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed calendar, contracts, products and bars; return the stored bars."""
    plan = fund_report(spark, root)
    tables = plan.tables
    base = output_dir(spark, "ingest_market_data", root)
    lookups = {
        "trade_calendar": typed_calendar(tables.calendar),
        "contracts": typed_contracts(tables.contracts),
        "products": typed_products(tables.products),
    }
    for name, df in lookups.items():
        df.write.mode("overwrite").parquet(os.path.join(base, name))
    bars_path = os.path.join(base, "daily_bars")
    typed_bars(tables.bars, EXPORTED_BAR_YEARS).write.mode("overwrite").parquet(bars_path)
    return spark.read.parquet(bars_path)


def quarantine_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split selected feed rows into accepted and quarantined; count per feed and reason.

    Rows are never dropped and a bad row never fails the job: an unreadable day becomes
    the reason ``bad_day``. Rows are stored as they came, with their reason, so that they can be
    repaired. Each feed has a folder for each ``status``, written on its own: a common write would
    sort all rows of a task by status in memory.
    """
    plan = fund_report(spark, root)
    base = output_dir(spark, "quarantine_feed_rows", root)
    codes = typed_contracts(plan.tables.contracts).select("code").distinct()
    parts = []
    for feed in FEEDS:
        tagged = audits.tagged_rows(feed, plan.selected(feed), codes)
        path = os.path.join(base, feed)
        for status, rows in (("accepted", tagged.filter("reason = 'ok'")), ("quarantined", tagged.filter("reason != 'ok'"))):
            rows.write.mode("overwrite").parquet(os.path.join(path, f"status={status}"))
        stored = spark.read.parquet(path)
        parts.append(stored.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), "reason", "rows"))
    return audits.union_all(parts)

