"""Jobs that keep stored tables current as export files arrive: file-day steps, upserts of
account-days, and backfills of report days. Each is a function of ``(spark, root)`` with
its parameters as keywords.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.config import DEFAULT_CONFIG, ReportConfig
from fundrisk.jobs.exports import output_dir
from fundrisk.operators import report as report_ops
from fundrisk.plans.fund_report import FundReport
from fundrisk.plans.incremental import PRESENT, DeltaStore, read_day_table, row_marks, run_by_file_day, write_day_partitions
from fundrisk.sources.tables import TABLE_NAMES, load_tables, typed_day

K = ["trade_day", "pid"]
STATE_VERSION = "v3"
MARKET = ("trade_calendar", "contracts", "products", "daily_bars")


def _report_tdates(plan: FundReport) -> list[int]:
    """The report days' ``yyyymmdd`` keys (one small integer per trading day)."""
    return [r["tdate"] for r in plan.report_days.select("tdate").collect()]


def state_folder(spark: SparkSession, job: str, root: str, plan: FundReport, tables: tuple[str, ...] = MARKET) -> str:
    """The stored state of ``job`` for these inputs: another one for each configuration and content of ``tables``."""
    marks = [row_marks(plan.tables.by_name(t).withColumn("_all", F.lit(0)), "_all") for t in tables]
    key = hashlib.sha256(repr((plan.cfg, marks)).encode()).hexdigest()[:16]
    return os.path.join(output_dir(spark, job, root), STATE_VERSION, key)


def incremental_daily_update(
    spark: SparkSession,
    root: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    state_dir: str | None = None,
    stop_after: int | None = None,
    at_once: int = 500,
) -> DataFrame:
    """Process the export files one file day at a time and return the maintained report.

    Safe to stop and rerun: file days whose rows are unchanged are skipped, all others are
    redone. Unless ``state_dir`` is given, each configuration and each content of the market
    tables has a state of its own. Up to ``at_once`` file days are reduced in one Spark job.
    """
    plan = FundReport(load_tables(spark, root), cfg)
    path = state_dir or state_folder(spark, "incremental_daily_update", root, plan)
    store = DeltaStore(spark, path, plan)
    run_by_file_day(store, _report_tdates(plan), stop_after=stop_after, at_once=at_once)
    rep = store.report()
    if rep is None:
        return report_ops.fund_daily_report(plan.account_daily).limit(0).select(*INCREMENTAL_COLUMNS)
    return rep.select(*INCREMENTAL_COLUMNS).orderBy("trade_day")


INCREMENTAL_COLUMNS = (
    "trade_day",
    "balance",
    "net_profit",
    "stock_index_margin",
    "commodity_margin",
    "commodity_nn_value",
    "stock_index_proportion",
    "commodity_proportion",
    "net_asset_value",
)
UPSERT_COLUMNS = (
    "trade_day",
    "pid",
    "balance",
    "margin",
    "net_profit",
    "stock_index_margin",
    "commodity_margin",
    "commodity_nn_value",
    "commodity_net_value",
)
BACKFILL_COLUMNS = (
    "trade_day",
    "balance",
    "margin",
    "net_profit",
    "stock_index_margin",
    "commodity_margin",
    "daily_return",
    "net_asset_value",
)


def upsert_account_days(
    spark: SparkSession, table_path: str, tables, cfg: ReportConfig, after: int, until: int | None
) -> DataFrame:
    """Merge the report days after ``after`` (up to ``until``) into the stored account-day
    table at ``table_path``.

    Every account-day with a row in the new files is recomputed from all selected files up
    to ``until`` and replaces that key's rows as a group; new keys are inserted. Only the
    day folders of touched keys are rewritten. Rerunning the same days changes nothing.
    """
    full = FundReport(tables, cfg.with_(end=until))
    new_days = full.report_days.filter(F.col("tdate") > F.lit(after)).select("tdate")
    touched_parts = []
    for feed in ("positions", "balances", "daily_pnl"):
        rows = full.tables.feed(feed).join(new_days.withColumnRenamed("tdate", "file_tdate"), "file_tdate", "left_semi")
        touched_parts.append(
            rows.select(typed_day(rows).alias("trade_day"), F.col("pid").cast("string").alias("pid"))
        )
    touched = touched_parts[0].unionByName(touched_parts[1]).unionByName(touched_parts[2])
    touched = touched.filter(F.col("trade_day").isNotNull() & F.col("pid").isNotNull()).distinct().checkpoint()
    days = [r["trade_day"] for r in touched.select("trade_day").distinct().collect()]
    if not days:
        return read_day_table(spark, table_path)
    recomputed = full.account_daily.filter(F.col("trade_day").isin(days)).join(touched, K, "left_semi")
    stored = read_day_table(spark, table_path)
    kept = stored.filter(F.col("trade_day").isin(days)).join(touched, K, "left_anti") if stored is not None else None
    merged = recomputed if kept is None else kept.unionByName(recomputed)
    write_day_partitions(merged.checkpoint(), days, table_path)
    return read_day_table(spark, table_path)


def account_daily_upsert(
    spark: SparkSession,
    root: str,
    first_end: int = 20181001,
    end: int | None = None,
    cfg: ReportConfig = DEFAULT_CONFIG,
    table_path: str | None = None,
) -> DataFrame:
    """Build the account-day table from report days up to ``first_end``, then upsert the
    later days up to ``end``; returns the stored table.

    The build replaces whatever the table held before.
    """
    tables = load_tables(spark, root)
    path = table_path or os.path.join(output_dir(spark, "account_daily_upsert", root), STATE_VERSION)
    initial = FundReport(tables, cfg.with_(end=first_end)).account_daily.withColumn(PRESENT, F.lit(True))
    initial.repartition(*K).write.mode("overwrite").partitionBy("trade_day").parquet(path)
    table = upsert_account_days(spark, path, tables, cfg, first_end, end)
    return table.select(*UPSERT_COLUMNS)


def store_report(report_rows: DataFrame, days, path: str) -> None:
    """Write report rows (with ``daily_return``) into the day folders of ``days``."""
    write_day_partitions(report_rows, days, path)


def backfill_days(
    spark: SparkSession, report_path: str, plan: FundReport, first: dt.date, last: dt.date
) -> DataFrame:
    """Recompute the report days in ``[first, last]`` and restate NAV on every later day.

    Only day folders from ``first`` on are rewritten; earlier days keep their files.
    """
    stored = read_day_table(spark, report_path)
    in_range = (F.col("trade_day") >= F.lit(first)) & (F.col("trade_day") <= F.lit(last))
    totals = report_ops.fund_daily_totals(plan.account_daily.filter(in_range))
    fresh = report_ops.with_daily_return(report_ops.with_margin_proportions(totals))
    fresh = fresh.select(*report_ops.REPORT_COLUMNS[:-1], "daily_return")
    later = stored.filter(F.col("trade_day") > F.lit(last)).select(*report_ops.REPORT_COLUMNS[:-1], "daily_return")
    prev = stored.filter(F.col("trade_day") < F.lit(first)).agg(F.max_by("net_asset_value", "trade_day")).first()[0]
    base = 1.0 if prev is None else prev
    restated = report_ops.running_nav(fresh.unionByName(later)).withColumn(
        "net_asset_value", F.col("net_asset_value") - 1.0 + F.lit(base)
    )
    restated = restated.select(*report_ops.REPORT_COLUMNS, "daily_return").checkpoint()
    days = {r["trade_day"] for r in stored.filter(F.col("trade_day") >= F.lit(first)).select("trade_day").collect()}
    days |= {r["trade_day"] for r in restated.select("trade_day").collect()}
    write_day_partitions(restated, days, report_path)
    return read_day_table(spark, report_path)


def backfill_report_days(
    spark: SparkSession,
    root: str,
    first: str = "2018-06-01",
    last: str = "2018-06-30",
    cfg: ReportConfig = DEFAULT_CONFIG,
    report_path: str | None = None,
) -> DataFrame:
    """Rewrite the stored fund report for the trade days ``[first, last]``; restate later NAV.

    A stored report is created first when none exists at ``report_path``. Unless that is
    given, each configuration and each content of the tables has a report of its own.
    """
    plan = FundReport(load_tables(spark, root), cfg)
    path = report_path or state_folder(spark, "backfill_report_days", root, plan, TABLE_NAMES)
    if read_day_table(spark, path) is None:
        full = report_ops.running_nav(
            report_ops.with_daily_return(report_ops.with_margin_proportions(plan.fund_totals))
        ).select(*report_ops.REPORT_COLUMNS, "daily_return").checkpoint()
        store_report(full, [r["trade_day"] for r in full.select("trade_day").collect()], path)
    lo, hi = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return backfill_days(spark, path, plan, lo, hi).select(*BACKFILL_COLUMNS).orderBy("trade_day")
