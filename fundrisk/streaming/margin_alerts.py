"""Alerts for accounts that are short of margin for several days, while positions and balances stream in.

Each micro-batch is reduced to the largest margin per account, day and contract and the
largest balance per account and day. Merging such maxima again changes nothing, so neither repeated
rows nor a replayed batch can. The alerts of every account in a batch are then worked out anew
from all its stored maxima: a late row corrects earlier alerts, and each alert stands once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundrisk.config import DEFAULT_CONFIG, ReportConfig
from fundrisk.operators.market_risk import margin_calls_of
from fundrisk.plans.fund_report import FundReport
from fundrisk.plans.incremental import position_deltas, read_stored
from fundrisk.session import job_dir
from fundrisk.sources.calendar import select_file_days
from fundrisk.sources.tables import load_tables, typed_balances
from fundrisk.streaming.sources import feed_streams, lists_in_few_tasks, with_trigger

ALERT = "pid STRING, first_day DATE, alert_day DATE, shortfall DOUBLE"
SEEN = "trade_day DATE, pid STRING, code STRING, margin DOUBLE, balance DOUBLE, batch BIGINT"


def margin_alerts(calls: DataFrame, report_days: DataFrame, n: int = 3) -> DataFrame:
    """``pid, first_day, alert_day, shortfall``: one row for each run of ``n`` or more successive report days in ``calls``.

    ``calls`` has ``trade_day, pid, shortfall``, once for each account and day that is short of
    margin. An alert is raised on the run's ``n``-th day, with that day's shortfall.
    """
    # One row per report day, so the unpartitioned window only numbers a calendar.
    days = report_days.select("trade_day", F.row_number().over(Window.orderBy("trade_day")).alias("at"))
    short = calls.join(F.broadcast(days), "trade_day")
    run = F.col("at") - F.row_number().over(Window.partitionBy("pid").orderBy("at"))
    runs = short.withColumn("run", run).groupBy("pid", "run").agg(F.sort_array(F.collect_list(F.struct("trade_day", "shortfall"))).alias("days"))
    long_enough = runs.filter(F.size("days") >= n).withColumn("alert", F.col("days")[n - 1])
    return long_enough.select("pid", F.col("days")[0]["trade_day"].alias("first_day"), F.col("alert.trade_day").alias("alert_day"), F.col("alert.shortfall").alias("shortfall"))


def _maxima(rows: DataFrame) -> DataFrame:
    return rows.groupBy("trade_day", "pid", "code").agg(F.max("margin").alias("margin"), F.max("balance").alias("balance"))


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The alerts as they stand after the latest batch: each account's newest list."""
    lists = read_stored(spark, os.path.join(state_dir, "alerts"))
    if lists is None:
        return spark.createDataFrame([], ALERT)
    return lists.groupBy("pid").agg(F.max_by("alerts", "batch").alias("alerts")).select(F.inline("alerts")).select("pid", "first_day", "alert_day", "shortfall")


@lists_in_few_tasks
def streaming_margin_alerts(
    spark: SparkSession,
    root: str,
    landing: dict[str, str],
    n: int = 3,
    cfg: ReportConfig = DEFAULT_CONFIG,
    state_dir: str | None = None,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
    schemas: dict[str, StructType] | None = None,
) -> DataFrame:
    """Consume the landed positions and balances, and return the alerts after them.

    With ``state_dir`` a rerun resumes where the last one stopped. Each batch writes the lists of
    alerts that it changes to ``alerts/batch=<id>``, for the desk to read meanwhile.
    """
    plan = FundReport(load_tables(spark, root), cfg)
    state_dir = state_dir or job_dir(spark, "streaming_margin_alerts")
    streams = feed_streams(spark, landing, ("positions", "balances"), schemas, max_files_per_trigger)
    positions, balances = (select_file_days(stream, plan.file_keys) for stream in streams.values())
    margins = position_deltas(plan, positions).select("trade_day", "pid", "code", F.col("max_margin").alias("margin"), F.lit(None).cast("double").alias("balance"))
    known = typed_balances(balances).select("trade_day", "pid", F.lit(None).cast("string").alias("code"), F.lit(None).cast("double").alias("margin"), "balance")

    # One row per report day, kept so that batches need not work out the calendar again.
    report_days = plan.report_days.select("trade_day").coalesce(1).persist()

    def update(batch: DataFrame, batch_id: int) -> None:
        seen = os.path.join(state_dir, "seen")
        _maxima(batch).write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        stored = spark.read.schema(SEEN).parquet(seen)
        touched = stored.filter(F.col("batch") == batch_id).select("pid").distinct()
        # Dealt by account once; all later groups lie within accounts.
        own = stored.filter(F.col("batch") <= batch_id).join(touched, "pid", "left_semi").repartition("pid")
        alert = F.struct(F.col("pid").alias("pid"), "first_day", "alert_day", "shortfall")
        lists = margin_alerts(margin_calls_of(own), report_days, n).groupBy("pid").agg(F.collect_list(alert).alias("alerts"))
        # An account without alerts gets an empty list, which takes back earlier ones.
        touched.join(lists, "pid", "left").withColumn("alerts", F.coalesce("alerts", F.array())).write.mode("overwrite").parquet(os.path.join(state_dir, "alerts", f"batch={batch_id}"))

    writer = margins.unionByName(known).writeStream.foreachBatch(update).option("checkpointLocation", os.path.join(state_dir, "_checkpoint"))
    try:
        with_trigger(writer, available_now, "1 minute").start().awaitTermination()
    finally:
        report_days.unpersist()
    return current_alerts(spark, state_dir)
