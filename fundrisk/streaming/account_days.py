"""The account-day table and the fund report kept current from streaming feeds.

The three feeds become row-level deltas with stateless steps only (typing, the file-day
selection and stream-static joins with the market tables), unioned into one stream. Each
micro-batch is reduced and stored under its batch id. The days it touches are then worked out
anew from all stored deltas, so a late row updates its own day, and stored as a new version;
readers take each day's latest. The report is stored after every batch. A batch writes a few
files however many days it touches, and a replayed one overwrites its own, so results never double.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fundrisk.config import DEFAULT_CONFIG, ReportConfig
from fundrisk.operators import report as report_ops
from fundrisk.plans.fund_report import FundReport
from fundrisk.plans.incremental import K, account_days, feed_deltas, read_stored
from fundrisk.session import job_dir
from fundrisk.sources.calendar import select_file_days
from fundrisk.sources.tables import FEEDS, load_tables
from fundrisk.streaming.sources import feed_streams, lists_in_few_tasks, with_trigger

ACCOUNT_COLUMNS = (
    "trade_day",
    "pid",
    "balance",
    "margin",
    "profit",
    "fee",
    "net_profit",
    "stock_index_margin",
    "commodity_margin",
    "commodity_nn_value",
)
REPORT_COLUMNS = (
    "trade_day",
    "balance",
    "margin",
    "net_profit",
    "stock_index_margin",
    "commodity_margin",
    "commodity_nn_value",
    "net_asset_value",
)

KINDS = ("balances", "pnl", "codes")


def merged_deltas(rows: DataFrame) -> DataFrame:
    """Row-level deltas reduced in one pass: P&L per account-day, positions per contract, and
    equal balance rows as one with their number ``n``."""
    sums = [F.sum(c).alias(c) for c in ("profit", "fee", "gross", "long", "short")]
    n = F.when(F.col("kind") == "balances", F.count("*")).otherwise(1).cast("int").alias("n")
    return rows.groupBy("kind", *K, "product", "code", "balance", "margin").agg(n, F.max("max_margin").alias("max_margin"), *sums)


class AccountDays:
    """The stored account-days and report of a stream, one folder per batch in each table.

    ``report/batch=<id>`` holds all days known after that batch: their report row, and in ``since``
    the batch that has the day's account-days. A day left without any has ``present`` false.
    """

    def __init__(self, spark: SparkSession, path: str, plan: FundReport):
        self.spark, self.path, self.plan = spark, path, plan

    def _stored(self, table: str) -> DataFrame | None:
        return read_stored(self.spark, os.path.join(self.path, table))

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        path = os.path.join(self.path, table, f"batch={batch_id}")
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _add_deltas(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store the deltas of a batch; return them, and those of all batches.

        Each kind has a folder of its own, since account-days are worked out from one kind at a time. A store
        that began without these folders goes on without them.
        """
        spark, path = rows.sparkSession, os.path.join(self.path, "deltas")
        schema = StructType([f for f in rows.schema if f.name != "kind"]).add("batch", "long").add("kind", "string")
        before = read_stored(spark, path, schema)
        by_kind = before is None or before.columns[-1] == "kind"
        # Each task keeps a file of each kind open. Otherwise it would sort its rows first.
        open_files = "spark.sql.maxConcurrentOutputFileWriters"
        setting = spark.conf.get(open_files)
        spark.conf.set(open_files, len(KINDS))
        try:
            own = os.path.join(path, f"batch={batch_id}")
            rows.write.mode("overwrite").partitionBy(*(["kind"] if by_kind else [])).parquet(own)
        finally:
            spark.conf.set(open_files, setting)
        return self.spark.read.schema(rows.schema).parquet(own), self.spark.read.schema(schema).parquet(path)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of row-level deltas, and renew the days that it touches and the report."""
        own, deltas = self._add_deltas(merged_deltas(batch), batch_id)
        days = [r["trade_day"] for r in own.filter("trade_day is not null").select("trade_day").distinct().collect()]
        if not days:
            return
        deltas = deltas.filter((F.col("batch") <= batch_id) & F.col("trade_day").isin(days))
        deltas = deltas.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
        table = self._write(account_days(deltas, self.plan.cfg), "account_days", batch_id)

        touched = self.spark.createDataFrame([(d,) for d in days], "trade_day DATE")
        totals = report_ops.fund_daily_totals(table).withColumn("present", F.lit(True))
        report = touched.join(totals, "trade_day", "left").fillna(False, ["present"]).withColumn("since", F.lit(batch_id).cast("long"))
        before = self.latest_report(batch_id)
        if before is not None:
            report = report.unionByName(before.filter(~F.col("trade_day").isin(days)).select(*report.columns))
        report = report_ops.running_nav(report_ops.with_daily_return(report_ops.with_margin_proportions(report)))
        self._write(report.coalesce(1), "report", batch_id)

    def latest_report(self, before: int | None = None) -> DataFrame | None:
        """What the latest batch, or the latest one before ``before``, has stored of the report."""
        stored = self._stored("report")
        if stored is not None and before is not None:
            stored = stored.filter(F.col("batch") < before)
        last = None if stored is None else stored.agg(F.max("batch")).first()[0]
        return None if last is None else stored.filter(F.col("batch") == last)

    def account_daily(self) -> DataFrame | None:
        report = self.latest_report()
        if report is None:
            return None
        latest = report.select("trade_day", F.col("since").alias("batch"))
        return self._stored("account_days").join(F.broadcast(latest), ["trade_day", "batch"], "left_semi")

    def report(self) -> DataFrame | None:
        report = self.latest_report()
        return None if report is None else report.filter("present")


def start_account_stream(
    plan: FundReport,
    streams: dict[str, DataFrame],
    state_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the query that keeps ``state_dir`` (an ``AccountDays``) current.

    ``streams`` maps each feed name to its raw stream. Only rows whose file day is a report
    day are used; the day keys are a small broadcast side.
    """
    store = AccountDays(plan.tables.calendar.sparkSession, state_dir, plan)
    selected = [select_file_days(streams[f], plan.file_keys) for f in FEEDS]
    writer = feed_deltas(plan, *selected).writeStream.foreachBatch(store.upsert).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).queryName(f"account_days_{os.path.basename(state_dir)}").start()


@lists_in_few_tasks
def run_account_stream(
    spark: SparkSession,
    root: str,
    landing: dict[str, str],
    cfg: ReportConfig = DEFAULT_CONFIG,
    state_dir: str | None = None,
    max_files_per_trigger: int = 64,
    schemas: dict[str, StructType] | None = None,
) -> AccountDays:
    """Drain the landing folders into a store (a fresh one unless ``state_dir`` is given;
    its ``_checkpoint`` lets a rerun resume where the last run stopped)."""
    plan = FundReport(load_tables(spark, root), cfg)
    state_dir = state_dir or job_dir(spark, "streaming_account_days")
    streams = feed_streams(spark, landing, FEEDS, schemas, max_files_per_trigger)
    query = start_account_stream(plan, streams, state_dir, os.path.join(state_dir, "_checkpoint"))
    query.awaitTermination()
    return AccountDays(spark, state_dir, plan)


def streaming_account_daily(
    spark: SparkSession, root: str, landing: dict[str, str], state_dir: str | None = None, **kw
) -> DataFrame:
    """The account-day table after every landed row has been consumed."""
    store = run_account_stream(spark, root, landing, state_dir=state_dir, **kw)
    table = store.account_daily()
    if table is None:
        return store.plan.account_daily.select(*ACCOUNT_COLUMNS).limit(0)
    return table.select(*ACCOUNT_COLUMNS)


def streaming_fund_report(
    spark: SparkSession, root: str, landing: dict[str, str], state_dir: str | None = None, **kw
) -> DataFrame:
    """The fund daily report after every landed row has been consumed."""
    store = run_account_stream(spark, root, landing, state_dir=state_dir, **kw)
    report = store.report()
    if report is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'DATE' if c == 'trade_day' else 'DOUBLE'}" for c in REPORT_COLUMNS))
    return report.select(*REPORT_COLUMNS).orderBy("trade_day")
