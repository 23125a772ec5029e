"""Incremental maintenance of the account-day table and the fund report.

The state lives in one folder of the shared file system:

* ``deltas/step=<file day>``: what one export file day contributes, already reduced: the
  fund's balance rows, P&L sums per account-day, and per-contract margin and value partials
  (column ``kind`` tells them apart). A step's folder is replaced when the step is rerun, so
  neither doubled nor withdrawn rows remain.
* ``account_daily/trade_day=<day>``: the account-day table, one folder per day. A step
  rewrites exactly the days that its rows touch, now or before it was rerun.
* ``report/trade_day=<day>``: the fund report, one row per day. Each day's totals come from
  that day's account-days; net asset value is a running sum, rewritten from the first changed
  day on.
* ``log``: the steps that finished, the days they touched, and a mark of the rows they read. A
  restart skips steps whose rows are unchanged and redoes all others. Days that the deltas have
  and a table lacks are restored.

Steps run in ascending file-day order. One Spark job reduces a whole group of file days, each
from its own rows alone, and replaces their folders by a dynamic partition overwrite. The
account-days and the report are brought up to date after each group.

Stored day tables carry a ``present`` flag: every rewritten day gets one marker row with
``present = false``, so a day whose rows all disappear is still overwritten (Parquet
folders cannot be emptied by a dynamic overwrite). Readers drop the markers.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from fundrisk.config import ReportConfig
from fundrisk.functions import z
from fundrisk.operators import accounts, exposure
from fundrisk.operators import report as report_ops
from fundrisk.operators.positions import fund_positions, value_positions
from fundrisk.plans.fund_report import FundReport
from fundrisk.sources.tables import typed_balances, typed_pnl, typed_positions

K = ["trade_day", "pid"]
PRESENT = "present"
STEP = "step"
DELTA_SCHEMA = T.StructType(
    [
        T.StructField(STEP, T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("trade_day", T.DateType()),
        T.StructField("pid", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("margin", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("product", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("max_margin", T.DoubleType()),
        T.StructField("gross", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("short", T.DoubleType()),
    ]
)
REPORT_STATE_COLUMNS = (*report_ops.REPORT_COLUMNS, "daily_return")


def _as_deltas(df: DataFrame, kind: str) -> DataFrame:
    """``df`` in the common delta layout, tagged with ``kind``."""
    cols = []
    for f in DELTA_SCHEMA.fields:
        if f.name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _with_step(typed: DataFrame) -> DataFrame:
    return typed.withColumn(STEP, F.col("file_tdate").cast("long")).drop("file_tdate")


def position_deltas(plan: FundReport, raw: DataFrame) -> DataFrame:
    """Each valued position row as a per-contract partial (no grouping, so it also runs
    on a stream): its margin, gross value and its value on its own side."""
    pos = fund_positions(_with_step(typed_positions(raw, keep=("file_tdate",))), plan.cfg)
    valued = value_positions(pos, plan.contracts, plan.products, plan.bars)
    v = z("value")
    rows = valued.select(
        STEP,
        "trade_day",
        "pid",
        "product",
        "code",
        F.col("margin").alias("max_margin"),
        v.alias("gross"),
        F.when(F.col("dir") == "Long", v).alias("long"),
        F.when(F.col("dir") == "Short", v).alias("short"),
    )
    return _as_deltas(rows, "codes")


def balance_deltas(plan: FundReport, raw: DataFrame) -> DataFrame:
    """The fund's balance rows, kept row by row (a repeated row counts twice)."""
    rows = accounts.fund_balances(_with_step(typed_balances(raw, keep=("file_tdate",))), plan.cfg)
    return _as_deltas(rows, "balances")


def pnl_deltas(plan: FundReport, raw: DataFrame) -> DataFrame:
    """The fund's attributable P&L lines with missing amounts as 0."""
    lines = accounts.fund_pnl_lines(_with_step(typed_pnl(raw, keep=("file_tdate",))), plan.cfg)
    return _as_deltas(lines.withColumn("profit", z("profit")).withColumn("fee", z("fee")), "pnl")


def feed_deltas(plan: FundReport, positions: DataFrame, balances: DataFrame, pnl: DataFrame) -> DataFrame:
    """Row-level deltas of the three raw feeds in one layout; works on streams too."""
    return (
        balance_deltas(plan, balances)
        .unionByName(pnl_deltas(plan, pnl))
        .unionByName(position_deltas(plan, positions))
    )


def reduce_deltas(rows: DataFrame) -> DataFrame:
    """Reduce row-level deltas per step and key: P&L summed per account-day, contract
    partials merged per contract-day; balance rows stay as they are."""
    bal = rows.filter(F.col("kind") == "balances")
    pnl = (
        rows.filter(F.col("kind") == "pnl")
        .groupBy(STEP, *K)
        .agg(F.sum("profit").alias("profit"), F.sum("fee").alias("fee"))
    )
    codes = rows.filter(F.col("kind") == "codes").groupBy(STEP, "trade_day", "pid", "product", "code").agg(
        F.max("max_margin").alias("max_margin"),
        F.sum("gross").alias("gross"),
        F.sum("long").alias("long"),
        F.sum("short").alias("short"),
    )
    return bal.unionByName(_as_deltas(pnl, "pnl")).unionByName(_as_deltas(codes, "codes"))


def account_days(deltas: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The account-day table that all given deltas, reduced or not, add up to."""
    bal = deltas.filter(F.col("kind") == "balances").select(*K, "balance", "margin")
    pnl = deltas.filter(F.col("kind") == "pnl").groupBy(*K).agg(F.sum("profit").alias("profit"), F.sum("fee").alias("fee"))
    codes = exposure.merge_contract_measures(
        deltas.filter(F.col("kind") == "codes").select(*K, "product", "code", "max_margin", "gross", "long", "short")
    )
    return report_ops.account_daily(accounts.balance_pnl_join(bal, pnl), exposure.measures_from_contracts(codes, cfg))


def write_day_partitions(rows: DataFrame, days: Iterable[dt.date], path: str) -> None:
    """Replace the ``trade_day`` folders of ``days`` under ``path`` with ``rows``.

    ``rows`` must only hold those days. Each day also gets a marker row, so a day left
    without rows is still overwritten. Other days' folders are not touched.
    """
    spark = rows.sparkSession
    days = sorted(set(days))
    if not days:
        return
    markers = spark.createDataFrame([(d,) for d in days], "trade_day DATE").withColumn(PRESENT, F.lit(False))
    out = rows.withColumn(PRESENT, F.lit(True)).unionByName(markers, allowMissingColumns=True)
    # Accounts of a busy day are spread over several tasks.
    (
        out.repartition(*(c for c in K if c in out.columns))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_day")
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if there is no such folder; other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_day_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored day table without its marker rows; ``None`` if it was never written."""
    df = read_stored(spark, path)
    if df is None:
        return None
    return df.filter(F.col(PRESENT)).drop(PRESENT).withColumn("trade_day", F.col("trade_day").cast("date"))


def _days(df: DataFrame) -> list[dt.date]:
    """Distinct non-null ``trade_day`` values of a small frame, collected."""
    return [r["trade_day"] for r in df.select("trade_day").distinct().collect() if r["trade_day"] is not None]


class DeltaStore:
    """Account-day table and fund report kept current one file day at a time."""

    def __init__(self, spark: SparkSession, path: str, plan: FundReport):
        self.spark = spark
        self.path = path
        self.plan = plan
        self.cfg = plan.cfg

    def _p(self, name: str) -> str:
        return os.path.join(self.path, name)

    # -- log ---------------------------------------------------------------------------
    def log(self) -> dict[int, tuple[int, list[dt.date]]]:
        """The last entry of every finished step: the mark of its rows and the days it touched."""
        rows = read_stored(self.spark, self._p("log"))
        if rows is None:
            return {}
        last = rows.groupBy(STEP).agg(F.max_by(F.struct("mark", "days"), "at").alias("last"))
        return {r[STEP]: (r["last"]["mark"], r["last"]["days"]) for r in last.collect()}

    def mark_finished(self, steps: dict[int, tuple[int, list[dt.date]]]) -> None:
        """Add the finished steps to the log."""
        rows = [(s, mark, days, time.time()) for s, (mark, days) in steps.items()]
        frame = self.spark.createDataFrame(rows, f"{STEP} BIGINT, mark BIGINT, days ARRAY<DATE>, at DOUBLE")
        frame.coalesce(1).write.mode("append").parquet(self._p("log"))

    # -- deltas ------------------------------------------------------------------------
    def write_deltas(self, steps: Iterable[int], deltas: DataFrame) -> None:
        """Replace what ``steps`` contribute by the reduced ``deltas``, which hold no other steps.

        Each step also gets a row of its own kind, so that a step left without rows is replaced too.
        """
        own = self.spark.createDataFrame([(s,) for s in steps], f"{STEP} BIGINT")
        rows = deltas.unionByName(_as_deltas(own, "step"))
        # Small steps share a task, and a large one is split.
        rows = rows.hint("rebalance", STEP).sortWithinPartitions(STEP, "trade_day")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(STEP).parquet(self._p("deltas"))

    def deltas(self) -> DataFrame | None:
        """All stored deltas, partitioned by step."""
        return read_stored(self.spark, self._p("deltas"), DELTA_SCHEMA)

    def step_days(self, steps: list[int]) -> dict[int, list[dt.date]]:
        """The days that the stored deltas of each step hold."""
        found = self.deltas().filter(F.col(STEP).isin(steps) & F.col("trade_day").isNotNull()).select(STEP, "trade_day").distinct()
        days: dict[int, list[dt.date]] = {s: [] for s in steps}
        for r in found.collect():
            days[r[STEP]].append(r["trade_day"])
        return days

    def finish(self, marks: dict[int, int]) -> None:
        """Bring both tables up to date with the written ``marks`` steps, and log these."""
        before, now = self.log(), self.step_days(list(marks))
        changed = {d for s in marks for d in (*now[s], *before.get(s, (0, []))[1])}
        self.refresh_days(sorted(changed))
        self.restate_report(sorted(changed))
        self.mark_finished({s: (mark, now[s]) for s, mark in marks.items()})

    def restore_missing_days(self) -> None:
        """Rebuild the days that the deltas have and the account-day table or the report lacks."""
        deltas = self.deltas()
        if deltas is None:
            return

        def stored(name: str) -> set[dt.date]:
            table = read_stored(self.spark, self._p(name))
            return set() if table is None else set(_days(table.select(F.col("trade_day").cast("date").alias("trade_day"))))

        known = set(_days(deltas))
        accounts_lack = known - stored("account_daily")
        self.refresh_days(sorted(accounts_lack))
        self.restate_report(sorted(accounts_lack | (known - stored("report"))))

    def refresh_days(self, days: list[dt.date]) -> None:
        """Recompute and store every account-day of ``days`` from all recorded deltas."""
        if not days:
            return
        table = account_days(self.deltas().filter(F.col("trade_day").isin(days)), self.cfg)
        write_day_partitions(table, days, self._p("account_daily"))

    # -- report ------------------------------------------------------------------------
    def restate_report(self, changed: list[dt.date]) -> None:
        """Store fresh totals for the ``changed`` days and restate NAV from the first one.

        The report has one row per day, so the running sum is recomputed over all stored
        daily returns (bounded by the calendar, a few hundred rows a year), and only day
        folders from the first changed day on are rewritten.
        """
        if not changed:
            return
        table = self.account_daily()
        first = min(changed)
        fresh = report_ops.with_daily_return(
            report_ops.with_margin_proportions(report_ops.fund_daily_totals(table.filter(F.col("trade_day").isin(changed))))
        ).select(*report_ops.REPORT_COLUMNS[:-1], "daily_return")
        stored = self.report()
        if stored is None:
            series = fresh
            rewrite = set(changed)
        else:
            kept = stored.filter(~F.col("trade_day").isin(changed)).select(*report_ops.REPORT_COLUMNS[:-1], "daily_return")
            series = kept.unionByName(fresh)
            rewrite = set(changed) | {d for d in _days(stored.filter(F.col("trade_day") >= F.lit(first)))}
        restated = report_ops.running_nav(series).select(*REPORT_STATE_COLUMNS)
        write_day_partitions(restated.filter(F.col("trade_day") >= F.lit(first)), rewrite, self._p("report"))

    # -- results -----------------------------------------------------------------------
    def account_daily(self) -> DataFrame | None:
        return read_day_table(self.spark, self._p("account_daily"))

    def report(self) -> DataFrame | None:
        return read_day_table(self.spark, self._p("report"))


def row_marks(rows: DataFrame, by: str) -> dict[int, int]:
    """A checksum of all rows for each value of ``by``; the order of rows doesn't matter."""
    mark = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")) % F.lit(2**61 - 1).cast("decimal(38,0)")
    sums = rows.groupBy(F.col(by).cast("long").alias("key")).agg(mark.cast("long").alias("mark"), F.count("*").alias("n"))
    return {r["key"]: r["mark"] ^ r["n"] for r in sums.collect()}


def run_by_file_day(store: DeltaStore, file_days: list[int], stop_after: int | None = None, at_once: int = 500) -> int:
    """Process the file days whose rows are new or changed, in ascending order; returns their number.

    Up to ``at_once`` file days are reduced in one job, which reads only their rows of the
    three feeds (a pushed-down filter on ``file_tdate``). A file day that is no longer asked for is
    emptied. ``stop_after`` ends the run after that many file days (a controlled stop;
    rerunning resumes at the next one).
    """
    tables = store.plan.tables
    feeds = [tables.feed(f) for f in ("positions", "balances", "daily_pnl")]
    marks = [row_marks(feed, "file_tdate") for feed in feeds]
    wanted = {day: hash(tuple(m.get(day, 0) for m in marks)) for day in set(file_days)}
    done = store.log()
    wanted |= {day: 0 for day in done if day not in wanted}
    pending = sorted(day for day, mark in wanted.items() if day not in done or done[day][0] != mark)
    if stop_after is not None:
        pending = pending[: max(stop_after, 0)]
    for start in range(0, len(pending), max(at_once, 1)):
        group = pending[start : start + max(at_once, 1)]
        own = F.col("file_tdate").isin([day for day in group if wanted[day]])
        store.write_deltas(group, reduce_deltas(feed_deltas(store.plan, *(feed.filter(own) for feed in feeds))))
        store.finish({day: wanted[day] for day in group})
    store.restore_missing_days()
    return len(pending)
