"""Streaming jobs: after all files are consumed they equal the batch jobs, also across a
restart from the same checkpoint with more files landed in between."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fundrisk.jobs import core, ingest, risk
from fundrisk.sources.tables import FEEDS, table_path
from fundrisk.streaming import account_days, late_rows, margin_alerts, monitor
from tests.compare import rows_match

SPLIT = 20180601


def _same(result, expected, columns):
    return rows_match(result.select(*columns).collect(), [tuple(r) for r in expected.select(*columns).collect()], columns)


def _land(spark, root, landing, keep):
    """Append the feed rows whose file day passes ``keep`` as daily files."""
    folders = {}
    for feed in FEEDS:
        folder = os.path.join(landing, feed)
        rows = spark.read.parquet(table_path(root, feed)).filter(keep)
        rows.repartition("file_tdate").write.mode("append").partitionBy("file_tdate").parquet(folder)
        folders[feed] = folder
    return folders


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_account_stream_restarts_without_loss_or_repeats(spark, root, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    folders = _land(spark, root, landing, F.col("file_tdate") <= SPLIT)
    account_days.run_account_stream(spark, root, folders, state_dir=state, max_files_per_trigger=16)
    _land(spark, root, landing, F.col("file_tdate") > SPLIT)
    table = account_days.streaming_account_daily(spark, root, folders, state_dir=state)
    cols = list(account_days.ACCOUNT_COLUMNS)
    assert _same(table, core.account_daily(spark, root), cols) is None
    report = account_days.streaming_fund_report(spark, root, folders, state_dir=state)
    cols = list(account_days.REPORT_COLUMNS)
    assert _same(report, core.fund_daily_report(spark, root), cols) is None


def test_a_batch_of_many_days_writes_few_files(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    folders = _land(spark, root, str(tmp_path / "landing"), F.col("file_tdate") <= SPLIT)
    state = tmp_path / "state"
    store = account_days.run_account_stream(spark, root, folders, state_dir=str(state), max_files_per_trigger=1000)
    days = store.report().count()
    assert days > 50
    assert len([p for p in state.rglob("*.parquet") if "_checkpoint" not in p.parts]) < days


def test_a_day_whose_accounts_all_vanish_leaves_the_report(spark, data_dir, tmp_path):
    plan = core.fund_report(spark, os.path.join(data_dir, "sf0.001"))
    store = account_days.AccountDays(spark, str(tmp_path), plan)
    first, second = dt.date(2018, 1, 2), dt.date(2018, 1, 3)
    columns = "kind STRING, trade_day DATE, pid STRING, balance DOUBLE, margin DOUBLE, profit DOUBLE, fee DOUBLE, product STRING, code STRING, max_margin DOUBLE, gross DOUBLE, long DOUBLE, short DOUBLE"

    def add(batch_id, *rows):
        store.upsert(spark.createDataFrame([(*r, *[None] * (13 - len(r))) for r in rows], columns), batch_id)

    add(0, ("pnl", first, "a", None, None, 5.0, 1.0), ("balances", second, "a", 8.0, 1.0), ("balances", second, "a", 8.0, 1.0))
    assert [(r.trade_day, r.balance) for r in store.report().orderBy("trade_day").collect()] == [(first, 0.0), (second, 16.0)]
    for _ in range(2):  # a replayed batch changes nothing
        add(1, ("balances", first, "a", 0.0, 1.0), ("pnl", second, "a", None, None, 4.0, 0.0))
        assert [(r.trade_day, r.balance, r.net_profit, r.net_asset_value) for r in store.report().collect()] == [(second, 16.0, 8.0, 1.5)]
        assert [tuple(r)[:3] for r in store.account_daily().select("trade_day", "pid", "balance").collect()] == [(second, "a", 8.0)] * 2


def test_kinds_of_deltas_lie_apart_unless_the_store_began_otherwise(spark, data_dir, tmp_path):
    plan, day = core.fund_report(spark, os.path.join(data_dir, "sf0.001")), dt.date(2018, 1, 2)
    columns = "kind STRING, trade_day DATE, pid STRING, balance DOUBLE, margin DOUBLE, profit DOUBLE, fee DOUBLE, product STRING, code STRING, max_margin DOUBLE, gross DOUBLE, long DOUBLE, short DOUBLE"
    balance = spark.createDataFrame([("balances", day, "a", 8.0, 1.0, *[None] * 8)], columns)
    pnl = spark.createDataFrame([("pnl", day, "a", None, None, 5.0, 1.0, *[None] * 6)], columns)
    new, old = tmp_path / "new", tmp_path / "old"
    account_days.merged_deltas(balance.limit(0)).write.parquet(str(old / "deltas" / "batch=0"))
    for state, folders in ((new, {"kind=balances", "kind=pnl"}), (old, {"batch=1", "batch=2"})):
        store = account_days.AccountDays(spark, str(state), plan)
        for batch_id, batch in enumerate((balance.limit(0), balance, pnl)):
            store.upsert(batch, batch_id) if batch_id or state == new else None
        assert {p.parent.name for p in (state / "deltas").rglob("*.parquet")} - {"batch=0"} == folders
        assert [(r.trade_day, r.balance, r.net_profit) for r in store.report().collect()] == [(day, 8.0, 4.0)]


def test_monitor_counts_add_up_to_quarantine(spark, root, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "monitor")
    folders = _land(spark, root, landing, F.col("file_tdate") <= SPLIT)
    monitor.streaming_feed_monitor(spark, root, folders, out_dir=out)
    _land(spark, root, landing, F.col("file_tdate") > SPLIT)
    counts = monitor.streaming_feed_monitor(spark, root, folders, out_dir=out)
    assert counts.groupBy("feed", "file_tdate", "reason").count().filter("count > 1").count() == 0
    totals = counts.groupBy("feed", "reason").agg(F.sum("rows").alias("rows"))
    assert _same(totals, ingest.quarantine_feed_rows(spark, root), ["feed", "reason", "rows"]) is None


def test_monitor_does_not_keep_batches_in_memory(spark, data_dir, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("all columns of a batch would be kept")

    root, out = os.path.join(data_dir, "odd"), str(tmp_path / "monitor")
    folders = _land(spark, root, str(tmp_path / "landing"), F.col("file_tdate") <= SPLIT)
    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    bad = monitor.streaming_feed_monitor(spark, root, folders, out_dir=out).filter("reason != 'ok'").groupBy("feed").agg(F.sum("rows").alias("rows"))
    written = {feed: spark.read.parquet(os.path.join(out, "quarantined", feed)).count() for feed in FEEDS}
    assert {r.feed: r.rows for r in bad.collect()} == {feed: n for feed, n in written.items() if n}


def test_alert_once_per_run_of_short_days(spark):
    days = [dt.date(2018, 1, d) for d in range(1, 11)]
    calendar = spark.createDataFrame([(d,) for d in days], "trade_day DATE")
    short = {"A": (0, 1, 2, 3, 5, 6, 7), "B": (0, 1, 3, 4), "C": (7, 8, 9)}
    calls = [(days[k], pid, float(k)) for pid, own in short.items() for k in own] + [(dt.date(2017, 1, 1), "C", 9.0)]
    found = margin_alerts.margin_alerts(spark.createDataFrame(calls, "trade_day DATE, pid STRING, shortfall DOUBLE"), calendar, 3)
    assert {tuple(r) for r in found.collect()} == {("A", days[0], days[2], 2.0), ("A", days[5], days[7], 7.0), ("C", days[7], days[9], 9.0)}


def test_alerts_after_late_files_and_a_restart_equal_the_batch_job(spark, root, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    odd_days = F.col("file_tdate") % 2 == 1
    folders = _land(spark, root, landing, odd_days)
    margin_alerts.streaming_margin_alerts(spark, root, folders, state_dir=state)
    _land(spark, root, landing, ~odd_days)
    found = margin_alerts.streaming_margin_alerts(spark, root, folders, state_dir=state)
    expected = margin_alerts.margin_alerts(risk.margin_call_days(spark, root), core.select_report_days(spark, root))
    assert _same(found, expected, expected.columns) is None


def test_daily_folders_are_listed_with_a_task_per_core(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    folders = _land(spark, root, str(tmp_path / "landing"), F.col("file_tdate") < 20180115)
    context, setting = spark.sparkContext, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    context.setJobGroup("alerts", "margin alerts of a few days")
    try:
        margin_alerts.streaming_margin_alerts(spark, root, folders, schemas={f: spark.read.parquet(table_path(root, f)).schema for f in FEEDS})
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("alerts") for s in tracker.getJobInfo(job).stageIds]
    assert len(os.listdir(folders["positions"])) > 2 * context.defaultParallelism
    assert 0 < max(s.numTasks for s in stages if s) <= context.defaultParallelism
    assert spark.conf.get(setting) == before


def test_late_rows_count_once(spark, root, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    folders = _land(spark, root, landing, F.col("file_tdate") > SPLIT)
    late_rows.streaming_late_rows(spark, folders, state_dir=state)
    _land(spark, root, landing, F.col("file_tdate") <= SPLIT)
    found = {tuple(r) for r in late_rows.streaming_late_rows(spark, folders, state_dir=state).collect()}
    expected = defaultdict(list)
    for feed in FEEDS:
        rows = spark.read.parquet(table_path(root, feed))
        first = {}
        for r in rows.withColumn("day", late_rows.typed_day(rows)).collect():
            values = repr(tuple(v for k, v in r.asDict().items() if k != "file_tdate"))
            first[r.day, values] = min(r.file_tdate, first.get((r.day, values), r.file_tdate))
        for (day, _), file_day in first.items():
            if day and (dt.datetime.strptime(str(file_day), "%Y%m%d").date() - day).days > 2:
                expected[feed, day].append(file_day)
    assert found == {(*key, len(days), max(days)) for key, days in expected.items()}


def test_quarantine_writes_without_sorting_by_status(spark, root, monkeypatch):
    def refuse(*_):
        raise AssertionError("a partitioned write sorts its rows in memory")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", refuse)
    assert {r.feed for r in ingest.quarantine_feed_rows(spark, root).collect()} == set(FEEDS)


def test_a_row_delivered_again_is_stored_without_a_shuffle_and_counts_once(spark):
    rows = [("2018-01-02", "a", 1.0, day) for day in (20180109, 20180108, 20180110)] + [("2018-01-02", "b", 1.0, day) for day in (20180102, 20180109)]
    stored = late_rows.deliveries(spark.createDataFrame(rows, "trade_day STRING, pid STRING, fee DOUBLE, file_tdate INT"))
    assert stored.count() == len(rows)
    found = late_rows.late_days(stored.withColumn("feed", F.lit("daily_pnl")))
    assert [tuple(r) for r in found.collect()] == [("daily_pnl", dt.date(2018, 1, 2), 1, 20180108)]
