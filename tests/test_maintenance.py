"""Stored tables kept current file day by file day equal the one-pass jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from fundrisk.config import DEFAULT_CONFIG
from fundrisk.jobs import core, maintenance
from fundrisk.operators import report as report_ops
from fundrisk.plans.fund_report import FundReport
from fundrisk.plans.incremental import DeltaStore, read_stored, run_by_file_day
from fundrisk.sources.tables import load_tables
from tests.compare import rows_match

SCALES = ["sf0.001", "odd"]
SHORT = DEFAULT_CONFIG.with_(end=20180126)
COLUMNS = list(maintenance.INCREMENTAL_COLUMNS)


def _root(data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    return root


def _same(result, expected, columns):
    return rows_match(result.select(*columns).collect(), [tuple(r) for r in expected.select(*columns).collect()], columns)


def _file_days(plan):
    return [r.tdate for r in plan.report_days.collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_update_survives_stop_and_rerun(spark, data_dir, scale, tmp_path):
    root, state = _root(data_dir, scale), str(tmp_path / "state")
    expected = core.fund_report(spark, root, SHORT).report
    maintenance.incremental_daily_update(spark, root, SHORT, state_dir=state, stop_after=3, at_once=1)
    store = DeltaStore(spark, state, core.fund_report(spark, root, SHORT))
    assert len(store.log()) == 3
    result = maintenance.incremental_daily_update(spark, root, SHORT, state_dir=state)
    assert _same(result, expected, COLUMNS) is None
    # Nothing is left to do, even after a day went missing from a stored table.
    lost = sorted(d for d in os.listdir(f"{state}/report") if d.startswith("trade_day="))[5]
    shutil.rmtree(f"{state}/report/{lost}")
    spark.catalog.refreshByPath(f"{state}/report")
    assert run_by_file_day(store, _file_days(store.plan)) == 0
    assert _same(store.report(), expected, COLUMNS) is None


def test_changed_file_days_are_redone(spark, data_dir, tmp_path):
    """A file day that comes again with other rows, or with none, leaves nothing of its old rows."""
    tables = load_tables(spark, _root(data_dir, "sf0.001"))
    first = FundReport(tables, SHORT)
    days = _file_days(first)
    run_by_file_day(DeltaStore(spark, str(tmp_path), first), days)
    gone, fewer = sorted(days)[4], sorted(days)[7]
    keep = (F.col("file_tdate") != gone) & ((F.col("file_tdate") != fewer) | (F.col("pid") != "fm000001"))
    changed = FundReport(tables.replace(**{n: getattr(tables, n).filter(keep) for n in ("positions", "balances", "pnl")}), SHORT)
    store = DeltaStore(spark, str(tmp_path), changed)
    assert run_by_file_day(store, days) == 2
    assert _same(store.report(), changed.report, COLUMNS) is None
    assert _same(store.account_daily(), changed.account_daily, list(maintenance.UPSERT_COLUMNS)) is None


def test_each_configuration_has_its_own_state(spark, data_dir):
    root = _root(data_dir, "sf0.001")
    for cfg in (SHORT.with_(end=20180110), SHORT.with_(end=20180110, index_products=())):
        found = maintenance.incremental_daily_update(spark, root, cfg)
        assert _same(found, core.fund_report(spark, root, cfg).report, COLUMNS) is None
        found = maintenance.backfill_report_days(spark, root, "2018-01-04", "2018-01-08", cfg)
        expected = report_ops.with_daily_return(core.fund_report(spark, root, cfg).report)
        assert _same(found, expected, list(maintenance.BACKFILL_COLUMNS)) is None


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_equals_one_pass(spark, data_dir, scale, tmp_path):
    root, path, cols = _root(data_dir, scale), str(tmp_path / "table"), list(maintenance.UPSERT_COLUMNS)
    for first_end, end in ((20181001, None), (20180315, 20181102), (20180105, 20180108)):
        expected = core.fund_report(spark, root, DEFAULT_CONFIG.with_(end=end)).account_daily
        result = maintenance.account_daily_upsert(spark, root, first_end=first_end, end=end, table_path=path)
        assert _same(result, expected, cols) is None
    # Merging the same new days again changes nothing.
    rerun = maintenance.upsert_account_days(spark, path, load_tables(spark, root), DEFAULT_CONFIG, first_end, end)
    assert _same(rerun.select(*cols), expected, cols) is None


def test_backfill_rewrites_only_its_days(spark, data_dir, tmp_path):
    root, path = _root(data_dir, "sf0.001"), str(tmp_path / "report")
    first, last = "2018-06-01", "2018-06-30"
    maintenance.backfill_report_days(spark, root, first=first, last=last, report_path=path)
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("trade_day=")}
    result = maintenance.backfill_report_days(spark, root, first=first, last=last, report_path=path)
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("trade_day=")}
    cut = dt.date.fromisoformat(first)
    for d, files in before.items():
        if dt.date.fromisoformat(d.split("=", 1)[1]) < cut:
            assert after[d] == files, d
    expected = report_ops.with_daily_return(core.fund_daily_report(spark, root))
    assert _same(result, expected, list(maintenance.BACKFILL_COLUMNS)) is None


def test_only_a_missing_folder_counts_as_no_table(spark, tmp_path):
    assert read_stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_stored(spark, str(tmp_path / "broken")).count()
