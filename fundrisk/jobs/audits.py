"""Data-quality and reconciliation jobs, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.functions import nan_to_null, tdate_of
from fundrisk.jobs.core import fund_report
from fundrisk.plans.fund_report import FundReport
from fundrisk.operators import audits, breakdowns, positions, pricing
from fundrisk.operators.accounts import fund_pnl_lines
from fundrisk.sources.calendar import session_days
from fundrisk.sources.tables import FEEDS, TABLE_NAMES, load_tables, typed_bars, typed_contracts, typed_day, typed_pnl


def unvalued_positions(spark: SparkSession, root: str) -> DataFrame:
    """Selected fund positions that valuation drops, with the reason."""
    plan = fund_report(spark, root)
    return positions.unvalued_positions(
        plan.scan("positions"), plan.contracts, plan.products, plan.bars, plan.cfg
    )


def zero_balance_account_days(spark: SparkSession, root: str) -> DataFrame:
    """Account-days the zero-balance rule drops, and whether their positions still count."""
    plan = fund_report(spark, root)
    return audits.zero_balance_account_days(plan.fund_balances, plan.account_pnl, plan.valued_positions)


def missing_balance_days(spark: SparkSession, root: str) -> DataFrame:
    """Account-days with positions or P&L but no balance row."""
    plan = fund_report(spark, root)
    return audits.missing_balance_days(plan.fund_balances, plan.account_pnl, plan.valued_positions)


def dir_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Position side spellings other than exactly Long or Short."""
    plan = fund_report(spark, root)
    return audits.dir_spelling_audit(plan.scan("positions"), plan.valued_positions, plan.cfg)


def report_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per report day: rows from each feed, bars and valuation; presence in the report."""
    plan = fund_report(spark, root)
    scans = {feed: plan.scan(feed) for feed in FEEDS}
    bars = typed_bars(plan.tables.bars)
    return audits.report_day_coverage(plan.report_days, scans, bars, plan.valued_positions, plan.report)


def unhedged_exposure_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per day and bucket: reported fund net beside fund long minus fund short."""
    return audits.unhedged_exposure_gap(fund_report(spark, root).account_daily)


def margin_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Broker-reported margin against margin computed from positions, per account-day."""
    return audits.margin_reconciliation(fund_report(spark, root).account_daily)


def equity_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Balance changes not explained by net profit, per account-day."""
    plan = fund_report(spark, root)
    return audits.equity_reconciliation(plan.fund_balances, plan.account_pnl)


def mtm_pnl_check(spark: SparkSession, root: str) -> DataFrame:
    """Reported mark-to-market P&L against carried lots times the price move."""
    plan = fund_report(spark, root)
    lines = fund_pnl_lines(plan.scan("daily_pnl", keep=("pnl_type",)), plan.cfg)
    return pricing.mtm_pnl_check(plan.valued_positions, typed_bars(plan.tables.bars), lines)


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Contracts with missing bars on trading days while listed."""
    plan = fund_report(spark, root)
    days = session_days(plan.tables.calendar, plan.cfg.session_product, plan.cfg.session_exchange)
    bars = plan.tables.bars.select("trade_day", F.col("code").cast("string").alias("code"), "close")
    return audits.bar_gaps(days, plan.tables.contracts, bars)


def feed_days(spark: SparkSession, root: str) -> DataFrame:
    """``feed, pid, trade_day, file_tdate`` of every raw row of the three feeds."""
    tables = load_tables(spark, root)
    parts = [
        tables.feed(feed).select(
            F.lit(feed).alias("feed"),
            F.col("pid").cast("string").alias("pid"),
            typed_day(tables.feed(feed)).alias("trade_day"),
            F.col("file_tdate"),
        )
        for feed in FEEDS
    ]
    return audits.union_all(parts)


def account_activity_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each account's active span and the days each feed covers it."""
    plan = fund_report(spark, root)
    return audits.account_activity_spans(feed_days(spark, root), plan.cfg)


def late_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed by delay between their export file's day and their own day."""
    rows = feed_days(spark, root).withColumn("file_day", F.to_date(F.col("file_tdate").cast("string"), "yyyyMMdd"))
    return audits.late_rows_audit(rows)


def _file_counts(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root)
    parts = [
        tables.feed(feed).groupBy("file_tdate").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), "file_tdate", "rows"
        )
        for feed in FEEDS
    ]
    return audits.union_all(parts)


def off_calendar_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows in export files dated on days that are not report days."""
    plan = fund_report(spark, root)
    sessions = session_days(plan.tables.calendar, plan.cfg.session_product, plan.cfg.session_exchange)
    return audits.off_calendar_rows(
        _file_counts(spark, root),
        plan.report_days.select("tdate"),
        sessions.select(tdate_of(F.col("trade_day")).alias("tdate")),
    )


def calendar_session_diff(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the SESH and SZEX day-session calendars disagree."""
    plan = fund_report(spark, root)
    cal = plan.tables.calendar
    product = plan.cfg.session_product
    sesh = session_days(cal, product, "SESH").withColumn("_a", F.lit(True))
    szex = session_days(cal, product, "SZEX").withColumn("_b", F.lit(True))
    diff = sesh.join(szex, "trade_day", "full").filter(F.col("_a").isNull() | F.col("_b").isNull())
    diff = diff.select("trade_day", F.when(F.col("_a"), F.lit("SESH")).otherwise(F.lit("SZEX")).alias("listed_by"))
    counts = _file_counts(spark, root).groupBy("file_tdate").agg(F.sum("rows").alias("feed_rows"))
    out = diff.withColumn("file_tdate", tdate_of(F.col("trade_day"))).join(counts, "file_tdate", "left")
    return out.select("trade_day", "listed_by", F.coalesce("feed_rows", F.lit(0)).cast("bigint").alias("feed_rows"))


def duplicate_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated rows in each raw input table."""
    tables = load_tables(spark, root)
    return audits.duplicate_rows_audit({name: tables.by_name(name) for name in TABLE_NAMES})


def validate_lookup_tables(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys, case-variant keys and null values in the lookup tables."""
    tables = load_tables(spark, root)
    return audits.validate_lookup_tables(tables.calendar, tables.contracts, tables.products)


def fee_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Fees charged, rebates and missing or garbled fee lines per account and month."""
    plan = fund_report(spark, root)
    raw = plan.selected("daily_pnl").withColumn("raw_fee", F.col("fee"))
    lines = typed_pnl(raw, keep=("raw_fee", "pnl_type", "trade_count"))
    return breakdowns.fee_reconciliation(lines, plan.cfg)


def summed_pnl_files(selected: DataFrame) -> DataFrame:
    """P&L lines summed per account, day and export file, with their number ``lines``.

    Any account-day's sums over some of the files stay the same, from far fewer rows. Days are read
    from their text here, once for each sum.
    """
    amounts = {c: nan_to_null(F.col(c).cast("double")) for c in ("profit", "fee")}
    sums = [F.sum(c).alias(c) for c in amounts]
    rows = selected.withColumns(amounts).groupBy("trade_day", "pid", "file_tdate").agg(*sums, F.count("*").alias("lines"))
    return rows.withColumn("trade_day", typed_day(rows))


def late_row_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much rows from later files change each day's fund figures."""
    given = fund_report(spark, root)
    # Both reports and the count of late rows need the P&L lines, so these are read and summed once.
    pnl = summed_pnl_files(given.selected("daily_pnl")).withColumn("code", F.lit(None).cast("string")).checkpoint()
    full = FundReport(given.tables.replace(pnl=pnl), given.cfg)
    tables = full.tables
    on_time = {
        name: tables.feed(name).filter(F.col("file_tdate") == tdate_of(typed_day(tables.feed(name))))
        for name in FEEDS
    }
    timely = FundReport(
        tables.replace(positions=on_time["positions"], balances=on_time["balances"], pnl=on_time["daily_pnl"]), full.cfg
    )
    cols = ["balance", "net_profit", "commodity_nn_value"]
    a = full.report.select("trade_day", *[F.col(c).alias(f"{c}_full") for c in cols])
    b = timely.report.select("trade_day", *[F.col(c).alias(f"{c}_on_time") for c in cols])
    late_rows = audits.union_all(
        [
            full.selected(feed)
            .select(typed_day(tables.feed(feed)).alias("trade_day"), "file_tdate", (F.col("lines") if feed == "daily_pnl" else F.lit(1)).alias("lines"))
            .filter(F.col("trade_day").isNotNull() & (F.col("file_tdate") != tdate_of(F.col("trade_day"))))
            .select("trade_day", "lines")
            for feed in FEEDS
        ]
    ).groupBy("trade_day").agg(F.sum("lines").alias("rows_late"))
    out = a.join(b, "trade_day", "full").join(late_rows, "trade_day", "left")
    sel = ["trade_day"]
    for c in cols:
        f, o = F.coalesce(f"{c}_full", F.lit(0.0)), F.coalesce(f"{c}_on_time", F.lit(0.0))
        sel += [f.alias(f"{c}_full"), o.alias(f"{c}_on_time"), (f - o).alias(f"{c}_late")]
    sel.append(F.coalesce("rows_late", F.lit(0)).cast("bigint").alias("rows_late"))
    return out.select(*sel)

