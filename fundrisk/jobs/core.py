"""Jobs of the daily fund report and its stages, each a function of ``(spark, root)``.

``root`` is the folder holding the seven input tables as ``{name}.parquet``. Every job
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.config import DEFAULT_CONFIG, ReportConfig
from fundrisk.functions import excluded, product_of, raw_day_text
from fundrisk.operators import exposure
from fundrisk.operators import report as report_ops
from fundrisk.plans.fund_report import FundReport
from fundrisk.sources.tables import FEEDS, load_tables, typed_day


def fund_report(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT_CONFIG) -> FundReport:
    """The report's plan over the tables under ``root``."""
    return FundReport(load_tables(spark, root), cfg)


def valued_positions(spark: SparkSession, root: str) -> DataFrame:
    """Selected fund positions marked to the same day's close (13 columns)."""
    return fund_report(spark, root).valued_positions


def account_daily(spark: SparkSession, root: str) -> DataFrame:
    """One row per account-day with balance, P&L and the 15 position measures."""
    return fund_report(spark, root).account_daily


def fund_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The fund's daily risk and performance report (24 columns), ascending by day."""
    return fund_report(spark, root).report


def report_with_hedged_net(spark: SparkSession, root: str) -> DataFrame:
    """The daily report with an unheld side counted as 0 when netting long and short."""
    return fund_report(spark, root, DEFAULT_CONFIG.with_(missing_side_as_zero=True)).report


def nav_curve(spark: SparkSession, root: str) -> DataFrame:
    """Daily fund balance, net profit, return and NAV from balances and P&L alone."""
    return fund_report(spark, root).nav_curve


def select_report_days(spark: SparkSession, root: str) -> DataFrame:
    """The report's trading days with their ``tdate`` and ``year`` partition keys."""
    return fund_report(spark, root).report_days


def scan_positions_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Typed position rows of the calendar's daily files."""
    return fund_report(spark, root).scan("positions")


def scan_balances_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Typed balance rows of the calendar's daily files (``occupied`` as ``margin``)."""
    return fund_report(spark, root).scan("balances")


def scan_pnl_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Typed P&L lines of the calendar's daily files."""
    return fund_report(spark, root).scan("daily_pnl")


def normalize_trade_days(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw day value of the three feeds with the date it stands for."""
    tables = load_tables(spark, root)
    parts = []
    for feed in FEEDS:
        df = tables.feed(feed)
        dtype = df.schema["trade_day"].dataType
        parts.append(
            df.filter(F.col("trade_day").isNotNull())
            .select(F.col("trade_day"))
            .distinct()
            .select(
                F.lit(feed).alias("feed"),
                raw_day_text(F.col("trade_day"), dtype).alias("raw"),
                typed_day(df).alias("trade_day"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def derive_product(spark: SparkSession, root: str) -> DataFrame:
    """The product family of each distinct position contract code."""
    codes = load_tables(spark, root).positions.select(F.col("code").cast("string").alias("code")).distinct()
    return codes.select("code", product_of(F.col("code")).alias("product"))


def exclude_accounts(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct account id in the three feeds, flagged when the report leaves it out."""
    tables = load_tables(spark, root)
    ids = None
    for feed in FEEDS:
        part = tables.feed(feed).select(F.col("pid").cast("string").alias("pid")).filter(F.col("pid").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct().select("pid", excluded(F.col("pid"), cfg.excluded_substrings).alias("excluded"))


def account_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Profit and fee per account-day from the calendar's P&L files."""
    return fund_report(spark, root).account_pnl


def balance_pnl_join(spark: SparkSession, root: str) -> DataFrame:
    """Balances aligned with summed P&L, zero balances dropped, with net profit."""
    return fund_report(spark, root).balance_pnl


def stock_index_margin(spark: SparkSession, root: str) -> DataFrame:
    """Stock-index margin per account-day: larger side per contract, summed."""
    plan = fund_report(spark, root)
    return exposure.bucket_margin(plan.valued_positions, True, plan.cfg, "stock_index_margin")


def commodity_margin(spark: SparkSession, root: str) -> DataFrame:
    """Commodity margin per account-day: larger side per contract, summed."""
    plan = fund_report(spark, root)
    return exposure.bucket_margin(plan.valued_positions, False, plan.cfg, "commodity_margin")


def commodity_gross_value(spark: SparkSession, root: str) -> DataFrame:
    """Gross commodity exposure per account-day."""
    plan = fund_report(spark, root)
    return exposure.commodity_gross_value(plan.valued_positions, plan.cfg)


def commodity_side_values(spark: SparkSession, root: str) -> DataFrame:
    """Long, short and net commodity exposure per account-day."""
    plan = fund_report(spark, root)
    return exposure.commodity_side_values(plan.valued_positions, plan.cfg)


def index_side_values(spark: SparkSession, root: str) -> DataFrame:
    """Long, short and net exposure per account-day and stock-index product."""
    plan = fund_report(spark, root)
    return exposure.index_side_values(plan.valued_positions, plan.cfg)


def fund_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The 20 account-day measures summed over accounts per day."""
    return fund_report(spark, root).fund_totals


def margin_proportions(spark: SparkSession, root: str) -> DataFrame:
    """Stock-index and commodity margin as fractions of the fund balance per day."""
    totals = fund_report(spark, root).fund_totals
    return report_ops.with_margin_proportions(totals).select(
        "trade_day", "stock_index_proportion", "commodity_proportion"
    )


def _returns(spark: SparkSession, root: str) -> DataFrame:
    plan = fund_report(spark, root)
    totals = report_ops.fund_daily_totals(plan.balance_pnl, ("balance", "net_profit"))
    return report_ops.with_daily_return(totals)


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    """The fund's daily return, raw (IEEE) and with NaN as 0."""
    return _returns(spark, root).select("trade_day", "raw_return", "daily_return")


def net_asset_value(spark: SparkSession, root: str) -> DataFrame:
    """The fund's additive net asset value curve."""
    return report_ops.running_nav(_returns(spark, root)).select("trade_day", "net_asset_value")

