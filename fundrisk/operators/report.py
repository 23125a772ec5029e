"""Account-day table and the fund's daily report.

The account-day table joins balances and P&L with the position measures; the fund report
sums it per day, divides margins and profit by the fund balance with IEEE semantics and
adds an additive net asset value curve: ``NAV(t) = 1 + sum of daily returns up to t``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions import ieee_divide, nan_as_zero, z
from fundrisk.operators.exposure import POSITION_MEASURES

K = ["trade_day", "pid"]
ACCOUNT_MEASURES = ("balance", "margin", "profit", "fee", "net_profit", *POSITION_MEASURES)
REPORT_COLUMNS = (
    "trade_day",
    *ACCOUNT_MEASURES,
    "stock_index_proportion",
    "commodity_proportion",
    "net_asset_value",
)


def account_daily(balance_pnl: DataFrame, position_measures: DataFrame) -> DataFrame:
    """One row per balance/P&L row, with the account-day's position measures attached.

    A full outer join on ``(trade_day, pid)``: an account-day with positions but no
    balance or P&L row appears with null balance, and a repeated balance row repeats the
    measures, as the feeds are used exactly as exported.
    """
    return balance_pnl.join(position_measures, K, "full").select(*K, *ACCOUNT_MEASURES)


def fund_daily_totals(account_days: DataFrame, measures: tuple[str, ...] = ACCOUNT_MEASURES) -> DataFrame:
    """Sum each measure over accounts per trading day; a missing value counts 0."""
    return (
        account_days.filter(F.col("trade_day").isNotNull())
        .groupBy("trade_day")
        .agg(*[F.sum(z(m)).alias(m) for m in measures])
    )


def with_margin_proportions(totals: DataFrame) -> DataFrame:
    """Add stock-index and commodity margin over the fund balance (IEEE division)."""
    return totals.withColumn(
        "stock_index_proportion", ieee_divide("stock_index_margin", "balance")
    ).withColumn("commodity_proportion", ieee_divide("commodity_margin", "balance"))


def with_daily_return(totals: DataFrame) -> DataFrame:
    """Add ``raw_return = net_profit / balance`` and ``daily_return`` with NaN as 0."""
    return totals.withColumn("raw_return", ieee_divide("net_profit", "balance")).withColumn(
        "daily_return", nan_as_zero("raw_return")
    )


def running_nav(returns: DataFrame, return_col: str = "daily_return") -> DataFrame:
    """Add ``net_asset_value = 1 + running sum of returns`` in ``trade_day`` order.

    The window has no partition key, so it runs in a single task; that is safe only
    because its input has one row per day (a few hundred rows per year).
    """
    w = Window.orderBy("trade_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return returns.withColumn("net_asset_value", F.lit(1.0) + F.sum(return_col).over(w))


def fund_daily_report(account_days: DataFrame) -> DataFrame:
    """The 24-column daily report, ascending by day."""
    totals = fund_daily_totals(account_days)
    report = running_nav(with_daily_return(with_margin_proportions(totals)))
    return report.select(*REPORT_COLUMNS).orderBy("trade_day")


def nav_curve(balance_pnl: DataFrame) -> DataFrame:
    """Daily balance, net profit, return and NAV from balances and P&L alone."""
    totals = fund_daily_totals(balance_pnl, ("balance", "net_profit"))
    curve = running_nav(with_daily_return(totals))
    return curve.select("trade_day", "balance", "net_profit", "daily_return", "net_asset_value").orderBy("trade_day")
