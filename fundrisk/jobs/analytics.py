"""Performance, exposure and risk jobs over the report, each a function of ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.config import DEFAULT_CONFIG
from fundrisk.jobs.audits import feed_days
from fundrisk.jobs.core import fund_report
from fundrisk.operators import account_views, breakdowns, performance, pricing, simulation
from fundrisk.operators.positions import fund_positions, position_lots, value_positions
from fundrisk.sources.tables import typed_bars


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """The fund's return per calendar month with month-end NAV."""
    return performance.monthly_returns(fund_report(spark, root).report)


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yearly return, profit, fees, year-end NAV and deepest drawdown."""
    return performance.yearly_summary(fund_report(spark, root).report)


def drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Daily drawdown of NAV from its running peak and days under water."""
    return performance.drawdown(fund_report(spark, root).report)


def rolling_volatility(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    """Trailing mean and sample standard deviation of the daily return."""
    return performance.rolling_volatility(fund_report(spark, root).report, window)


def return_var(spark: SparkSession, root: str, window: int = 250, level: float = 0.95) -> DataFrame:
    """Trailing historical one-day value at risk of the fund."""
    return performance.return_var(fund_report(spark, root).report, window, level)


def fund_leverage(spark: SparkSession, root: str) -> DataFrame:
    """Gross and net exposure per day relative to the fund balance."""
    return performance.fund_leverage(fund_report(spark, root).report)


def account_nav(spark: SparkSession, root: str) -> DataFrame:
    """Each account's additive NAV curve."""
    return account_views.account_nav(fund_report(spark, root).account_daily)


def account_cumulative_profit(spark: SparkSession, root: str) -> DataFrame:
    """Running net profit and fees per account."""
    return account_views.account_cumulative_profit(fund_report(spark, root).account_daily)


def account_margin_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Margins as fractions of each account-day's own balance."""
    return account_views.account_margin_ratios(fund_report(spark, root).account_daily)


def top_accounts_by_exposure(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The accounts with the largest gross exposure on each day."""
    return account_views.top_accounts_by_exposure(fund_report(spark, root).account_daily, k)


def largest_daily_losses(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The account-days with the largest net losses."""
    return account_views.largest_daily_losses(fund_report(spark, root).account_daily, k)


def account_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Each account's share of fund balance, margin and net profit per day."""
    return account_views.account_contribution(fund_report(spark, root).account_daily)


def account_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Monthly approximate quantiles of account daily returns."""
    navs = account_views.account_nav(fund_report(spark, root).account_daily)
    return account_views.account_return_quantiles(navs)


def active_accounts_estimate(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per day across the three feeds (HyperLogLog++)."""
    rows = feed_days(spark, root).filter(F.col("pid").isNotNull() & F.col("trade_day").isNotNull())
    return rows.groupBy("trade_day").agg(F.approx_count_distinct("pid", rsd).alias("accounts"))


def product_daily_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Fund exposure and margin per product family and day."""
    plan = fund_report(spark, root)
    return breakdowns.product_daily_exposure(plan.valued_positions, plan.cfg)


def hedge_flag_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Gross exposure per day split by hedge flag."""
    plan = fund_report(spark, root)
    pos = fund_positions(plan.scan("positions", keep=("hedge_flag",)), plan.cfg)
    valued = value_positions(pos, plan.contracts, plan.products, plan.bars)
    return breakdowns.hedge_flag_exposure(valued, plan.cfg)


def broker_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Equity and reported margin per broker and day."""
    plan = fund_report(spark, root)
    return breakdowns.broker_daily_summary(plan.scan("balances", keep=("broker",)), plan.cfg)


def pnl_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Fund profit and fees per day and P&L type."""
    plan = fund_report(spark, root)
    return breakdowns.pnl_by_type(plan.scan("daily_pnl", keep=("pnl_type",)), plan.cfg)


def pnl_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Fund profit and fees per day and product family."""
    plan = fund_report(spark, root)
    return breakdowns.pnl_by_product(plan.scan("daily_pnl"), plan.cfg)


def contract_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the contract with the largest share of gross exposure."""
    return breakdowns.contract_concentration(fund_report(spark, root).valued_positions)


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change in lots per account, contract and side."""
    plan = fund_report(spark, root)
    return breakdowns.position_changes(position_lots(plan.scan("positions"), plan.cfg))


def expiring_positions(spark: SparkSession, root: str, horizon: int = 10) -> DataFrame:
    """Valued positions in contracts expiring within the horizon."""
    plan = fund_report(spark, root)
    return breakdowns.expiring_positions(plan.valued_positions, plan.tables.contracts, horizon)


def open_interest_share(spark: SparkSession, root: str) -> DataFrame:
    """The fund's lots per contract and day as a share of open interest."""
    plan = fund_report(spark, root)
    bars = plan.tables.bars.select("trade_day", F.col("code").cast("string").alias("code"), "open_interest")
    return breakdowns.open_interest_share(plan.scan("positions"), bars, plan.cfg)


def stress_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Fund P&L per day under fixed price shocks per bucket."""
    plan = fund_report(spark, root)
    return breakdowns.stress_scenarios(plan.valued_positions, plan.cfg)


def adjustment_remarks(spark: SparkSession, root: str) -> DataFrame:
    """P&L lines whose remark mentions correction, reversal or manual."""
    plan = fund_report(spark, root)
    return breakdowns.adjustment_remarks(plan.scan("daily_pnl", keep=("pnl_type", "remark")), plan.cfg)


def settle_valued_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions valued at the settlement price."""
    plan = fund_report(spark, root)
    pos = fund_positions(plan.scan("positions"), plan.cfg)
    return pricing.valued_at_settle(pos, plan.contracts, plan.products, plan.prices("settle"))


def valued_positions_last_close(spark: SparkSession, root: str) -> DataFrame:
    """Positions valued at the latest known close on or before their day."""
    plan = fund_report(spark, root)
    pos = fund_positions(plan.scan("positions"), plan.cfg)
    return pricing.valued_at_last_close(pos, plan.contracts, plan.products, typed_bars(plan.tables.bars))


def report_for_period(
    spark: SparkSession,
    root: str,
    start: int = DEFAULT_CONFIG.start,
    end: int | None = None,
    index_products: tuple[str, ...] = DEFAULT_CONFIG.index_products,
    excluded_substrings: tuple[str, ...] = DEFAULT_CONFIG.excluded_substrings,
) -> DataFrame:
    """The fund report with start, end, index products and exclusions as parameters."""
    cfg = DEFAULT_CONFIG.with_(
        start=start, end=end, index_products=tuple(index_products), excluded_substrings=tuple(excluded_substrings)
    )
    rep = fund_report(spark, root, cfg).report
    return rep.select(
        "trade_day",
        "balance",
        "net_profit",
        "stock_index_margin",
        "commodity_margin",
        "stock_index_proportion",
        "commodity_proportion",
        "net_asset_value",
    )



def monte_carlo_var(
    spark: SparkSession,
    root: str,
    paths: int = 10000,
    horizons: tuple[int, ...] = (1, 10),
    levels: tuple[float, ...] = simulation.LEVELS,
    seed: int = 20180101,
    as_of: str | None = None,
) -> DataFrame:
    """Loss quantiles of the fund's positions on the report day ``as_of`` (ISO date; by
    default the last day with valued positions), from ``paths`` bootstrapped price paths per
    horizon over the bar history up to that day, so no later price enters."""
    plan = fund_report(spark, root)
    valued = plan.valued_positions
    if as_of is None:
        as_of = valued.agg(F.max("trade_day")).first()[0]
    else:
        as_of = dt.date.fromisoformat(as_of)
    schema = "as_of_day DATE, horizon_days INT, paths INT, level DOUBLE, value_at_risk DOUBLE, expected_shortfall DOUBLE"
    if as_of is None:
        return spark.createDataFrame([], schema)
    exposure = simulation.net_exposure(valued, as_of).checkpoint()
    returns = simulation.held_returns(exposure, plan.tables.bars, as_of).checkpoint()
    parts = []
    for h in horizons:
        losses = simulation.path_losses(exposure, returns, paths, h, seed + h, plan.cfg.max_broadcast_bytes).checkpoint()
        q = simulation.loss_quantiles(losses, levels)
        parts.append(
            q.select(
                F.lit(as_of).alias("as_of_day"),
                F.lit(h).alias("horizon_days"),
                F.lit(paths).alias("paths"),
                "level",
                "value_at_risk",
                "expected_shortfall",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("horizon_days", "level")
