"""Market-risk jobs over bars and valued positions, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.functions import nan_to_null
from fundrisk.jobs.core import fund_report
from fundrisk.operators import factors, lots, market_risk
from fundrisk.operators.positions import position_lots
from fundrisk.plans.fund_report import FundReport
from fundrisk.sources.tables import typed_contracts


def continuous_prices(spark: SparkSession, root: str) -> DataFrame:
    """One unbroken price history per product family, without jumps where contracts change."""
    return market_risk.continuous_prices(fund_report(spark, root).tables.bars)


def margin_call_days(spark: SparkSession, root: str) -> DataFrame:
    """Account-days whose required margin exceeds the account's balance."""
    plan = fund_report(spark, root)
    return market_risk.margin_calls(plan.valued_positions, plan.scan("balances"))


def product_return_correlation(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    """Correlation of returns between the product families held, over ``n`` report days."""
    plan = fund_report(spark, root)
    return market_risk.product_correlations(plan.valued_positions, plan.tables.bars, plan.report_days, n)


def account_var_contribution(spark: SparkSession, root: str, level: float = 0.95) -> DataFrame:
    """Each account's share of the fund's loss at the value-at-risk level on the latest valued day."""
    plan = fund_report(spark, root)
    day = plan.valued_positions.agg(F.max("trade_day")).first()[0]
    return market_risk.account_var_contribution(plan.valued_positions, plan.tables.bars, day, level)


def position_var_backtest(spark: SparkSession, root: str, n: int = 250, level: float = 0.95) -> DataFrame:
    """Value at risk of each day's positions and whether the next market day broke it."""
    plan = fund_report(spark, root)
    return market_risk.position_var_backtest(plan.valued_positions, plan.tables.bars, n, level)


def liquidity_profile(spark: SparkSession, root: str, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """How much of the fund's gross exposure could be closed within each horizon, per day."""
    plan = fund_report(spark, root)
    return market_risk.liquidity_profile(plan.valued_positions, plan.tables.bars, horizons)


def _account_lots(plan: FundReport) -> DataFrame:
    return position_lots(plan.scan("positions"), plan.cfg)


def fifo_realised_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit of every closed position, matching the lots closed with those opened first."""
    plan = fund_report(spark, root)
    return lots.fifo_profit(_account_lots(plan), typed_contracts(plan.tables.contracts), plan.bars)


def roll_cost(spark: SparkSession, root: str) -> DataFrame:
    """What moving positions from expiring contracts to the next ones cost the fund."""
    plan = fund_report(spark, root)
    contracts = plan.tables.contracts.select("code", nan_to_null(F.col("multiple")).alias("multiple"), "expire_day")
    return lots.roll_cost(_account_lots(plan), contracts, plan.bars)


def position_history(spark: SparkSession, root: str) -> DataFrame:
    """Each holding as periods of unchanged lots (``lots.holdings_on`` looks dates up in them)."""
    return lots.position_periods(_account_lots(fund_report(spark, root)))


def weighted_volatility(spark: SparkSession, root: str, decay: float = 0.94) -> DataFrame:
    """Each product family's daily volatility, in which recent days weigh most."""
    return factors.weighted_volatility(continuous_prices(spark, root), decay)


def product_risk_factors(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The few common factors behind the returns of all product families."""
    return factors.risk_factors(continuous_prices(spark, root), k)


def minimum_variance_hedge(spark: SparkSession, root: str) -> DataFrame:
    """How much of each stock-index future to hold so that the fund's daily profit varies least."""
    plan = fund_report(spark, root)
    return factors.minimum_variance_hedge(plan.nav_curve, continuous_prices(spark, root), plan.cfg.index_products)


def similar_accounts(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of accounts that hold nearly the same positions on a day."""
    return factors.similar_accounts(fund_report(spark, root).valued_positions, threshold)


def exposure_changes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each product's change in gross exposure came from prices, and how much from lots traded."""
    return market_risk.exposure_changes(fund_report(spark, root).valued_positions)


def suspect_closes(spark: SparkSession, root: str, limit: float = 0.03) -> DataFrame:
    """Closes that are probably wrong, as they part from their product family, and the exposure that rests on them."""
    plan = fund_report(spark, root)
    return market_risk.suspect_closes(plan.valued_positions, plan.tables.bars, limit)
