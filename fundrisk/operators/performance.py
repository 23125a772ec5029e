"""Fund-level performance over the daily report: periods, drawdown, volatility, VaR.

All of these read the report, which has one row per trading day, so their windows without a
partition key work on a few hundred rows per year of history and run in one task safely.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions import ieee_divide, nan_as_zero


def _order():
    """Report rows in day order (one row per day, so one task holds them safely)."""
    return Window.orderBy("trade_day")


def _to_date():
    return _order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_return(report: DataFrame) -> DataFrame:
    """Add ``r = net_profit / balance`` (IEEE, NaN as 0), the return the NAV adds up."""
    return report.withColumn("r", nan_as_zero(ieee_divide("net_profit", "balance")))


def _best_worst() -> list:
    return [
        F.min_by("trade_day", F.struct(-F.col("r"), F.col("trade_day"))).alias("best_day"),
        F.min_by("trade_day", F.struct(F.col("r"), F.col("trade_day"))).alias("worst_day"),
    ]


def monthly_returns(report: DataFrame) -> DataFrame:
    """Per month: summed return, month-end NAV, net profit, days, best and worst day."""
    rows = with_return(report).withColumn("month", F.trunc("trade_day", "month"))
    return rows.groupBy("month").agg(
        F.sum("r").alias("month_return"),
        F.max_by("net_asset_value", "trade_day").alias("end_nav"),
        F.sum("net_profit").alias("net_profit"),
        F.count(F.lit(1)).alias("days"),
        *_best_worst(),
    )


def with_drawdown(report: DataFrame) -> DataFrame:
    """Add ``peak`` (running maximum NAV), ``drawdown`` and ``days_under``."""
    rows = report.withColumn("_rn", F.row_number().over(_order()))
    rows = rows.withColumn("peak", F.max("net_asset_value").over(_to_date()))
    rows = rows.withColumn("drawdown", F.col("net_asset_value") - F.col("peak"))
    at_peak = F.when(F.col("net_asset_value") == F.col("peak"), F.col("_rn"))
    rows = rows.withColumn("_last_peak", F.max(at_peak).over(_to_date()))
    days_under = F.coalesce(F.col("_rn") - F.col("_last_peak"), F.col("_rn"))
    return rows.withColumn("days_under", days_under.cast("bigint")).drop("_rn", "_last_peak")


def drawdown(report: DataFrame) -> DataFrame:
    return with_drawdown(report).select("trade_day", "net_asset_value", "peak", "drawdown", "days_under")


def yearly_summary(report: DataFrame) -> DataFrame:
    """Per calendar year: return, profit, fees, year-end NAV and deepest drawdown."""
    rows = with_return(with_drawdown(report)).withColumn("year", F.year("trade_day"))
    return rows.groupBy("year").agg(
        F.sum("r").alias("year_return"),
        F.sum("net_profit").alias("net_profit"),
        F.sum("fee").alias("fee"),
        F.max_by("net_asset_value", "trade_day").alias("end_nav"),
        F.coalesce(F.min("drawdown"), F.lit(0.0)).alias("max_drawdown"),
        F.count(F.lit(1)).alias("days"),
    )


def rolling_volatility(report: DataFrame, window: int = 20) -> DataFrame:
    """Trailing mean and sample standard deviation of the return over ``window`` rows."""
    w = _order().rowsBetween(-(window - 1), Window.currentRow)
    rows = with_return(report)
    full = F.count("r").over(w) == window
    return rows.select(
        "trade_day",
        F.when(full, F.avg("r").over(w)).alias("mean_return"),
        F.when(full, F.stddev_samp("r").over(w)).alias("volatility"),
    )


def return_var(report: DataFrame, window: int = 250, level: float = 0.95) -> DataFrame:
    """Historical one-day value at risk from the trailing ``window`` returns.

    The ``ceil(window * (1 - level))``-th smallest return in the window is the loss
    quantile; the window holds at most ``window`` values per row.
    """
    pos = max(1, math.ceil(round(window * (1 - level), 9)))
    w = _order().rowsBetween(-(window - 1), Window.currentRow)
    rows = with_return(report)
    rows = rows.withColumn("_n", F.count("r").over(w)).withColumn("_rs", F.sort_array(F.collect_list("r").over(w)))
    q = F.element_at("_rs", pos)
    return (
        rows.filter(F.col("_n") == window)
        .withColumn("var_return", -q)
        .select("trade_day", "var_return", (F.col("var_return") * F.col("balance")).alias("var_amount"))
    )


def fund_leverage(report: DataFrame) -> DataFrame:
    """Gross and net exposure per day and as multiples of the fund balance."""
    gross = (
        F.col("commodity_nn_value")
        + F.col("if_long_value")
        + F.col("if_short_value")
        + F.col("ih_long_value")
        + F.col("ih_short_value")
        + F.col("ic_long_value")
        + F.col("ic_short_value")
    )
    net = F.col("commodity_net_value") + F.col("if_value") + F.col("ih_value") + F.col("ic_value")
    rows = report.select("trade_day", "balance", gross.alias("gross_exposure"), net.alias("net_exposure"))
    return rows.select(
        "trade_day",
        "gross_exposure",
        "net_exposure",
        ieee_divide("gross_exposure", "balance").alias("gross_leverage"),
        ieee_divide("net_exposure", "balance").alias("net_leverage"),
    )
