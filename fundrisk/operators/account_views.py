"""Per-account views over the account-day table: NAV, running profit, ratios, rankings.

Windows here are partitioned by account and ordered by day, so a task holds one account's
history (a few hundred rows per year), never a whole day or the whole table. Rankings
within a day use the sliced top-k of ``topk``; the day totals they divide by come from an
aggregation joined back, not from a window over the whole day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions import ieee_divide, nan_as_zero, z
from fundrisk.operators.topk import top_k_per_group

K = ["trade_day", "pid"]
GROSS_PARTS = (
    "commodity_nn_value",
    "if_long_value",
    "if_short_value",
    "ih_long_value",
    "ih_short_value",
    "ic_long_value",
    "ic_short_value",
)


def per_account_day(account_days: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Sum measures per ``(trade_day, pid)`` with null as 0 (repeated rows each count)."""
    return account_days.filter(F.col("trade_day").isNotNull()).groupBy(*K).agg(
        *[F.sum(z(m)).alias(m) for m in measures]
    )


def _history():
    """An account's rows from its first day up to the current one."""
    return Window.partitionBy("pid").orderBy("trade_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def account_nav(account_days: DataFrame) -> DataFrame:
    """Each account's additive NAV from its own balance and net profit."""
    rows = per_account_day(account_days, ("balance", "net_profit"))
    rows = rows.withColumn("daily_return", nan_as_zero(ieee_divide("net_profit", "balance")))
    w = _history()
    return rows.select(
        *K,
        "balance",
        "net_profit",
        "daily_return",
        (F.lit(1.0) + F.sum("daily_return").over(w)).alias("net_asset_value"),
        F.count(F.lit(1)).over(w).alias("days"),
    )


def account_cumulative_profit(account_days: DataFrame) -> DataFrame:
    """Running net profit and fees per account."""
    rows = per_account_day(account_days, ("net_profit", "fee"))
    w = _history()
    return rows.select(
        *K,
        "net_profit",
        "fee",
        F.sum("net_profit").over(w).alias("cum_net_profit"),
        F.sum("fee").over(w).alias("cum_fee"),
    )


def account_margin_ratios(account_days: DataFrame) -> DataFrame:
    """Computed and reported margin over each account-day's own balance."""
    bal = F.col("balance")
    return account_days.select(
        *K,
        "balance",
        F.when(bal.isNotNull(), ieee_divide(z("stock_index_margin"), bal)).alias("stock_index_ratio"),
        F.when(bal.isNotNull(), ieee_divide(z("commodity_margin"), bal)).alias("commodity_ratio"),
        ieee_divide("margin", "balance").alias("used_ratio"),
    )


def _day_totals(rows: DataFrame, measures: dict[str, str]) -> DataFrame:
    return rows.groupBy("trade_day").agg(*[F.sum(src).alias(dst) for src, dst in measures.items()])


def top_accounts_by_exposure(account_days: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest gross exposure per day and their share."""
    gross = sum((z(c) for c in GROSS_PARTS[1:]), z(GROSS_PARTS[0]))
    rows = account_days.filter(F.col("trade_day").isNotNull()).groupBy(*K).agg(F.sum(gross).alias("gross"))
    totals = _day_totals(rows, {"gross": "_day_gross"})
    top = top_k_per_group(rows, ["trade_day"], [F.col("gross").desc(), F.col("pid").asc()], k)
    return top.join(totals, "trade_day").select(
        "trade_day",
        F.col("rank").cast("int").alias("rank"),
        "pid",
        "gross",
        ieee_divide("gross", "_day_gross").alias("share"),
    )


def largest_daily_losses(account_days: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` account-days with the largest net losses over the whole period.

    ``orderBy(...).limit(k)`` plans a distributed top-k (each partition keeps its best
    ``k``), so no task sorts the whole table; only the ``k`` winners are ranked.
    """
    rows = per_account_day(account_days, ("net_profit", "balance")).filter(F.col("net_profit") < 0)
    order = [F.col("net_profit").asc(), F.col("trade_day").asc(), F.col("pid").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *K,
        "net_profit",
        "balance",
        ieee_divide("net_profit", "balance").alias("loss_ratio"),
    )


def account_contribution(account_days: DataFrame) -> DataFrame:
    """Each account's share of the fund's balance, margin and net profit per day."""
    rows = per_account_day(account_days, ("balance", "margin", "net_profit"))
    totals = _day_totals(rows, {"balance": "_tb", "margin": "_tm", "net_profit": "_tp"})
    return rows.join(totals, "trade_day").select(
        *K,
        "balance",
        ieee_divide("balance", "_tb").alias("balance_share"),
        ieee_divide("margin", "_tm").alias("margin_share"),
        ieee_divide("net_profit", "_tp").alias("profit_share"),
    )


def account_return_quantiles(account_navs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly spread of finite account daily returns (approximate quantiles, exact n)."""
    r = F.col("daily_return")
    finite = account_navs.filter(~F.isnan(r) & (F.abs(r) != float("inf")))
    probs = [0.01, 0.05, 0.5, 0.95, 0.99]
    q = F.percentile_approx(r, probs, accuracy)
    out = finite.groupBy(F.trunc("trade_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    names = ["p01", "p05", "p50", "p95", "p99"]
    return out.select("month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
