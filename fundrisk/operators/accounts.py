"""Account-day P&L and balances.

P&L lines are summed per account-day before any join (map-side partial aggregation keeps
the shuffle small even when one account carries a large share of the lines). Balances are
then aligned with those sums by a full outer join, so an account-day with P&L but no
balance row, or a balance but no P&L, is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.config import ReportConfig
from fundrisk.functions import kept_account, z

K = ["trade_day", "pid"]


def fund_pnl_lines(scanned_pnl: DataFrame, cfg: ReportConfig) -> DataFrame:
    """P&L lines of the fund's accounts with a known account and day.

    Excluded ids are dropped first; a null id passes that filter and is dropped with a
    null day, since such a line cannot be attributed.
    """
    kept = scanned_pnl.filter(kept_account(F.col("pid"), cfg.excluded_substrings, null_is_error=False))
    return kept.filter(F.col("trade_day").isNotNull() & F.col("pid").isNotNull())


def account_pnl(scanned_pnl: DataFrame, cfg: ReportConfig) -> DataFrame:
    """``trade_day, pid, profit, fee``: sums per account-day, missing amounts as 0."""
    return fund_pnl_lines(scanned_pnl, cfg).groupBy(*K).agg(
        F.sum(z("profit")).alias("profit"), F.sum(z("fee")).alias("fee")
    )


def fund_balances(scanned_balances: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Balance rows of the fund's accounts; a null account id raises."""
    return scanned_balances.filter(kept_account(F.col("pid"), cfg.excluded_substrings, null_is_error=True))


def balance_pnl_outer(balances: DataFrame, pnl: DataFrame) -> DataFrame:
    """Full outer join of balance rows with per-account-day P&L, before any filter.

    A repeated balance row repeats its P&L; unmatched rows of either side keep nulls.
    """
    return balances.select(*K, "balance", "margin").join(pnl, K, "full")


def is_zero_balance(balance: F.Column) -> F.Column:
    """True only for a balance of exactly zero (either sign); null is not zero."""
    return F.coalesce(balance == 0, F.lit(False))


def balance_pnl_join(balances: DataFrame, pnl: DataFrame) -> DataFrame:
    """Balance and P&L per account-day without zero-balance rows, with ``net_profit``.

    The zero-balance filter runs after this join and before positions are attached: an idle
    account loses its P&L and reported margin, while its positions still count.
    """
    joined = balance_pnl_outer(balances, pnl).filter(~is_zero_balance(F.col("balance")))
    return joined.withColumn("net_profit", F.col("profit") - F.col("fee")).select(
        *K, "balance", "margin", "profit", "fee", "net_profit"
    )


def monthly_statements(balances: DataFrame, pnl: DataFrame) -> DataFrame:
    """``month, pid, opening_balance, profit, fee, flow, closing_balance`` for each month with a balance or P&L.

    ``balances`` are those of ``fund_balances``, ``pnl`` the sums of ``account_pnl``. ``flow`` is the
    money added or withdrawn: what profit and fees leave unexplained between the latest balance
    before the month and the latest one up to its end. Both sides are summed to months before they meet.
    """
    month = F.trunc("trade_day", "month").alias("month")
    days = balances.filter("balance is not null and trade_day is not null").groupBy(*K).agg(F.max("balance").alias("balance"))
    last = days.groupBy(month, "pid").agg(F.max_by("balance", "trade_day").alias("last_balance"))
    sums = pnl.groupBy(month, "pid").agg(F.sum("profit").alias("profit"), F.sum("fee").alias("fee"))
    history = Window.partitionBy("pid").orderBy("month")
    known = {
        "opening_balance": F.last("last_balance", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1)),
        "closing_balance": F.last("last_balance", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, 0)),
    }
    rows = last.join(sums, ["month", "pid"], "full").withColumns({"profit": z("profit"), "fee": z("fee"), **known})
    flow = F.col("closing_balance") - F.col("opening_balance") - F.col("profit") + F.col("fee")
    return rows.select("month", "pid", "opening_balance", "profit", "fee", flow.alias("flow"), "closing_balance")
