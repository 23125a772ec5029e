"""Alternative prices for positions: settlement price, latest known close, close-to-close
moves for checking mark-to-market P&L.

The as-of lookup ("latest close on or before the position's day") is done per distinct
``(trade_day, code)`` key, never per position row: keys are bounded by contracts times days,
so a contract held by many accounts cannot skew the window, and the priced keys are then
joined back to the positions by an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions import z
from fundrisk.operators.positions import value_positions

K3 = ["trade_day", "pid", "code"]


def daily_closes(bars: DataFrame) -> DataFrame:
    """One non-null close per ``(trade_day, code)``: the largest when a day repeats."""
    return (
        bars.filter(F.col("close").isNotNull())
        .groupBy("trade_day", "code")
        .agg(F.max("close").alias("close"))
    )


def last_close_prices(keys: DataFrame, bars: DataFrame) -> DataFrame:
    """For each ``(trade_day, code)`` key, the latest non-null close on or before it.

    Returns ``trade_day, code, close, price_day``; keys with no earlier bar are dropped.
    Bars and keys are merged into one row per contract and day, and the last close seen is
    carried forward in day order.
    """
    closes = bars.filter("close is not null").select("trade_day", "code", "close", F.lit(False).alias("_is_key"))
    wanted = keys.select("trade_day", "code", F.lit(None).cast("double").alias("close"), F.lit(True).alias("_is_key"))
    merged = closes.unionByName(wanted).groupBy("trade_day", "code").agg(F.max("close").alias("close"), F.max("_is_key").alias("_is_key"))
    w = Window.partitionBy("code").orderBy("trade_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bar = F.when(F.col("close").isNotNull(), F.struct("close", F.col("trade_day").alias("day")))
    priced = merged.withColumn("_last", F.last(bar, ignorenulls=True).over(w)).filter(F.col("_is_key") & F.col("_last").isNotNull())
    return priced.select("trade_day", "code", F.col("_last.close").alias("close"), F.col("_last.day").alias("price_day"))


def valued_at_last_close(positions: DataFrame, contracts: DataFrame, products: DataFrame, bars: DataFrame) -> DataFrame:
    """Fund positions valued at the latest close on or before their day."""
    prices = last_close_prices(positions, bars)
    valued = value_positions(positions, contracts, products, prices)
    return valued.select(
        "trade_day",
        "pid",
        "code",
        "dir",
        "product",
        "total_pos",
        "close",
        "price_day",
        F.datediff("trade_day", "price_day").cast("int").alias("stale_days"),
        "value",
        "margin",
    )


def valued_at_settle(positions: DataFrame, contracts: DataFrame, products: DataFrame, settles: DataFrame) -> DataFrame:
    """Fund positions valued at the day's settlement price."""
    valued = value_positions(positions, contracts, products, settles, price="settle")
    return valued.select("trade_day", "pid", "code", "dir", "product", "total_pos", "settle", "value", "margin")


def previous_closes(bars: DataFrame) -> DataFrame:
    """``trade_day, code, prev_close``: the close of the contract's previous bar day with a
    non-null close, for every bar day that has a non-null close."""
    closes = daily_closes(bars)
    w = Window.partitionBy("code").orderBy("trade_day")
    return closes.select("trade_day", "code", F.lag("close").over(w).alias("prev_close"))


def mtm_pnl_check(valued: DataFrame, bars: DataFrame, pnl_lines: DataFrame) -> DataFrame:
    """Reported mark-to-market P&L per account, contract and day against carried lots
    times the close-to-close move (``sign * prev_pos * multiple * (close - prev_close)``)."""
    sign = F.when(F.col("dir") == "Long", F.lit(1.0)).when(F.col("dir") == "Short", F.lit(-1.0))
    sided = valued.filter(F.col("dir").isin("Long", "Short")).join(previous_closes(bars), ["trade_day", "code"], "left")
    move = sign * F.col("prev_pos") * F.col("multiple") * (F.col("close") - F.col("prev_close"))
    expected = sided.groupBy(*K3).agg(F.sum(move).alias("expected"))
    reported = (
        pnl_lines.filter(F.col("pnl_type") == "mtm").groupBy(*K3).agg(F.sum(z("profit")).alias("reported"))
    )
    return expected.join(reported, K3, "full").select(
        *K3, "expected", "reported", (F.col("reported") - F.col("expected")).alias("diff")
    )
