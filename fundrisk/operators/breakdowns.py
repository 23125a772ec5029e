"""Breakdowns of the fund's exposure and P&L by product, hedge flag, broker, P&L type,
contract, plus position-level risk views (lot changes, expiries, open interest, stress).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrisk.config import ReportConfig
from fundrisk.functions import ieee_divide, in_set, kept_account, product_of, z
from fundrisk.operators.accounts import fund_pnl_lines, is_zero_balance


def product_daily_exposure(valued: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Fund long, short and gross value, margin and accounts per day and product."""
    v = z("value")
    per_code = valued.groupBy("trade_day", "pid", "product", "code").agg(
        F.max("margin").alias("max_margin"),
        F.sum(v).alias("gross"),
        F.sum(F.when(F.col("dir") == "Long", v)).alias("long"),
        F.sum(F.when(F.col("dir") == "Short", v)).alias("short"),
    )
    out = per_code.groupBy("trade_day", "product").agg(
        F.sum(z("long")).alias("long_value"),
        F.sum(z("short")).alias("short_value"),
        F.sum("gross").alias("gross_value"),
        F.sum(z("max_margin")).alias("margin"),
        F.count_distinct("pid").alias("accounts"),
    )
    return out.select(
        "trade_day",
        "product",
        in_set(F.col("product"), cfg.index_products).alias("is_index"),
        "long_value",
        "short_value",
        "gross_value",
        "margin",
        "accounts",
    )


def hedge_flag_exposure(valued_with_flag: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Valued rows, gross value and index value per day and hedge flag."""
    v = z("value")
    is_index = in_set(F.col("product"), cfg.index_products)
    return valued_with_flag.groupBy("trade_day", "hedge_flag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(v).alias("gross_value"),
        F.sum(F.when(is_index, v).otherwise(F.lit(0.0))).alias("index_value"),
    )


def broker_daily_summary(balances_with_broker: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Equity and reported margin per broker and day, with each broker's share."""
    rows = balances_with_broker.filter(kept_account(F.col("pid"), cfg.excluded_substrings, null_is_error=True))
    per = rows.groupBy("trade_day", "broker").agg(
        F.sum(z("balance")).alias("balance"),
        F.sum(z("margin")).alias("margin"),
        F.count_distinct("pid").alias("accounts"),
        F.count_distinct(F.when(is_zero_balance(F.col("balance")), F.col("pid"))).alias("zero_balance_accounts"),
    )
    totals = per.groupBy("trade_day").agg(F.sum("balance").alias("_day_balance"))
    return per.join(totals, "trade_day").select(
        "trade_day",
        "broker",
        "balance",
        "margin",
        "accounts",
        "zero_balance_accounts",
        ieee_divide("balance", "_day_balance").alias("share"),
    )


def pnl_by_type(scanned_pnl: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Fund profit, fees and lines per day and P&L type."""
    lines = fund_pnl_lines(scanned_pnl, cfg)
    out = lines.groupBy("trade_day", "pnl_type").agg(
        F.sum(z("profit")).alias("profit"), F.sum(z("fee")).alias("fee"), F.count(F.lit(1)).alias("lines")
    )
    return out.select("trade_day", "pnl_type", "profit", "fee", (F.col("profit") - F.col("fee")).alias("net_profit"), "lines")


def pnl_by_product(scanned_pnl: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Fund profit and fees per day and product family of the P&L line's contract."""
    lines = fund_pnl_lines(scanned_pnl, cfg).withColumn("product", product_of(F.col("code"), strict=False))
    out = lines.groupBy("trade_day", "product").agg(
        F.sum(z("profit")).alias("profit"), F.sum(z("fee")).alias("fee"), F.count_distinct("pid").alias("accounts")
    )
    return out.select(
        "trade_day",
        "product",
        in_set(F.col("product"), cfg.index_products).alias("is_index"),
        "profit",
        "fee",
        (F.col("profit") - F.col("fee")).alias("net_profit"),
        "accounts",
    )


def contract_concentration(valued: DataFrame) -> DataFrame:
    """Per day, the contract with the largest share of gross value (ties: smallest code)."""
    per_code = valued.groupBy("trade_day", "code").agg(F.sum(z("value")).alias("gross"))
    top = F.min(F.struct((-F.col("gross")).alias("neg_gross"), F.col("code").alias("code")))
    out = per_code.groupBy("trade_day").agg(
        top.alias("_top"), F.sum("gross").alias("_total"), F.count(F.lit(1)).alias("contracts")
    )
    return out.select(
        "trade_day",
        F.col("_top.code").alias("code"),
        (-F.col("_top.neg_gross")).alias("gross"),
        ieee_divide(-F.col("_top.neg_gross"), F.col("_total")).alias("share"),
        "contracts",
    )


def position_changes(lots: DataFrame) -> DataFrame:
    """Day-over-day change in lots per account, contract and side."""
    w = Window.partitionBy("pid", "code", "dir").orderBy("trade_day")
    return lots.select(
        "trade_day",
        "pid",
        "code",
        "dir",
        "lots",
        F.lag("trade_day").over(w).alias("prev_day"),
        F.lag("lots").over(w).alias("prev_lots"),
    ).withColumn("change", F.col("lots") - F.col("prev_lots"))


def expiring_positions(valued: DataFrame, contracts: DataFrame, horizon: int = 10) -> DataFrame:
    """Valued positions whose contract expires within ``horizon`` calendar days."""
    expiry = contracts.groupBy(F.col("code").cast("string").alias("code")).agg(F.max("expire_day").alias("expire_day"))
    rows = valued.join(expiry, "code")
    days_left = F.datediff("expire_day", "trade_day")
    return rows.filter((days_left >= 0) & (days_left <= horizon)).select(
        "trade_day", "pid", "code", "dir", "total_pos", "value", "expire_day", days_left.cast("int").alias("days_left")
    )


def open_interest_share(scanned_positions: DataFrame, bars: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The fund's long and short lots per contract and day against market open interest."""
    rows = scanned_positions.filter(kept_account(F.col("pid"), cfg.excluded_substrings, null_is_error=True))
    lots = F.coalesce(F.col("prev_pos"), F.lit(0)) + F.coalesce(F.col("cur_pos"), F.lit(0))
    per = rows.groupBy("trade_day", "code").agg(
        F.coalesce(F.sum(F.when(F.col("dir") == "Long", lots)), F.lit(0)).cast("bigint").alias("long_lots"),
        F.coalesce(F.sum(F.when(F.col("dir") == "Short", lots)), F.lit(0)).cast("bigint").alias("short_lots"),
    )
    oi = bars.groupBy("trade_day", "code").agg(F.max("open_interest").cast("bigint").alias("open_interest"))
    return per.join(oi, ["trade_day", "code"]).select(
        "trade_day",
        "code",
        "long_lots",
        "short_lots",
        "open_interest",
        ieee_divide((F.col("long_lots") + F.col("short_lots")).cast("double"), F.col("open_interest").cast("double")).alias(
            "share"
        ),
    )


def stress_scenarios(valued: DataFrame, cfg: ReportConfig, shocks: Sequence[float] = (-0.10, -0.05, 0.05, 0.10)) -> DataFrame:
    """Loss per day under price shocks applied to the index bucket, commodities or both."""
    signed = (
        F.when(F.col("dir") == "Long", z("value"))
        .when(F.col("dir") == "Short", -z("value"))
        .otherwise(F.lit(0.0))
    )
    is_index = in_set(F.col("product"), cfg.index_products)
    per_day = valued.groupBy("trade_day").agg(
        F.sum(F.when(is_index, signed).otherwise(F.lit(0.0))).alias("index"),
        F.sum(F.when(~is_index, signed).otherwise(F.lit(0.0))).alias("commodity"),
    )
    scenarios = F.array(
        *[
            F.struct(F.lit(b).alias("bucket"), F.lit(float(s)).alias("shock"))
            for b in ("index", "commodity", "all")
            for s in shocks
        ]
    )
    exposure = (
        F.when(F.col("s.bucket") == "index", F.col("index"))
        .when(F.col("s.bucket") == "commodity", F.col("commodity"))
        .otherwise(F.col("index") + F.col("commodity"))
    )
    return per_day.select("trade_day", "index", "commodity", F.explode(scenarios).alias("s")).select(
        "trade_day",
        F.col("s.bucket").alias("bucket"),
        F.col("s.shock").alias("shock"),
        (F.col("s.shock") * exposure).alias("pnl"),
    )


def adjustment_remarks(scanned_pnl: DataFrame, cfg: ReportConfig, words: Sequence[str] = ("correction", "reversal", "manual")) -> DataFrame:
    """P&L lines whose remark mentions any of ``words`` (case-insensitive substring)."""
    rows = scanned_pnl.filter(kept_account(F.col("pid"), cfg.excluded_substrings, null_is_error=False))
    text = F.lower(F.col("remark"))
    matched = F.coalesce(*[F.when(text.contains(w.strip().lower()), F.lit(w)) for w in words], F.lit(None).cast("string"))
    return (
        rows.filter(F.col("remark").isNotNull())
        .withColumn("matched", matched)
        .filter(F.col("matched").isNotNull())
        .select(
            "trade_day",
            "pid",
            "code",
            "pnl_type",
            "profit",
            "fee",
            "matched",
            F.length("remark").cast("int").alias("remark_chars"),
        )
    )


def fee_reconciliation(scanned_pnl_raw_fee: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per account and month: fees charged, rebates, missing and garbled fee lines, fills.

    Expects the typed P&L lines with the raw ``fee`` kept as ``raw_fee`` so NaN and null can
    be told apart.
    """
    lines = fund_pnl_lines(scanned_pnl_raw_fee, cfg)
    fee = F.col("fee")
    raw = F.col("raw_fee").cast(T.DoubleType())
    out = lines.groupBy("pid", F.trunc("trade_day", "month").alias("month")).agg(
        F.coalesce(F.sum(F.when(fee > 0, fee)), F.lit(0.0)).alias("charged"),
        F.coalesce(F.sum(F.when(fee < 0, fee)), F.lit(0.0)).alias("rebates"),
        F.count(F.when(raw.isNull(), 1)).alias("null_fee_lines"),
        F.count(F.when(F.isnan(raw), 1)).alias("nan_fee_lines"),
        F.count(F.when(F.col("pnl_type") == "trade", 1)).alias("trade_lines"),
        F.coalesce(F.sum(F.col("trade_count").cast("bigint")), F.lit(0)).cast("bigint").alias("fills"),
    )
    return out

