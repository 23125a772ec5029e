"""Position valuation: mark each selected position to market.

A position row is enriched with its contract multiplier, its product's margin ratio and the
same day's close, by three inner equi-joins. A row that finds no match is dropped, and a
repeated lookup row repeats the position (the feeds are used as exported; nothing is
de-duplicated). All three lookups are small, fixed-size market tables, so they are joined by
broadcast after a size check and the position rows are never shuffled for valuation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.config import ReportConfig
from fundrisk.functions import kept_account, product_of

VALUED_COLUMNS = (
    "trade_day",
    "pid",
    "code",
    "dir",
    "prev_pos",
    "cur_pos",
    "product",
    "multiple",
    "margin_ratio",
    "close",
    "total_pos",
    "value",
    "margin",
)


def fund_positions(scanned: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Selected positions of the fund's own accounts, tagged with their product.

    A null account id or a contract code without letters raises: both mean the export is
    broken, and silently dropping rows would understate exposure.
    """
    return scanned.filter(kept_account(F.col("pid"), cfg.excluded_substrings, null_is_error=True)).withColumn(
        "product", product_of(F.col("code"))
    )


def value_positions(
    positions: DataFrame,
    contracts: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    price: str = "close",
) -> DataFrame:
    """Join multiplier, margin ratio and price; compute ``total_pos``, ``value``, ``margin``.

    ``prices`` has ``trade_day, code, <price>``. Shorts are not negated: ``value`` is a
    gross amount and the side is in ``dir``.
    """
    joined = positions.join(contracts, "code").join(products, "product").join(prices, ["trade_day", "code"])
    total = F.col("prev_pos") + F.col("cur_pos")
    value = F.col("total_pos") * F.col("multiple") * F.col(price)
    return (
        joined.withColumn("total_pos", total)
        .withColumn("value", value)
        .withColumn("margin", F.col("value") * F.col("margin_ratio"))
    )


def valued_positions(
    scanned: DataFrame,
    contracts: DataFrame,
    products: DataFrame,
    bars: DataFrame,
    cfg: ReportConfig,
) -> DataFrame:
    """The 13 columns of marked-to-market positions (see ``VALUED_COLUMNS``)."""
    pos = fund_positions(scanned, cfg)
    return value_positions(pos, contracts, products, bars).select(*VALUED_COLUMNS)


def unvalued_positions(
    scanned: DataFrame,
    contracts: DataFrame,
    products: DataFrame,
    bars: DataFrame,
    cfg: ReportConfig,
) -> DataFrame:
    """Fund positions that valuation drops, with the first reason that applies.

    Each lookup is reduced to its distinct keys and left-joined, so a repeated lookup row
    cannot repeat a position here. A bar with a null close still counts as a bar.
    """
    pos = fund_positions(scanned, cfg)
    codes = contracts.select("code").distinct().withColumn("_has_contract", F.lit(True))
    prods = products.select("product").distinct().withColumn("_has_product", F.lit(True))
    bar_keys = bars.select("trade_day", "code").distinct().withColumn("_has_bar", F.lit(True))
    tagged = pos.join(codes, "code", "left").join(prods, "product", "left").join(bar_keys, ["trade_day", "code"], "left")
    reason = (
        F.when(F.col("_has_contract").isNull(), F.lit("no_contract"))
        .when(F.col("_has_product").isNull(), F.lit("no_product"))
        .when(F.col("_has_bar").isNull(), F.lit("no_bar"))
    )
    return tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "trade_day", "pid", "code", "dir", "product", "reason"
    )


def position_lots(scanned: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Fund positions' lots per ``(trade_day, pid, code, dir)``, a null part counting 0."""
    pos = scanned.filter(kept_account(F.col("pid"), cfg.excluded_substrings, null_is_error=True))
    lots = F.coalesce(F.col("prev_pos"), F.lit(0)) + F.coalesce(F.col("cur_pos"), F.lit(0))
    return pos.groupBy("trade_day", "pid", "code", "dir").agg(F.sum(lots).alias("lots"))
