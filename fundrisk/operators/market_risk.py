"""Price history across expiring contracts, and risk measures of the positions held.

Everything here works on one row per market day and contract, product or pair of products.
Positions are summed per contract or product before they meet prices, so no measure grows
with accounts times days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions import ieee_divide, nan_to_null, product_of, z


def contract_moves(bars: DataFrame) -> DataFrame:
    """``trade_day, code, product, close, open_interest, move`` for each close that follows another.

    ``bars`` are daily bars; repeated ones count once, and closes that are missing or not
    above 0 are skipped, so that the next move spans the gap.
    """
    closes = bars.select("trade_day", "code", nan_to_null(F.col("close")).alias("close"), "open_interest").filter("close > 0")
    closes = closes.groupBy("trade_day", "code").agg(F.max("close").alias("close"), F.max("open_interest").alias("open_interest"))
    before = F.lag("close").over(Window.partitionBy("code").orderBy("trade_day"))
    moves = closes.withColumn("move", F.col("close") / before - 1).filter("move is not null")
    return moves.withColumn("product", product_of(F.col("code"), strict=False)).filter("product != ''")


def continuous_prices(bars: DataFrame) -> DataFrame:
    """One price history per product: each day the move of its contract with the largest open interest."""
    rank = Window.partitionBy("trade_day", "product").orderBy(F.col("open_interest").desc_nulls_last(), "code")
    leading = contract_moves(bars).withColumn("rank", F.row_number().over(rank)).filter("rank = 1")
    history = Window.partitionBy("product").orderBy("trade_day")
    return leading.select(
        "trade_day",
        "product",
        "code",
        "close",
        F.col("move").alias("daily_return"),
        (100 * F.product(1 + F.col("move")).over(history)).alias("price_index"),
        F.coalesce(F.col("code") != F.lag("code").over(history), F.lit(False)).alias("rolled"),
    )


def signed_value() -> F.Column:
    """A valued position's value as exposure: negative for shorts, 0 for other sides and nulls."""
    return F.when(F.col("dir") == "Long", z("value")).when(F.col("dir") == "Short", -z("value")).otherwise(F.lit(0.0))


def scenario_moves(held: DataFrame, bars: DataFrame, until) -> DataFrame:
    """``trade_day, code, move``: how each past market day up to ``until`` moves each contract in ``held(code)``.

    A contract without a move of its own on a day, such as one listed later, follows its
    product, and stays put if that has none either.
    """
    moves = contract_moves(bars).filter(F.col("trade_day") <= F.lit(until))
    products = continuous_prices(bars).filter(F.col("trade_day") <= F.lit(until))
    days = products.groupBy().agg(F.sort_array(F.collect_set("trade_day")).alias("days"))
    codes = held.select("code", product_of(F.col("code"), strict=False).alias("product")).distinct()
    grid = codes.join(F.broadcast(days), F.lit(True)).select("code", "product", F.explode("days").alias("trade_day"))
    own = moves.select("trade_day", "code", F.col("move").alias("own"))
    family = products.select("trade_day", "product", "daily_return")
    joined = grid.join(own, ["trade_day", "code"], "left").join(family, ["trade_day", "product"], "left")
    return joined.select("trade_day", "code", F.coalesce("own", "daily_return", F.lit(0.0)).alias("move"))


def account_var_contribution(valued: DataFrame, bars: DataFrame, day, level: float = 0.95) -> DataFrame:
    """Each account's mean loss over the scenarios in which the fund loses its value at risk or more.

    Every past market day is one equally likely scenario. The fund's loss needs its exposure
    per contract only, and an account's mean loss the mean moves of the worst scenarios.
    """
    exposure = valued.filter(F.col("trade_day") == F.lit(day)).groupBy("pid", "code").agg(F.sum(signed_value()).alias("exposure"))
    fund = exposure.groupBy("code").agg(F.sum("exposure").alias("net"))
    moves = scenario_moves(fund, bars, day)
    losses = moves.join(fund, "code").groupBy("trade_day").agg(F.sum(-F.col("net") * F.col("move")).alias("loss"))
    at_risk = losses.agg(F.expr(f"percentile_disc({level}) WITHIN GROUP (ORDER BY loss)").alias("fund_var"))
    worst = losses.join(F.broadcast(at_risk), F.col("loss") >= F.col("fund_var"))
    mean = moves.join(worst, "trade_day").groupBy("code").agg(F.avg("move").alias("mean_move"), F.max("fund_var").alias("fund_var"))
    owed = exposure.join(mean, "code").groupBy("pid").agg(F.max("fund_var").alias("fund_var"), F.sum(-F.col("exposure") * F.col("mean_move")).alias("loss_contribution"))
    total = owed.agg(F.sum("loss_contribution").alias("total"))
    return owed.join(F.broadcast(total), F.lit(True)).select(
        F.lit(day).cast("date").alias("trade_day"), "pid", "fund_var", "loss_contribution", ieee_divide("loss_contribution", "total").alias("share")
    )


def position_var_backtest(valued: DataFrame, bars: DataFrame, n: int = 250, level: float = 0.95) -> DataFrame:
    """Value at risk of each day's positions from the latest ``n`` market days, checked against the next one."""
    prices = continuous_prices(bars).select("trade_day", "product", "daily_return")
    # One row per market day, so the unpartitioned window only numbers a calendar.
    market = prices.select(F.col("trade_day").alias("market_day")).distinct().withColumn("at", F.row_number().over(Window.orderBy("market_day")))
    exposure = valued.groupBy("trade_day", "product").agg(F.sum(signed_value()).alias("exposure"))
    held_days = exposure.select("trade_day").distinct()
    last = held_days.join(F.broadcast(market), F.col("market_day") <= F.col("trade_day")).groupBy("trade_day").agg(F.max("at").alias("last"))
    spans = last.filter(F.col("last") >= n).select("trade_day", "last", F.explode(F.sequence(F.col("last") - n + 1, F.col("last") + 1)).alias("at"))
    spans = spans.join(F.broadcast(market), "at")
    moves = prices.withColumnRenamed("trade_day", "market_day")
    gains = spans.join(exposure, "trade_day").join(moves, ["market_day", "product"], "left")
    gains = gains.groupBy("trade_day", "market_day", (F.col("at") > F.col("last")).alias("next")).agg(F.sum(F.col("exposure") * z("daily_return")).alias("pnl"))
    place = -int(-round(n * (1 - level), 9) // 1)
    past = gains.filter("not next").groupBy("trade_day").agg((-F.element_at(F.sort_array(F.collect_list("pnl")), place)).alias("var_amount"))
    ahead = gains.filter("next").select("trade_day", F.col("market_day").alias("next_day"), F.col("pnl").alias("next_pnl"))
    return past.join(ahead, "trade_day", "left").withColumn("breach", F.col("next_pnl") < -F.col("var_amount"))


def product_correlations(valued: DataFrame, bars: DataFrame, report_days: DataFrame, n: int = 60) -> DataFrame:
    """Correlation of the returns of every two products held on a day, over the latest ``n`` report days."""
    days = report_days.select("trade_day").withColumn("at", F.row_number().over(Window.orderBy("trade_day")))
    held = valued.filter("total_pos > 0").select("trade_day", "product").distinct().join(F.broadcast(days), "trade_day").filter(F.col("at") >= n)
    first = held.withColumnRenamed("product", "product_a")
    second = held.select("trade_day", F.col("product").alias("product_b"))
    pairs = first.join(second, "trade_day").filter("product_a < product_b")
    returns = continuous_prices(bars).join(F.broadcast(days), "trade_day")
    spans = pairs.withColumn("on", F.explode(F.sequence(F.col("at") - n + 1, F.col("at"))))
    a = returns.select(F.col("at").alias("on"), F.col("product").alias("product_a"), F.col("daily_return").alias("a"))
    b = returns.select(F.col("at").alias("on"), F.col("product").alias("product_b"), F.col("daily_return").alias("b"))
    both = spans.join(a, ["on", "product_a"], "left").join(b, ["on", "product_b"], "left")
    both = both.withColumns({"a": F.when(F.col("b").isNotNull(), F.col("a")), "b": F.when(F.col("a").isNotNull(), F.col("b"))})
    sums = both.groupBy("trade_day", "product_a", "product_b").agg(
        F.count("a").alias("days"),
        F.covar_pop("a", "b").alias("joint"),
        F.sqrt(F.var_pop("a") * F.var_pop("b")).alias("spread"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("moving"),
    )
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("joint", "spread")))
    return sums.select("trade_day", "product_a", "product_b", F.when(F.col("moving"), correlation).alias("correlation"), "days")


def liquidity_profile(valued: DataFrame, bars: DataFrame, horizons: Sequence[int] = (1, 5, 20), days: int = 20, part: float = 0.2) -> DataFrame:
    """How much of each day's gross exposure could be closed within each horizon.

    At most ``part`` of a contract's mean volume over its latest ``days`` bars is traded a day.
    """
    held = valued.groupBy("trade_day", "code").agg(F.sum(F.coalesce("total_pos", F.lit(0))).alias("lots"), F.sum(z("value")).alias("gross"))
    once = bars.groupBy("trade_day", "code").agg(F.max("volume").alias("volume"))
    latest = Window.partitionBy("code").orderBy("trade_day").rowsBetween(1 - days, 0)
    volumes = once.select("trade_day", "code", F.avg("volume").over(latest).alias("typical_volume"))
    rows = held.filter("lots > 0").join(volumes, ["trade_day", "code"]).withColumn("horizon_days", F.explode(F.array(*map(F.lit, horizons))))
    closed = F.least(F.lit(1.0), F.col("horizon_days") * F.lit(part) * z("typical_volume") / F.col("lots"))
    sums = rows.groupBy("trade_day", "horizon_days").agg(F.sum(F.col("gross") * closed).alias("closable"), F.sum("gross").alias("gross_value"))
    return sums.withColumn("share", ieee_divide("closable", "gross_value"))


def margin_calls(valued: DataFrame, balances: DataFrame) -> DataFrame:
    """Account-days whose margin, the larger side per contract, is above their balance."""
    margins = valued.select("trade_day", "pid", "code", "margin", F.lit(None).cast("double").alias("balance"))
    known = balances.select("trade_day", "pid", F.lit(None).cast("string").alias("code"), F.lit(None).cast("double").alias("margin"), "balance")
    return margin_calls_of(margins.unionByName(known))


def margin_calls_of(rows: DataFrame) -> DataFrame:
    """``margin_calls`` of margins per contract and balances in one table; balances are the rows without a contract.

    Both are reduced together, so that no join is needed.
    """
    keys = ["trade_day", "pid"]
    held = F.col("code").isNotNull()
    largest = rows.dropna(subset=keys).groupBy(*keys, "code").agg(F.max("margin").alias("margin"), F.max("balance").alias("balance"))
    days = largest.groupBy(*keys).agg(F.max("balance").alias("balance"), F.sum(F.when(held, z("margin"))).alias("required_margin"))
    return days.filter("required_margin > balance").withColumn("shortfall", F.col("required_margin") - F.col("balance"))


def exposure_changes(valued: DataFrame) -> DataFrame:
    """Why each product's gross exposure changed since the fund's previous day: by prices or by lots traded.

    Each contract's day is summed once and then counted on its own day and, as what was held
    before, on the fund's next day, so the two days meet without a join.
    """
    rows = valued.filter(nan_to_null(F.col("value")).isNotNull())
    held = rows.groupBy("trade_day", "product", "code").agg(
        F.sum("value").alias("value"), F.sum("total_pos").alias("lots"), F.max("multiple").alias("multiple"), F.max("close").alias("close")
    )
    # One row per trading day, so the unpartitioned window only links a calendar.
    order = Window.orderBy("trade_day")
    days = rows.select("trade_day").distinct().select("trade_day", F.lead("trade_day").over(order).alias("next_day"), (F.row_number().over(order) == 1).alias("first"))
    held = held.join(F.broadcast(days), "trade_day")
    today = F.when(~F.col("first"), F.struct(F.col("trade_day").alias("day"), F.lit(True).alias("now")))
    before = F.when(F.col("next_day").isNotNull(), F.struct(F.col("next_day").alias("day"), F.lit(False).alias("now")))
    both = held.select("*", F.inline(F.array_compact(F.array(today, before))))

    def on(now: bool, column: str) -> F.Column:
        return F.max(F.when(F.col("now") == now, F.col(column)))

    codes = both.groupBy("day", "product", "code").agg(
        z(on(True, "value")).alias("value"),
        z(on(False, "value")).alias("before"),
        z(on(False, "lots") * on(False, "multiple") * (on(True, "close") - on(False, "close"))).alias("by_price"),
    )
    sums = codes.groupBy("day", "product").agg(F.sum("before").alias("previous_value"), F.sum("value").alias("gross_value"), F.sum("by_price").alias("price_effect"))
    change = F.col("gross_value") - F.col("previous_value")
    return sums.select(
        F.col("day").alias("trade_day"), "product", "previous_value", "gross_value", change.alias("change"), "price_effect", (change - F.col("price_effect")).alias("lots_effect")
    )


def suspect_closes(valued: DataFrame, bars: DataFrame, limit: float = 0.03, least: int = 3) -> DataFrame:
    """Closes whose move parts from their product's median move by more than ``limit``, and the exposure valued with them.

    Days on which fewer than ``least`` of a product's contracts moved can't tell which one is wrong.
    """
    moves = contract_moves(bars).select("trade_day", "product", "code", "close", "move")
    families = moves.groupBy("trade_day", "product").agg(F.median("move").alias("family_move"), F.count("*").alias("n")).filter(F.col("n") >= least)
    suspects = moves.join(families, ["trade_day", "product"]).filter(F.abs(F.col("move") - F.col("family_move")) > limit)
    gross = valued.groupBy("trade_day", "code").agg(F.sum(z("value")).alias("gross_value"))
    return suspects.join(gross, ["trade_day", "code"], "left").select("trade_day", "code", "close", "move", "family_move", z("gross_value").alias("gross_value"))
