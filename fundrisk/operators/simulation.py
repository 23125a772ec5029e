"""Monte Carlo value at risk of the fund's positions by bootstrapping past market days.

Every simulated path draws ``horizon`` past trading days at random (with replacement). A
drawn day moves every contract by its own close-to-close return of that day, or by its
product's if the contract had none, so contracts listed later move too and the co-movement of
a real day is kept. A path compounds its returns; its loss is the fund's net signed value per
contract times minus its price change, summed over contracts.

The draws come from a hash of ``(seed, path, step)``, not from a random generator's state,
so a recomputed partition (after a lost executor) draws the same days. Paths of one day need
one loss per past day, from which they draw. Quantiles come from a mergeable percentile
sketch, so no stage gathers all paths in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundrisk.operators.joins import broadcast_if_small
from fundrisk.operators.market_risk import scenario_moves, signed_value

LEVELS = (0.95, 0.99)


def held_returns(exposure: DataFrame, bars: DataFrame, until) -> DataFrame:
    """``day_index, trade_day, code, log_return`` of each held contract on each past market day.

    ``day_index`` numbers the market days from 0, the set the simulation draws from.
    """
    moves = scenario_moves(exposure, bars, until)
    # One row per trading day, so the unpartitioned window ranks a calendar's worth of rows.
    days = moves.select("trade_day").distinct().withColumn("day_index", F.row_number().over(Window.orderBy("trade_day")) - 1)
    return moves.join(days, "trade_day").select("day_index", "trade_day", "code", F.log1p("move").alias("log_return"))


def net_exposure(valued: DataFrame, day) -> DataFrame:
    """``code, net_value``: long minus short value per contract of the fund on ``day``."""
    return valued.filter(F.col("trade_day") == F.lit(day)).groupBy("code").agg(F.sum(signed_value()).alias("net_value"))


def drawn_days(spark: SparkSession, paths: int, horizon: int, days: int, seed: int) -> DataFrame:
    """``path, step, day_index``: ``horizon`` drawn past days for each of ``paths`` paths."""
    ids = spark.range(paths * horizon)
    return ids.select(
        (F.col("id") / horizon).cast("long").alias("path"),
        (F.col("id") % horizon).alias("step"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(days)).alias("day_index"),
    )


def path_losses(exposure: DataFrame, returns: DataFrame, paths: int, horizon: int, seed: int, max_broadcast_bytes: int) -> DataFrame:
    """``path, loss`` of every simulated path (a gain is a negative loss)."""
    spark = exposure.sparkSession
    days = returns.agg(F.max("day_index")).first()[0]
    if days is None:
        return spark.createDataFrame([], "path BIGINT, loss DOUBLE")
    draws = drawn_days(spark, paths, horizon, days + 1, seed)
    held = broadcast_if_small(exposure, max_broadcast_bytes)
    loss = F.sum(-F.col("net_value") * F.expm1("log_return")).alias("loss")
    if horizon == 1:
        by_day = returns.join(held, "code").groupBy("day_index").agg(loss)
        return draws.join(broadcast_if_small(by_day, max_broadcast_bytes), "day_index").select("path", "loss")
    moved = draws.join(broadcast_if_small(returns.select("day_index", "code", "log_return"), max_broadcast_bytes), "day_index")
    per_code = moved.groupBy("path", "code").agg(F.sum("log_return").alias("log_return"))
    return per_code.join(held, "code").groupBy("path").agg(loss)


def loss_quantiles(losses: DataFrame, levels=LEVELS, accuracy: int = 100000) -> DataFrame:
    """``level, value_at_risk, expected_shortfall``: the loss quantile at each level and the
    mean loss at or beyond it.

    The quantiles are one sketch aggregation; the few resulting numbers (one per level)
    come back to the driver to filter each level's tail.
    """
    spark = losses.sparkSession
    levels = [float(x) for x in levels]
    qs = losses.agg(F.percentile_approx("loss", levels, accuracy).alias("q")).first()["q"]
    if qs is None:
        return spark.createDataFrame([], "level DOUBLE, value_at_risk DOUBLE, expected_shortfall DOUBLE")
    parts = [
        losses.filter(F.col("loss") >= F.lit(var)).agg(
            F.lit(level).alias("level"), F.lit(var).alias("value_at_risk"), F.avg("loss").alias("expected_shortfall")
        )
        for level, var in zip(levels, qs)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
