"""Volatility, common factors and hedges from the returns of product families.

Spark sums up days and accounts; what reaches the driver is one number for each pair of
product families, whose number does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.operators.market_risk import signed_value

#: Product families whose covariances are worked out on the driver, at most.
MOST_PRODUCTS = 2_000
#: Holders of one contract that a task compares with as many others at once.
HOLDERS_AT_ONCE = 4_096


def weighted_volatility(prices: DataFrame, decay: float = 0.94) -> DataFrame:
    """``trade_day, product, volatility``: each product's volatility, in which older returns fade by ``decay`` a row.

    ``prices`` are continuous prices: a product's group has one row for each market day.
    """

    def fade(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("trade_day")
        variance = (history["daily_return"] ** 2).ewm(alpha=1 - decay, adjust=False).mean()
        return history.assign(volatility=np.sqrt(variance))[["trade_day", "product", "volatility"]]

    rows = prices.select("trade_day", "product", "daily_return")
    return rows.groupBy("product").applyInPandas(fade, "trade_day date, product string, volatility double")


def _covariances(prices: DataFrame) -> tuple[list[str], np.ndarray]:
    """Products in byte order and the covariances of their returns over all days, a missing return as 0."""
    returns = prices.select("trade_day", "product", "daily_return")
    days = returns.select("trade_day").distinct().count()
    sums = {r["product"]: r["total"] for r in returns.groupBy("product").agg(F.sum("daily_return").alias("total")).limit(MOST_PRODUCTS + 1).collect()}
    if len(sums) > MOST_PRODUCTS:
        raise ValueError(f"more than {MOST_PRODUCTS} product families")
    products = sorted(sums, key=str.encode)
    place = {p: k for k, p in enumerate(products)}
    other = returns.select("trade_day", F.col("product").alias("other"), F.col("daily_return").alias("other_return"))
    joint = returns.join(other, "trade_day").filter("product <= other").groupBy("product", "other").agg(F.sum(F.col("daily_return") * F.col("other_return")).alias("joint"))
    products_of_sums = np.outer(*[[sums[p] for p in products]] * 2)
    moments = np.zeros((len(products), len(products)))
    for r in joint.collect():
        moments[place[r.product], place[r.other]] = moments[place[r.other], place[r.product]] = r.joint
    return products, (moments - products_of_sums / max(days, 1)) / max(days - 1, 1)


def risk_factors(prices: DataFrame, k: int = 3) -> DataFrame:
    """``factor, product, loading, explained``: the ``k`` strongest common factors of all products' returns.

    Factors are the eigenvectors of the covariance matrix. Each one's largest loading is
    positive. ``explained`` is its share of the total variance, null if nothing varies.
    """
    products, covariance = _covariances(prices)
    values, vectors = np.linalg.eigh(covariance) if products else (np.empty(0), np.empty((0, 0)))
    rows = []
    for number, at in enumerate(np.argsort(-values, kind="stable")[:k], 1):
        loadings = vectors[:, at]
        loadings = loadings * np.sign(loadings[np.argmax(np.abs(loadings))])
        share = float(max(values[at], 0.0) / values.sum()) if values.sum() > 0 else None
        rows += [(number, p, float(x), share) for p, x in zip(products, loadings, strict=True)]
    return prices.sparkSession.createDataFrame(rows, "factor int, product string, loading double, explained double")


def minimum_variance_hedge(profits: DataFrame, prices: DataFrame, products: Sequence[str]) -> DataFrame:
    """``product, hedge_value, variance_left, days``: the amounts of ``products`` that offset daily profits best.

    ``profits`` has ``trade_day, net_profit``. Days without a return of every product don't
    count. Of equally good hedges it is the smallest. Gives no rows without such days.
    """
    returns = prices.filter(F.col("product").isin(list(products))).groupBy("trade_day").pivot("product", list(products)).agg(F.first("daily_return"))
    rows = profits.select("trade_day", "net_profit").join(returns, "trade_day").dropna(subset=list(products))
    columns = ["net_profit", *products]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    found = rows.agg(F.count("*").alias("days"), *(F.covar_pop(F.col(f"`{columns[i]}`"), F.col(f"`{columns[j]}`")).alias(f"c{i}_{j}") for i, j in pairs)).first()
    out = []
    if found.days:
        covariance = np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = found[f"c{i}_{j}"]
        own, shared = covariance[1:, 1:], covariance[1:, 0]
        hedge = -np.linalg.pinv(own, rcond=1e-12, hermitian=True) @ shared
        total = covariance[0, 0]
        left = float(np.clip((total + 2 * hedge @ shared + hedge @ own @ hedge) / total, 0, 1)) if total > 0 else None
        out = [(p, float(h), left, found.days) for p, h in zip(products, hedge, strict=True)]
    return prices.sparkSession.createDataFrame(out, "product string, hedge_value double, variance_left double, days long")


def similar_accounts(valued: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``trade_day, pid_a, pid_b, similarity`` of accounts whose exposures point the same way on a day.

    Similarity is the cosine of exposures per contract. Each account is looked up by its rarest
    contracts only, up to where the others' share of its length falls below ``threshold``: two
    accounts that share none of these can't be similar enough. ``threshold`` is above 0.

    Accounts that meet at a contract are compared where they meet, so that only similar pairs are
    ever written. Many holders of one contract are compared block by block.
    """
    exposure = valued.groupBy("trade_day", "pid", "code").agg(F.sum(signed_value()).alias("exposure")).filter("exposure != 0")
    holders = exposure.groupBy("trade_day", "code").agg(F.count("*").alias("holders"))
    own = F.struct("holders", "code", "exposure")
    # An account holds at most one row for each listed contract.
    accounts = exposure.join(holders, ["trade_day", "code"]).groupBy("trade_day", "pid").agg(F.sort_array(F.collect_list(own)).alias("held"), F.sqrt(F.sum(F.col("exposure") * F.col("exposure"))).alias("length"))
    parts = F.transform("held", lambda h: h["exposure"] / F.col("length"))
    accounts = accounts.select("trade_day", "pid", F.col("held.holders").alias("holders"), F.col("held.code").alias("codes"), parts.alias("parts"))
    ahead = F.aggregate(F.slice("parts", 1, F.col("at")), F.lit(0.0), lambda s, p: s + p * p)
    keys = accounts.select("*", F.posexplode("holders").alias("at", "n")).filter("n > 1")
    keys = keys.filter(F.when(F.col("at") == 0, F.lit(0.0)).otherwise(ahead) <= 1 - threshold * threshold + 1e-9)
    blocks = F.ceil(F.col("n") / HOLDERS_AT_ONCE)
    keys = keys.withColumn("block", F.pmod(F.xxhash64("pid"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    keys = keys.select(
        "trade_day", F.get("codes", "at").alias("code"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "pid", "at", "codes", "parts",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _similar_holders(pa.Table.from_batches(batches), threshold)

    return keys.groupBy("trade_day", "code", "low", "high").applyInArrow(compare, "trade_day date, pid_a string, pid_b string, similarity double")


def _similar_holders(rows: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """The similar pairs among one block of a contract's holders, or between two, that share no rarer contract."""
    rows = rows.sort_by("pid").combine_chunks()
    pids, day = rows["pid"].combine_chunks(), rows["trade_day"][0]
    sizes = pc.list_value_length(rows["codes"]).to_numpy()
    codes = pc.list_flatten(rows["codes"]).combine_chunks().dictionary_encode()
    holder, code = np.repeat(np.arange(len(sizes)), sizes), codes.indices.to_numpy()
    place = np.arange(len(holder)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    parts = np.zeros((len(sizes), len(codes.dictionary)))
    parts[holder, code] = pc.list_flatten(rows["parts"]).to_numpy()
    rarer = np.zeros(parts.shape, np.float32)
    rarer[holder, code] = place < rows["at"].to_numpy()[holder]
    within = rows["low"][0] == rows["high"][0]
    first = rows["block"].to_numpy() == rows["low"][0].as_py()
    left, right = np.flatnonzero(first), np.flatnonzero(first if within else ~first)
    for start in range(0, len(left), 256):
        some = left[start : start + 256]
        similarity = parts[some] @ parts[right].T
        alike = similarity >= threshold
        if within:
            alike &= some[:, None] < right
        if alike.any():
            # Two accounts meet at each contract that they share, and count at the first one only.
            alike &= rarer[some] @ rarer[right].T == 0
            a, b = np.nonzero(alike)
            one, two = some[a], right[b]
            ends = [pids.take(pa.array(end)) for end in (np.minimum(one, two), np.maximum(one, two))]
            yield pa.RecordBatch.from_arrays([pa.repeat(day, len(a)), *ends, pa.array(similarity[a, b])], ["trade_day", "pid_a", "pid_b", "similarity"])
