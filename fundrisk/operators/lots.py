"""What accounts held, opened and closed over time, from their daily lots.

An account's days are those on which it holds anything at all; a contract and side that is
missing on one of them counts as 0 lots. Windows are partitioned by account, contract and
side, so a task holds one holding's history at a time, never a whole account or day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.functions import nan_to_null, product_of
from fundrisk.operators.pricing import last_close_prices

HOLDING = ["pid", "code", "dir"]


def _on_account_days(lots: DataFrame) -> DataFrame:
    """``lots(trade_day, pid, code, dir, lots)`` with the number of each account's day and its next day."""
    order = Window.partitionBy("pid").orderBy("trade_day")
    days = lots.select("pid", "trade_day").distinct()
    days = days.select("pid", "trade_day", F.row_number().over(order).alias("at"), F.lead("trade_day").over(order).alias("next_day"))
    return lots.join(days, ["pid", "trade_day"])


def position_periods(lots: DataFrame) -> DataFrame:
    """Each holding as periods of unchanged lots: ``pid, code, dir, lots, valid_from, valid_to``.

    ``valid_to`` is the account's first day after the period, and null if there is none.
    """
    held = _on_account_days(lots).filter("lots != 0")
    order = Window.partitionBy(*HOLDING).orderBy("trade_day")
    goes_on = (F.col("at") == F.lag("at").over(order) + 1) & (F.col("lots") == F.lag("lots").over(order))
    runs = held.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("run", F.sum("starts").over(order))
    periods = runs.groupBy(*HOLDING, "run").agg(F.first("lots").alias("lots"), F.min("trade_day").alias("valid_from"), F.max_by("next_day", "trade_day").alias("valid_to"))
    return periods.select(*HOLDING, "lots", "valid_from", "valid_to")


def holdings_on(periods: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """All holdings of ``position_periods`` on each of ``dates``: ``on_date, pid, code, dir, lots``."""
    held = lambda d: (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
    listed = F.array(*(F.lit(d) for d in sorted(set(dates)))).cast("array<date>")
    return periods.select(F.explode(F.filter(listed, held)).alias("on_date"), *HOLDING, "lots")


def lot_changes(lots: DataFrame) -> DataFrame:
    """``pid, code, dir, trade_day, change, first`` for every change of lots since the account's previous day.

    ``first`` marks the account's first day, on which all its lots are new.
    """
    rows = _on_account_days(lots)
    order = Window.partitionBy(*HOLDING).orderBy("trade_day")
    before = F.when(F.lag("at").over(order) == F.col("at") - 1, F.lag("lots").over(order)).otherwise(0)
    left = F.col("next_day").isNotNull() & ~F.coalesce(F.lead("at").over(order) == F.col("at") + 1, F.lit(False))
    rows = rows.select("*", (F.col("lots") - before).alias("change"), left.alias("left"))

    def event(day: str, change: Column, first: Column) -> Column:
        return F.struct(F.col(day).alias("trade_day"), change.cast("long").alias("change"), first.alias("first"))

    own = event("trade_day", F.col("change"), F.col("at") == 1)
    # Where the holding is missing on the account's next day, all its lots are closed then.
    gone = F.when(F.col("left"), event("next_day", -F.col("lots"), F.lit(False)))
    events = rows.select(*HOLDING, F.explode(F.array_compact(F.array(own, gone))).alias("event"))
    return events.select(*HOLDING, "event.*").filter("change != 0")


def _side_changes(lots: DataFrame) -> DataFrame:
    """``lot_changes`` of long and short sides, with lots below 0 counting as 0."""
    # Other sides still make the day one of the account's.
    counted = F.when(F.col("dir").isin("Long", "Short"), F.greatest("lots", F.lit(0))).otherwise(0)
    return lot_changes(lots.filter("dir is not null").withColumn("lots", counted))


def fifo_matches(lots: DataFrame) -> DataFrame:
    """``pid, code, dir, open_day, close_day, lots``: lots closed, matched with the earliest ones opened.

    Opened and closed lots are counted along two running sums. Both cut one line into pieces,
    and each piece belongs to the open and the close whose sums reach its end first, so the
    match needs no join of opens with closes. Lots below 0 count as 0; only long and short sides count.
    """
    changes = _side_changes(lots).withColumn("opens", F.col("change") > 0)
    sums = Window.partitionBy(*HOLDING, "opens").orderBy("trade_day")
    ends = changes.withColumn("end", F.sum(F.abs("change")).over(sums)).groupBy(*HOLDING, "end").agg(
        F.max(F.when(F.col("opens"), F.col("trade_day"))).alias("open_day"), F.max(F.when(~F.col("opens"), F.col("trade_day"))).alias("close_day")
    )
    line = Window.partitionBy(*HOLDING).orderBy("end")
    onwards = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = ends.select(
        *HOLDING,
        F.first("open_day", ignorenulls=True).over(onwards).alias("open_day"),
        F.first("close_day", ignorenulls=True).over(onwards).alias("close_day"),
        (F.col("end") - F.lag("end", 1, 0).over(line)).alias("lots"),
    )
    return pieces.filter("close_day is not null").groupBy(*HOLDING, "open_day", "close_day").agg(F.sum("lots").alias("lots"))


def _multiples(contracts: DataFrame) -> DataFrame:
    """One multiplier for each contract code."""
    return contracts.groupBy("code").agg(F.max("multiple").alias("multiple"))


def fifo_profit(lots: DataFrame, contracts: DataFrame, bars: DataFrame) -> DataFrame:
    """``fifo_matches`` with the latest closes on both days and the profit between them.

    A day after the last day of ``bars`` has no price.
    """
    matches = fifo_matches(lots)
    last = bars.agg(F.max("trade_day").alias("last_day"))
    # Lots open and close on days with changes. A null code has no price; as "" it needs no filter, which
    # would keep this from sharing the shuffles of the matches.
    days = _side_changes(lots).select(F.coalesce("code", F.lit("")).alias("code"), "trade_day")
    prices = last_close_prices(days, bars).join(F.broadcast(last), F.col("trade_day") <= F.col("last_day")).select("trade_day", "code", "close")
    priced = matches
    for end in ("open", "close"):
        priced = priced.join(prices.select("code", F.col("trade_day").alias(f"{end}_day"), F.col("close").alias(f"{end}_price")), ["code", f"{end}_day"], "left")
    gain = F.col("lots") * F.col("multiple") * (F.col("close_price") - F.col("open_price"))
    priced = priced.join(_multiples(contracts), "code", "left")
    return priced.select(*HOLDING, "open_day", "close_day", "lots", "open_price", "close_price", F.when(F.col("dir") == "Short", -gain).otherwise(gain).alias("profit"))


def rolled_lots(lots: DataFrame, expiries: DataFrame) -> DataFrame:
    """``trade_day, dir, from_code, to_code, lots``: lots closed in one contract and opened in a later one on the same day.

    Within an account, side and product, closed lots go in order of expiry to the
    earliest-expiring free lots that expire later. ``expiries`` has ``code, expire_day``, once
    for each code. Both sides lie on the line of opened lots: a closed contract's part starts behind all
    opened lots that expire too early and behind the parts before it.
    """
    group = ["trade_day", "pid", "dir", "product"]
    changes = lot_changes(lots).filter(F.col("dir").isin("Long", "Short") & ~F.col("first")).join(expiries, "code")
    changes = changes.withColumn("product", product_of(F.col("code"), strict=False))
    by_expiry = Window.partitionBy(*group).orderBy("expire_day", "code").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    too_early = Window.partitionBy(*group).orderBy("expire_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    opened, closed = F.greatest("change", F.lit(0)), F.greatest(-F.col("change"), F.lit(0))
    rows = changes.withColumns({"opened": opened, "closed": closed})
    rows = rows.withColumns({"open_end": F.sum("opened").over(by_expiry), "closed_before": F.sum("closed").over(by_expiry) - F.col("closed"), "early": F.sum("opened").over(too_early)})
    slack = F.max(F.when(F.col("closed") > 0, F.col("early") - F.col("closed_before"))).over(by_expiry)
    rows = rows.withColumn("start", F.col("closed_before") + slack)
    sources = rows.filter("closed > 0").select(*group, F.col("code").alias("from_code"), "start", (F.col("start") + F.col("closed")).alias("stop"))
    targets = rows.filter("opened > 0").select(*group, F.col("code").alias("to_code"), "opened", "open_end")
    # A group has at most one row for each listed contract of the product.
    shared = F.least("stop", "open_end") - F.greatest(F.col("start"), F.col("open_end") - F.col("opened"))
    moved = sources.join(targets, group).withColumn("lots", shared).filter("lots > 0")
    return moved.groupBy("trade_day", "dir", "from_code", "to_code").agg(F.sum("lots").alias("lots"))


def roll_cost(lots: DataFrame, contracts: DataFrame, bars: DataFrame) -> DataFrame:
    """What moving ``rolled_lots`` cost at both contracts' closes of the day; below 0 it was a gain.

    ``contracts`` has ``code, multiple, expire_day``; repeated contracts and bars count once.
    """
    rolls = rolled_lots(lots, contracts.groupBy("code").agg(F.max("expire_day").alias("expire_day")))
    closes = bars.groupBy("trade_day", "code").agg(F.max(nan_to_null(F.col("close"))).alias("close"))
    for end in ("from", "to"):
        rolls = rolls.join(closes.select("trade_day", F.col("code").alias(f"{end}_code"), F.col("close").alias(f"{end}_close")), ["trade_day", f"{end}_code"], "left")
        rolls = rolls.join(_multiples(contracts).select(F.col("code").alias(f"{end}_code"), F.col("multiple").alias(f"{end}_multiple")), f"{end}_code", "left")
    cost = F.col("lots") * (F.col("to_close") * F.col("to_multiple") - F.col("from_close") * F.col("from_multiple"))
    return rolls.select("trade_day", "dir", "from_code", "to_code", "lots", "from_close", "to_close", F.when(F.col("dir") == "Short", -cost).otherwise(cost).alias("cost"))
