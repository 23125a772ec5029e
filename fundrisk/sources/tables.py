"""Raw input tables and their typed forms.

The fund's inputs are seven tables: the trading calendar, three market lookups (contracts,
products, daily bars) and three account feeds (positions, balances, P&L lines). Feeds may
hold extra columns and their day columns come in different types; the typed readers here
select columns by name, bring every day to a ``DATE`` and turn NaN amounts into null.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrisk.functions import nan_to_null, normalize_day

TABLE_NAMES = ("trade_calendar", "contracts", "products", "daily_bars", "positions", "balances", "daily_pnl")
FEEDS = ("positions", "balances", "daily_pnl")


class FundTables:
    """The seven raw inputs as DataFrames, straight from storage and opened on first use.

    Each is given as a DataFrame or as a function that opens it.
    """

    _NAMES = {"calendar": "trade_calendar", "bars": "daily_bars", "pnl": "daily_pnl"}

    def __init__(self, **frames: DataFrame | Callable[[], DataFrame]):
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._frames:
            raise AttributeError(name)
        frame = self._frames[name]
        if callable(frame) and not isinstance(frame, DataFrame):
            frame = self._frames[name] = frame()
        return frame

    def by_name(self, name: str) -> DataFrame:
        """A table by the name it is stored under."""
        return getattr(self, {v: k for k, v in self._NAMES.items()}.get(name, name))

    feed = by_name

    def replace(self, **frames: DataFrame) -> "FundTables":
        return FundTables(**(self._frames | frames))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_tables(spark: SparkSession, root: str) -> FundTables:
    """The seven inputs in ``{root}/{name}.parquet`` (a file or a folder each)."""

    def opened(name: str) -> Callable[[], DataFrame]:
        return lambda: spark.read.parquet(table_path(root, name))

    return FundTables(
        calendar=opened("trade_calendar"),
        contracts=opened("contracts"),
        products=opened("products"),
        bars=opened("daily_bars"),
        positions=opened("positions"),
        balances=opened("balances"),
        pnl=opened("daily_pnl"),
    )


def typed_day(df: DataFrame, column: str = "trade_day", strict: bool = True) -> F.Column:
    """The day column of ``df`` as a ``DATE``, whatever type it is stored in.

    With ``strict=False`` a value that is not a real date gives null instead of raising.
    """
    return normalize_day(F.col(column), df.schema[column].dataType, strict)


def _double(c: str) -> F.Column:
    return nan_to_null(F.col(c).cast(T.DoubleType())).alias(c)


def typed_calendar(calendar: DataFrame) -> DataFrame:
    return calendar.select(
        typed_day(calendar).alias("trade_day"),
        F.col("product").cast("string").alias("product"),
        F.col("exchange").cast("string").alias("exchange"),
    )


def typed_contracts(contracts: DataFrame) -> DataFrame:
    """``code, multiple``; repeated rows are kept, since they multiply positions."""
    return contracts.select(F.col("code").cast("string").alias("code"), _double("multiple"))


def typed_products(products: DataFrame) -> DataFrame:
    """``product, margin_ratio``; repeated rows are kept."""
    return products.select(F.col("product").cast("string").alias("product"), _double("margin_ratio"))


def typed_bars(bars: DataFrame, years: tuple[int, ...] | None = None, price: str = "close") -> DataFrame:
    """``trade_day, code, <price>`` of the daily bars, optionally limited to some years.

    The year limit is written as a date range so that it reaches the Parquet scan as a
    pushed filter.
    """
    out = bars.select(typed_day(bars).alias("trade_day"), F.col("code").cast("string").alias("code"), _double(price))
    if years:
        spans = [
            (F.col("trade_day") >= F.lit(f"{y}-01-01").cast("date")) & (F.col("trade_day") < F.lit(f"{y + 1}-01-01").cast("date"))
            for y in sorted(set(years))
        ]
        cond = spans[0]
        for s in spans[1:]:
            cond = cond | s
        out = out.filter(cond)
    return out


def typed_positions(positions: DataFrame, keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """Positions with ``trade_day`` as the date of the snapshot's wall-clock time."""
    return positions.select(
        typed_day(positions, strict=strict).alias("trade_day"),
        F.col("pid").cast("string").alias("pid"),
        F.col("code").cast("string").alias("code"),
        F.col("dir").cast("string").alias("dir"),
        F.col("prev_pos").cast(T.LongType()).alias("prev_pos"),
        F.col("cur_pos").cast(T.LongType()).alias("cur_pos"),
        *[F.col(c) for c in keep],
    )


def typed_balances(balances: DataFrame, keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """Balances with the broker's ``occupied`` margin renamed to ``margin``."""
    return balances.select(
        typed_day(balances, strict=strict).alias("trade_day"),
        F.col("pid").cast("string").alias("pid"),
        _double("balance"),
        nan_to_null(F.col("occupied").cast(T.DoubleType())).alias("margin"),
        *[F.col(c) for c in keep],
    )


def typed_pnl(pnl: DataFrame, keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """P&L lines with their text day read as a date and NaN amounts as null."""
    return pnl.select(
        typed_day(pnl, strict=strict).alias("trade_day"),
        F.col("pid").cast("string").alias("pid"),
        F.col("code").cast("string").alias("code"),
        _double("profit"),
        _double("fee"),
        *[F.col(c) for c in keep],
    )
