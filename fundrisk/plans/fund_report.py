"""The fund report as one lazy Spark plan built from composable steps.

``FundReport`` wires the sources and operators together and memoises each intermediate
DataFrame, so derived reports (audits, analytics, exports) share one definition of the
report days, the selected feed rows, the valued positions and the account-day table.
Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.config import DEFAULT_CONFIG, ReportConfig
from fundrisk.functions import nan_to_null
from fundrisk.operators import accounts, exposure, positions
from fundrisk.operators import report as report_ops
from fundrisk.operators.joins import broadcast_if_small
from fundrisk.sources.calendar import select_file_days, select_report_days
from fundrisk.sources.tables import (
    FundTables,
    typed_balances,
    typed_bars,
    typed_contracts,
    typed_pnl,
    typed_positions,
    typed_products,
)

_TYPED = {"positions": typed_positions, "balances": typed_balances, "daily_pnl": typed_pnl}


class FundReport:
    """All stages of the daily fund report over one set of input tables."""

    def __init__(self, tables: FundTables, cfg: ReportConfig = DEFAULT_CONFIG):
        self.tables = tables
        self.cfg = cfg

    # -- calendar and lookups -------------------------------------------------------
    @cached_property
    def report_days(self) -> DataFrame:
        """``trade_day, tdate, year`` of the report's days."""
        return select_report_days(self.tables.calendar, self.cfg)

    @cached_property
    def file_keys(self) -> DataFrame:
        """The report days' ``tdate`` keys, broadcast when the calendar is small."""
        return broadcast_if_small(self.report_days.select("tdate"), self.cfg.max_broadcast_bytes)

    @cached_property
    def contracts(self) -> DataFrame:
        return broadcast_if_small(typed_contracts(self.tables.contracts), self.cfg.max_broadcast_bytes)

    @cached_property
    def products(self) -> DataFrame:
        return broadcast_if_small(typed_products(self.tables.products), self.cfg.max_broadcast_bytes)

    @cached_property
    def bars(self) -> DataFrame:
        """``trade_day, code, close`` of the configured bar years."""
        return broadcast_if_small(typed_bars(self.tables.bars, self.cfg.bar_years), self.cfg.max_broadcast_bytes)

    def prices(self, price: str) -> DataFrame:
        """``trade_day, code, <price>`` for another bar price column, such as ``settle``."""
        if price == "close":
            return self.bars
        return broadcast_if_small(
            typed_bars(self.tables.bars, self.cfg.bar_years, price=price), self.cfg.max_broadcast_bytes
        )

    # -- feed rows of the calendar's files ------------------------------------------
    def selected(self, feed: str) -> DataFrame:
        """Raw rows of a feed whose export file day is a report day (all columns)."""
        return select_file_days(self.tables.feed(feed), self.file_keys)

    def scan(self, feed: str, keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
        """Typed rows of a feed from the calendar's files; ``keep`` adds raw columns.

        With ``strict=False`` an unreadable day becomes null instead of failing the job.
        """
        return _TYPED[feed](self.selected(feed), keep, strict)

    # -- positions -------------------------------------------------------------------
    @cached_property
    def valued_positions(self) -> DataFrame:
        return positions.valued_positions(self.scan("positions"), self.contracts, self.products, self.bars, self.cfg)

    @cached_property
    def position_measures(self) -> DataFrame:
        return exposure.account_position_measures(self.valued_positions, self.cfg)

    # -- balances and P&L ------------------------------------------------------------
    @cached_property
    def account_pnl(self) -> DataFrame:
        # Lines are summed by their day as written first, so that each day is parsed once per account.
        raw = self.selected("daily_pnl")
        amounts = {c: nan_to_null(F.col(c).cast("double")) for c in ("profit", "fee")}
        sums = raw.withColumns(amounts).groupBy("trade_day", "pid").agg(*(F.sum(c).alias(c) for c in amounts))
        return accounts.account_pnl(typed_pnl(sums.withColumn("code", F.lit(None).cast("string"))), self.cfg)

    @cached_property
    def fund_balances(self) -> DataFrame:
        return accounts.fund_balances(self.scan("balances"), self.cfg)

    @cached_property
    def balance_pnl(self) -> DataFrame:
        return accounts.balance_pnl_join(self.fund_balances, self.account_pnl)

    # -- account-days and the report -------------------------------------------------
    @cached_property
    def account_daily(self) -> DataFrame:
        return report_ops.account_daily(self.balance_pnl, self.position_measures)

    @cached_property
    def fund_totals(self) -> DataFrame:
        return report_ops.fund_daily_totals(self.account_daily)

    @cached_property
    def report(self) -> DataFrame:
        return report_ops.fund_daily_report(self.account_daily)

    @cached_property
    def nav_curve(self) -> DataFrame:
        return report_ops.nav_curve(self.balance_pnl)
