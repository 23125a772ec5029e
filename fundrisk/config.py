"""The report's fixed choices, as parameters with the fund's defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the daily fund report.

    start: report days have a ``yyyymmdd`` key strictly greater than this.
    end: optional inclusive last ``yyyymmdd`` key; ``None`` means no end.
    session_product, session_exchange: the calendar session whose days are report days
        (compared exactly, case and spaces count).
    index_products: products that are stock-index futures; all others are commodities.
    excluded_substrings: an account whose id contains any of these is left out.
    bar_years: calendar years of daily bars to read; ``None`` keeps all.
    missing_side_as_zero: when netting long against short per account, count a side that
        is not held as 0 instead of leaving the net missing.
    max_broadcast_bytes: a lookup side is broadcast only when its plan's size is at most
        this; larger sides are joined by shuffle.
    """

    start: int = 20180101
    end: int | None = None
    session_product: str = "busyhour"
    session_exchange: str = "SESH"
    index_products: tuple[str, ...] = ("if", "ih", "ic")
    excluded_substrings: tuple[str, ...] = ("_", "-", "ve")
    bar_years: tuple[int, ...] | None = None
    missing_side_as_zero: bool = False
    max_broadcast_bytes: int = 64 << 20

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ReportConfig()
#: Years of daily bars that the market-data load and the CSV export tree cover.
EXPORTED_BAR_YEARS = (2016, 2017, 2018)
