"""Sources: raw tables, typed readers, calendar-driven feed selection, CSV trees and sinks."""

from fundrisk.sources.calendar import select_file_days, select_report_days, session_days
from fundrisk.sources.tables import (
    FEEDS,
    TABLE_NAMES,
    FundTables,
    load_tables,
    typed_balances,
    typed_bars,
    typed_calendar,
    typed_contracts,
    typed_pnl,
    typed_positions,
    typed_products,
)

__all__ = [
    "FEEDS",
    "TABLE_NAMES",
    "FundTables",
    "load_tables",
    "select_file_days",
    "select_report_days",
    "session_days",
    "typed_balances",
    "typed_bars",
    "typed_calendar",
    "typed_contracts",
    "typed_pnl",
    "typed_positions",
    "typed_products",
]
