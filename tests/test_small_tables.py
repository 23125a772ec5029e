"""Audits and estimates against values worked out by hand on a small export tree."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from fundrisk.operators import account_views
from fundrisk.operators.audits import validate_lookup_tables

DAY = {d: dt.date(2018, 1, d) for d in range(1, 8)}


def test_lookup_defects(spark):
    calendar = spark.createDataFrame([(DAY[2], "busyhour", "SESH")] * 2 + [(DAY[2], "busyhour", "sesh")], "trade_day DATE, product STRING, exchange STRING")
    contracts = spark.createDataFrame([("a1", 1.0), ("a1", 1.0), ("A1", None), ("b1", 2.0)], "code STRING, multiple DOUBLE")
    products = spark.createDataFrame([("a", 0.1), ("a ", 0.1)], "product STRING, margin_ratio DOUBLE")
    assert {tuple(r) for r in validate_lookup_tables(calendar, contracts, products).collect()} == {
        ("contracts", "a1", "repeated", 2),
        ("contracts", "a1", "case_variant", 2),
        ("contracts", "A1", "case_variant", 1),
        ("contracts", "A1", "null_value", 1),
        ("trade_calendar", "2018-01-02|busyhour|SESH", "repeated", 2),
        ("trade_calendar", "2018-01-02|busyhour|SESH", "case_variant", 2),
        ("trade_calendar", "2018-01-02|busyhour|sesh", "case_variant", 1),
    }


def test_return_quantiles(spark):
    returns = [i / 1000 for i in range(1, 2001)]
    rows = [(DAY[2], f"a{i}", r) for i, r in enumerate([*returns, math.inf, -math.inf, math.nan, None])]
    (found,) = account_views.account_return_quantiles(spark.createDataFrame(rows, "trade_day DATE, pid STRING, daily_return DOUBLE")).collect()
    assert (found.month, found.n) == (DAY[1], 2000)
    for name, q in (("p01", 0.01), ("p05", 0.05), ("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
        assert found[name] in returns and abs(returns.index(found[name]) + 1 - math.ceil(q * 2000)) <= 20
