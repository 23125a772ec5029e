"""Monthly statements, changes of exposure and suspect closes, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fundrisk.operators import market_risk
from fundrisk.operators.accounts import monthly_statements

VALUED = "trade_day DATE, code STRING, product STRING, total_pos BIGINT, multiple DOUBLE, close DOUBLE, value DOUBLE"


def day(month: int, number: int) -> dt.date:
    return dt.date(2018, month, number)


def test_statements_explain_the_balance(spark):
    balances = [(day(1, 5), "A", 100.0), (day(1, 9), "A", 120.0), (day(1, 9), "A", 120.0), (day(1, 10), "A", None),
                (day(3, 1), "A", 0.0), (day(2, 1), "B", 7.0)]
    pnl = [(day(1, 5), "A", 10.0, 1.0), (day(2, 2), "A", 5.0, 2.0), (day(2, 3), "A", 5.0, 0.0), (day(1, 2), "B", 3.0, 1.0)]
    found = monthly_statements(
        spark.createDataFrame(balances, "trade_day DATE, pid STRING, balance DOUBLE"), spark.createDataFrame(pnl, "trade_day DATE, pid STRING, profit DOUBLE, fee DOUBLE")
    )
    assert {tuple(r) for r in found.collect()} == {
        (day(1, 1), "A", None, 10.0, 1.0, None, 120.0),
        # No balance in February: the latest one stands, so the profit must have been withdrawn.
        (day(2, 1), "A", 120.0, 10.0, 2.0, -8.0, 120.0),
        (day(3, 1), "A", 120.0, 0.0, 0.0, -120.0, 0.0),
        (day(1, 1), "B", None, 3.0, 1.0, None, None),
        (day(2, 1), "B", None, 0.0, 0.0, None, 7.0),
    }


def test_exposure_changes_by_price_and_lots(spark):
    def row(d, code, lots, close):
        return (day(1, d), code, code[:2], lots, 10.0, close, lots * 10.0 * close)

    rows = [row(2, "rb1805", 1, 100.0), row(2, "rb1805", 2, 100.0), row(2, "cu1805", 1, 5.0), row(4, "rb1805", 3, 110.0),
            row(4, "rb1810", 1, 90.0), row(5, "rb1810", 1, 90.0), (day(1, 3), "rb1805", "rb", None, 10.0, 100.0, None),
            (day(1, 4), "rb1805", "rb", 1, 10.0, 1.0, float("nan"))]
    found = market_risk.exposure_changes(spark.createDataFrame(rows, VALUED))
    assert {tuple(r) for r in found.collect()} == {
        (day(1, 4), "rb", 3000.0, 4200.0, 1200.0, 300.0, 900.0),
        (day(1, 4), "cu", 50.0, 0.0, -50.0, 0.0, -50.0),
        (day(1, 5), "rb", 4200.0, 900.0, -3300.0, 0.0, -3300.0),
    }
    assert market_risk.exposure_changes(spark.createDataFrame([], VALUED)).collect() == []


def test_a_wrong_close_shows_on_its_day_and_the_next(spark):
    closes = {"rb01": [100.0, 110.0, 110.0], "rb05": [100.0, 110.0, 110.0], "rb10": [100.0, 55.0, 110.0], "cu01": [1.0, 2.0, 4.0], "cu05": [1.0, 1.0, 1.0]}
    bars = [(day(1, 2 + i), code, close, 1) for code, days in closes.items() for i, close in enumerate(days)]
    valued = [(day(1, 3), "rb10", "rb", 1, 1.0, 55.0, 55.0), (day(1, 3), "rb10", "rb", 1, 1.0, 55.0, None), (day(1, 3), "rb01", "rb", 1, 1.0, 110.0, 110.0)]
    found = market_risk.suspect_closes(
        spark.createDataFrame(valued, VALUED), spark.createDataFrame(bars + bars[:3], "trade_day DATE, code STRING, close DOUBLE, open_interest BIGINT")
    )
    rows = sorted(tuple(r) for r in found.collect())
    assert [r[:3] + r[5:] for r in rows] == [(day(1, 3), "rb10", 55.0, 55.0), (day(1, 4), "rb10", 110.0, 0.0)]
    assert [r[3:5] for r in rows] == [pytest.approx((-0.45, 0.1)), pytest.approx((1.0, 0.0))]
