"""Price history and risk of held positions, against values worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundrisk.jobs import core, risk
from fundrisk.operators import market_risk, simulation

D = [dt.date(2018, 1, d) for d in (2, 3, 4, 5, 8)]
BARS = "trade_day DATE, code STRING, close DOUBLE, open_interest BIGINT, volume BIGINT"
VALUED = "trade_day DATE, pid STRING, code STRING, dir STRING, product STRING, total_pos BIGINT, value DOUBLE, margin DOUBLE"


def bars(spark):
    rows = [
        # rb1805 has a missing close on the third day; rb1810 is listed on the fourth.
        (D[0], "rb1805", 100.0, 50, 10), (D[1], "rb1805", 110.0, 50, 20), (D[2], "rb1805", None, 50, 30), (D[3], "rb1805", 121.0, 50, 40),
        (D[4], "rb1805", 60.5, 5, 50), (D[3], "rb1810", 200.0, 90, 7), (D[4], "rb1810", 210.0, 90, 9), (D[4], "rb1810", 210.0, 90, 9),
        (D[0], "1805", 1.0, 1, 1), (D[0], "cu1805", 10.0, 1, 1), (D[1], "cu1805", float("nan"), 1, 1), (D[2], "cu1805", 5.0, 1, 1),
    ]
    return spark.createDataFrame(rows, BARS)


def test_continuous_prices(spark):
    found = [tuple(r) for r in market_risk.continuous_prices(bars(spark)).orderBy("product", "trade_day").collect()]
    assert [r[:3] + r[6:] for r in found] == [
        (D[2], "cu", "cu1805", False), (D[1], "rb", "rb1805", False), (D[3], "rb", "rb1805", False), (D[4], "rb", "rb1810", True),
    ]
    assert [r[4] for r in found] == pytest.approx([-0.5, 0.1, 0.1, 0.05])
    assert [r[5] for r in found] == pytest.approx([50, 110, 121, 127.05])


def test_a_new_contract_moves_like_its_product(spark):
    held = spark.createDataFrame([("rb1810", 1000.0), ("cu1805", -10.0)], "code STRING, net_value DOUBLE")
    moves = {(r.trade_day, r.code): r.move for r in market_risk.scenario_moves(held, bars(spark), D[4]).collect()}
    assert [moves[d, "rb1810"] for d in (D[1], D[2], D[3], D[4])] == pytest.approx([0.1, 0.0, 0.1, 0.05])
    assert [moves[d, "cu1805"] for d in (D[1], D[2], D[3], D[4])] == pytest.approx([0, -0.5, 0, 0])
    returns = simulation.held_returns(held, bars(spark), D[4])
    losses = {round(r.loss, 6) for r in simulation.path_losses(held, returns, 300, 1, 3, 1 << 20).collect()}
    assert losses == {-100.0, -5.0, -50.0}


def test_margin_calls(spark):
    valued = [(D[0], "A", "rb1805", "Long", "rb", 1, 10.0, 60.0), (D[0], "A", "rb1805", "Short", "rb", 1, 10.0, 50.0), (D[0], "A", "cu1805", "Long", "cu", 1, 1.0, 50.0),
              (D[0], "a", "cu1805", "Long", "cu", 1, 1.0, 5.0), (D[1], "A", "cu1805", "Long", "cu", 1, 1.0, None)]
    balances = [(D[0], "A", 100.0), (D[0], "A", 90.0), (D[0], "A", None), (D[0], "a", 0.0), (D[1], "A", -1.0), (D[2], "A", -1.0)]
    found = market_risk.margin_calls(spark.createDataFrame(valued, VALUED), spark.createDataFrame(balances, "trade_day DATE, pid STRING, balance DOUBLE"))
    assert {tuple(r) for r in found.collect()} == {(D[0], "A", 100.0, 110.0, 10.0), (D[0], "a", 0.0, 5.0, 5.0), (D[1], "A", -1.0, 0.0, 1.0)}


def test_margins_and_balances_are_compared_without_a_join(spark, capsys):
    rows = spark.createDataFrame([(D[0], "A", "rb1805", 60.0, None), (D[0], "A", "rb1805", 50.0, None), (D[0], "A", None, None, 40.0), (None, "A", "rb1805", 9.0, None), (None, "A", None, None, 1.0)],
                                 "trade_day DATE, pid STRING, code STRING, margin DOUBLE, balance DOUBLE")
    found = market_risk.margin_calls_of(rows)
    assert [tuple(r) for r in found.collect()] == [(D[0], "A", 40.0, 60.0, 20.0)]
    market_risk.margin_calls(rows.filter("code is not null"), rows.filter("code is null")).explain()
    assert "Join" not in capsys.readouterr().out


def test_liquidity(spark):
    valued = [(D[4], "A", "rb1805", "Long", "rb", 60, 600.0, 1.0), (D[4], "B", "rb1805", "x", "rb", None, None, 1.0), (D[4], "B", "rb1810", "Short", "rb", 1, 50.0, 1.0), (D[4], "B", "cu1805", "Short", "cu", 0, 5.0, 1.0)]
    found = market_risk.liquidity_profile(spark.createDataFrame(valued, VALUED), bars(spark), (1, 100)).orderBy("horizon_days").collect()
    # 0.2 * 30 of 60 lots a day, and all of the single lot
    assert [tuple(r)[1:] for r in found] == [(1, 600 * 0.1 + 50, 650.0, 110 / 650), (100, 650.0, 650.0, 1.0)]


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    """The sample tables' positions, and the daily returns by product as plain Python."""
    root = os.path.join(data_dir, "sf0.001")
    valued = core.valued_positions(spark, root).collect()
    prices = {(r.trade_day, r.product): r.daily_return for r in risk.continuous_prices(spark, root).collect()}
    return root, valued, prices, sorted({d for d, _ in prices})


def signed(r):
    return {"Long": 1, "Short": -1}.get(r.dir, 0) * (r.value or 0.0)


def test_backtest_equals_plain_python(spark, sample):
    root, valued, prices, market = sample
    found = {r.trade_day: r for r in risk.position_var_backtest(spark, root, n=100, level=0.95).collect()}
    assert set(found) == {r.trade_day for r in valued if sum(d <= r.trade_day for d in market) >= 100}
    for day in sorted(found)[::25]:
        exposure = {}
        for r in valued:
            if r.trade_day == day:
                exposure[r.product] = exposure.get(r.product, 0) + signed(r)
        gain = lambda d: sum(v * prices.get((d, p), 0) for p, v in exposure.items())
        past = sorted(gain(d) for d in [d for d in market if d <= day][-100:])
        ahead = next((d for d in market if d > day), None)
        r = found[day]
        assert (r.var_amount, r.next_day) == (pytest.approx(-past[4]), ahead)
        assert r.next_pnl == (None if ahead is None else pytest.approx(gain(ahead)))
        assert r.breach == (None if ahead is None else gain(ahead) < past[4])


def test_correlations_equal_numpy(spark, sample):
    root, valued, prices, _ = sample
    days = sorted(r.trade_day for r in core.select_report_days(spark, root).collect())
    found = {tuple(r)[:3]: tuple(r)[3:] for r in risk.product_return_correlation(spark, root, n=30).collect()}
    held = {}
    for r in valued:
        if (r.total_pos or 0) > 0 and r.trade_day in days[29:]:
            held.setdefault(r.trade_day, set()).add(r.product)
    assert set(found) == {(d, a, b) for d, ps in held.items() for a in ps for b in ps if a < b}
    for (day, a, b), (correlation, n) in list(found.items())[::97]:
        at = days.index(day)
        both = [(prices[d, a], prices[d, b]) for d in days[at - 29 : at + 1] if (d, a) in prices and (d, b) in prices]
        assert n == len(both)
        assert correlation == pytest.approx(np.corrcoef(np.array(both).T)[0, 1], abs=1e-9)


def test_account_contributions_add_up(spark, sample):
    root, valued, *_ = sample
    found = risk.account_var_contribution(spark, root).collect()
    last = max(r.trade_day for r in valued)
    assert {r.pid for r in found} == {r.pid for r in valued if r.trade_day == last}
    assert sum(r.share for r in found) == pytest.approx(1)
    assert sum(r.loss_contribution for r in found) >= found[0].fund_var > 0


def test_positions_after_2018_are_valued_where_bars_exist(spark, sample):
    root = sample[0]
    plan = core.fund_report(spark, root)
    day = dt.date(2019, 1, 3)
    code = plan.scan("positions").filter(F.col("trade_day") == F.lit(day)).join(plan.contracts, "code").join(
        plan.products.withColumn("p", F.col("product")), F.regexp_extract("code", "[a-zA-Z]+", 0) == F.col("p")
    ).first()["code"]
    bar = plan.tables.bars.limit(1).withColumns({"trade_day": F.lit(day), "code": F.lit(code), "close": F.lit(10.0)})
    with_bar = core.FundReport(plan.tables.replace(bars=plan.tables.bars.unionByName(bar)))
    of = (F.col("trade_day") == F.lit(day)) & (F.col("code") == code)
    assert plan.valued_positions.filter(of).count() == 0 < with_bar.valued_positions.filter(of).count()
