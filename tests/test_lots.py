"""Opened, closed, rolled and held lots against values worked out by hand and plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from fundrisk.jobs import core, risk
from fundrisk.operators import factors, lots
from fundrisk.operators.positions import position_lots

D = [dt.date(2018, 1, d) for d in (2, 3, 4, 5, 8, 9)]
LOTS = "trade_day DATE, pid STRING, code STRING, dir STRING, lots BIGINT"


def frame(spark, rows):
    return spark.createDataFrame(rows, LOTS)


def test_first_lots_opened_are_closed_first(spark):
    rows = [(D[0], "A", "rb1805", "Long", 5), (D[1], "A", "rb1805", "Long", 8), (D[2], "A", "rb1805", "Long", 2), (D[3], "A", "cu1805", "Short", 4), (D[4], "A", "cu1805", "Short", -1), (D[5], "A", "x1", "Net", 1)]
    found = {tuple(r)[2:] for r in lots.fifo_matches(frame(spark, rows)).collect()}
    assert found == {("Long", D[0], D[2], 5), ("Long", D[1], D[2], 1), ("Long", D[1], D[3], 2), ("Short", D[3], D[4], 4)}


def test_profit_of_closed_lots(spark):
    rows = [(D[0], "A", "rb1805", "Short", 5), (D[1], "A", "rb1805", "Short", 2), (D[5], "A", "cu1805", "Long", 1)]
    bars = spark.createDataFrame([(D[0], "rb1805", 100.0), (D[0], "rb1805", 100.0), (D[1], "rb1805", None), (D[4], "cu1805", 9.0)], "trade_day DATE, code STRING, close DOUBLE")
    contracts = spark.createDataFrame([("rb1805", 10.0), ("rb1805", 10.0)], "code STRING, multiple DOUBLE")
    found = {tuple(r)[3:] for r in lots.fifo_profit(frame(spark, rows), contracts, bars).collect()}
    assert found == {(D[0], D[1], 3, 100.0, 100.0, 0.0), (D[0], D[5], 2, 100.0, None, None)}


def test_missing_codes_and_sides(spark):
    rows = [(D[0], "A", None, "Long", 2), (D[0], "A", "", "Long", 1), (D[0], "A", "rb1805", "Long", 4), (D[1], "A", "x1", None, 3), (D[2], "A", "x1", "Net", 3)]
    bars = spark.createDataFrame([(D[0], "", 7.0), (D[0], "rb1805", 5.0), (D[1], "rb1805", 6.0), (D[2], "rb1805", None), (D[3], "x1", 1.0)], "trade_day DATE, code STRING, close DOUBLE")
    contracts = spark.createDataFrame([("rb1805", 10.0), ("", 1.0)], "code STRING, multiple DOUBLE")
    found = {tuple(r)[1:] for r in lots.fifo_profit(frame(spark, rows), contracts, bars).collect()}
    # A row without a side doesn't make its day one of the account's, and a missing code has no price.
    closed = ("Long", D[0], D[2])
    assert found == {(None, *closed, 2, None, None, None), ("", *closed, 1, 7.0, 7.0, 0.0), ("rb1805", *closed, 4, 5.0, 6.0, 40.0)}


def test_holdings_are_shuffled_once_for_profit(spark, capsys):
    bars = spark.createDataFrame([(D[0], "x1", 100.0)], "trade_day DATE, code STRING, close DOUBLE")
    contracts = spark.createDataFrame([("x1", 10.0)], "code STRING, multiple DOUBLE")
    profit = lots.fifo_profit(frame(spark, [(D[0], "A", "x1", "Long", 5), (D[1], "A", "x1", "Long", 2)]), contracts, bars)
    assert profit.count() == len(profit.collect()) == 1
    profit.explain()
    ran = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len([line for line in ran.splitlines() if "+- Exchange hashpartitioning(pid" in line and "code" in line]) == 1


def test_rolls_go_to_the_next_expiry(spark):
    expiry = {"rb1801": D[2], "rb1803": dt.date(2018, 3, 1), "rb1805": dt.date(2018, 5, 1), "rb1809": dt.date(2018, 9, 1), "cu1809": dt.date(2018, 9, 1)}
    before = {"rb1801": 4, "rb1805": 3}
    after = {"rb1803": 3, "rb1809": 5, "cu1809": 7}
    rows = [(D[0], "A", c, s, n) for s in ("Long", "Short") for c, n in before.items()] + [(D[1], "A", c, s, n) for s in ("Long", "Short") for c, n in after.items()]
    contracts = spark.createDataFrame([(c, 10.0, d) for c, d in expiry.items()], "code STRING, multiple DOUBLE, expire_day DATE")
    bars = spark.createDataFrame([(D[1], "rb1801", 100.0), (D[1], "rb1803", 103.0), (D[1], "rb1809", 90.0)], "trade_day DATE, code STRING, close DOUBLE")
    found = {tuple(r) for r in lots.roll_cost(frame(spark, rows), contracts, bars).collect()}
    # Four lots of January: three to March, one to September; three of May: to September.
    long = {("rb1801", "rb1803", 3, 100.0, 103.0, 90.0), ("rb1801", "rb1809", 1, 100.0, 90.0, -100.0), ("rb1805", "rb1809", 3, None, 90.0, None)}
    assert found == {(D[1], "Long", *r) for r in long} | {(D[1], "Short", *r[:-1], None if r[-1] is None else -r[-1]) for r in long}


def test_periods_of_unchanged_lots(spark):
    rows = [(D[0], "A", "x1", "Long", 5), (D[1], "A", "x1", "Long", 5), (D[3], "A", "y1", "Long", 1), (D[4], "A", "x1", "Long", 5), (D[5], "A", "x1", "Long", 6), (D[2], "B", "x1", "Long", 0)]
    periods = lots.position_periods(frame(spark, rows))
    assert {tuple(r)[1:] for r in periods.collect()} == {("x1", "Long", 5, D[0], D[3]), ("y1", "Long", 1, D[3], D[4]), ("x1", "Long", 5, D[4], D[5]), ("x1", "Long", 6, D[5], None)}
    held = {tuple(r) for r in lots.holdings_on(periods, [D[2], D[3], dt.date(2020, 1, 1)]).collect()}
    assert held == {(D[2], "A", "x1", "Long", 5), (D[3], "A", "y1", "Long", 1), (dt.date(2020, 1, 1), "A", "x1", "Long", 6)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, spark, data_dir):
    """A folder of tables, and its lots by account, day and holding as plain Python."""
    root = os.path.join(data_dir, request.param)
    plan = core.fund_report(spark, root)
    held = defaultdict(lambda: defaultdict(dict))
    for r in position_lots(plan.scan("positions"), plan.cfg).collect():
        held[r.pid][r.trade_day][r.code, r.dir] = r.lots
    return root, held


def test_fifo_and_periods_equal_plain_python(spark, sample):
    root, held = sample
    matches, periods = defaultdict(int), set()
    for pid, days in held.items():
        order = sorted(days)
        for key in {k for d in order for k in days[d]}:
            queue, before, since = [], 0, None
            for k, day in enumerate(order):
                raw = days[day].get(key, 0)
                now = max(raw, 0)
                if now > before:
                    queue.append([day, now - before])
                left = before - now
                while left > 0:
                    used = min(left, queue[0][1])
                    if key[1] in ("Long", "Short"):
                        matches[pid, *key, queue[0][0], day] += used
                    queue[0][1] -= used
                    left -= used
                    if not queue[0][1]:
                        queue.pop(0)
                before = now
                last = days[order[k - 1]].get(key, 0) if k else 0
                if raw and raw != last:
                    since = day
                ahead = days[order[k + 1]].get(key, 0) if k + 1 < len(order) else None
                if raw and raw != ahead:
                    periods.add((pid, *key, raw, since, order[k + 1] if ahead is not None else None))
    found = {tuple(r)[:5]: r.lots for r in risk.fifo_realised_profit(spark, root).collect()}
    assert found == dict(matches)
    assert {tuple(r) for r in risk.position_history(spark, root).collect()} == periods


def test_rolls_equal_plain_python(spark, sample):
    root, held = sample
    expiry = {r.code: r.expire_day for r in core.fund_report(spark, root).tables.contracts.collect()}
    expected = defaultdict(int)
    for days in held.values():
        order = sorted(days)
        for last, day in zip(order, order[1:], strict=False):
            groups = defaultdict(lambda: ([], []))
            for code, side in {*days[last], *days[day]}:
                change = days[day].get((code, side), 0) - days[last].get((code, side), 0)
                if side in ("Long", "Short") and code in expiry and change:
                    family = code.rstrip("0123456789")
                    groups[side, family][change > 0].append([expiry[code], code, abs(change)])
            for (side, _), (closed, opened) in groups.items():
                for expires, code, left in sorted(closed):
                    for free in sorted(opened):
                        target = next(o for o in opened if o[1] == free[1])
                        used = min(left, target[2]) if target[0] > expires else 0
                        if used:
                            expected[day, side, code, target[1]] += used
                            target[2] -= used
                            left -= used
    assert {tuple(r)[:4]: r.lots for r in risk.roll_cost(spark, root).collect()} == dict(expected)


def test_factors_hedge_and_volatility_equal_numpy(spark, sample):
    root, _ = sample
    prices = risk.continuous_prices(spark, root).collect()
    days, names = sorted({r.trade_day for r in prices}), sorted({r["product"] for r in prices})
    table = np.zeros((len(days), len(names)))
    for r in prices:
        table[days.index(r.trade_day), names.index(r["product"])] = r.daily_return
    covariance = np.cov(table.T)
    found = risk.product_risk_factors(spark, root).collect()
    loadings = np.array([[r.loading for r in found if r.factor == k] for k in (1, 2, 3)])
    assert [r["product"] for r in found if r.factor == 1] == names
    assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
    values = np.linalg.eigvalsh(covariance)[::-1]
    for k in range(3):
        assert covariance @ loadings[k] == pytest.approx(values[k] * loadings[k], abs=1e-12)
        assert loadings[k][np.argmax(abs(loadings[k]))] > 0
        assert next(r.explained for r in found if r.factor == k + 1) == pytest.approx(values[k] / values.sum())

    volatility = {(r.trade_day, r["product"]): r.volatility for r in risk.weighted_volatility(spark, root).collect()}
    variance = {}
    for r in sorted(prices, key=lambda r: r.trade_day):
        own = r.daily_return**2
        variance[r["product"]] = own if r["product"] not in variance else 0.94 * variance[r["product"]] + 0.06 * own
        assert volatility[r.trade_day, r["product"]] == pytest.approx(variance[r["product"]] ** 0.5, abs=1e-15)
    assert len(volatility) == len(prices)

    index = {(r.trade_day, r["product"]): r.daily_return for r in prices if r["product"] in ("if", "ih", "ic")}
    profits = [(r.net_profit, [index.get((r.trade_day, p)) for p in ("if", "ih", "ic")]) for r in core.nav_curve(spark, root).collect()]
    kept = [(y, x) for y, x in profits if None not in x]
    y, x = np.array([k[0] for k in kept]), np.array([k[1] for k in kept])
    best = np.linalg.lstsq(x - x.mean(axis=0), -(y - y.mean()), rcond=None)[0]
    hedge = risk.minimum_variance_hedge(spark, root).collect()
    assert [r["product"] for r in hedge] == ["if", "ih", "ic"]
    assert [r.hedge_value for r in hedge] == pytest.approx(best, rel=1e-6)
    assert hedge[0].variance_left == pytest.approx(np.var(y + x @ best) / np.var(y)) and hedge[0].days == len(y)


def test_similar_accounts_equal_plain_python(spark, sample):
    root, _ = sample
    exposure = defaultdict(lambda: defaultdict(float))
    for r in core.valued_positions(spark, root).collect():
        exposure[r.trade_day, r.pid][r.code] += {"Long": 1, "Short": -1}.get(r.dir, 0) * (r.value or 0.0)
    by_day = defaultdict(list)
    for (day, pid), held in exposure.items():
        length = sum(v * v for v in held.values()) ** 0.5
        if length:
            by_day[day].append((pid, {c: v / length for c, v in held.items()}))
    expected = {}
    for day, accounts in by_day.items():
        for a, x in accounts:
            for b, y in accounts:
                same = sum(v * y.get(c, 0) for c, v in x.items()) if a < b else 0
                if same >= 0.5:
                    expected[day, a, b] = same
    found = {tuple(r)[:3]: r.similarity for r in risk.similar_accounts(spark, root, 0.5).collect()}
    assert found == pytest.approx(expected)


def test_only_similar_accounts_are_written(spark, monkeypatch, capsys):
    monkeypatch.setattr(factors, "HOLDERS_AT_ONCE", 4)
    rows = [(D[0], f"a{k:02}", code, "Long", value) for k in range(30) for code, value in (("c1", 1.0), ("c2", float(k % 3)), ("c3", 0.1))]
    found = factors.similar_accounts(spark.createDataFrame(rows, "trade_day date, pid string, code string, dir string, value double"), 0.999)
    pairs = [(r.pid_a, r.pid_b) for r in found.collect()]
    assert sorted(pairs) == [(f"a{a:02}", f"a{b:02}") for a in range(30) for b in range(a + 1, 30) if (b - a) % 3 == 0]
    found.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line and "pid_a" in line]


def test_nothing_held(spark):
    none = frame(spark, [])
    assert lots.position_periods(none).count() == lots.fifo_matches(none).count() == 0
    prices = spark.createDataFrame([], "trade_day DATE, product STRING, daily_return DOUBLE")
    assert factors.risk_factors(prices).count() == factors.weighted_volatility(prices).count() == 0
    assert factors.minimum_variance_hedge(spark.createDataFrame([], "trade_day DATE, net_profit DOUBLE"), prices, ("if", "ih")).count() == 0
