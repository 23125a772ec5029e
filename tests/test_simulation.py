"""Monte Carlo value at risk against a plain-Python computation of the same draws."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fundrisk.operators import simulation

D = [dt.date(2018, 1, d) for d in (2, 3, 4, 5, 8, 9)]
# Small made-up closes: cu2 has no bar on the 4th and a zero close on the 8th, cu3 is listed on the 8th.
BARS = [
    *[(D[i], "rb1", p, 5) for i, p in enumerate([100.0, 101.0, 99.0, 102.0, 103.0, 100.0])],
    *[(D[i], "cu2", p, 9) for i, p in [(0, 50.0), (1, 49.0), (3, 51.0), (4, 0.0), (5, 52.0)]],
    *[(D[i], "cu3", p, 1) for i, p in [(4, 70.0), (5, 77.0)]],
]
EXPOSURE = {"rb1": 1000.0, "cu2": -500.0, "cu3": 300.0}


def _move(code, day):
    """A contract's own move on a day, else that of cu2 for its family, else none."""
    closes = {d: p for d, c, p, _ in BARS if c == code and p > 0}
    earlier = [d for d in closes if d < day]
    if day in closes and earlier:
        return closes[day] / closes[max(earlier)]
    return _move("cu2", day) if code == "cu3" else 1.0


@pytest.mark.parametrize("horizon", [1, 3])
def test_path_losses_match_brute_force(spark, horizon):
    bars = spark.createDataFrame(BARS, "trade_day DATE, code STRING, close DOUBLE, open_interest BIGINT")
    exposure = spark.createDataFrame(list(EXPOSURE.items()), "code STRING, net_value DOUBLE")
    returns = simulation.held_returns(exposure, bars, D[-1])
    draws = [tuple(r) for r in simulation.drawn_days(spark, 200, horizon, 5, 11).collect()]
    moves = {p: dict.fromkeys(EXPOSURE, 1.0) for p in range(200)}
    for path, _step, index in draws:
        for code in EXPOSURE:
            moves[path][code] *= _move(code, D[1 + index])
    got = {r["path"]: r["loss"] for r in simulation.path_losses(exposure, returns, 200, horizon, 11, 1 << 20).collect()}
    assert got == pytest.approx({p: -sum(v * (m[c] - 1) for c, v in EXPOSURE.items()) for p, m in moves.items()})


def test_draws_are_reproducible_and_in_range(spark):
    a = simulation.drawn_days(spark, 500, 4, 7, 3).collect()
    b = simulation.drawn_days(spark.range(1).sparkSession, 500, 4, 7, 3).repartition(5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert {r["day_index"] for r in a} == set(range(7))
    assert len({(r["path"], r["step"]) for r in a}) == 2000


def test_quantiles_and_shortfall(spark):
    losses = spark.createDataFrame([(i, float(i)) for i in range(1000)], "path BIGINT, loss DOUBLE")
    rows = {r["level"]: r for r in simulation.loss_quantiles(losses, (0.95, 0.99)).collect()}
    assert rows[0.95]["value_at_risk"] == 949.0
    assert rows[0.99]["value_at_risk"] == 989.0
    assert math.isclose(rows[0.95]["expected_shortfall"], sum(range(949, 1000)) / 51)
