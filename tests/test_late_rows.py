"""P&L lines summed once for the reports with and without late rows."""

from __future__ import annotations

import datetime as dt

from fundrisk.jobs.audits import summed_pnl_files


def test_lines_of_an_account_day_are_summed_per_export_file(spark):
    nan = float("nan")
    lines = [("20180102", "a", 20180102, 5.0, 1.0), ("20180102", "a", 20180102, nan, 2.0), ("20180102", "a", 20180105, nan, None), ("2018-01-03", None, 20180105, 1.0, 0.0)]
    found = summed_pnl_files(spark.createDataFrame(lines, "trade_day STRING, pid STRING, file_tdate INT, profit DOUBLE, fee DOUBLE"))
    first, second = dt.date(2018, 1, 2), dt.date(2018, 1, 3)
    assert {tuple(r) for r in found.select("trade_day", "pid", "file_tdate", "profit", "fee", "lines").collect()} == {
        (first, "a", 20180102, 5.0, 3.0, 2), (first, "a", 20180105, None, None, 1), (second, None, 20180105, 1.0, 0.0, 1)
    }
