"""A small CSV export tree with known report values.

Every row here is made up for the tests: the accounts, contracts, prices and amounts are
invented so that each rule of the report (one-sided accounts, zero balances, excluded ids,
missing bars, late rows) is exercised by at least one row.
"""

from __future__ import annotations

import os

CALENDAR = """trade_day,product,exchange,note
2018-01-01,busyhour,SESH,not after the start date
2018-01-02,busyhour,SESH,
2018-01-03,busyhour,SESH,
2018-01-04,busyhour,SESH,no files
2018-01-05,busyhour,SESH,positions only
2018-01-06,night,SESH,wrong product
2018-01-07,busyhour,OTHER,wrong exchange
"""

CONTRACTS = """code,multiple
if1801,300
if1802,300
ih1801,300
ic1801,200
rb1805,10
cu1803,5
zz1801,1
"""

PRODUCTS = """product,margin_ratio
if,0.25
ih,0.25
ic,0.25
rb,0.125
cu,0.125
m,0.125
"""

BARS_2018 = """trade_day,code,close
2018-01-02,if1801,4000
2018-01-02,if1802,4100
2018-01-02,rb1805,3800
2018-01-02,zz1801,100
2018-01-02,m1805,2800
2018-01-03,ih1801,2900
2018-01-03,ic1801,6300
2018-01-03,rb1805,3900
2018-01-03,cu1803,55000
2018-01-05,if1801,4200
"""

POSITIONS = """trade_day,pid,code,dir,prev_pos,cur_pos,note
2018-01-02,A,if1801,Long,1,1,larger side
2018-01-02,A,if1801,Short,1,0,smaller side
2018-01-02,A,if1802,Short,0,1,other expiry does not offset
2018-01-02,B,rb1805,Long,6,4,one-sided
2018-01-02,Z,rb1805,Short,2,0,counted despite zero balance
2018-01-02,A,cu1803,Long,1,0,no bar
2018-01-02,A,zz1801,Long,1,0,no product
2018-01-02,A,m1805,Long,1,0,no contract
2018-01-02,silver,if1801,Long,9,0,excluded
2018-01-03,A,ih1801,Long,2,0,
2018-01-03,A,ih1801,Short,0,1,
2018-01-03,A,ic1801,Long,1,0,
2018-01-03,A,ic1801,Short,3,0,
2018-01-03,B,rb1805,Long,10,0,nets against another commodity
2018-01-03,B,cu1803,Short,0,1,
2018-01-05,A,if1801,Long,1,0,one-sided
"""

BALANCES = """trade_day,pid,balance,occupied,note
2018-01-01,A,999,9,never read
2018-01-02,A,3000000,900000,
2018-01-02,B,1000000,50000,no pnl row
2018-01-02,Z,0,7000,dropped
2018-01-02,A_1,500000,1,excluded
2018-01-03,A,4000000,1400000,
2018-01-03,B,1000000,80000,
2018-01-06,A,999,9,never read
2018-01-07,A,999,9,never read
"""

PNL = """trade_day,pid,code,profit,fee,note
2018-01-02,A,if1801,30000,300,
2018-01-02,A,if1802,10000,200,
2018-01-02,Z,rb1805,5000,50,dropped with its zero balance
2018-01-02,P,rb1805,600,100,kept with no balance row
2018-01-02,,rb1805,777,7,null pid
2018-01-02,A-2,rb1805,888,8,excluded
2018-01-03,A,ih1801,-25000,,missing fee sums to 0
"""

# Expected report, one list per day: 2018-01-02, 2018-01-03, 2018-01-05.
EXPECTED = {
    "balance": [4000000, 5000000, 0],
    "margin": [950000, 1480000, 0],
    "profit": [40600, -25000, 0],
    "fee": [600, 0, 0],
    "net_profit": [40000, -25000, 0],
    "stock_index_margin": [907500, 1380000, 315000],
    "commodity_margin": [57000, 83125, 0],
    "commodity_nn_value": [456000, 665000, 0],
    "commodity_long_value": [380000, 390000, 0],
    "commodity_short_value": [76000, 275000, 0],
    "commodity_net_value": [0, 115000, 0],
    "if_long_value": [2400000, 0, 1260000],
    "if_short_value": [2430000, 0, 0],
    "if_value": [-30000, 0, 0],
    "ih_long_value": [0, 1740000, 0],
    "ih_short_value": [0, 870000, 0],
    "ih_value": [0, 870000, 0],
    "ic_long_value": [0, 1260000, 0],
    "ic_short_value": [0, 3780000, 0],
    "ic_value": [0, -2520000, 0],
    "stock_index_proportion": [0.226875, 0.276, float("inf")],
    "commodity_proportion": [0.01425, 0.016625, float("nan")],
    "net_asset_value": [1.01, 1.005, 1.005],
}


def _split_by_day(text: str) -> dict[str, str]:
    header, *rows = text.strip().splitlines()
    by_day: dict[str, list[str]] = {}
    for row in rows:
        tdate = row.split(",")[0].replace("-", "")[:8]
        by_day.setdefault(tdate, []).append(row)
    return {day: "\n".join([header, *lines]) + "\n" for day, lines in by_day.items()}


def write_tree(root: str, positions: str = POSITIONS, balances: str = BALANCES, pnl: str = PNL, calendar: str = CALENDAR) -> str:
    """Write the CSV tree under ``root``: one feed file per day, header-only 2016/2017 bars."""
    market = os.path.join(root, "market")
    os.makedirs(market, exist_ok=True)
    files = {
        "tradeday.csv": calendar,
        "symbol_info.csv": CONTRACTS,
        "product_infos.csv": PRODUCTS,
        "2016.dbar_ftr.csv": "trade_day,code,close\n",
        "2017.dbar_ftr.csv": "trade_day,code,close\n",
        "2018.dbar_ftr.csv": BARS_2018,
    }
    for name, text in files.items():
        with open(os.path.join(market, name), "w") as f:
            f.write(text)
    for folder, suffix, text in (("ftr_pos", "ftr_pos", positions), ("ftr_balance", "ftr_balance", balances), ("daily_pnl", "daily_pnl", pnl)):
        for tdate, body in _split_by_day(text).items():
            path = os.path.join(root, "filedb", folder, tdate[:4], tdate)
            os.makedirs(path, exist_ok=True)
            with open(os.path.join(path, f"{tdate}.{suffix}.csv"), "w") as f:
                f.write(body)
    return root
