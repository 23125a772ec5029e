-- Continues report_stages.sql.
SELECT b.trade_day, b.pid, b.prev_day, b.prev_balance, b.balance, COALESCE(a.profit - a.fee, 0) AS net_profit,
       b.balance - b.prev_balance - COALESCE(a.profit - a.fee, 0) AS flow
FROM (
    SELECT trade_day, pid, balance,
           lag(trade_day) OVER (PARTITION BY pid ORDER BY trade_day) AS prev_day,
           lag(balance) OVER (PARTITION BY pid ORDER BY trade_day) AS prev_balance
    FROM (SELECT trade_day, pid, max(balance) AS balance FROM fund_bal WHERE balance IS NOT NULL GROUP BY trade_day, pid) m
) b
LEFT JOIN acct_pnl a ON a.trade_day = b.trade_day AND a.pid = b.pid
WHERE b.prev_day IS NOT NULL
