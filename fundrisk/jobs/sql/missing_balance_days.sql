-- Continues report_stages.sql.
SELECT k.trade_day, k.pid,
       EXISTS (SELECT 1 FROM valued v WHERE v.trade_day = k.trade_day AND v.pid = k.pid) AS has_positions,
       a.pid IS NOT NULL AS has_pnl, a.profit, a.fee
FROM (SELECT trade_day, pid FROM valued UNION SELECT trade_day, pid FROM acct_pnl) k
LEFT JOIN acct_pnl a ON a.trade_day = k.trade_day AND a.pid = k.pid
WHERE NOT EXISTS (SELECT 1 FROM fund_bal b WHERE b.trade_day = k.trade_day AND b.pid = k.pid)
