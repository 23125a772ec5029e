-- Continues report_stages.sql.
SELECT z.trade_day, z.pid, z.margin, z.profit, z.fee,
       EXISTS (SELECT 1 FROM valued v WHERE v.trade_day = z.trade_day AND v.pid = z.pid) AS has_positions
FROM bal_pnl_all z
WHERE z.balance = 0
