-- Continues report_stages.sql.
SELECT 'positions' AS feed, trade_day, count(*) AS rows, count(DISTINCT file_tdate) AS files FROM pos_scan GROUP BY trade_day
UNION ALL SELECT 'balances', trade_day, count(*), count(DISTINCT file_tdate) FROM bal_scan GROUP BY trade_day
UNION ALL SELECT 'daily_pnl', trade_day, count(*), count(DISTINCT file_tdate) FROM pnl_scan GROUP BY trade_day
