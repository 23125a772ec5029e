-- Continues report_stages.sql.
SELECT DISTINCT 'positions' AS feed, strftime(trade_day, '%Y-%m-%d %H:%M:%S') AS raw, CAST(trade_day AS DATE) AS trade_day
FROM positions WHERE trade_day IS NOT NULL
UNION ALL
SELECT DISTINCT 'balances', CAST(trade_day AS VARCHAR), CAST(strptime(CAST(trade_day AS VARCHAR), '%Y%m%d') AS DATE)
FROM balances WHERE trade_day IS NOT NULL
UNION ALL
SELECT DISTINCT 'daily_pnl', CAST(trade_day AS VARCHAR),
       CAST(COALESCE(try_strptime(CAST(trade_day AS VARCHAR), '%Y%m%d'), try_strptime(CAST(trade_day AS VARCHAR), '%Y-%m-%d')) AS DATE)
FROM daily_pnl WHERE trade_day IS NOT NULL
