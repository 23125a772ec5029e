-- Continues report_stages.sql.
SELECT feed, CAST(strptime(CAST(file_tdate AS VARCHAR), '%Y%m%d') AS DATE) - trade_day AS delay_days,
       count(*) AS rows, count(DISTINCT pid) AS accounts
FROM (
    SELECT 'positions' AS feed, CAST(pid AS VARCHAR) AS pid, CAST(trade_day AS DATE) AS trade_day, file_tdate FROM positions
    UNION ALL
    SELECT 'balances', CAST(pid AS VARCHAR), CAST(strptime(CAST(trade_day AS VARCHAR), '%Y%m%d') AS DATE), file_tdate FROM balances
    UNION ALL
    SELECT 'daily_pnl', CAST(pid AS VARCHAR),
           CAST(COALESCE(try_strptime(CAST(trade_day AS VARCHAR), '%Y%m%d'), try_strptime(CAST(trade_day AS VARCHAR), '%Y-%m-%d')) AS DATE),
           file_tdate FROM daily_pnl
) r
WHERE trade_day IS NOT NULL
GROUP BY 1, 2
