-- Continues report_stages.sql.
SELECT pid, min(trade_day) AS first_day, max(trade_day) AS last_day,
       count(DISTINCT trade_day) FILTER (WHERE feed = 'balances') AS balance_days,
       count(DISTINCT trade_day) FILTER (WHERE feed = 'positions') AS position_days,
       count(DISTINCT trade_day) FILTER (WHERE feed = 'daily_pnl') AS pnl_days,
       max(trade_day) FILTER (WHERE feed = 'balances') AS last_balance_day,
       count(DISTINCT trade_day) FILTER (WHERE feed = 'daily_pnl' AND (last_bal IS NULL OR trade_day > last_bal)) AS pnl_after_balance_days,
       contains(pid, '_') OR contains(pid, '-') OR contains(pid, 've') AS excluded
FROM (
    SELECT *, max(trade_day) FILTER (WHERE feed = 'balances') OVER (PARTITION BY pid) AS last_bal
    FROM (
    SELECT 'positions' AS feed, CAST(pid AS VARCHAR) AS pid, CAST(trade_day AS DATE) AS trade_day, file_tdate FROM positions
    UNION ALL
    SELECT 'balances', CAST(pid AS VARCHAR), CAST(strptime(CAST(trade_day AS VARCHAR), '%Y%m%d') AS DATE), file_tdate FROM balances
    UNION ALL
    SELECT 'daily_pnl', CAST(pid AS VARCHAR),
           CAST(COALESCE(try_strptime(CAST(trade_day AS VARCHAR), '%Y%m%d'), try_strptime(CAST(trade_day AS VARCHAR), '%Y-%m-%d')) AS DATE),
           file_tdate FROM daily_pnl
) r
    WHERE pid IS NOT NULL AND trade_day IS NOT NULL
) x
GROUP BY pid
