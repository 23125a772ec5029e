-- Continues report_stages.sql.
SELECT feed, file_tdate,
       CASE WHEN file_tdate IN (SELECT CAST(year(trade_day) * 10000 + month(trade_day) * 100 + day(trade_day) AS INTEGER)
                                FROM trade_calendar WHERE product = 'busyhour' AND exchange = 'SESH')
            THEN 'before_start' ELSE 'not_trading_day' END AS reason,
       count(*) AS rows
FROM (SELECT 'positions' AS feed, file_tdate FROM positions UNION ALL SELECT 'balances', file_tdate FROM balances
      UNION ALL SELECT 'daily_pnl', file_tdate FROM daily_pnl) f
WHERE file_tdate NOT IN (SELECT tdate FROM file_days)
GROUP BY feed, file_tdate
