-- Continues report_stages.sql.
SELECT d.trade_day, d.listed_by, COALESCE(f.feed_rows, 0) AS feed_rows
FROM (
    SELECT COALESCE(a.trade_day, b.trade_day) AS trade_day, CASE WHEN a.trade_day IS NOT NULL THEN 'SESH' ELSE 'SZEX' END AS listed_by
    FROM (SELECT DISTINCT CAST(trade_day AS DATE) AS trade_day FROM trade_calendar WHERE product = 'busyhour' AND exchange = 'SESH') a
    FULL OUTER JOIN (SELECT DISTINCT CAST(trade_day AS DATE) AS trade_day FROM trade_calendar WHERE product = 'busyhour' AND exchange = 'SZEX') b
      ON a.trade_day = b.trade_day
    WHERE a.trade_day IS NULL OR b.trade_day IS NULL
) d
LEFT JOIN (
    SELECT file_tdate, count(*) AS feed_rows
    FROM (SELECT file_tdate FROM positions UNION ALL SELECT file_tdate FROM balances UNION ALL SELECT file_tdate FROM daily_pnl) u
    GROUP BY file_tdate
) f ON f.file_tdate = year(d.trade_day) * 10000 + month(d.trade_day) * 100 + day(d.trade_day)
