-- Continues report_stages.sql.
SELECT trade_day, CAST(year(trade_day) * 10000 + month(trade_day) * 100 + day(trade_day) AS INTEGER) AS tdate,
       CAST(year(trade_day) AS INTEGER) AS year
FROM report_days
