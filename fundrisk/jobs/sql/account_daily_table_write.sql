-- Continues report_stages.sql.
SELECT CAST(year(trade_day) AS INTEGER) AS year, CAST(month(trade_day) AS INTEGER) AS month, count(*) AS rows,
       sum(COALESCE(balance, 0)) AS balance
FROM account_daily GROUP BY 1, 2
