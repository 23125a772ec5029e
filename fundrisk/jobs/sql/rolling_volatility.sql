-- Continues report_stages.sql.
SELECT trade_day,
       CASE WHEN count(r) OVER w = 20 THEN avg(r) OVER w END AS mean_return,
       CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w END AS volatility
FROM report
WINDOW w AS (ORDER BY trade_day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
