-- Continues report_stages.sql.
SELECT trade_day, pid, product,
       sum(CASE WHEN dir = 'Long' THEN COALESCE(value, 0) END) AS long_value,
       sum(CASE WHEN dir = 'Short' THEN COALESCE(value, 0) END) AS short_value,
       sum(CASE WHEN dir = 'Long' THEN COALESCE(value, 0) END) - sum(CASE WHEN dir = 'Short' THEN COALESCE(value, 0) END) AS net_value
FROM valued
WHERE product IN ('if', 'ih', 'ic') AND dir IN ('Long', 'Short')
GROUP BY trade_day, pid, product
