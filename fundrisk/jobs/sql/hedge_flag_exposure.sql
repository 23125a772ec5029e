-- Continues report_stages.sql.
SELECT trade_day, hedge_flag, count(*) AS rows, sum(COALESCE(value, 0)) AS gross_value,
       sum(CASE WHEN product IN ('if', 'ih', 'ic') THEN COALESCE(value, 0) ELSE 0 END) AS index_value
FROM valued GROUP BY trade_day, hedge_flag
