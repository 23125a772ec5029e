-- Continues report_stages.sql.
SELECT trade_day, s.bucket, s.shock,
       s.shock * CASE s.bucket WHEN 'index' THEN idx WHEN 'commodity' THEN com ELSE idx + com END AS pnl
FROM (
    SELECT trade_day,
           sum(CASE WHEN product IN ('if', 'ih', 'ic') THEN CASE dir WHEN 'Long' THEN COALESCE(value, 0) WHEN 'Short' THEN -COALESCE(value, 0) ELSE 0 END ELSE 0 END) AS idx,
           sum(CASE WHEN product NOT IN ('if', 'ih', 'ic') THEN CASE dir WHEN 'Long' THEN COALESCE(value, 0) WHEN 'Short' THEN -COALESCE(value, 0) ELSE 0 END ELSE 0 END) AS com
    FROM valued GROUP BY trade_day
) d
CROSS JOIN (SELECT * FROM (VALUES ('index'), ('commodity'), ('all')) b(bucket),
                          (VALUES (CAST(-0.10 AS DOUBLE)), (CAST(-0.05 AS DOUBLE)), (CAST(0.05 AS DOUBLE)), (CAST(0.10 AS DOUBLE))) v(shock)) s
