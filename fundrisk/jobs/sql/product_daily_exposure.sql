-- Continues report_stages.sql.
SELECT trade_day, product, product IN ('if', 'ih', 'ic') AS is_index,
       sum(COALESCE(lo, 0)) AS long_value, sum(COALESCE(sh, 0)) AS short_value, sum(gross) AS gross_value,
       sum(COALESCE(mm, 0)) AS margin, count(DISTINCT pid) AS accounts
FROM (
    SELECT trade_day, pid, product, code, max(margin) AS mm, sum(COALESCE(value, 0)) AS gross,
           sum(CASE WHEN dir = 'Long' THEN COALESCE(value, 0) END) AS lo,
           sum(CASE WHEN dir = 'Short' THEN COALESCE(value, 0) END) AS sh
    FROM valued GROUP BY trade_day, pid, product, code
) c
GROUP BY trade_day, product
