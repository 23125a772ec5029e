-- Continues report_stages.sql.
SELECT d.dir, d.rows, COALESCE(v.valued_rows, 0) AS valued_rows, COALESCE(v.value, 0.0) AS value
FROM (SELECT dir, count(*) AS rows FROM fund_pos WHERE dir IS NULL OR dir NOT IN ('Long', 'Short') GROUP BY dir) d
LEFT JOIN (SELECT dir, count(*) AS valued_rows, sum(COALESCE(value, 0)) AS value FROM valued
           WHERE dir IS NULL OR dir NOT IN ('Long', 'Short') GROUP BY dir) v
  ON d.dir IS NOT DISTINCT FROM v.dir
