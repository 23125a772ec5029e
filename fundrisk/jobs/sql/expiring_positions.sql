-- Continues report_stages.sql.
SELECT v.trade_day, v.pid, v.code, v.dir, v.total_pos, v.value, e.expire_day,
       CAST(e.expire_day - v.trade_day AS INTEGER) AS days_left
FROM valued v
JOIN (SELECT CAST(code AS VARCHAR) AS code, max(expire_day) AS expire_day FROM contracts GROUP BY 1) e ON e.code = v.code
WHERE e.expire_day - v.trade_day BETWEEN 0 AND 10
