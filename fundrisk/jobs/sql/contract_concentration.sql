-- Continues report_stages.sql.
SELECT trade_day, arg_min(code, (-gross, code)) AS code, max(gross) AS gross, max(gross) / sum(gross) AS share,
       count(*) AS contracts
FROM (SELECT trade_day, code, sum(COALESCE(value, 0)) AS gross FROM valued GROUP BY trade_day, code) g
GROUP BY trade_day
