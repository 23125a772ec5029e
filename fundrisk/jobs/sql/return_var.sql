-- Continues report_stages.sql.
SELECT trade_day, -q AS var_return, -q * balance AS var_amount
FROM (
    SELECT trade_day, balance, count(r) OVER w AS n, list_sort(list(r) OVER w)[13] AS q
    FROM report
    WINDOW w AS (ORDER BY trade_day ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
) x
WHERE n = 250
