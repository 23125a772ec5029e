-- Continues report_stages.sql.
SELECT trade_day, product, product IN ('if', 'ih', 'ic') AS is_index, sum(COALESCE(profit, 0)) AS profit,
       sum(COALESCE(fee, 0)) AS fee, sum(COALESCE(profit, 0)) - sum(COALESCE(fee, 0)) AS net_profit,
       count(DISTINCT pid) AS accounts
FROM (SELECT *, regexp_extract(code, '[a-zA-Z]+', 0) AS product FROM fund_pnl) p
GROUP BY trade_day, product
