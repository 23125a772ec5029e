-- Continues report_stages.sql.
SELECT trade_day, pid, balance, net_profit, r AS daily_return,
       1 + sum(r) OVER (PARTITION BY pid ORDER BY trade_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_asset_value,
       row_number() OVER (PARTITION BY pid ORDER BY trade_day) AS days
FROM (SELECT *, CASE WHEN isnan(net_profit / balance) THEN 0.0 ELSE net_profit / balance END AS r FROM (SELECT trade_day, pid, sum(COALESCE(balance, 0)) AS balance, sum(COALESCE(net_profit, 0)) AS net_profit, sum(COALESCE(fee, 0)) AS fee, sum(COALESCE(margin, 0)) AS margin FROM account_daily WHERE trade_day IS NOT NULL GROUP BY trade_day, pid) a) x
