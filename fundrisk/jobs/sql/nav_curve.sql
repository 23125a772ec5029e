-- Continues report_stages.sql.
SELECT trade_day, balance, net_profit,
       CASE WHEN isnan(net_profit / balance) THEN 0.0 ELSE net_profit / balance END AS daily_return,
       1 + sum(CASE WHEN isnan(net_profit / balance) THEN 0.0 ELSE net_profit / balance END)
       OVER (ORDER BY trade_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_asset_value
FROM (SELECT trade_day, sum(COALESCE(balance, 0)) AS balance, sum(COALESCE(net_profit, 0)) AS net_profit
      FROM bal_pnl WHERE trade_day IS NOT NULL GROUP BY trade_day) t
ORDER BY trade_day
